"""Exact Jaccard similarity join on word shingles, using vertical partitioning (Rong et al., "FS-Join", 2017).

Shingles are ordered globally, rarest first, and that order is split into fragments. Each text is stored as one
segment per fragment. The overlap of two texts is computed per fragment and summed per pair.

The same order drives prefix and positional filtering: a pair can only meet the threshold if both texts have enough
shingles left from their first shared one (Xiao et al., "PPJoin", 2008). Identical texts are deduplicated first.
Shingles are compared by a 56-bit hash, and only a collision within the same pair of texts can affect a count.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import to_list_array, splitmix64, sorted_distinct
from leadlake.llm.census import (
    DocFrequencyLookup,
    distinct_texts,
    map_with_doc_frequencies,
    text_digest,
)
from leadlake.llm.corpus import (
    MAX_ID,
    with_passthrough_columns,
    join_groups_salted,
    restore,
    seniority,
    text_bytes,
    text_or_empty,
    deduplicate_rows,
)
from leadlake.llm.steps import stored_steps
from leadlake.operators.components import connected_components
from leadlake.operators.joins import salted_join
from leadlake.runtime import materialize

# A shingle's global sort key is the bit length of its document frequency, followed by this many bits of its hash.
_HASH_BITS = 56
# Each frequency class is split into two fragments.
_FRAGMENT_SHIFT = _HASH_BITS - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when the Jaccard similarity of their sets of `words`-word shingles is at least `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `words` words is a
    single shingle. Null, empty and blank texts have no shingles and never match.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError("Need words >= 1 and 0 < threshold <= 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are decided with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[shift : shift + len(hashes)]
            )
        return sorted_distinct(splitmix64(hashes))

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match a set of `size` shingles, given their `overlap`."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return (
            F.call_function(
                "div",
                overlap.cast("bigint") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts as `doc_id`, `other_id`, `n_shared` and `jaccard`.

    Each text is identified by its smallest document id (nulls last), and `doc_id` is the smaller of the pair. Exact
    duplicates add no pairs. A near-duplicate cluster has quadratically many pairs, which `find_similar_groups` avoids.
    """
    with stored_steps(docs.sparkSession) as store:
        texts = store(distinct_texts(docs))
        shingle_sets = store(_build_shingle_sets(texts, similarity))
        postings = store(
            _build_prefix_postings(shingle_sets, similarity).withColumn(
                "family", F.col("text_id")
            )
        )
        matches = _links(
            store(_cross_component_candidate_pairs(postings)),
            store(_split_into_segments(shingle_sets)),
            similarity,
        )
        for side in ("a", "b"):
            matches = salted_join(
                matches,
                texts.select("text_id", "earliest").toDF(side, f"{side}_id"),
                side,
                "inner",
            )
        return materialize(
            matches.select(
                F.nullif(F.least("a_id", "b_id"), F.lit(MAX_ID)).alias("doc_id"),
                F.nullif(F.greatest("a_id", "b_id"), F.lit(MAX_ID)).alias("other_id"),
                "n_shared",
                (
                    F.col("n_shared")
                    / (F.col("a_size") + F.col("b_size") - F.col("n_shared"))
                ).alias("jaccard"),
            )
        )


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component of matching texts.

    Each text is first compared with one candidate hub, which finds most near-duplicate clusters in linear work.
    All remaining candidate pairs are then compared unless already in the same component, so no connection is missed.

    A text without words is its own component. `component_id` is null only if every id in the component is null. Rows
    that share an id are matched by text alone, duplicate rows get identical results, and other columns pass through.
    """
    members = _assign_groups(docs, similarity).select(
        "digest", "size", F.col("head.earliest").alias("smallest")
    )
    df = with_passthrough_columns(
        docs, seniority=seniority(), digest=text_digest(text_bytes())
    )
    df = join_groups_salted(df, members, ["digest"], salt=F.col("seniority"))
    component_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(
        F.col("seniority")
    )
    return restore(
        df,
        docs,
        n_shingles=F.col("size"),
        component_id=F.nullif(component_id, F.lit(MAX_ID)),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per `find_similar_groups` component: the first by id, then text digest."""
    keys = ["seniority", "digest"]
    canonical_keys = (
        _assign_groups(docs, similarity)
        .filter("digest = head.digest")
        .select("head.*", F.lit(True))
        .toDF(*keys, "is_head")
    )
    df = with_passthrough_columns(
        docs,
        seniority=seniority(),
        digest=text_digest(text_bytes()),
        blank=~text_or_empty().rlike(r"\S"),
    )
    return restore(
        deduplicate_rows(df, docs, keys)
        .join(canonical_keys, keys, "left")
        .filter("is_head OR blank"),
        docs,
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `digest`, set `size` and its group's canonical key `head` (`earliest`, `digest`)."""
    with stored_steps(docs.sparkSession) as store:
        texts = store(distinct_texts(docs))
        shingle_sets = store(_build_shingle_sets(texts, similarity))
        segments, postings = _split_into_segments(shingle_sets), _build_prefix_postings(
            shingle_sets, similarity
        )

        hub_components = connected_components(
            _links(_hub_candidate_pairs(postings), segments, similarity)
        )
        postings = store(
            _relabel(
                postings.withColumn("family", F.col("text_id")),
                "family",
                hub_components,
            )
        )
        cross_edges = _links(
            _cross_component_candidate_pairs(postings), segments, similarity
        )
        merged_components = connected_components(
            _relabel(_relabel(cross_edges, "a", hub_components), "b", hub_components)
        )

        members = texts.select("text_id", "digest", "earliest").join(
            shingle_sets.select("text_id", "size"), "text_id"
        )
        members = members.withColumnRenamed("text_id", "family")
        members = store(
            _relabel(
                _relabel(members, "family", hub_components), "family", merged_components
            )
        )
        canonical_keys = members.groupBy("family").agg(
            F.min(F.struct("earliest", "digest")).alias("head")
        )
        return materialize(
            salted_join(members, canonical_keys, "family", "inner").select(
                "digest", "size", "head"
            )
        )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's set `size` and the `shingles` it shares with other texts, in global order.

    Unshared shingles sort first and never add to an overlap. A text with too many of them to match gets an empty array.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def sort_shared_shingles(
        block: pa.Table, get_doc_frequencies: DocFrequencyLookup
    ) -> pa.Table:
        sizes, sorted_shingles = [], []
        for shingles in map(similarity.shingles, block["text"].to_pylist()):
            counts = get_doc_frequencies(shingles)
            shared_indices = np.flatnonzero(counts > 1)
            if len(shared_indices) * denominator < len(shingles) * numerator:
                shared_indices = shared_indices[:0]
            frequency_class = np.frexp(counts[shared_indices])[1].astype(np.int64)
            sizes.append(len(shingles))
            sorted_shingles.append(
                np.sort(
                    frequency_class << _HASH_BITS
                    | (shingles[shared_indices] >> 64 - _HASH_BITS).view(np.int64)
                )
            )
        columns = [
            block["text_id"],
            pa.array(sizes, pa.int64()),
            to_list_array(sorted_shingles, np.int64),
        ]
        return pa.table(columns, names=["text_id", "size", "shingles"])

    return map_with_doc_frequencies(
        texts,
        similarity.shingles,
        sort_shared_shingles,
        "text_id bigint, size bigint, shingles array<bigint>",
    )


def _split_into_segments(shingle_sets: DataFrame) -> DataFrame:
    """Vertically partition the sets into one row per text and `fragment`, with that `segment` of shingles."""

    def fragment_at(position: Column) -> Column:
        return F.shiftright(F.get("shingles", position), _FRAGMENT_SHIFT)

    n_shared = F.size("shingles")
    bounds = F.filter(
        F.sequence(F.lit(0), n_shared),
        lambda i: ~fragment_at(i).eqNullSafe(fragment_at(i - 1)),
    )

    def build_segment(start: Column, index: Column) -> Column:
        shingles = F.slice("shingles", start + 1, F.get("bounds", index + 1) - start)
        return F.struct(fragment_at(start).alias("fragment"), shingles.alias("segment"))

    with_bounds = shingle_sets.filter(n_shared > 0).withColumn("bounds", bounds)
    return with_bounds.select(
        "text_id",
        "size",
        F.inline(
            F.transform(F.slice("bounds", 1, F.size("bounds") - 1), build_segment)
        ),
    )


def _build_prefix_postings(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an inverted index of prefix shingles, those that could be the first a text shares with a match. `reach`
    is the maximum set size of such a match."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    n_shared, size = F.size("shingles"), F.col("size")
    min_overlap = F.call_function(
        "div", size * numerator + denominator - 1, F.lit(denominator)
    )
    prefix = F.slice("shingles", 1, (n_shared - min_overlap + 1).cast("int"))
    postings = shingle_sets.filter(n_shared > 0).withColumn("n_shared", n_shared)
    postings = postings.select(
        "text_id", "size", "n_shared", F.posexplode(prefix).alias("place", "shingle")
    )
    max_match_size = similarity.largest_partner(
        F.col("n_shared") - F.col("place"), size
    )
    return postings.select("text_id", "shingle", "size", max_match_size.alias("reach"))


def _hub_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each text `a` with at most one hub `b`: the most central text in its longest eligible posting list."""
    centrality = F.col("reach") / F.col("size")
    hub_struct = F.struct(centrality.alias("centrality"), "text_id", "size", "reach")
    hubs = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("crowd"), F.max(hub_struct).alias("hub"))
        .filter("crowd > 1")
    )
    candidates = salted_join(postings, hubs, "shingle", "inner").filter(
        "text_id <> hub.text_id AND size <= hub.reach AND hub.size <= reach"
    )
    best_hub_id = F.max(F.struct("crowd", "hub"))["hub"]["text_id"]
    return candidates.groupBy(F.col("text_id").alias("a")).agg(best_hub_id.alias("b"))


def _cross_component_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return every candidate pair (`a`, `b`) whose texts are in different components (`family`).

    For each shingle, only texts outside its largest component probe the index, so pairs within that component are
    never generated.
    """
    component_stats = postings.groupBy("shingle", "family").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("families"),
        F.max(F.struct("members", "family"))["family"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    probe_postings = salted_join(
        postings, shingle_stats.filter("families > 1"), "shingle", "inner"
    ).filter("family <> largest AND least_size <= reach AND size <= most_reach")
    other_postings = postings.select(
        "shingle", F.struct("text_id", "family", "size", "reach").alias("other")
    )
    candidates = probe_postings.join(other_postings, "shingle").filter(
        "(other.family = largest OR family < other.family) AND size <= other.reach AND other.size <= reach"
    )
    id_cols = ("text_id", "other.text_id")
    return candidates.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    ).distinct()


def _links(
    pairs: DataFrame, segments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs, keeping those whose overlap summed across fragments meets the similarity threshold."""
    left, right = (
        segments.toDF(side, f"{side}_size", "fragment", f"{side}_segment")
        for side in ("a", "b")
    )
    segment_pairs = salted_join(
        salted_join(pairs, left, "a", "inner"), right, ["b", "fragment"], "inner"
    )
    partial_overlap = F.size(F.array_intersect("a_segment", "b_segment"))
    overlaps = segment_pairs.groupBy("a", "b", "a_size", "b_size").agg(
        F.sum(partial_overlap).alias("n_shared")
    )
    return overlaps.filter(
        F.col("b_size")
        <= similarity.largest_partner(F.col("n_shared"), F.col("a_size"))
    )


def _relabel(df: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Replace the vertex ids in column `name` with their component ids. Isolated vertices keep their own id."""
    labeled_df = salted_join(df, components.toDF(name, "component"), name)
    return labeled_df.withColumn(name, F.coalesce("component", name)).drop("component")
