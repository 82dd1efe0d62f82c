"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Texts are split into fixed-size blocks, and the distinct blocks are sorted and assigned ids (the `name` column).
Adjacent ids are then paired and the distinct pairs assigned new ids, until each text is reduced to one id. Two texts
have the same final id and level if and only if they are equal, so the comparison does not rely on hashing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.corpus import (
    MAX_ID,
    ROW_KEY,
    with_passthrough_columns,
    join_groups_salted,
    assign_ordered_ids,
    project,
    restore,
    row_key_columns,
    text_or_empty,
    deduplicate_rows,
)
from leadlake.llm.steps import Materializer, stored_steps
from leadlake.runtime import materialize

BLOCK_BYTES = 4096


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space, without trimming."""
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the documents whose `normalized_text` is identical.

    Adds `keep_id` (the group's smallest id), `group_size` (its row count) and `kept`. Null and empty texts form one
    group. `keep_id` is null only if every id in the group is null. If different texts share the smallest id, a hash
    breaks the tie for `kept`. Rows with the same id and text all count toward `group_size` and get identical results.
    Other columns pass through.
    """
    df = with_passthrough_columns(docs, **row_key_columns()).join(
        _assign_groups(docs, block_bytes), ROW_KEY
    )
    return restore(df, docs, "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one unchanged row per `find_exact_duplicates` group, even if that row is itself duplicated."""
    canonical_keys = _assign_groups(docs, block_bytes).filter("kept")
    return restore(
        deduplicate_rows(
            with_passthrough_columns(docs, **row_key_columns()), docs, ROW_KEY
        ).join(canonical_keys, ROW_KEY, "left_semi"),
        docs,
    )


def _assign_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    with stored_steps(docs.sparkSession) as store:
        signatures = store(
            _compute_text_signatures(
                store(_assign_block_ids(_split_into_blocks(docs, block_bytes), store)),
                store,
            )
        )
        row_key = F.struct(*ROW_KEY)
        groups = signatures.groupBy("level", "name").agg(
            F.min(row_key).alias("keeper"), F.sum("n_rows").alias("group_size")
        )
        members = join_groups_salted(
            signatures, groups, ["level", "name"], salt=row_key
        )
        keep_id = F.nullif("keeper.seniority", F.lit(MAX_ID)).alias("keep_id")
        return materialize(
            members.select(
                *ROW_KEY,
                keep_id,
                "group_size",
                (row_key == F.col("keeper")).alias("kept")
            )
        )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `block`, with its `position` and its text's `last` position. Empty text is one empty block."""
    texts = project(docs, **row_key_columns(), data=normalized_text().cast("binary"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("data"), F.lit(1)), F.lit(block_bytes)
    )
    split_df = texts.select(
        *ROW_KEY,
        F.transform(
            starts, lambda start: F.substring("data", start, block_bytes)
        ).alias("blocks")
    )
    with_last_position = split_df.withColumn("last", F.size("blocks") - 1)
    return with_last_position.select(
        *ROW_KEY, "last", F.posexplode_outer("blocks").alias("position", "block")
    )


def _assign_block_ids(blocks: DataFrame, store: Materializer) -> DataFrame:
    """Replace each block with its id, in the `name` column.

    Distinct blocks are sorted and assigned ids within each partition. A block that occurs once keeps its row key and
    position through the aggregation, so only duplicate blocks need their bytes materialized and joined back.
    """
    location_cols = [*ROW_KEY, "last", "position"]
    distinct_blocks = blocks.groupBy("block").agg(
        F.count("*").alias("uses"), *[F.min(name).alias(name) for name in location_cols]
    )
    numbered_blocks = distinct_blocks.sortWithinPartitions("block").withColumn(
        "name", F.monotonically_increasing_id()
    )
    id_lookup = store(
        numbered_blocks.withColumn("block", F.when(F.col("uses") > 1, F.col("block")))
    )
    duplicate_blocks = blocks.join(
        id_lookup.filter("uses > 1").select("block", "name"), "block"
    )
    block_ids = (
        id_lookup.filter("uses = 1")
        .select(*location_cols, "name")
        .union(duplicate_blocks.select(*location_cols, "name"))
    )
    return block_ids.withColumn("n_rows", (F.col("position") == 0).cast("bigint"))


def _compute_text_signatures(block_ids: DataFrame, store: Materializer) -> DataFrame:
    """Reduce each row key's block ids to a single id (`name`), and return it with its `level` and `n_rows`."""
    max_position = block_ids.agg(F.max("last")).first()[0] or 1
    signatures = []
    for level in range(max_position.bit_length()):
        block_ids = store(_assign_pair_ids(block_ids))
        signatures.append(
            block_ids.filter("last = 0").select(
                *ROW_KEY, "n_rows", F.lit(level).alias("level"), "name"
            )
        )
        block_ids = block_ids.filter("last > 0")
    return reduce(DataFrame.union, signatures)


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    """Halve each sequence by assigning one id per adjacent pair. An unpaired last id is padded with the sentinel -1."""
    is_left = F.col("position") % 2 == 0
    pair_positions = [
        F.shiftright(name, 1).alias(name) for name in ("last", "position")
    ]
    pairs = block_ids.groupBy(*ROW_KEY, *pair_positions).agg(
        F.max(F.when(is_left, F.col("name")).otherwise(-1)).alias("left"),
        F.max(F.when(~is_left, F.col("name")).otherwise(-1)).alias("right"),
        F.sum("n_rows").alias("n_rows"),
    )
    pair_ids = assign_ordered_ids(
        pairs.select("left", "right").distinct(), ["left", "right"], "name"
    )
    return pairs.join(pair_ids, ["left", "right"]).drop("left", "right")
