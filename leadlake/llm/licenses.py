"""Detect license names and notices with a positional inverted index, using only DataFrame operations.

The first pass computes the document frequency of each template word. Each template is then indexed by its words with
the highest inverse document frequency (IDF), along with their positions. The second pass looks up each document's
words in the index. Each matching posting votes for a template start position, and key phrases are verified only where
all of a template's postings agree. Indexed words come from a required key phrase, so there are no false negatives.

The index size depends only on the templates. It is embedded in the query plan, so documents are never shuffled.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.corpus import with_passthrough_columns, restore, text_or_empty
from leadlake.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_PER_TEMPLATE = 2
_TEMPLATE_INDEX_DDL = """array<struct<
    label: string, length: int, postings: array<struct<word: string, position: int>>,
    phrases: array<struct<position: int, slack: int, words: array<string>>>,
    weights: array<struct<word: string, idf: double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    slack: int = 8,
    min_score: float = 0.6,
) -> DataFrame:
    """Add `n_words` and `matches`, an array of (`template` index, `label`, `start` word, `score`) sorted by position.

    A template matches when all its key phrases occur within `slack` words of their expected positions and the
    surrounding words cover at least `min_score` of its IDF weight. ASCII letters are lowercased, and ASCII punctuation
    separates words. All matches are returned, including overlaps and ties. Null and empty texts have no words or
    matches. Rows are scanned independently regardless of ID, and duplicate rows each count toward the IDF. Other
    columns pass through.
    """
    idf = _compute_idf(
        docs,
        sorted({word for template in templates for word in _tokenize(template.text)}),
    )
    indexed_templates = [
        _index_template(template, idf, slack) for template in templates
    ]
    catalog = F.from_json(F.lit(json.dumps(indexed_templates)), _TEMPLATE_INDEX_DDL)

    def get_template_id(vote: Column) -> Column:
        return F.pmod(vote, F.lit(len(indexed_templates))).cast("int")

    def all_postings_match(vote: Column, i: Column) -> Column:
        return (
            F.get("votes", i + F.size(catalog[get_template_id(vote)]["postings"]) - 1)
            == vote
        )

    def score_candidate(vote: Column) -> Column:
        template = catalog[get_template_id(vote)]
        start = ((vote - get_template_id(vote)) / len(indexed_templates)).cast("int")
        return F.struct(
            get_template_id(vote).alias("template"),
            template["label"].alias("label"),
            F.greatest(start, F.lit(0)).cast("bigint").alias("start"),
            F.when(
                _has_key_phrases(template, start), _idf_coverage(template, start, slack)
            ).alias("score"),
        )

    df = with_passthrough_columns(docs, words=_tokenize_text_column()).withColumn(
        "votes", _candidate_votes(indexed_templates)
    )
    matches = F.filter(
        F.transform(F.filter("votes", all_postings_match), score_candidate),
        lambda m: m["score"] >= min_score,
    )
    return restore(df, docs, n_words=F.size("words").cast("bigint"), matches=matches)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_text_column() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the IDF of each vocabulary word. An empty-string sentinel in every document gives the document count."""
    doc_terms = F.array_append(
        F.array_intersect(_tokenize_text_column(), F.lit(list(vocabulary))), ""
    )
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _index_template(template: Template, idf: Mapping[str, float], slack: int) -> dict:
    """Build a `_TEMPLATE_INDEX_DDL` entry. The rarest key phrase supplies the postings and anchors the match."""
    words = _tokenize(template.text)
    phrases = []
    for phrase in map(_tokenize, template.key_phrases or (template.text,)):
        occurrences = [
            i
            for i in range(len(words))
            if phrase and words[i : i + len(phrase)] == phrase
        ]
        if not occurrences:
            raise ValueError(f"A key phrase of {template.label} is not in its text")
        phrases.append({"position": occurrences[0], "slack": slack, "words": phrase})
    rarest = max(
        phrases, key=lambda phrase: sorted(map(idf.get, phrase["words"]), reverse=True)
    )
    rarest["slack"] = 0
    occurrences = sorted(
        enumerate(rarest["words"], rarest["position"]),
        key=lambda occurrence: -idf[occurrence[1]],
    )
    return {
        "label": template.label,
        "length": len(words),
        "postings": [
            {"word": word, "position": position}
            for position, word in occurrences[:_POSTINGS_PER_TEMPLATE]
        ],
        "phrases": phrases,
        "weights": [{"word": word, "idf": idf[word]} for word in sorted(set(words))],
    }


def _candidate_votes(indexed_templates: Sequence[dict]) -> Column:
    """Return the sorted votes for a document's `words`, each encoded as `start * n_templates + template_id`."""
    offsets: dict[str, list[int]] = {}
    for template_id, template in enumerate(indexed_templates):
        for posting in template["postings"]:
            offsets.setdefault(posting["word"], []).append(
                template_id - posting["position"] * len(indexed_templates)
            )
    index = F.from_json(F.lit(json.dumps(offsets)), "map<string, array<bigint>>")

    def encode_votes(i: Column) -> Column:
        return F.transform(
            index[F.get("words", i)],
            lambda offset: i.cast("bigint") * len(indexed_templates) + offset,
        )

    hit_positions = F.array_compact(
        F.transform("words", lambda word, i: F.when(word.isin(*offsets), i))
    )
    return F.sort_array(F.flatten(F.transform(hit_positions, encode_votes)))


def _has_key_phrases(template: Column, start: Column) -> Column:
    def matches_within_slack(phrase: Column) -> Column:
        expected = start + phrase["position"]
        length = F.size(phrase["words"])
        positions = F.filter(
            F.sequence(expected - phrase["slack"], expected + phrase["slack"]),
            lambda pos: pos >= 0,
        )
        return F.exists(
            positions, lambda pos: F.slice("words", pos + 1, length) == phrase["words"]
        )

    return F.forall(template["phrases"], matches_within_slack)


def _idf_coverage(template: Column, start: Column, slack: int) -> Column:
    """Return the fraction of the template's IDF weight covered by the words in the candidate window."""
    window_start = F.greatest(start - slack, F.lit(0))
    window_words = F.slice(
        "words", window_start + 1, start + template["length"] + slack - window_start
    )

    def sum_idf(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["idf"])

    matched_terms = F.filter(
        template["weights"], lambda term: F.array_contains(window_words, term["word"])
    )
    return sum_idf(matched_terms) / sum_idf(template["weights"])
