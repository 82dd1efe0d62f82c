import re

import pytest

from leadlake.llm import queries
from leadlake.llm.license_templates import NOTICES, Template
from leadlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    sort_rows,
    prose,
    read_corpus,
    write_corpus,
)
from tests.support import collect_sorted_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_license_matches(docs):
    for doc_id, text in docs:
        words = re.findall(
            r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def test_query_matches_brute_force(spark, corpus):
    assert collect_sorted_rows(
        queries.license_scan(spark, corpus), *BASE_COLUMNS
    ) == sort_rows(reference_license_matches(read_corpus(corpus)))


def test_detects_license_names_regardless_of_position_case_and_punctuation(
    spark, tmp_path
):
    docs = [
        (1, "MIT-License; mit_LICENSE mit mit license"),
        (2, "license mit. Public License. MİT license, mit licenseé, mit license"),
        (3, f"{prose(30_000, 1)} GNU General\nPublic License, version 3"),
        (4, "Apache License, Version 2.0 and CC BY-NC 4.0"),
    ]
    result = queries.license_scan(spark, write_corpus(tmp_path, docs))
    assert collect_sorted_rows(result, *BASE_COLUMNS) == list(
        reference_license_matches(docs)
    )
    assert collect_sorted_rows(result, "doc_id", "labels", "score") == [
        (1, "mit", 1.0),
        (2, "", 0.0),
        (3, "gpl,gpl-3.0", 1.0),
        (4, "apache,apache-2.0,cc-by-nc", 1.0),
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    docs = [
        (1, f"{prose(10, 1)} {notice}"),
        (2, notice.replace("any person", "each and every human being")),
        (3, notice.replace("free of charge", "for a charge")),
        (4, notice.replace("any person", prose(40, 2))),
    ]
    result = scan_licenses(documents(spark, docs)).toArrow()
    assert_passed_through(result)
    matches = {row["doc_id"]: row["matches"] for row in result.to_pylist()}
    assert [
        (match["label"], match["start"], match["score"]) for match in matches[1]
    ] == [("mit", 10, 1.0)]
    assert 0.8 < matches[2][0]["score"] < 1
    assert matches[3] == matches[4] == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("own", "some words", ("other words",))]
        )
