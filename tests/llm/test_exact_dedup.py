import hashlib
import re
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from leadlake.llm import queries
from leadlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    age,
    assert_passed_through,
    documents,
    sort_rows,
    read_corpus,
)
from tests.support import collect_sorted_rows


def reference_exact_dedup(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min(ids, key=age)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_query_matches_brute_force(spark, corpus):
    result = queries.exact_dedup(spark, corpus)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string>"
    )
    assert collect_sorted_rows(result) == sort_rows(
        reference_exact_dedup(read_corpus(corpus))
    )


def test_distinct_texts_with_shared_blocks_are_not_duplicates(spark):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    docs = list(enumerate(texts + texts[::3]))
    result = find_exact_duplicates(
        documents(spark, docs).withColumn("KEPT", F.lit("replaced")), block_bytes=2
    ).toArrow()
    assert_passed_through(result)
    assert collect_sorted_rows(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(row[:4] for row in reference_exact_dedup(docs))


def test_keeps_one_row_per_group_with_tied_ids_and_duplicate_rows(spark):
    docs = [
        (1, "a b"),
        (1, "a b"),
        (1, "a  b"),
        (2, "a\nb"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    result = drop_exact_duplicates(documents(spark, docs)).toArrow()
    assert_passed_through(result)
    assert collect_sorted_rows(result, "doc_id") == [(None,), (1,), (4,), (6,)]
