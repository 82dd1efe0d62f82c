import re
from collections import Counter

from pyspark.sql import functions as F

from leadlake.llm import queries
from leadlake.llm.quality import extract_domain, evaluate_quality
from tests.llm.corpora import documents, sort_rows, prose, read_corpus
from tests.support import collect_sorted_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^ \t-\r]+"


def reference_quality_metrics(docs):
    for doc_id, text in docs:
        text = text or ""
        words, lines = re.findall(WORD_PATTERN, text), text.split("\n")
        trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        n_repeat_words = sum(
            any(
                trigram_counts[tuple(words[start : start + 3])] > 1
                for start in range(max(0, i - 2), i + 1)
            )
            for i in range(len(words))
        )
        n_dup_lines = sum(
            bool(re.search(WORD_PATTERN, line)) and line in lines[:i]
            for i, line in enumerate(lines)
        )
        failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        yield doc_id, len(words), len("".join(words)), len(
            re.findall("[#*$%&|<>]", text)
        ), n_dup_lines, n_repeat_words, failed


def test_query_matches_brute_force(spark, corpus):
    result = queries.host_quality(spark, corpus).toArrow()
    assert collect_sorted_rows(result, *BASE_COLUMNS) == sort_rows(
        reference_quality_metrics(read_corpus(corpus))
    )
    assert (True, True) not in collect_sorted_rows(result, "base_failed", "kept")


def test_values_exactly_at_threshold_pass(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join([f"w{i}" for i in range(num_distinct)] + ["x"] * num_repeated)

    docs = [
        (1, make_text(50, 0)),
        (2, make_text(49, 0)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
        (5, "a <b>\n \na <b>\n \na <b> "),
    ]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, docs), host=F.lit("one")), *BASE_COLUMNS
    ) == list(reference_quality_metrics(docs))


def test_drops_all_pages_of_low_quality_host_but_exempts_small_and_unknown_hosts(spark):
    page_counts = {"spam": (2, 28), "small": (0, 1), None: (1, 9)} | {
        f"fine{i}": (28, 2) for i in range(20)
    }
    urls, docs = [], []
    for host, (num_good, num_bad) in page_counts.items():
        for i in range(num_good + num_bad):
            urls.append(host and f"https://WWW.{host}.example/{i}")
            docs.append(
                (len(docs), prose(60, len(docs)) + (" #" * 20 if i >= num_good else ""))
            )
    docs_df = documents(spark, docs).withColumn(
        "host", F.get(F.lit(urls), F.col("doc_id").cast("int"))
    )
    host_stats_df = (
        evaluate_quality(docs_df, host=extract_domain(F.col("host")))
        .groupBy("host", "host_rate")
        .agg(F.count_if("kept"))
    )
    host_stats = {
        host: (rate, num_kept)
        for host, rate, num_kept in collect_sorted_rows(host_stats_df)
    }
    assert [
        host_stats[host][1]
        for host in ("spam.example", "small.example", "", "fine0.example")
    ] == [0, 1, 10, 30]
    assert (
        2 / 30
        < host_stats["fine0.example"][0]
        < host_stats["small.example"][0]
        < host_stats["spam.example"][0]
        < 28 / 30
    )
