"""Document-level and host-level quality filtering.

If a host publishes mostly low-quality documents, all of its documents are rejected. Each host's failure rate is first
shrunk toward the mean using a beta prior fitted to all hosts, so a small host is not rejected for a few bad pages.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.columns import column
from leadlake.llm.batches import limit_arrow_batch_size
from leadlake.llm.corpus import join_groups_salted, project, text_bytes
from leadlake.runtime import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Prior strength, in documents: the fallback when it cannot be estimated, and the bounds on the estimate.
_DEFAULT_STRENGTH = 10.0
_LEAST_STRENGTH = 2.0
_MOST_STRENGTH = 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Too few words or too much repetition fails a document; excess symbols and duplicate lines
    only count toward its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document and its host against the quality rules.

    Returns one row per document: `doc_id`, `host`, the `QUALITY_METRICS`, `base_failed`, `flagged`, the
    `evaluate_hosts` columns and `kept`. `base_failed` marks a document-level failure, and `flagged` marks a violation
    of any rule. A document is kept unless it failed or its host is rejected.

    For web pages, pass `host=extract_domain(F.col("url"))`. Null and empty texts have no words and fail. A null host
    becomes the empty string, which means unknown and is never rejected. Values equal to a threshold pass. Every row is
    counted regardless of ID, including duplicates. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    host = F.coalesce(column(host).cast("string"), F.lit(""))
    metrics_udf = F.arrow_udf(
        _compute_batch_metrics, ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    )
    df = project(docs, doc_id=F.col("doc_id"), host=host, of=metrics_udf(text_bytes()))

    def exceeds_percent(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > max_percent * F.col(total_col)

    failed = (F.col("n_words") < rules.min_words) | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    flagged = (
        failed
        | exceeds_percent("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    df = materialize(df.select("doc_id", "host", "of.*")).withColumns(
        {"base_failed": failed, "flagged": flagged}
    )
    host_stats = evaluate_hosts(df, rules.max_host_failure_rate)
    joined = join_groups_salted(
        df, host_stats, ["host"], salt=F.struct("doc_id", *QUALITY_METRICS)
    )
    passes_filters = ~F.col("base_failed") & ~F.col("host_rejected")
    return joined.select(
        *df.columns, *host_stats.columns[1:], passes_filters.alias("kept")
    )


def evaluate_hosts(df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute `host_docs`, `host_failures` (`flagged` rows), the smoothed `host_rate` and `host_rejected` per host."""
    host_stats = df.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.count_if("flagged").alias("host_failures")
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    rate = (F.col("host_failures") + prior_mean * prior_strength) / (
        F.col("host_docs") + prior_strength
    )
    return host_stats.withColumns(
        {
            "host_rate": rate,
            "host_rejected": (rate > max_failure_rate) & (F.col("host") != ""),
        }
    )


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) using the beta-binomial method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. The more the failure rates vary beyond
    sampling noise, the weaker the prior.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    if variance is None or sampling_noise == 1 or mean in (0, 1):
        return mean or 0.0, _DEFAULT_STRENGTH
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MOST_STRENGTH
    return mean, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH)


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_compute_metrics, texts.to_pylist())),
        pa.struct(dict.fromkeys(QUALITY_METRICS, pa.int64())),
    )


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    """Compute the `QUALITY_METRICS`. Blank lines are ignored, and repeated words are those in duplicate trigrams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )
