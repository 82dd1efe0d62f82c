"""Merge byte spans and remove them from text. A span is the half-open interval [`start`, `end`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(ranges: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge each text's overlapping or adjacent (`start`, `end`) ranges into a sorted `spans` array."""
    bounds = ranges.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return bounds.select(
        *key_cols, F.zip_with(merged_starts, merged_ends, span).alias("spans")
    )


def covered_bytes(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the spans from `data` and concatenate the remaining bytes."""

    def concat_remaining(value: Column) -> Column:
        segment_starts = F.concat(F.array(F.lit(0)), spans["end"])
        segment_ends = F.concat(spans["start"], F.array(F.length(value)))
        segments = F.zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: F.substring(value, start + 1, end - start),
        )
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    # Bind `data` to a lambda variable so it is evaluated once instead of once per segment.
    return F.transform(F.array(data), concat_remaining)[0]
