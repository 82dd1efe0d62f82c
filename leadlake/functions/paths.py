"""Extract metadata from file paths and the object keys in event notifications."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.entities import FEEDS
from leadlake.functions.columns import ColumnLike, column
from leadlake.functions.times import HOUR_PARTITION_COLUMNS


def decoded_key(object_key: ColumnLike) -> Column:
    """URL-decode a notification's object key. A key whose escapes are not valid UTF-8 is returned unchanged."""
    key = column(object_key)
    decoded = F.try_url_decode(key)
    has_invalid_utf8 = decoded.contains("\ufffd") & ~key.rlike("(?i)%EF%BF%BD|\ufffd")
    return F.when(
        ~key.rlike(r"%(?!\p{XDigit}{2})") & ~has_invalid_utf8, decoded
    ).otherwise(key)


def feed_of(key: ColumnLike) -> Column:
    """Return the feed name from a decoded key's second path segment, or null if it is not a known feed."""
    segment = F.get(F.split(key, "/", 3), 1)
    return F.when(segment.isin(*FEEDS), segment)


def file_name(path: ColumnLike) -> Column:
    return F.substring_index(path, "/", -1)


def silver_key(key: ColumnLike) -> Column:
    """Map a bronze object key to the logical key of its cleaned silver file."""
    return F.replace(
        F.replace(key, F.lit("bronze/"), F.lit("silver/")),
        F.lit(".json"),
        F.lit(".parquet"),
    )


def extract_partition_value(uri: ColumnLike, name: str) -> Column:
    """Return the value of the innermost `name=value` partition in a file URI, or an empty string if it has none."""
    prefix = f"/{name}="
    value = F.substring_index(F.substring_index(uri, prefix, -1), "/", 1)
    return (
        F.when(
            ~column(uri).contains(prefix) | (value == "__HIVE_DEFAULT_PARTITION__"), ""
        )
        .when(value.contains("%"), _percent_decode(_percent_decode(value)))
        .otherwise(value)
    )


def extract_hour_partitions(key: ColumnLike) -> dict[str, Column]:
    """Extract the year, month, day and hour partition values from a decoded key, using 'unknown' for missing ones."""
    return {
        name: F.coalesce(
            F.regexp_substr(key, F.lit(rf"(?<=/{name}=)\d{{1,4}}(?=/)")),
            F.lit("unknown"),
        )
        for name in HOUR_PARTITION_COLUMNS
    }


def extract_month_partitions(key: ColumnLike) -> dict[str, Column]:
    return {
        name: value
        for name, value in extract_hour_partitions(key).items()
        if name in ("year", "month")
    }


def build_partition_path(partitions: Mapping[str, Column]) -> Column:
    """Format partition values as a Hive-style `name=value/name=value` path."""
    return F.concat_ws(
        "/",
        *[
            F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in partitions.items()
        ],
    )


def _percent_decode(text: Column) -> Column:
    """Decode one layer of percent-encoding. Partition values are encoded twice: by the writer and in the URI."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
