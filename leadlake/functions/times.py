"""Date and time arithmetic on `timestamp_ntz` values. Results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.columns import ColumnLike, column

# The business time zone is Asia/Kolkata. It has no daylight saving, so local times sort in the same order as UTC.
LOCAL_OFFSET = "INTERVAL '5:30' HOUR TO MINUTE"

DAY_PARTITION_COLUMNS = ("year", "month", "day")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hour")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` alone would interpret the value in the system time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def to_local(utc: ColumnLike) -> Column:
    """Convert a UTC timestamp to the business time zone."""
    return column(utc) + F.expr(LOCAL_OFFSET)


def as_utc(timestamp_ltz: ColumnLike) -> Column:
    """Convert a timezone-aware timestamp, such as a file's modification time, to a UTC `timestamp_ntz`."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp_ltz),
        timestamp_ntz_lit(datetime(1970, 1, 1)),
    )


def as_date(time: ColumnLike) -> Column:
    return column(time).cast("date")


def month_of(time: ColumnLike) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(as_date(time), "month")


def hour_of(time: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    return as_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def add_days(time: ColumnLike, days: int) -> Column:
    return column(time) + F.expr(f"INTERVAL {24 * days} HOURS")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the seconds elapsed from `start` to a later `end`, truncating fractional seconds."""
    return (column(end) - column(start)).cast("bigint")


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def time_partition_values(
    time: ColumnLike, partition_columns: Sequence[str]
) -> dict[str, Column]:
    """Return zero-padded values, such as month '04', for `DAY_PARTITION_COLUMNS` or `HOUR_PARTITION_COLUMNS`."""
    date_parts = {
        "year": (F.year, 4),
        "month": (F.month, 2),
        "day": (F.day, 2),
        "hour": (F.hour, 2),
    }
    return {
        name: F.lpad(extract_part(time).cast("string"), width, "0")
        for name, (extract_part, width) in date_parts.items()
        if name in partition_columns
    }
