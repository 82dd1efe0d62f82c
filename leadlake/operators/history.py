"""Type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.sequence import Neighbor, with_window_measures
from leadlake.operators.slicing import SliceBoundaries, settled

START = "effective_start_date"
END = "effective_end_date"


def detect_changes(
    df: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    boundaries: SliceBoundaries | None,
) -> DataFrame:
    """Keep each key's first row and any row that changes a tracked column. Expects one row per key and timestamp."""
    tracked_values = F.struct(*tracked_cols)
    tracked_df = df.select(key, *tracked_cols, F.col(time_col).alias(START))
    lagged_df = with_window_measures(
        tracked_df, key, [START], boundaries, _before=Neighbor(tracked_values)
    )
    return lagged_df.filter(~tracked_values.eqNullSafe(F.col("_before"))).drop(
        "_before"
    )


def build_scd2_history(
    df: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    boundaries: SliceBoundaries | None,
) -> DataFrame:
    """Return one row per version, valid until the next version starts. The latest is open-ended and active."""
    changes = settled(
        detect_changes(df, key, time_col, tracked_cols, boundaries), boundaries
    )
    versions = with_window_measures(
        changes, key, [START], boundaries, **{END: Neighbor(START, backward=True)}
    )
    return versions.withColumn("is_active", F.col(END).isNull())


def surrogate_key(key: str) -> Column:
    """Hash the key and start date into a version ID that is stable across rebuilds and needs no shared sequence."""
    return F.sha2(
        F.concat_ws("@", F.col(key).cast("string"), F.col(START).cast("string")), 256
    )
