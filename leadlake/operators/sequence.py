"""Per-key window functions that spread skewed keys across multiple tasks.

A skewed key is split into slices. Each slice is windowed independently, then combined with a carry-over value
computed from one summary row per slice. All other keys use a regular window in the same shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadlake.functions.columns import ColumnLike, column
from leadlake.operators.slicing import SLICE_COLUMN, SliceBoundaries


@dataclass(frozen=True)
class _Ordering:
    keys: Sequence[str]
    order: Sequence[str]

    def window(self, backward: bool = False) -> WindowSpec:
        direction = F.desc_nulls_last if backward else F.asc_nulls_first
        return Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))

    def so_far(self, backward: bool, last_row: int = Window.currentRow) -> WindowSpec:
        return self.window(backward).rowsBetween(Window.unboundedPreceding, last_row)


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window calculation over the preceding rows, or over the following rows if `backward` is set."""

    value: ColumnLike
    backward: bool = False

    @abstractmethod
    def fold(self, col: ColumnLike) -> Column:
        """Return the window aggregate to apply over rows or slice summaries."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return an aggregate that summarizes a slice for carry-over without requiring sorted input."""

    @abstractmethod
    def corrected(self, ordering: _Ordering, carry: Column) -> Column:
        """Combine the measure within a slice with the carry-over from preceding slices."""

    def within(self, ordering: _Ordering) -> Column:
        return self.fold(self.value).over(ordering.so_far(self.backward))


class RunningSum(WindowMeasure):
    """The cumulative sum up to and including the current row."""

    def fold(self, col):
        return F.sum(col)

    def summary(self, sort_key):
        return F.sum(self.value)

    def corrected(self, ordering, carry):
        return F.coalesce(self.within(ordering) + F.coalesce(carry, F.lit(0)), carry)


class LastKnown(WindowMeasure):
    """The last non-null value in the window frame, including the current row."""

    def fold(self, col):
        return F.last(col, ignorenulls=True)

    def summary(self, sort_key):
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(self.value, F.when(column(self.value).isNotNull(), sort_key))

    def corrected(self, ordering, carry):
        return F.coalesce(self.within(ordering), carry)


class FirstKnown(WindowMeasure):
    """The first non-null value in the window frame, including the current row."""

    def fold(self, col):
        return F.first(col, ignorenulls=True)

    def summary(self, sort_key):
        agg_func = F.max_by if self.backward else F.min_by
        return agg_func(self.value, F.when(column(self.value).isNotNull(), sort_key))

    def corrected(self, ordering, carry):
        return F.coalesce(carry, self.within(ordering))


class Neighbor(WindowMeasure):
    """The previous row's value, or the next row's if `backward` is set. Null if the key has no such row."""

    def fold(self, col):
        return F.last(col)

    def summary(self, sort_key):
        return (F.min_by if self.backward else F.max_by)(self.value, sort_key)

    def within(self, ordering):
        return (F.lead if self.backward else F.lag)(self.value).over(ordering.window())

    def corrected(self, ordering, carry):
        is_slice_boundary = (
            Neighbor(SLICE_COLUMN, self.backward).within(ordering).isNull()
        )
        return F.when(is_slice_boundary, carry).otherwise(self.within(ordering))


def with_window_measures(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    cuts: SliceBoundaries | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `key` and ordered by `order_cols` ascending with nulls first.

    The ordering should be unique within a key. Null keys form their own group. `cuts` is the result of
    `find_slice_boundaries`.
    """
    if cuts is None:
        key_ordering = _Ordering([key], order_cols)
        return df.withColumns(
            {name: measure.within(key_ordering) for name, measure in measures.items()}
        )

    summary_df = (
        cuts.apply(df, key, order_cols, crowded_only=True)
        .groupBy(
            F.col(key).alias("_carry_key"), F.col(SLICE_COLUMN).alias("_carry_slice")
        )
        .agg(
            *[
                measure.summary(F.struct(*order_cols)).alias(f"_carry_{name}")
                for name, measure in measures.items()
            ]
        )
    )
    summary_ordering = _Ordering(["_carry_key"], ["_carry_slice"])
    carry_df = summary_df.withColumns(
        {
            f"_carry_{name}": measure.fold(f"_carry_{name}").over(
                summary_ordering.so_far(measure.backward, last_row=-1)
            )
            for name, measure in measures.items()
        }
    )
    # A key with n boundaries has n + 1 slices, so the broadcast holds at most 2 * MAX_CUTS rows.
    join_condition = F.col(key).eqNullSafe(F.col("_carry_key")) & (
        F.col(SLICE_COLUMN) == F.col("_carry_slice")
    )
    slice_ordering = _Ordering([key, SLICE_COLUMN], order_cols)
    return (
        cuts.apply(df, key, order_cols)
        .join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(
            {
                name: measure.corrected(slice_ordering, F.col(f"_carry_{name}"))
                for name, measure in measures.items()
            }
        )
        .drop(SLICE_COLUMN, *carry_df.columns)
    )
