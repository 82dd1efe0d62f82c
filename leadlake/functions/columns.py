"""Helpers for referencing columns and filling in default values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Return a Column unchanged, or resolve a column name literally, even if it contains dots or backticks."""
    return (
        value
        if isinstance(value, Column)
        else F.col("`" + value.replace("`", "``") + "`")
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it into every downstream filter."""
    return F.explode(F.array(value))


def coalesce_zero(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce_zero(F.sum(value))
