"""Data profiling: row counts, null rates and accepted-value checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import (
    ACTIVITY_TYPES,
    CALL_OUTCOMES,
    ENTITIES,
    PLATFORMS,
    SESSION_TYPES,
    STAGES,
)
from leadlake.operators.latest import union_by_name
from leadlake.runtime import create_small_df
from leadlake.sources.database import Database
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables

# Sessions reference mentors, so a complete load would include that table too.
EXPECTED_TABLES = (*ENTITIES, "mentors")

# Maximum acceptable percentage of nulls in a column.
MAX_NULL_PERCENT = 30

ACCEPTED_VALUES = {
    ("opportunities", "stage"): STAGES,
    ("lead_status_history", "status"): STAGES,
    ("calls", "call_outcome"): CALL_OUTCOMES,
    ("sessions", "session_type"): SESSION_TYPES,
    ("campaigns", "platform"): PLATFORMS,
    ("activities", "activity_type"): ACTIVITY_TYPES,
}


def count_rows(
    source: Tables | Database, names: Sequence[str] = EXPECTED_TABLES
) -> DataFrame:
    """Count each table's rows, including duplicates. A nonexistent table is reported as MISSING instead of raising."""
    existing_tables = [name for name in names if source.has(name)]
    missing_tables = [
        (name, "MISSING", None) for name in names if name not in existing_tables
    ]
    count_dfs = [
        source.row_count(name).select(F.lit(name), F.lit("OK"), "row_count")
        for name in existing_tables
    ]
    missing_df = create_small_df(
        source.spark,
        missing_tables,
        "table_name string, status string, row_count bigint",
    )
    return reduce(DataFrame.union, count_dfs, missing_df)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a load by counting the extracted rows of every expected table."""
    return count_rows(open_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the raw tables, in one pass per table. Empty strings do not count as null."""
    tables = open_tables(spark, data_dir)

    def count_non_nulls(name: str) -> DataFrame:
        columns = list(ENTITIES[name].columns)
        non_null_counts = F.map_from_arrays(
            F.lit(columns), F.array(*map(F.count, columns))
        )
        return tables.raw(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            non_null_counts.alias("filled"),
        )

    row_count = F.col("row_count")
    null_count = F.col("row_count") - F.col("filled_count")
    return (
        union_by_name(map(count_non_nulls, ENTITIES))
        .select(
            "table_name",
            "row_count",
            F.explode("filled").alias("column_name", "filled_count"),
        )
        .select(
            "table_name",
            "column_name",
            "row_count",
            null_count.alias("null_count"),
            F.try_divide(null_count, row_count).alias("null_rate"),
            (null_count * 100 > row_count * MAX_NULL_PERCENT).alias("over_limit"),
        )
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current values outside `ACCEPTED_VALUES`, each with its row count and smallest affected key."""
    tables = open_tables(spark, data_dir)
    invalid_df = union_by_name(
        tables.current(name, column)
        .filter(~F.col(column).isin(*allowed))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
            F.col(ENTITIES[name].key).alias("key"),
        )
        for (name, column), allowed in ACCEPTED_VALUES.items()
    )
    return invalid_df.groupBy("table_name", "column_name", "bad_value").agg(
        F.count("*").alias("row_count"), F.min("key").alias("first_key")
    )
