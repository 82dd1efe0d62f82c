"""Publish and incrementally update the gold star schema, and run loads through bronze, silver and gold."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES
from leadlake.functions.columns import total
from leadlake.functions.times import month_of
from leadlake.operators.history import START
from leadlake.operators.latest import union_by_name
from leadlake.plans.dimensions import (
    CAMPAIGN_DIMENSION,
    COUNSELOR_DIMENSION,
    USER_DIMENSION,
    Scd2Table,
)
from leadlake.plans.facts import ACTIVITY_FACT, PAYMENT_FACT
from leadlake.plans.loads import Load, land_if_new
from leadlake.plans.refresh import start_silver_merge_stream
from leadlake.plans.silver import merge_into_silver
from leadlake.runtime import parallel_map, create_small_df
from leadlake.sources.lake import Lake, select_declared_columns, open_tables
from leadlake.sources.tables import Tables
from leadlake.streaming.bronze import start_file_stream

HISTORY_TABLES = {table.name: table for table in (USER_DIMENSION, COUNSELOR_DIMENSION)}
DERIVED_TABLES = {
    table.name: table for table in (CAMPAIGN_DIMENSION, PAYMENT_FACT, ACTIVITY_FACT)
}
STAR_TABLES = HISTORY_TABLES | DERIVED_TABLES
SILVER_INPUTS = sorted(
    {name for table in DERIVED_TABLES.values() for name in table.inputs}
)
STAR_INPUTS = sorted(
    {*SILVER_INPUTS, *[history.entity.name for history in HISTORY_TABLES.values()]}
)

_UPDATE_SCHEMA = (
    "table_name string, row_count bigint, entity_count bigint, net_revenue bigint, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint"
)


def publish_star(tables: Tables, lake: Lake) -> DataFrame:
    """Overwrite the three dimensions and two facts under the lake's gold root, and return their control totals."""
    parallel_map(
        lake.spark,
        STAR_TABLES,
        lambda name: STAR_TABLES[name]
        .table(lake)
        .overwrite(STAR_TABLES[name].build(tables)),
    )
    return get_star_totals(lake)


def get_star_totals(lake: Lake) -> DataFrame:
    """Return control totals for each stored table. A fact with more rows than entities contains duplicates."""

    def get_table_totals(name: str) -> DataFrame:
        time_column = (
            START
            if name in HISTORY_TABLES
            else ENTITIES[DERIVED_TABLES[name].grain].version
        )
        *counts, net_revenue = _control_totals(name)
        time_range = F.min(time_column).alias("first_time"), F.max(time_column).alias(
            "last_time"
        )
        return (
            STAR_TABLES[name].table(lake).read().agg(*counts, *time_range, net_revenue)
        )

    return union_by_name(map(get_table_totals, STAR_TABLES))


def load_into_star(lake: Lake, load: Load) -> DataFrame:
    """Update all five tables under the lake's gold root from one load, and report the changes to each.

    Earlier loads are not reread: silver and the SCD2 observation logs hold the required state. After an
    interruption, retry with the same load. Changes that were already applied are unaffected.
    """

    def merge_silver_table(name: str) -> None:
        merge_into_silver(lake.silver(name), ENTITIES[name], load[name])

    def update_history(history: Scd2Table) -> None:
        entity = history.entity
        history.merge(
            lake,
            select_declared_columns(
                entity, load.get(entity.name, lake.no_rows(entity))
            ),
        )

    parallel_map(
        lake.spark, [name for name in SILVER_INPUTS if name in load], merge_silver_table
    )
    return _update_star(lake, update_history)


def refresh_star(lake: Lake) -> DataFrame:
    """Like `load_into_star`, but update SCD2 tables from new bronze files and the others from changes in silver."""

    def update_history(history: Scd2Table) -> None:
        entity = history.entity

        def merge_batch(batch_df: DataFrame, _: str) -> None:
            history.merge(lake, select_declared_columns(entity, batch_df))

        if lake.has(entity.name):
            start_file_stream(
                lake, entity.name, lake.checkpoint(history.name), merge_batch
            ).awaitTermination()
        if not history.table(lake).exists:
            history.merge(lake, lake.no_rows(entity))

    return _update_star(lake, update_history)


def run_load(lake: Lake, load: Load) -> None:
    """Land a load, merge all new bronze files into silver, and update the payment fact.

    Each layer tracks its own progress, so running the next load, or an empty one, recovers from an interruption.
    """

    def ingest_to_silver(name: str) -> None:
        if name in load:
            land_if_new(lake, name, load[name])
        if lake.has(name):
            start_silver_merge_stream(lake, name).awaitTermination()

    parallel_map(lake.spark, sorted({*PAYMENT_FACT.inputs, *load}), ingest_to_silver)
    PAYMENT_FACT.update(lake)


def _update_star(lake: Lake, update_history: Callable[[Scd2Table], None]) -> DataFrame:
    def update_table(name: str) -> tuple:
        spec = STAR_TABLES[name]
        previous_version = spec.table(lake).version.number
        if name in HISTORY_TABLES:
            update_history(spec)
        else:
            spec.update(lake)
        table = spec.table(lake)
        key_columns = [spec.key, START] if name in HISTORY_TABLES else [spec.key]
        return *table.read().agg(*_control_totals(name)).first(), *table.count_changes(
            previous_version, key_columns
        )

    return create_small_df(
        lake.spark, parallel_map(lake.spark, STAR_TABLES, update_table), _UPDATE_SCHEMA
    )


def _control_totals(name: str) -> list[Column]:
    net_revenue = (
        total("net_revenue")
        if name == PAYMENT_FACT.name
        else F.lit(None).cast("bigint")
    )
    return [
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(STAR_TABLES[name].key).alias("entity_count"),
        net_revenue.alias("net_revenue"),
    ]


def revenue_by_month_and_platform(lake: Lake) -> DataFrame:
    """Aggregate the stored payment fact by month and platform: count (any status), revenue, refunds, net revenue."""
    fact = PAYMENT_FACT.table(lake).read()
    return fact.groupBy(
        month_of("payment_datetime").alias("payment_month"), "platform"
    ).agg(
        F.count("*").alias("payment_count"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") - F.col("net_revenue")).alias("refunded"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def build_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full star schema to a new lake, and return one row of control totals per stored table."""
    return publish_star(open_tables(spark, data_dir), Lake.scratch(spark))
