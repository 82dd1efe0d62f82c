"""Incrementally merge unprocessed bronze files into the silver tables."""

import logging
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.entities import ENTITIES, TIME, Entity
from leadlake.operators.latest import union_by_name
from leadlake.plans.feeds import quarantine_bad_lines
from leadlake.plans.silver import (
    CLEANING_RULES,
    merge_into_silver,
    require_key_and_version,
)
from leadlake.runtime import cached, parallel_map, create_small_df, run_parallel
from leadlake.sources import bronze_csv
from leadlake.sources.bronze_csv import RAW_KEY
from leadlake.sources.json_lines import BAD_LINE_FILE_COLUMN, drop_bad_lines
from leadlake.sources.lake import Lake
from leadlake.sources.table import PlainTable, Table
from leadlake.streaming.bronze import start_file_stream
from leadlake.streaming.runner import FILES_PER_BATCH

log = logging.getLogger(__name__)

ACCEPTED = "ACCEPTED"

_REPORT_SCHEMA = "table_name string, rows_read bigint, rows_rejected bigint, silver_rows bigint, newest_version timestamp_ntz"


def refresh_silver(
    lake: Lake, table_names: Sequence[str] = tuple(ENTITIES)
) -> DataFrame:
    """Bring the lake's silver tables up to date with bronze, and return one report row per table.

    Each table has its own checkpoint. A failed table does not block the others, and its files are retried next run.
    Every row and every non-blank feed line is either merged, or counted as rejected and stored under `bronze_errors`.
    """

    def refresh_table(name: str) -> tuple:
        counts = Counter()
        if lake.has(name):
            start_silver_merge_stream(lake, name, tally=counts).awaitTermination()
        else:
            log.warning("Nothing has landed in %s yet", lake.bronze(name))
        return (
            name,
            counts["read"],
            counts["rejected"],
            *_get_table_stats(lake.silver(name), ENTITIES.get(name)),
        )

    return create_small_df(
        lake.spark, parallel_map(lake.spark, table_names, refresh_table), _REPORT_SCHEMA
    )


def start_silver_merge_stream(
    lake: Lake,
    name: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tally: Counter | None = None,
) -> StreamingQuery:
    """Start merging one table's new bronze files. A batch is committed only after its merge is published."""
    entity = ENTITIES.get(name)
    tally = Counter() if tally is None else tally

    def process_batch(df: DataFrame, batch_label: str) -> None:
        df = _prepare_for_merge(entity, df) if name in CLEANING_RULES else df
        with cached(df):
            tally.update(
                _merge(lake, entity, df, batch_label)
                if name in CLEANING_RULES
                else _write_passthrough_batch(lake, name, df, batch_label)
            )

    return start_file_stream(
        lake,
        name,
        f"{lake.silver_root}/_checkpoints/{name}",
        process_batch,
        trigger_interval,
        files_per_batch,
    )


def verdict(entity: Entity, raw_key: Column) -> Column:
    """Return a typed row's validation status: ACCEPTED, NULL_KEY, BAD_KEY (unparseable) or NO_VERSION."""
    return (
        F.when(entity.is_usable(), ACCEPTED)
        .when(F.col(entity.key).isNotNull(), "NO_VERSION")
        .when(raw_key != "", "BAD_KEY")
        .otherwise("NULL_KEY")
    )


def rejected_rows(lake: Lake, name: str) -> Table:
    """Return the table of rows rejected from silver, each with its `raw_id` and `verdict`."""
    return PlainTable(lake.spark, f"{lake.errors_root}/{name}/rejected_rows")


def validate_bronze(lake: Lake, name: str) -> DataFrame:
    """Validate all of a table's CSV files without modifying silver, and return every row with its `verdict`.

    Rejected rows are also stored, separately from those collected by refreshes.
    """
    entity = ENTITIES[name]
    validated = _add_validation_status(
        entity, bronze_csv.read_folder(lake.spark, lake.bronze(name), entity)
    )
    table = PlainTable(lake.spark, f"{lake.errors_root}/{name}/screened_rejects")
    rejects = table.overwrite(validated.filter(F.col("verdict") != ACCEPTED))
    df = union_by_name([validated.filter(F.col("verdict") == ACCEPTED), rejects])
    return df.select(
        "raw_id",
        *[column for column in entity.columns if column in df.columns],
        "verdict",
    )


def _add_validation_status(entity: Entity, df: DataFrame) -> DataFrame:
    raw_key = (
        F.col(RAW_KEY) if RAW_KEY in df.columns else F.col(entity.key).cast("string")
    )
    return df.withColumns(
        {"raw_id": raw_key, "verdict": verdict(entity, raw_key)}
    ).drop(RAW_KEY)


def _prepare_for_merge(entity: Entity, df: DataFrame) -> DataFrame:
    """Check the required columns and keep the raw key only for rejected rows, to reduce the cache size."""
    require_key_and_version(entity, df)
    return (
        df.withColumn(RAW_KEY, F.when(~entity.is_usable(), F.col(RAW_KEY)))
        if RAW_KEY in df.columns
        else df
    )


def _merge(
    lake: Lake, entity: Entity, df: DataFrame, batch_label: str
) -> dict[str, int]:
    silver = lake.silver(entity.name)
    rejects = rejected_rows(lake, entity.name)
    bad_line_file = (
        F.col(BAD_LINE_FILE_COLUMN) if entity.is_feed else F.lit(None).cast("string")
    )
    groups = (
        df.groupBy(F.when(entity.is_usable(), silver.partition()), bad_line_file)
        .count()
        .collect()
    )
    partition_sizes = {partition: count for partition, _, count in groups if partition}
    bad_line_counts = {file: count for _, file, count in groups if file}
    rejected_count = sum(count for partition, _, count in groups if not partition)
    records, steps = drop_bad_lines(df), {}
    if bad_line_counts:
        steps["bad_lines"] = lambda: quarantine_bad_lines(
            lake, entity.name, list(map(unquote, bad_line_counts))
        )
    if (
        rejected_count > sum(bad_line_counts.values())
        and rejects.progress != batch_label
    ):
        steps["rejects"] = lambda: rejects.append(
            _add_validation_status(entity, records.filter(~entity.is_usable())),
            progress=batch_label,
        )
    if partition_sizes:
        steps["merge"] = lambda: merge_into_silver(
            silver, entity, records.drop(RAW_KEY), sizes=partition_sizes
        )
    run_parallel(lake.spark, **steps)
    return {
        "read": rejected_count + sum(partition_sizes.values()),
        "rejected": rejected_count,
    }


def _write_passthrough_batch(
    lake: Lake, name: str, df: DataFrame, batch_label: str
) -> dict[str, int]:
    log.warning(
        "%s has no silver rules; its rows are kept as they are, without deduplication",
        name,
    )
    table, count = lake.silver(name), df.count()
    if count and table.progress != batch_label:
        table.append(df.drop(RAW_KEY), progress=batch_label)
    return {"read": count}


def _get_table_stats(table: Table, entity: Entity | None) -> tuple:
    if not table.exists:
        return 0, None
    return tuple(
        table.read()
        .agg(F.count("*"), F.max(entity.version if entity else F.lit(None).cast(TIME)))
        .first()
    )
