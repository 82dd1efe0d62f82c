"""Write previously extracted rows, which already have lineage columns, to bronze."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.entities import DATE, ENTITIES, FLAG, INTEGER, TEXT, TIME
from leadlake.functions.columns import column
from leadlake.functions.parsing import json_line
from leadlake.runtime import parallel_map
from leadlake.sources import bronze_csv, json_lines
from leadlake.sources.files import Files
from leadlake.sources.lake import Lake

# Extracted rows, keyed by entity name.
Load = Mapping[str, DataFrame]


def land_load(lake: Lake, load: Load) -> None:
    """Run `land_if_new` for each table in a load."""
    parallel_map(lake.spark, load, lambda name: land_if_new(lake, name, load[name]))


def land_if_new(
    lake: Lake,
    name: str,
    df: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write to bronze unless an identical batch has already landed, as tracked by a checksum-named marker file."""
    checksum_expr = F.sum(_row_hash(df).cast("decimal(38)"))
    row_count, checksum = df.agg(F.count("*"), checksum_expr).first()
    fs = Files(lake.spark, lake.bronze_root)
    marker_path = f"{lake.bronze_root}/_receipts/{name}/{row_count}_{checksum}"
    if not fs.exists(marker_path):
        write_to_bronze(lake, name, arrange(df) if arrange else df)
        fs.publish_text(marker_path, "")


def write_to_bronze(lake: Lake, name: str, df: DataFrame) -> None:
    """Append database rows to bronze as CSV, or feed records as JSON Lines."""
    if ENTITIES[name].is_feed:
        json_lines.write_records(df, lake.bronze(name), "extracted_at")
    else:
        bronze_csv.write_runs(df, lake.bronze(name))


def _row_hash(df: DataFrame) -> Column:
    """Hash non-null values with their column names. Only types Spark hashes ambiguously or not at all become JSON."""
    hash_inputs = []
    for name, dtype in sorted(df.dtypes):
        value = (
            column(name)
            if dtype in (INTEGER, TEXT, TIME, DATE, FLAG)
            else json_line([name])
        )
        hash_inputs += [
            F.when(column(name).isNotNull(), F.xxhash64(F.lit(name))),
            value,
        ]
    return F.xxhash64(*hash_inputs)
