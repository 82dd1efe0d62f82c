"""Helpers for building test tables and comparing results."""

import math
import traceback
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES, to_ddl
from leadlake.operators import slicing
from leadlake.operators.slicing import SLICE_ROWS_SETTING
from leadlake.sources.files import Files
from leadlake.sources.table import Table

LOCAL_UTC_OFFSET = timedelta(hours=5, minutes=30)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
}
TABLE_SCHEMAS = {
    name: entity.extracted_columns for name, entity in ENTITIES.items()
} | {
    "feed_lines": {
        "object_key": "string",
        "line_no": "bigint",
        "line": "string",
        "arrived_at": "timestamp_ntz",
    }
}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of 2024."""
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null, but lineage columns get defaults."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [{"run_id": "run", "extracted_at": at(0), **row} for row in rows], schema
    )


def create_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def write_archive(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as a Parquet archive and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first. If `columns` are given, select only those."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def slices_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Treat tables and keys with more than `rows` rows as large, and simulate thousands of shuffle tasks."""
    with settings(spark, {SLICE_ROWS_SETTING: rows}), mock.patch.object(
        slicing, "shuffle_tasks", return_value=5000
    ):
        yield


def write_file(path: str, text: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def crash_before_publishing(table_suffix: str) -> Iterator[None]:
    """Inject a crash between write and publish for table paths ending in `table_suffix`, and assert the block fails."""
    original_publish = Files.publish_text

    def publish_or_crash(fs: Files, path: str, text: str) -> None:
        if f"{table_suffix}/_versions/" in path and path.endswith(".json"):
            raise SimulatedCrash("made-up crash")
        original_publish(fs, path, text)

    with mock.patch.object(Files, "publish_text", publish_or_crash), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "made-up crash" in "".join(traceback.format_exception(exc_info.value))


def assert_readable_as_parquet(table: Table) -> None:
    """Assert that Spark, Arrow and DuckDB all read exactly the table's current rows from its path."""
    current_df = table.read()
    reader_results = (
        table.spark.read.parquet(table.path),
        pq.read_table(table.path),
        duckdb.sql(f"FROM '{table.path}/**/*.parquet'").to_arrow_table(),
    )
    assert [
        collect_sorted_rows(result, *current_df.columns) for result in reader_results
    ] == [collect_sorted_rows(current_df)] * len(reader_results)


def split_into_batches(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches by row hash, so that versions of a key arrive in arbitrary order."""
    return [
        rows.filter(F.pmod(F.hash("*"), F.lit(num_batches)) == batch_index)
        for batch_index in range(num_batches)
    ]
