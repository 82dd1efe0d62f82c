"""Lossless I/O for bronze CSV: UTF-8 files with headers, partitioned as `<table>/year=/month=/day=/run_id=`."""

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadlake.entities import LINEAGE_COLUMNS, TEXT, TIME, Entity, to_ddl
from leadlake.functions.columns import column
from leadlake.functions.parsing import TIME_FORMAT, parse_csv_value
from leadlake.functions.paths import extract_partition_value
from leadlake.functions.times import (
    DAY_PARTITION_COLUMNS,
    as_utc,
    time_partition_values,
)
from leadlake.operators.latest import union_by_name
from leadlake.runtime import create_small_df
from leadlake.sources.files import literal_path

# Metadata columns added on read: the unparsed key and the source file URI.
RAW_KEY, FILE = "_raw_key", "_file"

# Multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 500_000
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}


class _Header(NamedTuple):
    names: tuple[str, ...]
    line_end: str


def write_run(df: DataFrame, table_path: str, run_id: str, run_at: datetime) -> str:
    """Write one extract to a new partition under its run date and return the partition path."""
    run_path = f"{table_path}/{run_at:year=%Y/month=%m/day=%d}/run_id={run_id}"
    df.write.options(**_WRITE_OPTIONS).csv(run_path)
    return run_path


def write_runs(df: DataFrame, table_path: str) -> None:
    """Append rows that already have `run_id` and `extracted_at`, partitioned by extraction date and run."""
    dated_df = df.withColumns(
        time_partition_values("extracted_at", DAY_PARTITION_COLUMNS)
    )
    dated_df.write.mode("append").partitionBy(*DAY_PARTITION_COLUMNS, "run_id").options(
        **_WRITE_OPTIONS
    ).csv(table_path)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the CSV file paths under a folder."""
    files_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    return [unquote(uri) for uri in files_df.inputFiles()]


def read_folder(
    spark: SparkSession, folder: str, entity: Entity | None = None
) -> DataFrame:
    """Read every CSV file under a folder using `read_files`."""
    return read_files(spark, list_files(spark, folder), entity)


def read_files(
    spark: SparkSession, paths: Sequence[str], entity: Entity | None = None
) -> DataFrame:
    """Read CSV files as strings and cast the entity's declared columns. Other columns remain strings.

    Spark binds CSV columns by position, so files are grouped by header, read separately and unioned by
    name. Files in a folder come from one run and must share a header; Spark fails on a mismatch.
    `run_id` is parsed from the path. A missing `extracted_at` defaults to the file modification time.
    """
    column_types = entity.columns if entity else {}
    paths_by_header = _group_by_header(spark, paths)
    dfs = [
        _cast_columns(_read_text(spark, header, files), column_types)
        for header, files in paths_by_header.items()
    ]
    if not dfs:
        return create_small_df(
            spark,
            [],
            to_ddl({**column_types, **LINEAGE_COLUMNS, RAW_KEY: TEXT, FILE: TEXT}),
        )
    return union_by_name(dfs)


def profile_cast_failures(
    spark: SparkSession, folder: str, entity: Entity
) -> DataFrame:
    """Count non-empty values that cast to null, per run and column, with the minimum value as an example."""

    def unpivot_failures(raw_df: DataFrame) -> DataFrame:
        names = [name for name in raw_df.columns if name in entity.columns]
        failures = [
            F.when(parse_csv_value(name, entity.columns[name]).isNull(), column(name))
            for name in names
        ]
        failure_map = F.map_from_arrays(
            F.lit(names).cast("array<string>"), F.array(*failures).cast("array<string>")
        )
        run_id = extract_partition_value(F.col("_metadata.file_path"), "run_id")
        return raw_df.select(
            run_id.alias("run_id"), F.explode(failure_map).alias("column_name", "text")
        )

    raw_dfs = [
        _read_text(spark, *group)
        for group in _group_by_header(spark, list_files(spark, folder)).items()
    ]
    empty_df = create_small_df(
        spark, [], "run_id string, column_name string, text string"
    )
    return (
        union_by_name([empty_df, *map(unpivot_failures, raw_dfs)])
        .filter("text <> ''")
        .groupBy("run_id", "column_name")
        .agg(F.count("*").alias("cell_count"), F.min("text").alias("example"))
    )


def _group_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[_Header, list[str]]:
    paths_by_folder = defaultdict(list)
    paths_by_header = defaultdict(list)
    for path in sorted(paths):
        paths_by_folder[path.rpartition("/")[0]].append(path)
    pending = {folder: iter(files) for folder, files in paths_by_folder.items()}
    while candidates := [
        path for files in pending.values() for path in islice(files, 1)
    ]:
        for path, line in _read_first_lines(spark, candidates).items():
            folder = path.rpartition("/")[0]
            names = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
            if names:
                paths_by_header[
                    _Header(names, "\r\n" if line.endswith("\r") else "\n")
                ] += paths_by_folder[folder]
                del pending[folder]
    return paths_by_header


def _read_first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return the first line of each non-empty file, read from its first split on the executors."""
    lines_df = spark.read.text(list(map(literal_path, paths)), lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    indexed_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    first_lines_df = indexed_df.groupBy("file_path").agg(F.min_by("value", "place"))
    input_paths = {_strip_scheme(path): path for path in paths}
    return {
        input_paths[_strip_scheme(unquote(uri))]: line
        for uri, line in sorted(first_lines_df.collect())
    }


def _strip_scheme(path: str) -> str:
    return path.split(":/", 1)[-1].lstrip("/")


def _read_text(spark: SparkSession, header: _Header, paths: list[str]) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in header.names])
    # Spark reads an unquoted empty field as `nullValue`. A unique sentinel preserves quoted "" as an empty string.
    options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **options, lineSep=header.line_end
    )
    return reader.csv(list(map(literal_path, paths)))


def _cast_columns(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    names = raw_df.columns

    def column_or_null(name: str | None) -> Column:
        return column(name) if name in names else F.lit(None).cast(TEXT)

    modified_at = as_utc("_metadata.file_modification_time")
    return raw_df.select(
        *[
            parse_csv_value(name, column_types.get(name, TEXT)).alias(name)
            for name in names
            if name not in LINEAGE_COLUMNS
        ],
        extract_partition_value(F.col("_metadata.file_path"), "run_id").alias("run_id"),
        F.coalesce(
            parse_csv_value(column_or_null("extracted_at"), TIME), modified_at
        ).alias("extracted_at"),
        column_or_null(next(iter(column_types), None)).alias(RAW_KEY),
        F.col("_metadata.file_path").alias(FILE),
    )
