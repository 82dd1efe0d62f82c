"""Bronze JSON lines: uncompressed files partitioned by UTC arrival time as `<feed>/year=/month=/day=/hour=`."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from leadlake.entities import INTEGER, Entity
from leadlake.functions.columns import evaluate_once
from leadlake.functions.parsing import (
    json_fields,
    json_line,
    parse_json_struct,
    extract_unknown_fields,
    parse_value,
    is_canonical_json,
)
from leadlake.functions.paths import build_partition_path, extract_partition_value
from leadlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    as_utc,
    hour_of,
    time_partition_values,
)
from leadlake.operators.folders import repartition_for_write
from leadlake.sources.files import Files, literal_path

Reader = DataFrameReader | DataStreamReader

# Keeps files to tens of megabytes.
LINES_PER_FILE = 100_000
# Output of `extract_unknown_fields`: fields sent by an API that no schema declares.
NEW_FIELDS = "new_fields"
NEW_FIELDS_TYPE = "array<struct<name: string, json: string>>"
# Source file URI for a malformed line; null for a valid record.
BAD_LINE_FILE_COLUMN = "_bad_line_in"


def add_hour_partitions(df: DataFrame) -> DataFrame:
    """Select `line` and the `HOUR_PARTITION_COLUMNS` derived from `arrived_at`, for a partitioned text write."""
    return df.withColumns(
        time_partition_values("arrived_at", HOUR_PARTITION_COLUMNS)
    ).select("line", *HOUR_PARTITION_COLUMNS)


def check_write_mode(spark: SparkSession, feed_folder: str, streaming: bool) -> None:
    """Reject mixed batch and streaming writes. Readers of a streaming sink see only files in its metadata log."""
    fs = Files(spark, feed_folder)
    if (
        fs.exists(feed_folder)
        and fs.exists(f"{feed_folder}/_spark_metadata") != streaming
    ):
        raise ValueError(
            f"{feed_folder} is already landed by a {'batch job' if streaming else 'stream'}"
        )


def write_lines(df: DataFrame, feed_folder: str) -> None:
    """Append each `line` to the partition for its `arrived_at` hour."""
    _append(
        repartition_for_write(add_hour_partitions(df), HOUR_PARTITION_COLUMNS),
        feed_folder,
    )


def write_records(df: DataFrame, feed_folder: str, arrived_at: str) -> None:
    """Append rows as JSON lines to hourly partitions in one pass. Adaptive query execution splits skewed hours."""
    rebalanced_df = df.withColumn("_hour", hour_of(arrived_at)).hint(
        "rebalance", "_hour"
    )
    lines_df = rebalanced_df.select(
        json_line(df.columns).alias("line"), F.col(arrived_at).alias("arrived_at")
    )
    _append(add_hour_partitions(lines_df), feed_folder)


def _append(df: DataFrame, feed_folder: str) -> None:
    check_write_mode(df.sparkSession, feed_folder, streaming=False)
    writer = (
        df.write.mode("append")
        .partitionBy(*HOUR_PARTITION_COLUMNS)
        .option("maxRecordsPerFile", LINES_PER_FILE)
    )
    writer.text(feed_folder, compression="none")


def read_lines(reader: Reader, feed_folder: str | list[str]) -> DataFrame:
    """Read each `line` under a folder with its source `file` and that file's UTC modification time, `landed_at`."""
    return reader.text(feed_folder, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        as_utc("_metadata.file_modification_time").alias("landed_at"),
    )


def read_files(spark: SparkSession, paths: Sequence[str], feed: str) -> DataFrame:
    """Read each `line` from the given files or folders with its 1-based `line_no`, URL-encoded file path
    (`object_key`) and file modification time (`arrived_at`)."""
    relative_path = F.substring_index(_escaped_uri(), f"/{feed}/", -1)
    return _read_numbered_lines(
        spark,
        paths,
        F.concat(F.lit(f"bronze/{feed}/"), relative_path).alias("object_key"),
    )


def read_named_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Like `read_files`, but select and identify files by `name`, relative to `folder`. Fails on a missing file."""
    if invalid_names := [
        name for name in names if {"", ".", ".."} & set(name.split("/"))
    ]:
        raise ValueError(f"Not a plain path below {folder}: {invalid_names[0]}")
    root = Files(spark, folder).absolute_path(folder)
    path = F.url_decode(F.regexp_replace(_escaped_uri(), "^[^/]*(//[^/]*)?", ""))
    name = F.substr(path, F.lit(len(root.rstrip("/")) + 2)).alias("name")
    return _read_numbered_lines(spark, [f"{folder}/{name}" for name in names], name)


def _escaped_uri() -> Column:
    return F.replace(F.col("file"), F.lit("+"), F.lit("%2B"))


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], identity: Column
) -> DataFrame:
    """Read and number each file's lines: position within the split plus the line count of preceding splits."""
    lines_df = spark.read.text(
        list(map(literal_path, paths)), recursiveFileLookup=True, lineSep="\n"
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        as_utc("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = splits_df.select(
        "file", "split", (last_line_no - F.col("last_place")).alias("shift")
    )
    text = F.col("value")
    return lines_df.join(offsets_df, ["file", "split"]).select(
        identity,
        (F.col("place") + F.col("shift")).alias("line_no"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
        "arrived_at",
    )


def landing_partition_path(feed: str) -> Column:
    """Return the hourly partition path of the `file` column from `read_lines`, relative to the lake root."""
    partition_values = {
        name: extract_partition_value("file", name) for name in HOUR_PARTITION_COLUMNS
    }
    return F.concat(F.lit(f"bronze/{feed}/"), build_partition_path(partition_values))


def parse_json_fields(df: DataFrame) -> DataFrame:
    """Parse each `line` into a `fields` column, which is null if the line is not a valid record."""
    return df.withColumn("fields", evaluate_once(json_fields("line")))


def cast_fields(column_types: Mapping[str, str]) -> list[Column]:
    """Extract a typed column from `fields` for each name. Missing and unparseable values become null."""
    return [
        parse_value(F.col("fields")[name], dtype).alias(name)
        for name, dtype in column_types.items()
    ]


def new_fields(known_columns: Iterable[str]) -> Column:
    return extract_unknown_fields("line", "fields", known_columns).alias(NEW_FIELDS)


def parse_entity_rows(entity: Entity, lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines from `read_lines` into entity rows with `NEW_FIELDS` and `BAD_LINE_FILE_COLUMN`.

    Missing lineage values default to the file's metadata. Only non-canonical lines are parsed into `fields`.
    """
    column_types = entity.extracted_columns
    record = F.col("record")
    is_canonical = F.col("plain")
    fields = F.col("fields")
    parsed_df = (
        lines_df.filter(F.trim("line") != "")
        .withColumn("record", evaluate_once(parse_json_struct("line", column_types)))
        .withColumn(
            "plain", evaluate_once(is_canonical_json("line", record, column_types))
        )
        .withColumn("fields", evaluate_once(F.when(~is_canonical, json_fields("line"))))
    )

    def parse_field(name: str, dtype: str) -> Column:
        if dtype == INTEGER:
            return F.when(is_canonical, record[name]).otherwise(
                parse_value(fields[name], dtype)
            )
        return parse_value(
            F.when(is_canonical, record[name]).otherwise(fields[name]), dtype
        )

    typed_columns = [
        parse_field(name, dtype).alias(name) for name, dtype in column_types.items()
    ]
    unknown_fields = F.when(
        ~is_canonical, extract_unknown_fields("line", fields, column_types)
    ).alias(NEW_FIELDS)
    bad_line_file = F.when(~is_canonical & fields.isNull(), F.col("file")).alias(
        BAD_LINE_FILE_COLUMN
    )
    return parsed_df.select(
        *typed_columns, unknown_fields, bad_line_file, "file", "landed_at"
    ).select(
        *entity.columns,
        F.coalesce("run_id", F.substring_index("file", "/", -1)).alias("run_id"),
        F.coalesce("extracted_at", "landed_at").alias("extracted_at"),
        NEW_FIELDS,
        BAD_LINE_FILE_COLUMN,
    )


def drop_bad_lines(df: DataFrame) -> DataFrame:
    """Drop malformed lines flagged by `parse_entity_rows`. DataFrames without the flag column are unchanged."""
    return (
        df.filter(F.col(BAD_LINE_FILE_COLUMN).isNull()).drop(BAD_LINE_FILE_COLUMN)
        if BAD_LINE_FILE_COLUMN in df.columns
        else df
    )
