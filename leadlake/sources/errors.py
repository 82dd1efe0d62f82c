"""Store rejected records as JSON lines under `bronze_errors/<feed>/<error type>/`."""

from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.paths import (
    decoded_key,
    build_partition_path,
    extract_month_partitions,
)
from leadlake.runtime import parallel_map
from leadlake.sources.files import Files

LINE_KEY_COLUMNS = ("object_key", "line_no")


def write_error_rows(df: DataFrame, errors_root: str) -> None:
    """Append rows to the error folder for their `feed` and `error_type`.

    Error types have low cardinality. `df` is scanned once per feed and type, so cache or materialize it first.
    """

    def write_group(group: tuple[str, str]) -> None:
        df.filter(_matches_error_partition(*group)).hint("rebalance").write.mode(
            "append"
        ).json(_folder(errors_root, *group))

    parallel_map(
        df.sparkSession,
        map(tuple, df.select("feed", "error_type").distinct().collect()),
        write_group,
    )


def quarantine(
    df: DataFrame,
    errors_root: str,
    partitions: Iterable[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Idempotently append rejected bronze lines to the error folders, partitioned by source file month.

    Reads only the affected month partitions and returns their full contents after the write. Passing
    `partitions` as (feed, error type, month path) tuples avoids an extra scan.
    """
    spark = df.sparkSession
    month_columns = extract_month_partitions(decoded_key("object_key"))
    fs = Files(spark, errors_root)
    paths_by_group = defaultdict(set)
    if partitions is None:
        partitions = (
            df.select("feed", "error_type", build_partition_path(month_columns))
            .distinct()
            .collect()
        )
    for *group, month_path in partitions:
        paths_by_group[tuple(group)].add(f"{_folder(errors_root, *group)}/{month_path}")

    def read_partitions(paths: Iterable[str]) -> DataFrame:
        return spark.read.schema(df.schema).format("json").load(sorted(paths))

    def write_group(group: tuple[str, str]) -> None:
        new_df = df.filter(_matches_error_partition(*group))
        if existing_paths := list(filter(fs.exists, paths_by_group[group])):
            new_df = new_df.join(
                read_partitions(existing_paths), list(LINE_KEY_COLUMNS), "left_anti"
            )
        new_df.withColumns(month_columns).write.mode("append").partitionBy(
            *month_columns
        ).json(_folder(errors_root, *group))

    parallel_map(spark, paths_by_group, write_group)
    return read_partitions(set().union(*paths_by_group.values()))


def _matches_error_partition(feed: str, error_type: str) -> Column:
    return (F.col("feed") == feed) & (F.col("error_type") == error_type)


def _folder(errors_root: str, feed: str, error_type: str) -> str:
    return (
        f"{errors_root}/{feed}/{quote(error_type, safe='').lstrip('._') or 'UNNAMED'}"
    )
