"""Streaming ingestion of files that land in a lake's bronze directories."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadlake.entities import ENTITIES, to_ddl
from leadlake.sources import bronze_csv, json_lines
from leadlake.sources.files import Files
from leadlake.sources.lake import Lake, select_declared_columns
from leadlake.streaming.runner import FILES_PER_BATCH, file_stream, start_batches

log = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_file_stream(
    lake: Lake,
    name: str,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Run `start_batches` on the parsed rows of a table's or feed's new files, including malformed feed lines."""
    entity = ENTITIES.get(name)
    if entity and entity.is_feed:
        lines_df = json_lines.read_lines(
            file_stream(lake.spark, files_per_batch), lake.bronze(name)
        )
        return start_batches(
            json_lines.parse_entity_rows(entity, lines_df),
            checkpoint,
            process_batch,
            every,
        )

    def process_files(paths_df: DataFrame, label: str) -> None:
        process_batch(
            bronze_csv.read_files(lake.spark, collect_paths(paths_df), entity).drop(
                bronze_csv.FILE
            ),
            label,
        )

    # Stream file paths because headers can vary, and a CSV stream requires one fixed schema.
    return start_batches(
        stream_new_file_paths(lake, name, "*.csv", files_per_batch),
        checkpoint,
        process_files,
        every,
    )


def stream_new_file_paths(
    lake: Lake, name: str, pattern: str = "*", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return a stream containing only the `path` of each new file in a bronze directory."""
    reader = file_stream(lake.spark, files_per_batch)
    return reader.load(
        lake.bronze(name), "binaryFile", _LISTING_SCHEMA, pathGlobFilter=pattern
    ).select("path")


def collect_paths(paths_df: DataFrame) -> list[str]:
    """Collect the paths in a `stream_new_file_paths` micro-batch, which has at most `files_per_batch` rows."""
    return [row.path for row in paths_df.collect()]


def bronze_stream(
    lake: Lake, name: str, job: str, every: str | None = None
) -> DataFrame:
    """Stream an entity's bronze rows with its declared schema, regardless of the file headers.

    Starts a query that parses new files into a per-job staging directory, and blocks until it finishes unless
    `every` sets a trigger interval. A restart can stage rows twice, which downstream tables treat as a redelivery.
    """
    entity = ENTITIES[name]
    staging_dir = f"{lake.root}/inboxes/{job}/{name}"
    Files(lake.spark, staging_dir).make_folder(staging_dir)

    def stage_batch(batch_df: DataFrame, _: str) -> None:
        select_declared_columns(entity, json_lines.drop_bad_lines(batch_df)).write.mode(
            "append"
        ).parquet(staging_dir)

    if lake.has(name):
        staging_query = start_file_stream(
            lake, name, lake.checkpoint(f"{job}_inbox_{name}"), stage_batch, every
        )
        if every is None:
            staging_query.awaitTermination()
    elif every:
        raise FileNotFoundError(
            f"Cannot keep following {lake.bronze(name)} before anything has landed there"
        )
    else:
        log.warning("Nothing has landed in %s yet", lake.bronze(name))
    return (
        file_stream(lake.spark)
        .schema(to_ddl(entity.extracted_columns))
        .parquet(staging_dir)
    )
