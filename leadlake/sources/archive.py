"""An archive of extracts: a folder with one Parquet table, `<name>.parquet`, per entity."""

from pyspark.sql import DataFrame, SparkSession

from leadlake.entities import ENTITIES, to_ddl
from leadlake.sources.files import Files
from leadlake.sources.tables import Tables, get_latest_rows, to_local_time

FEED_LINES_SCHEMA = (
    "object_key string, line_no bigint, line string, arrived_at timestamp_ntz"
)


class Archive(Tables):
    """Raw rows from every extraction run. Current rows are derived by deduplicating on read."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Files(self.spark, self.folder).exists(self.path(name))

    def raw(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in ENTITIES:
            reader = reader.schema(to_ddl(ENTITIES[name].extracted_columns))
        return reader.parquet(self.path(name))

    def current(self, name: str, *columns: str) -> DataFrame:
        return to_local_time(
            ENTITIES[name], get_latest_rows(ENTITIES[name], self.raw(name), *columns)
        )

    def keys(self, name: str) -> DataFrame:
        return (
            self.raw(name)
            .filter(ENTITIES[name].is_usable())
            .select(ENTITIES[name].key)
            .distinct()
        )

    def likeness(self, name: str) -> DataFrame:
        return to_local_time(ENTITIES[name], self.raw(name))

    def feed_lines(self) -> DataFrame:
        return self.spark.read.schema(FEED_LINES_SCHEMA).parquet(
            self.path("feed_lines")
        )
