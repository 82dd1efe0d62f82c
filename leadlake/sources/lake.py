"""Storage layout of the lake's layers and the read interface used by reports."""

import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES, FEEDS, Entity, to_ddl
from leadlake.operators.latest import union_by_name
from leadlake.runtime import create_small_df, new_work_folder
from leadlake.sources import bronze_csv, json_lines
from leadlake.sources.archive import Archive
from leadlake.sources.files import Files
from leadlake.sources.table import PlainTable, Table, partition_by_key_range
from leadlake.sources.tables import Tables

# Silver stores the raw value of each cleaned column under this prefix, as later merges use it as a tiebreaker.
RAW_COLUMN_PREFIX = "_original_"


def restore_raw_values(df: DataFrame) -> DataFrame:
    """Replace cleaned silver values with their raw values and drop the prefixed columns."""
    cleaned_columns = [
        name for name in df.columns if RAW_COLUMN_PREFIX + name in df.columns
    ]
    return df.withColumns(
        {name: F.col(RAW_COLUMN_PREFIX + name) for name in cleaned_columns}
    ).drop(*[RAW_COLUMN_PREFIX + name for name in cleaned_columns])


class Lake(Tables):
    """Paths and tables of a data lake. Each layer is stored under `root` unless its location is overridden."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze_root: str | None = None,
        silver_root: str | None = None,
        gold_root: str | None = None,
    ):
        super().__init__(spark)
        self.root = root
        self.bronze_root = bronze_root or f"{root}/bronze"
        self.silver_root = silver_root or f"{root}/silver"
        self.gold_root = gold_root or f"{root}/gold"
        self.errors_root = f"{root}/bronze_errors"
        self._ranges: dict[str, list[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared work folder."""
        return cls(spark, new_work_folder(spark, "lake"))

    def bronze(self, name: str) -> str:
        """Return the bronze path for a table or feed."""
        return f"{self.bronze_root}/{name}"

    def landed(self, name: str) -> list[str]:
        """Return a list containing the bronze path, or an empty list if no data has landed yet."""
        return [self.bronze(name)] if self.has(name) else []

    def silver(self, name: str) -> Table:
        """Return the silver table with one row per key. Feeds use `<name>_current`; `<name>` is the per-file mirror."""
        entity = ENTITIES.get(name)
        folder = f"{name}_current" if entity and entity.is_feed else name
        key = entity and entity.key
        return PlainTable(
            self.spark,
            f"{self.silver_root}/{folder}",
            key and partition_by_key_range(key),
            key,
        )

    def gold(self, name: str, key: str | None = None) -> Table:
        """Return a gold table. Pass `key` to range-partition a table that jobs merge into."""
        return PlainTable(
            self.spark,
            f"{self.gold_root}/{name}",
            key and partition_by_key_range(key),
            key,
        )

    def state(self, name: str, key: str | None = None, followed: bool = False) -> Table:
        """Return a job's internal state table."""
        return Table(
            self.spark,
            f"{self.root}/state/{name}",
            key and partition_by_key_range(key),
            key if followed else None,
        )

    def around(self, name: str, keys_df: DataFrame) -> Self:
        """Return a view of this lake with one silver table pruned to the partitions containing the given keys."""
        return self.within(name, self.silver(name).partitions_of(keys_df))

    def within(self, name: str, partitions: list[str]) -> Self:
        """Return a view of this lake with one silver table pruned to the given key-range partitions."""
        pruned_lake = copy.copy(self)
        pruned_lake._ranges = self._ranges | {name: partitions}
        return pruned_lake

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job}"

    def has(self, name: str) -> bool:
        return Files(self.spark, self.bronze_root).exists(self.bronze(name))

    def raw(self, name: str) -> DataFrame:
        entity = ENTITIES.get(name)
        if entity is None:
            return bronze_csv.read_folder(self.spark, self.bronze(name))
        if not self.has(name):
            return self.no_rows(entity)
        if entity.is_feed:
            parsed_df = json_lines.parse_entity_rows(
                entity, json_lines.read_lines(self.spark.read, self.bronze(name))
            )
            return select_declared_columns(entity, json_lines.drop_bad_lines(parsed_df))
        return select_declared_columns(
            entity, bronze_csv.read_folder(self.spark, self.bronze(name), entity)
        )

    def current(self, name: str, *columns: str) -> DataFrame:
        return self.likeness(name).select(ENTITIES[name].key, *columns)

    def keys(self, name: str) -> DataFrame:
        return self.current(name)

    def likeness(self, name: str) -> DataFrame:
        entity = ENTITIES[name]
        silver_df = self.silver(name).read_or_empty(
            self.no_rows(entity), self._ranges.get(name)
        )
        return select_declared_columns(entity, restore_raw_values(silver_df))

    def feed_lines(self) -> DataFrame:
        return union_by_name(
            json_lines.read_files(self.spark, self.landed(name), name) for name in FEEDS
        )

    def no_rows(self, entity: Entity) -> DataFrame:
        """Return an empty DataFrame with the entity's extracted columns."""
        return create_small_df(self.spark, [], to_ddl(entity.extracted_columns))


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Open a folder as a `Lake` if it has bronze and silver layers, or as an `Archive` if it has neither.

    If the layers do not share a root folder, pass a `Lake` instance instead of a path.
    """
    if isinstance(source, Tables):
        return source
    source = str(source)
    fs = Files(spark, source)
    layers = [layer for layer in ("bronze", "silver") if fs.exists(f"{source}/{layer}")]
    if len(layers) == 1:
        raise FileNotFoundError(
            f"{source} has only a {layers[0]} layer; refresh it, or say where the other one lies"
        )
    return Lake(spark, source) if layers else Archive(spark, source)


def select_declared_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Select only the entity's declared columns, filling any that have not been loaded yet with nulls."""
    present = set(df.columns)
    declared = entity.extracted_columns.items()
    return df.select(
        *[
            name if name in present else F.lit(None).cast(dtype).alias(name)
            for name, dtype in declared
        ]
    )
