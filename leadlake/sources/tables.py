"""Storage-independent access to the entity tables used by reports."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES, Entity
from leadlake.functions.times import to_local
from leadlake.operators.latest import latest_per_key
from leadlake.operators.slicing import SliceBoundaries, find_slice_boundaries


def to_local_time(entity: Entity, df: DataFrame) -> DataFrame:
    """Convert the entity's timestamp columns present in `df` from UTC to local time."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: to_local(name) for name in entity.times if name in existing_cols}
    )


def get_latest_rows(entity: Entity, df: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of the latest extracted row per key, using the entity's precedence order."""
    precedence = entity.precedence(columns)
    valid_df = df.filter(entity.is_usable()).select(entity.key, *precedence)
    return latest_per_key(valid_df, [entity.key], precedence).select(
        entity.key, *columns
    )


def deduplicate_versions(entity: Entity, df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per key and version timestamp, including `columns` and the tie-breaker columns."""
    version_col, *tie_breakers = entity.precedence(columns)
    valid_df = df.dropna(subset=[entity.key, version_col]).select(
        entity.key, version_col, *tie_breakers
    )
    return latest_per_key(valid_df, [entity.key, version_col], tie_breakers)


class Tables(ABC):
    """Interface for reading the eleven entity tables by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Return all extracted rows, including duplicates, with `run_id`, `extracted_at` and UTC timestamps."""

    @abstractmethod
    def current(self, name: str, *columns: str) -> DataFrame:
        """Return the key and `columns` of each key's current row, with raw values and local timestamps."""

    @abstractmethod
    def keys(self, name: str) -> DataFrame:
        """Return the key of each current row."""

    @abstractmethod
    def likeness(self, name: str) -> DataFrame:
        """Return a shuffle-free approximation of the current rows, with a similar distribution and no fewer rows."""

    @abstractmethod
    def feed_lines(self) -> DataFrame:
        """Return the raw lines of the landed feed files: `object_key`, `line_no`, `line` and `arrived_at`."""

    def versions(self, name: str, *columns: str) -> DataFrame:
        """Return every timestamped version of each key, with raw values and local timestamps."""
        return to_local_time(
            ENTITIES[name],
            deduplicate_versions(ENTITIES[name], self.raw(name), *columns),
        )

    def row_count(self, name: str) -> DataFrame:
        """Return the total number of extracted rows as `row_count`."""
        return self.raw(name).agg(F.count("*").alias("row_count"))

    def cuts(
        self,
        skew_col: str,
        *names: str,
        versions: Collection[str] = (),
        **time_cols: str
    ) -> SliceBoundaries | None:
        """Find slice boundaries for the skewed values of `skew_col`, ordering the tables' rows by time and key.

        Each table is ordered by its version column, or by another timestamp column passed as `table="column"`.
        Tables in `versions` contribute every version. For the others, only the current rows need to be covered.
        """
        sources = [
            *[(name, ENTITIES[name].version) for name in names],
            *time_cols.items(),
        ]
        dfs = {
            name: (
                to_local_time(ENTITIES[name], self.raw(name))
                if name in versions
                else self.likeness(name)
            )
            for name in dict(sources)
        }
        return find_slice_boundaries(
            reduce(
                DataFrame.union,
                [
                    dfs[name].select(skew_col, time_col, ENTITIES[name].key)
                    for name, time_col in sources
                ],
            )
        )
