"""Gold tables that are refreshed incrementally from changes in silver."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.runtime import materialize
from leadlake.sources.lake import RAW_COLUMN_PREFIX, Lake
from leadlake.sources.table import Table
from leadlake.sources.tables import Tables

# At or above this fraction of new rows, rebuilding a key-range partition is cheaper than detecting its changed rows.
NEW_SHARE = 0.25


@dataclass(frozen=True)
class DerivedTable:
    """A gold table with one row per current row of the entity `grain`.

    Attributes:
        build: Builds the table's rows from silver, either in full or only for the given keys.
        inputs: The columns this table depends on in each silver table. The first is a join key that also exists
            in the gold table and identifies the rows affected by a change.
    """

    name: str
    grain: str
    build: Callable[[Tables, DataFrame | None], DataFrame]
    inputs: Mapping[str, Sequence[str]]

    @property
    def key(self) -> str:
        return ENTITIES[self.grain].key

    def table(self, lake: Lake) -> Table:
        return lake.gold(self.name, self.key)

    def update(self, lake: Lake) -> None:
        """Recompute the rows that may be affected by changes in silver.

        The table checkpoints the silver versions it was built from, so it can catch up after an interruption.
        A full refresh only runs if there is no checkpoint or a silver table was recreated.
        """
        target = self.table(lake)
        sources = {name: lake.silver(name) for name in self.inputs}
        source_versions = {
            source.version.table_id: source.version.number
            for source in sources.values()
            if source.exists
        }
        if target.progress == source_versions:
            target.settle()
        elif target.progress and set(target.progress) <= set(source_versions):
            self._restate(lake, sources, target, source_versions)
        else:
            target.overwrite(
                self.build(lake, None), progress=source_versions, partitioned=True
            )

    def _restate(
        self,
        lake: Lake,
        sources: Mapping[str, Table],
        target: Table,
        source_versions: Mapping[str, int],
    ) -> None:
        """Fully rebuild partitions with a high fraction of new rows, and recompute only affected rows in the rest."""
        rebuild_partitions = self._filling_ranges(sources[self.grain], target)
        in_rebuild_partition = (
            target.partition().isin(rebuild_partitions)
            if rebuild_partitions
            else F.lit(False)
        )
        rebuilt_dfs = (
            [
                self.build(lake.within(self.grain, rebuild_partitions), None).filter(
                    in_rebuild_partition
                )
            ]
            if rebuild_partitions
            else []
        )
        if {*target.version.folders, *sources[self.grain].version.folders} == set(
            rebuild_partitions
        ):
            target.rewrite(
                rebuild_partitions, union_by_name(rebuilt_dfs), source_versions
            )
            return
        affected_keys = materialize(
            self._affected_keys(sources, target).filter(~in_rebuild_partition)
        )
        updates_df = union_by_name(
            [
                *rebuilt_dfs,
                self.build(lake.around(self.grain, affected_keys), affected_keys),
            ]
        )
        target.replace_keys(
            affected_keys,
            updates_df,
            progress=source_versions,
            whole=rebuild_partitions,
        )

    @staticmethod
    def _filling_ranges(source: Table, target: Table) -> list[str]:
        """Return the key-range partitions where the target is missing at least `NEW_SHARE` of the source rows."""
        changed_partitions = source.written_since(
            target.progress.get(source.version.table_id, 0)
        )
        if (
            not changed_partitions
            or source.version.range_bits != target.version.range_bits
        ):
            return []
        source_sizes = target.sizes_of(source.read(changed_partitions))
        target_sizes = target.sizes_of(target.read(source_sizes))
        return [
            partition
            for partition, size in source_sizes.items()
            if size - target_sizes.get(partition, 0) >= NEW_SHARE * size
        ]

    def _affected_keys(self, sources: Mapping[str, Table], target: Table) -> DataFrame:
        """Return the target keys affected by changed source rows, using both their old and new values.

        Foreign keys are resolved in a single scan of the target's join key columns.
        """
        direct_key_dfs = []
        flagged_df = target.read().withColumn("_affected", F.lit(False))
        for name, (join_key, *value_cols) in self.inputs.items():
            processed_version = target.progress.get(sources[name].version.table_id, 0)
            if sources[name].version.number == processed_version:
                continue
            tracked_cols = [
                ENTITIES[name].key,
                join_key,
                *value_cols,
                *[RAW_COLUMN_PREFIX + col for col in value_cols],
            ]
            changes = sources[name].changed_since(processed_version, tracked_cols)
            if join_key not in changes.columns:
                continue
            changed_keys = changes.select(join_key).dropna()
            if join_key == self.key:
                direct_key_dfs.append(changed_keys)
            else:
                joined_df = salted_join(
                    flagged_df,
                    changed_keys.distinct().withColumn("_changed", F.lit(True)),
                    join_key,
                )
                flagged_df = joined_df.withColumn(
                    "_affected", F.coalesce("_changed", "_affected")
                ).drop("_changed")
        return union_by_name(
            [*direct_key_dfs, flagged_df.filter("_affected").select(self.key)]
        ).distinct()
