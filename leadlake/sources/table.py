"""Versioned Parquet tables with atomic full and partition-level overwrites.

Overwriting a Parquet directory in place loses data if the same job reads it or the write fails halfway. Each write
therefore only adds new `<partition>/write=<id>/` directories, invisible to readers, and then commits a numbered
manifest of the directories that make up the table. Nothing is deleted, and each table supports a single writer.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.functions.columns import column
from leadlake.functions.paths import build_partition_path
from leadlake.operators.folders import repartition_for_write
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.runtime import parallel_map
from leadlake.sources.files import Files

# Each key range spans 2 ** bits ids. The width is fixed when the table is created.
KEY_RANGE_SETTING = "spark.leadlake.keyRangeBits"
KEY_RANGE_BITS = 22
KEY_RANGES = 4096
# Up to this many partitions, one file per task and partition is cheaper than a shuffle.
SMALL_PARTITION_COUNT = 16
# After this many appends, a partition is compacted into a single directory.
MAX_FOLDERS = 32
CHANGE_SIGN_COLUMN = "_sign"
_UNPARTITIONED = ""

# A table's partition columns: non-null, low-cardinality expressions, which may depend on its key range width.
PartitionSpec = Mapping[str, Column] | Callable[[int], Mapping[str, Column]]


def partition_by_key_range(key: str) -> PartitionSpec:
    """Return a spec that partitions by id range. Ids increase over time, so a load touches few partitions."""
    return lambda bits: {
        "key_range": F.pmod(F.shiftright(key, bits), F.lit(KEY_RANGES))
    }


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the table before its first write.

    All versions share a `table_id`, which distinguishes them from those of a table recreated at the same path.
    `changed_keys` is the directory of keys that may have changed since the previous version, if they were recorded.
    """

    number: int = 0
    table_id: str | None = None
    schema: dict | None = None
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    progress: Any = None
    range_bits: int = KEY_RANGE_BITS
    changed_keys: str | None = None

    def paths(self, partitions: Collection[str] | None = None) -> set[str]:
        """Return the directories that may contain rows of `partitions`, or all directories by default."""
        names = self.folders if partitions is None else {_UNPARTITIONED, *partitions}
        return {path for name in names for path in self.folders.get(name, ())}


class Table:
    """A versioned table read only by this library. Its directories never move, so later writes cannot break a read.

    Writes accept a `progress` marker, which is committed atomically with the data. A non-idempotent job compares
    it with its input to detect a replay. A table consumed incrementally through `changed_since` sets `followed_key`
    to its bigint key column, and then records the changed keys of each `replace_keys` call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionSpec | None = None,
        followed_key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._given_layout = layout or {}
        self._followed_key = followed_key
        self._files = Files(spark, path)

    @cached_property
    def version(self) -> Version:
        """The latest version. Numbers are contiguous, so an exponential search finds it without a full listing."""
        low, high = 0, 1
        while self._files.exists(self._version_file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self._files.exists(self._version_file(mid))
                else (low, mid)
            )
        return self._load(low)

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def progress(self) -> Any:
        return self.version.progress

    def partition(self) -> Column:
        """Return an expression for a row's partition name."""
        return build_partition_path(self._layout)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of `df` belong to."""
        return df.agg(F.collect_set(self.partition())).first()[0]

    def sizes_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of `df` per table partition."""
        counts_df = df.groupBy(
            *[expr.alias(col_name) for col_name, expr in self._layout.items()]
        ).count()
        sizes_df = counts_df.select(
            build_partition_path({name: F.col(name) for name in self._layout}), "count"
        )
        return {name: count for name, count in sizes_df.collect() if count}

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return self._locate(self.version.paths())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or at least the rows of the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._scan(self.version.paths(partitions))

    def read_or_empty(
        self, template_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty `template_df` if it was never written. Read errors still propagate."""
        return self.read(partitions) if self.exists else template_df.limit(0)

    def changed_since(
        self, base_version: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows removed (`CHANGE_SIGN_COLUMN` -1) or added (1) since `base_version`.

        Rows are compared on `columns`, or on all columns by default. Only rewritten partitions are read,
        and only the rows of replaced keys are compared.
        """
        before = self._load(base_version).paths()
        after = self.version.paths()
        removed = self._scan(before - after)
        added = self._scan(after - before)
        changes = removed.withColumn(CHANGE_SIGN_COLUMN, F.lit(-1)).union(
            added.withColumn(CHANGE_SIGN_COLUMN, F.lit(1))
        )
        changes = self._replaced_since(base_version, changes)
        compare_cols = [
            column(name) for name in added.columns if columns is None or name in columns
        ]
        return (
            changes.groupBy(*compare_cols)
            .agg(F.sum(CHANGE_SIGN_COLUMN).alias(CHANGE_SIGN_COLUMN))
            .filter(F.col(CHANGE_SIGN_COLUMN) != 0)
        )

    def count_changes(
        self, base_version: int, key_cols: Sequence[str]
    ) -> tuple[int, int, int]:
        """Count the rows inserted, updated and deleted since `base_version`, matched on a unique, non-null key.

        Rows in new partitions are just counted. Rows in rewritten partitions are compared in one full outer join.
        """
        base = self._load(base_version)
        before, after = base.paths(), self.version.paths()
        insert_only_paths = (
            set()
            if _UNPARTITIONED in base.folders
            else after - self.version.paths(base.folders)
        )
        old_df, new_df = (
            self._replaced_since(base_version, self._scan(paths)).select(
                *key_cols, F.struct("*").alias(name)
            )
            for name, paths in (
                ("_old", before - after),
                ("_new", after - before - insert_only_paths),
            )
        )
        conditions = F.isnull("_old"), F.col("_old") != F.col("_new"), F.isnull("_new")
        inserted, updated, deleted = (
            old_df.join(new_df, list(key_cols), "full")
            .agg(*map(F.count_if, conditions))
            .first()
        )
        return (
            inserted
            + (self._scan(insert_only_paths).count() if insert_only_paths else 0),
            updated,
            deleted,
        )

    def written_since(self, base_version: int) -> list[str]:
        """Return the partitions added or rewritten since `base_version`."""
        before = self._load(base_version).folders
        return [
            name
            for name, paths in self.version.folders.items()
            if paths != before.get(name)
        ]

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories unreferenced by the latest versions, for a retention job to expire while no job writes."""
        retained_versions = map(
            self._load, range(self.version.number, 0, -1)[:keep_versions]
        )
        referenced = {
            path
            for version in retained_versions
            for path in (*version.paths(), version.changed_keys)
        }
        patterns = {
            "write=*",
            "keys/write=*",
            "/".join([*[f"{col_name}=*" for col_name in self._layout], "write=*"]),
        }
        stored_paths = [
            path
            for pattern in patterns
            for path in self._files.matching(self._stored(""), pattern)
        ]
        return sorted(
            self._stored(path) for path in stored_paths if path not in referenced
        )

    def overwrite(
        self, df: DataFrame, progress: Any = None, partitioned: bool = False
    ) -> DataFrame:
        """Overwrite the whole table and return the stored rows.

        Partitioning requires a shuffle and only benefits merges, so by default it is deferred to the first merge.
        """
        target_partitions = None if partitioned else [_UNPARTITIONED]
        self._publish(
            df, self._write(df, target_partitions), self.version.folders, progress
        )
        return self.read()

    def append(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Any = None,
    ) -> None:
        """Append rows and compact any partition fragmented by repeated appends.

        Passing the rows' `partitions` avoids a shuffle when there are few of them.
        """
        to_compact = {
            name
            for name, paths in self.version.folders.items()
            if len(paths) >= MAX_FOLDERS
        }
        if self._layout and _UNPARTITIONED in self.version.folders:
            to_compact, partitions = {_UNPARTITIONED, *to_compact}, None
        if self.exists:
            df = union_by_name(
                [
                    self._scan(
                        [
                            path
                            for name in to_compact
                            for path in self.version.folders[name]
                        ]
                    ),
                    df,
                ]
            )
        target_partitions = None if partitions is None else {*partitions, *to_compact}
        self._publish(df, self._write(df, target_partitions), to_compact, progress)

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, progress: Any = None
    ) -> None:
        """Replace the rows returned by `read(partitions)` with `df`."""
        self._rewrite(partitions, df, progress, keys=None)

    def revise(self, partitions: Collection[str], df: DataFrame, flag_col: str) -> None:
        """Like `rewrite`, but replace only the partitions where `flag_col` is true for at least one row.

        The flag is not stored. It is observed during the write, which avoids caching the rows for a second pass.
        Directories written for unchanged partitions are never committed, and show up in `superseded_folders`.
        """
        observation = Observation()
        is_unpartitioned = _UNPARTITIONED in self.version.folders
        df = df.withColumn(flag_col, F.when(F.col(flag_col), self.partition()))
        observed_df = df.observe(
            observation, F.collect_set(flag_col).alias("names")
        ).drop(flag_col)
        written_paths = self._write(
            observed_df, None if is_unpartitioned else partitions
        )
        if changed_partitions := observation.get["names"]:
            to_commit = (
                written_paths
                if is_unpartitioned
                else {name: written_paths[name] for name in changed_partitions}
            )
            self._publish(
                observed_df, to_commit, {_UNPARTITIONED, *to_commit}, progress=None
            )
        else:
            self.rewrite([], observed_df)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Any = None,
    ) -> list[str]:
        """Rewrite the partitions a batch touches by applying `merge_fn` to their rows, and return their names."""
        partitions = self.partitions_of(batch_df)
        self.rewrite(
            partitions, merge_fn(self.read_or_empty(batch_df, partitions)), progress
        )
        return partitions

    def merge_keys(
        self,
        batch_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Like `merge`, but pass `merge_fn` only the existing rows for the batch's keys. Other rows are copied."""
        keys = batch_df.select(key).distinct()
        partitions = self.partitions_of(batch_df)
        existing_df = salted_join(
            self.read_or_empty(batch_df, partitions), keys, key, "left_semi"
        )
        self.replace_keys(keys, merge_fn(existing_df), partitions, progress)

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Any = None,
        whole: Collection[str] = (),
    ) -> None:
        """Replace all existing rows for the distinct `keys`, and all rows in the `whole` partitions, with `df`.

        A key with no rows in `df` is deleted.
        """
        partitions = self.partitions_of(keys) if partitions is None else partitions
        if self.exists:
            existing_df = (
                self.read(partitions).filter(~self.partition().isin(*whole))
                if whole
                else self.read(partitions)
            )
            df = union_by_name(
                [salted_join(existing_df, keys, keys.columns, "left_anti"), df]
            )
        changed_keys_df = (
            keys if self.exists and self._followed_key and not whole else None
        )
        self._rewrite({*partitions, *whole}, df, progress, changed_keys_df)

    def settle(self) -> None:
        """Complete an interrupted writer's post-commit work. A no-op here, since the commit is the last step."""

    @cached_property
    def _layout(self) -> Mapping[str, Column]:
        return (
            self._given_layout(self.version.range_bits)
            if callable(self._given_layout)
            else self._given_layout
        )

    def _replaced_since(self, base_version: int, df: DataFrame) -> DataFrame:
        """Filter `df` to keys replaced since `base_version`. Return all rows if any write did not record its keys."""
        key_paths = [
            self._load(n).changed_keys
            for n in range(base_version + 1, self.version.number + 1)
            if base_version
        ]
        if not (self._followed_key and key_paths and all(key_paths)):
            return df
        keys = self.spark.read.schema(f"{self._followed_key} bigint").parquet(
            *map(self._stored, key_paths)
        )
        return df.join(keys, self._followed_key, "left_semi")

    def _rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        progress: Any,
        keys: DataFrame | None,
    ) -> None:
        """Rewrite `partitions`. If there are none and the table exists, only commit `progress` if it changed."""
        if not partitions and self.exists:
            self.settle()
            if progress != self.progress:
                self._publish(self.read([]), {}, (), progress)
            return
        target_partitions = (
            None if _UNPARTITIONED in self.version.folders else partitions
        )
        keys_path = None if keys is None else f"keys/write={uuid.uuid4().hex}"
        if keys_path:
            keys.select(self._followed_key).write.parquet(self._stored(keys_path))
        self._publish(
            df,
            self._write(df, target_partitions),
            {_UNPARTITIONED, *partitions},
            progress,
            keys_path,
        )

    def _write(
        self, df: DataFrame, partitions: Collection[str] | None
    ) -> dict[str, str]:
        """Write `df` and return each partition's new directory. All rows must belong to `partitions`, if given."""
        write_id = uuid.uuid4().hex
        partition_cols = list(self._layout)
        partitions = partitions if partition_cols else [_UNPARTITIONED]
        if partitions is not None and len(partitions) == 1:
            (partition,) = partitions
            df.write.parquet(
                self._stored(posixpath.join(partition, f"write={write_id}"))
            )
        else:
            out_df = df.withColumns(self._layout)
            if partitions is None or len(partitions) > SMALL_PARTITION_COUNT:
                out_df = repartition_for_write(out_df, partition_cols)
            observation = Observation()
            # Spark interprets observed expressions row by row, so precompute the partition name to use codegen.
            out_df = out_df.withColumn(
                "_folder",
                build_partition_path({name: F.col(name) for name in partition_cols}),
            )
            out_df = out_df.observe(
                observation, F.collect_set("_folder").alias("names")
            ).drop("_folder")
            out_df.withColumn("write", F.lit(write_id)).write.parquet(
                self._stored(""), "append", [*partition_cols, "write"]
            )
            partitions = observation.get["names"]
        return {name: posixpath.join(name, f"write={write_id}") for name in partitions}

    def _publish(
        self,
        df: DataFrame,
        new_paths: Mapping[str, str],
        replaced_partitions: Collection[str],
        progress: Any,
        changed_keys: str | None = None,
    ) -> None:
        previous = self.version
        folders = {
            name: list(paths)
            for name, paths in previous.folders.items()
            if name not in replaced_partitions
        }
        # An empty table keeps one empty file so that external readers can infer its schema.
        for name, path in (
            new_paths
            if new_paths or folders
            else self._write(df.limit(0), [_UNPARTITIONED])
        ).items():
            folders.setdefault(name, []).append(path)
        table_id = previous.table_id or uuid.uuid4().hex
        schema = df.schema.jsonValue()
        self._commit(
            Version(
                previous.number + 1,
                table_id,
                schema,
                folders,
                progress,
                previous.range_bits,
                changed_keys,
            )
        )

    def _commit(self, version: Version) -> None:
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self.version = version

    def _scan(self, paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self.version.schema))
        return reader.format("parquet").load(self._locate(paths))

    def _stored(self, path: str) -> str:
        """Return a directory's full path in the internal store, where it is written."""
        return f"{self.path}/_store/{path}"

    def _locate(self, paths: Collection[str]) -> list[str]:
        """Resolve relative directory paths to their current locations."""
        return [self._stored(path) for path in sorted(paths)]

    def _load(self, version_number: int) -> Version:
        if not version_number:
            return Version(
                range_bits=int(
                    self.spark.conf.get(KEY_RANGE_SETTING, str(KEY_RANGE_BITS))
                )
            )
        return Version(
            **json.loads(self._files.read_text(self._version_file(version_number)))
        )

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010d}.json"


class PlainTable(Table):
    """A table whose `path` contains exactly its current rows, as partitioned Parquet that any tool can read.

    After a commit, new directories move into `path` from a sibling store, and superseded ones move back to the store.
    If a job fails between these renames, `read` is still correct and the next writer completes them.
    As with any plain Parquet table, a query that is reading a directory when it moves fails and must be rerun.
    """

    def settle(self) -> None:
        """Complete any pending directory moves for the latest version."""
        if not self.exists or self._files.exists(self._settled_file()):
            return
        before = self._load(self.version.number - 1).paths()
        after = self.version.paths()
        outgoing = [
            (f"{self.path}/{path}", self._stored(path)) for path in before - after
        ]
        incoming = [
            (self._stored(path), f"{self.path}/{path}") for path in after - before
        ]
        for moves in (outgoing, incoming):
            parallel_map(self.spark, moves, lambda move: self._files.move_once(*move))
        self._files.publish_text(self._settled_file(), "")

    def _commit(self, version: Version) -> None:
        self.settle()
        super()._commit(version)
        self.settle()

    def _stored(self, path: str) -> str:
        parent, name = posixpath.split(self.path)
        return f"{parent}/_store/{name}/{path}"

    def _locate(self, paths: Collection[str]) -> list[str]:
        has_newer_version = self._files.exists(
            self._version_file(self.version.number + 1)
        )
        if self._files.exists(self._settled_file()) and not has_newer_version:
            visible_paths = self.version.paths()
        else:
            visible_paths = {
                path for path in paths if self._files.exists(f"{self.path}/{path}")
            }
        return [
            f"{self.path}/{path}" if path in visible_paths else self._stored(path)
            for path in sorted(paths)
        ]

    def _settled_file(self) -> str:
        return self._version_file(self.version.number).removesuffix("json") + "settled"
