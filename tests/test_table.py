"""Tests for table storage: which partitions a write affects, and table state after a failed write."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from leadlake.operators.latest import latest_per_key, union_by_name
from leadlake.runtime import create_small_df
from leadlake.sources import table as table_module
from leadlake.sources.files import Files
from leadlake.sources.table import (
    KEY_RANGE_BITS,
    KEY_RANGE_SETTING,
    PlainTable,
    Table,
    partition_by_key_range,
)
from tests.support import (
    SimulatedCrash,
    assert_readable_as_parquet,
    crash_before_publishing,
    collect_sorted_rows,
    settings,
)

KEY_RANGE_SIZE = 1 << KEY_RANGE_BITS


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that reopens the same table, as a subsequent job run would."""
    return lambda: Table(spark, str(tmp_path / "table"), partition_by_key_range("id"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "id bigint, value bigint")


def upsert(table, batch):
    table.merge(
        batch,
        lambda existing_df: latest_per_key(
            union_by_name([existing_df, batch]), ["id"], ["value"]
        ),
    )


def test_table_does_not_exist_before_first_write(opened, pairs):
    assert not opened().exists
    assert opened().read_or_empty(pairs((1, 1))).isEmpty()
    with pytest.raises(FileNotFoundError):
        opened().read()


def test_overwrite_can_read_from_target_table(opened, pairs):
    first_version_df = opened().overwrite(pairs((1, 1)))
    for _ in range(4):
        opened().overwrite(opened().read().withColumn("value", F.col("value") * 2))
    assert (opened().version.number, collect_sorted_rows(opened().read())) == (
        5,
        [(1, 16)],
    )
    assert collect_sorted_rows(first_version_df) == [(1, 1)]


def test_merge_reads_and_rewrites_only_affected_partitions(opened, pairs):
    upsert(opened(), pairs((1, 1), (KEY_RANGE_SIZE, 1), (KEY_RANGE_SIZE + 1, 1)))
    untouched_files = opened().read(["key_range=0"]).inputFiles()
    upsert(opened(), pairs((KEY_RANGE_SIZE, 2), (-1, 2)))
    assert collect_sorted_rows(opened().read()) == [
        (-1, 2),
        (1, 1),
        (KEY_RANGE_SIZE, 2),
        (KEY_RANGE_SIZE + 1, 1),
    ]
    assert opened().read(["key_range=0"]).inputFiles() == untouched_files
    assert collect_sorted_rows(opened().changed_since(1)) == [
        (-1, 2, 1),
        (KEY_RANGE_SIZE, 1, -1),
        (KEY_RANGE_SIZE, 2, 1),
    ]
    assert not set(untouched_files) & set(opened().changed_since(1).inputFiles())


def test_first_merge_after_overwrite_partitions_all_rows(opened, pairs):
    opened().overwrite(pairs((1, 1), (KEY_RANGE_SIZE, 1)))
    upsert(opened(), pairs((1, 2)))
    upsert(opened(), pairs((KEY_RANGE_SIZE, 3)))
    assert collect_sorted_rows(opened().read()) == [(1, 2), (KEY_RANGE_SIZE, 3)]
    assert set(opened().version.folders) == {"key_range=0", "key_range=1"}


def test_new_column_is_null_in_untouched_partitions(opened, pairs):
    upsert(opened(), pairs((1, 1)))
    upsert(opened(), pairs((KEY_RANGE_SIZE, 1)).withColumn("dotted.name", F.lit("new")))
    assert collect_sorted_rows(opened().read()) == [
        (1, 1, None),
        (KEY_RANGE_SIZE, 1, "new"),
    ]
    assert collect_sorted_rows(opened().changed_since(1)) == [
        (KEY_RANGE_SIZE, 1, "new", 1)
    ]


def test_replacing_keys_can_empty_a_partition(opened, pairs):
    opened().append(pairs((1, 1), (1, 2), (2, 1), (KEY_RANGE_SIZE, 1)))
    opened().replace_keys(
        pairs((1, 0), (KEY_RANGE_SIZE, 0)).select("id"), pairs((1, 9)), progress="done"
    )
    assert (collect_sorted_rows(opened().read()), opened().progress) == (
        [(1, 9), (2, 1)],
        "done",
    )


def test_appends_are_compacted(opened, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    for value in range(7):
        opened().append(pairs((1, value)))
    assert collect_sorted_rows(opened().read()) == [(1, value) for value in range(7)]
    assert len(opened().version.paths()) <= 3


@pytest.mark.parametrize("write", [Table.overwrite, Table.append, upsert])
def test_failed_write_leaves_table_unchanged(spark, opened, pairs, write):
    upsert(opened(), pairs((1, 1)))
    bad_df = spark.range(8).withColumn(
        "value", F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        write(opened(), bad_df)
    upsert(opened(), pairs((2, 2)))
    assert collect_sorted_rows(opened().read()) == [(1, 1), (2, 2)]


def test_corrupt_table_is_not_treated_as_new(opened, pairs):
    upsert(opened(), pairs((1, 1)))
    for file in Path(opened().path).rglob("*.parquet"):
        # Deliberately corrupt the file with dummy bytes.
        file.write_bytes(b"not parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        upsert(opened(), pairs((2, 2)))
    assert opened().version.number == 1


def test_stale_writer_cannot_overwrite_concurrent_commit(opened, pairs):
    stale_writer = opened()
    assert not stale_writer.exists
    opened().overwrite(pairs((1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(pairs((2, 2)))
    assert collect_sorted_rows(opened().read()) == [(1, 1)]


def test_superseded_folders_excludes_folders_still_in_use(opened, pairs):
    upsert(opened(), pairs((1, 1), (KEY_RANGE_SIZE, 1)))
    oldest_folders = [
        folder for folder in opened().folders() if "key_range=0" in folder
    ]
    upsert(opened(), pairs((1, 2)))
    assert opened().superseded_folders() == []
    upsert(opened(), pairs((1, 3)))
    assert opened().superseded_folders() == oldest_folders


def test_key_range_size_is_fixed_at_table_creation(spark, opened, pairs):
    with settings(spark, {KEY_RANGE_SETTING: 4}):
        upsert(opened(), pairs((1, 1), (16, 1)))
    upsert(opened(), pairs((16, 2), (32, 2)))
    assert sorted(opened().version.folders) == [
        "key_range=0",
        "key_range=1",
        "key_range=2",
    ]
    assert collect_sorted_rows(opened().read()) == [(1, 1), (16, 2), (32, 2)]


@pytest.fixture
def plain(spark, tmp_path):
    return lambda: PlainTable(
        spark, str(tmp_path / "plain"), partition_by_key_range("id"), followed_key="id"
    )


def test_plain_parquet_read_returns_exactly_the_current_rows(plain, pairs):
    plain().overwrite(pairs((1, 1), (KEY_RANGE_SIZE, 1)))
    assert_readable_as_parquet(plain())
    for value in (2, 3, 4):
        upsert(plain(), pairs((1, value)))
    with crash_before_publishing("plain"):
        upsert(plain(), pairs((1, 5)))
    assert_readable_as_parquet(plain())
    assert collect_sorted_rows(plain().changed_since(2)) == [(1, 2, -1), (1, 4, 1)]
    plain().replace_keys(pairs((1, 0), (KEY_RANGE_SIZE, 0)).select("id"), pairs())
    assert plain().read().isEmpty()
    assert_readable_as_parquet(plain())


def test_next_writer_recovers_from_crash_between_moves(plain, pairs):
    upsert(plain(), pairs((1, 1), (KEY_RANGE_SIZE, 1)))
    original_move_once = Files.move_once

    def crash_on_move_from_store(fs, path, target):
        if "_store" in path:
            raise SimulatedCrash("made-up crash")
        original_move_once(fs, path, target)

    with mock.patch.object(Files, "move_once", crash_on_move_from_store), pytest.raises(
        ExceptionGroup
    ):
        upsert(plain(), pairs((1, 2)))
    assert collect_sorted_rows(plain().read()) == [(1, 2), (KEY_RANGE_SIZE, 1)]
    upsert(plain(), pairs())
    assert_readable_as_parquet(plain())


def test_changed_since_compares_only_replaced_keys(plain, pairs):
    plain().append(pairs((1, 1), (2, 1), (3, 1)))
    for key in (1, 2):
        plain().replace_keys(pairs((key, 0)).select("id"), pairs((key, key)))
    changes_df = plain().changed_since(1)
    assert collect_sorted_rows(changes_df) == [(2, 1, -1), (2, 2, 1)]
    assert any("/keys/" in file for file in changes_df.inputFiles())
