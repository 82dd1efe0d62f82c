"""Tests for the shared checkpoint directory and parallel execution."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from leadlake.runtime import parallel_map, materialize, get_shared_folder


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(get_shared_folder(spark)).path in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_parallel_map_preserves_order_and_raises_all_failures(spark):
    assert parallel_map(spark, [3, 1, 2], lambda count: spark.range(count).count()) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ExceptionGroup, match="a, b") as exc_info:
        parallel_map(spark, ["a", "1", "b"], int)
    assert len(exc_info.value.exceptions) == 2
