"""Tests for fetching, delivering and landing feeds. All records and API responses are synthetic."""

import io
import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadlake.functions.times import timestamp_ntz_lit
from leadlake.sources.rest import iter_array_elements
from tests.support import at, write_file


@pytest.fixture
def endpoint(tmp_path):
    """Return a factory for file-backed stub endpoints that serve requests with a limit of three records."""

    def create_endpoint(name, response):
        write_file(f"{tmp_path}/{name}-3.json", json.dumps(response))
        return [f"{tmp_path.as_uri()}/{name}-{{limit}}.json"]

    return create_endpoint


def create_numbered_lines_df(spark, count, num_partitions):
    line = F.format_string(
        '{"payment_id":%d,"amount":%s}',
        "id",
        F.when(F.col("id") % 10 > 0, "2").otherwise("null"),
    )
    return spark.range(count, numPartitions=num_partitions).select(
        line.alias("line"), timestamp_ntz_lit(at(5)).alias("arrived_at")
    )


def list_landed_files(folder):
    return list(Path(folder).rglob("part-*"))


def wait_for(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("step", [1, 3, 1000])
def test_json_array_parsing_is_independent_of_chunk_size(step):
    elements = ["12.50e3", '"a,]"', '{"a": [1, {}]}', "[]", "null"]
    assert (
        list(iter_array_elements(io.StringIO(f" [ {' , '.join(elements)}\n]\n"), step))
        == elements
    )
    assert list(iter_array_elements(io.StringIO("[   ]"), step)) == []
    # Synthetic responses that are deliberately malformed.
    for malformed_json in ("", "[", "[1, 2", "[1,]", "[1 2]", "[,1]", "[1] 2"):
        with pytest.raises(ValueError, match="JSON array"):
            list(iter_array_elements(io.StringIO(malformed_json), step))
