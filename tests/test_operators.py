"""Tests that compare the operators with brute-force Python implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.operators.asof import as_of_join
from leadlake.operators.components import connected_components
from leadlake.operators.history import build_scd2_history
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import latest_per_key
from leadlake.operators.markov import expected_visits
from leadlake.operators.quantiles import exact_median
from leadlake.operators.ranking import dense_rank
from leadlake.operators.sequence import (
    FirstKnown,
    LastKnown,
    Neighbor,
    RunningSum,
    with_window_measures,
)
from leadlake.operators.slicing import SLICE_COLUMN, find_slice_boundaries
from leadlake.runtime import create_small_df
from tests.support import collect_sorted_rows, slices_of

SEQUENCE_SCHEMA = "key bigint, time bigint, id bigint, value bigint"


def generate_sequence_rows(seed, count=300):
    rng = random.Random(seed)
    keys = [1, 1, 1, 1, None, None, 2, 3, *range(10, 14)]
    times = [None, *range(12)]
    return [
        (
            rng.choice(keys),
            rng.choice(times),
            row_id,
            rng.choice([None] * 6 + [-3, 5, 8]),
        )
        for row_id in range(count)
    ]


def get_slice_boundaries(spark, df, slice_size):
    with slices_of(spark, slice_size):
        boundaries = find_slice_boundaries(df.select("key", "time", "id"))
    assert (boundaries is None) == (slice_size == 1000)
    return boundaries


@pytest.mark.parametrize("slice_size", [1, 20, 1000])
@pytest.mark.parametrize("backward", [False, True])
def test_window_measures_match_sequential_scan_per_key(spark, slice_size, backward):
    data = generate_sequence_rows(1)
    values_by_key = defaultdict(list)
    expected = []
    for key, _, row_id, value in sorted(
        data, key=lambda r: (r[1] is not None, r[1], r[2]), reverse=backward
    ):
        previous_value = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key].append(value)
        non_nulls = [v for v in values_by_key[key] if v is not None]
        expected.append(
            (
                row_id,
                previous_value,
                *(
                    (sum(non_nulls), non_nulls[0], non_nulls[-1])
                    if non_nulls
                    else (None,) * 3
                ),
            )
        )

    df = create_small_df(spark, data, SEQUENCE_SCHEMA)
    measures = {
        measure_cls.__name__: measure_cls("value", backward)
        for measure_cls in (Neighbor, RunningSum, FirstKnown, LastKnown)
    }
    result = with_window_measures(
        df,
        "key",
        ["time", "id"],
        get_slice_boundaries(spark, df, slice_size),
        **measures,
    )
    assert collect_sorted_rows(result, "id", *measures) == sorted(expected)


@pytest.mark.parametrize("time", ["id % 1000", "0", "CAST(NULL AS BIGINT)"])
@pytest.mark.parametrize("crowded_key", ["1", "NULL"])
def test_skewed_key_is_sliced_evenly(spark, time, crowded_key):
    df = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, {crowded_key}, id + 2) AS key", f"{time} AS time", "id"
    )
    sliced_df = get_slice_boundaries(spark, df, 500).apply(df, "key", ["time", "id"])
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 1500
    )
    assert sliced_df.filter(f"key > 1 AND {SLICE_COLUMN} > 0").isEmpty()


@pytest.mark.parametrize(("one_in", "is_cut"), [(3, True), (25, False)])
def test_only_keys_above_skew_threshold_are_sliced(spark, one_in, is_cut):
    df = spark.range(2_000_000).selectExpr(f"if(id % {one_in} = 0, -1, id)", "id")
    assert (find_slice_boundaries(df) is not None) == is_cut


def test_uniform_keys_and_exact_duplicates_are_not_sliced(spark):
    with slices_of(spark, 500):
        assert (
            find_slice_boundaries(spark.range(20_000).selectExpr("id DIV 4", "id"))
            is None
        )
        assert (
            find_slice_boundaries(
                spark.range(20_000).selectExpr("1 AS key", "2 AS copied_position")
            )
            is None
        )


@pytest.mark.parametrize("slice_size", [4, 1000])
@pytest.mark.parametrize("upcoming", [False, True])
def test_as_of_join_matches_brute_force_search(spark, slice_size, upcoming):
    events = generate_sequence_rows(2)
    states = generate_sequence_rows(3, 60)

    def find_matching_state(key, time):
        candidates = [
            (state_time, row_id)
            for state_key, state_time, row_id, _ in states
            if state_key == key and None not in (key, time, state_time)
        ]
        if upcoming:
            return min(
                (candidate for candidate in candidates if candidate[0] > time),
                default=(None, None),
            )[1]
        return max(
            (candidate for candidate in candidates if candidate[0] <= time),
            default=(None, None),
        )[1]

    events_df = create_small_df(spark, events, SEQUENCE_SCHEMA)
    result = as_of_join(
        events_df,
        create_small_df(spark, states, SEQUENCE_SCHEMA).toDF(
            "key", "since", "state", "unused"
        ),
        key="key",
        event_time="time",
        event_id="id",
        state_time="since",
        values=["state"],
        cuts=get_slice_boundaries(spark, events_df, slice_size),
        upcoming=upcoming,
    )
    assert collect_sorted_rows(result, "id", "state") == [
        (row_id, find_matching_state(key, time)) for key, time, row_id, _ in events
    ]


def test_scd2_history_treats_null_as_a_value(spark):
    observations = [(1, 1, "A"), (1, 2, "A"), (1, 3, None), (1, 4, "A"), (2, 1, None)]
    df = create_small_df(spark, observations, "k int, t int, c string")
    assert collect_sorted_rows(build_scd2_history(df, "k", "t", ["c"], None)) == [
        (1, None, 3, 4, False),
        (1, "A", 1, 3, False),
        (1, "A", 4, None, True),
        (2, None, 1, None, True),
    ]


def test_latest_per_key_ranks_null_versions_last_without_dropping_keys(spark):
    df = create_small_df(
        spark,
        [(1, 10, 1, 9), (1, 11, 2, 0), (1, 11, 3, 0), (1, None, 4, 9), (2, None, 5, 0)],
        SEQUENCE_SCHEMA,
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["time", "id"]), "id") == [
        (3,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(1, 7, "seven"), (2, 8, None), (3, None, None)]),
        ("inner", [(1, 7, "seven")]),
        ("left_semi", [(1, 7)]),
        ("left_anti", [(2, 8), (3, None)]),
    ],
)
def test_salted_join_does_not_match_null_keys(spark, how, expected):
    df = create_small_df(spark, [(1, 7), (2, 8), (3, None)], "id int, parent int")
    lookup_df = create_small_df(
        spark, [(7, "seven"), (None, "nobody")], "parent int, name string"
    )
    assert collect_sorted_rows(salted_join(df, lookup_df, "parent", how)) == expected


def test_exact_median(spark):
    rng = random.Random(4)
    groups = {key: [rng.randrange(6) for _ in range(key)] for key in range(1, 30)}
    data = [(key, value) for key, values in groups.items() for value in (*values, None)]
    result = exact_median(
        create_small_df(spark, data, "key int, value int"), ["key"], "value", "median"
    )
    assert collect_sorted_rows(result) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


@pytest.mark.parametrize("slice_size", [3, 1000])
def test_dense_rank(spark, slice_size):
    df = spark.range(60).withColumn("score", F.col("id") * 7 % 20 * 0.5)
    with slices_of(spark, slice_size):
        ranked = collect_sorted_rows(
            dense_rank(df, F.col("score"), "rank"), "id", "rank"
        )
    assert ranked == [(row_id, row_id * 7 % 20 + 1) for row_id in range(60)]


@pytest.mark.parametrize("slice_size", [1, 40, 1000])
def test_connected_components_on_chain_star_and_ring_graphs(spark, slice_size):
    chain = random.Random(5).sample(range(-150, 150), 300)
    star = list(range(1000, 1200))
    ring = [2**62, 2**62 + 1, 2**62 + 2]
    edges = [
        *zip(chain, chain[1:]),
        *[(1100, leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
        (5000, 5000),
    ]
    with slices_of(spark, slice_size):
        labels = collect_sorted_rows(
            connected_components(
                create_small_df(spark, edges * 2, "a bigint, b bigint")
            )
        )
    vertices_by_component = defaultdict(list)
    for vertex, component in labels:
        vertices_by_component[component].append(vertex)
    assert sorted(vertices_by_component.values()) == [sorted(chain), star, ring]


@pytest.mark.parametrize("block_states", [3, 100])
def test_expected_visits_match_matrix_inverse_for_any_block_size(spark, block_states):
    rng = np.random.default_rng(6)
    transitions = rng.random((11, 11)) * (rng.random((11, 11)) < 0.3) + np.roll(
        np.eye(11), 1, axis=1
    )
    transitions *= 0.9999 / transitions.sum(axis=1, keepdims=True)
    entries = [
        (int(i), int(j), float(transitions[i, j]))
        for i, j in zip(*np.nonzero(transitions))
    ]
    visits_df = expected_visits(
        create_small_df(spark, entries, "origin int, target int, weight double"),
        block_states,
    )
    actual = np.array(
        [weight for _, _, weight in collect_sorted_rows(visits_df)]
    ).reshape(11, 11)
    np.testing.assert_allclose(
        actual, np.linalg.inv(np.eye(11) - transitions) - np.eye(11), rtol=1e-8
    )
