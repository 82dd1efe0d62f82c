"""Tests that compare sketch estimates and numerical results with exact values."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadlake.analytics.attribution import campaign_removal_effect
from leadlake.analytics.funnel import approx_funnel_percentiles
from leadlake.analytics.reach import approx_active_users, approx_campaign_reach
from leadlake.sqltext import load_statement
from tests.support import at, collect_sorted_rows, run_sql, slices_of, write_archive


@pytest.fixture(params=["large_sample", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("report", "stated", "exact_columns"),
    [
        (approx_campaign_reach, "exact_campaign_reach", 4),
        (approx_active_users, "exact_active_users", 2),
    ],
)
def test_approx_distinct_user_counts_are_within_three_percent(
    spark, folder, report, stated, exact_columns
):
    estimated_rows = collect_sorted_rows(report(spark, folder))
    exact_rows = collect_sorted_rows(run_sql(load_statement(stated), folder))
    assert [row[:exact_columns] for row in estimated_rows] == [
        row[:exact_columns] for row in exact_rows
    ]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        for estimate, exact_count in zip(
            estimated_row[exact_columns:], exact_row[exact_columns:], strict=True
        ):
            assert abs(estimate - exact_count) <= max(1, 0.03 * exact_count)


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    durations = defaultdict(list)
    for status, seconds in collect_sorted_rows(
        run_sql(load_statement("transitions"), folder), "from_status", "seconds"
    ):
        durations[status].append(seconds)
    estimated_rows = collect_sorted_rows(approx_funnel_percentiles(spark, folder))
    assert {row[0]: row[1] for row in estimated_rows} == {
        status: len(values) for status, values in durations.items()
    }
    for status, count, *estimates in estimated_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                durations[status][min_rank - 1]
                <= estimate
                <= durations[status][max_rank - 1]
            )


@pytest.mark.parametrize("slice_size", [5, 100_000])
def test_removal_effects_match_exact_markov_chain_solution(spark, archive, slice_size):
    steps = collect_sorted_rows(run_sql(load_statement("journey_steps"), archive))
    journey_counts = Counter(
        state
        for _, state in {(user, origin) for user, origin, _ in steps}
        if state != "START"
    )
    state_index = {
        state: index
        for index, state in enumerate(["START", "PAID", "LOST", *journey_counts])
    }
    transition_matrix = np.zeros((len(state_index), len(state_index)))
    for _, origin, target in steps:
        transition_matrix[state_index[origin], state_index[target]] += 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)

    def compute_conversion_probability(removed_state):
        masked_matrix = transition_matrix * (
            np.arange(len(state_index)) != state_index[removed_state]
        )
        return np.linalg.inv(np.eye(len(state_index)) - masked_matrix)[
            state_index["START"], state_index["PAID"]
        ]

    with slices_of(spark, slice_size):
        actual_rows = collect_sorted_rows(campaign_removal_effect(spark, archive))
    assert {str(row[0]): row[1] for row in actual_rows} == journey_counts
    for campaign, _, *probabilities in actual_rows:
        baseline = compute_conversion_probability("LOST")
        without_campaign = compute_conversion_probability(str(campaign))
        assert probabilities == pytest.approx(
            [baseline, without_campaign, 1 - without_campaign / baseline], abs=1e-9
        )


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    touchpoint = {
        "activity_id": 1,
        "user_id": 1,
        "campaign_id": 4,
        "activity_date": at(1),
    }
    assert collect_sorted_rows(
        campaign_removal_effect(spark, write_archive(tmp_path, activities=[touchpoint]))
    ) == [(4, 1, 0, 0, None)]
