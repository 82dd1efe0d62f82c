"""Tests that compare model labels with reference SQL, and predictions with simple baselines on the test set."""

import numpy as np
import pytest

from leadlake.models.predictions import churn_prediction, lead_scoring, ltv_prediction
from leadlake.models.segments import FEATURE_COLUMNS, NUM_SEGMENTS, customer_segments
from leadlake.sqltext import load_statement
from tests.support import assert_same, at, collect_sorted_rows, run_sql, write_archive


def auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("model", "stated"),
    [
        (churn_prediction, "churn_labels"),
        (lead_scoring, "lead_labels"),
        (ltv_prediction, "value_labels"),
    ],
)
def test_labels_match_reference_sql_and_predictions_are_valid(
    spark, archive, model, stated
):
    result = model(spark, archive).toArrow()
    prediction_column = result.column_names[-1]
    assert_same(
        result.drop_columns(prediction_column), run_sql(load_statement(stated), archive)
    )
    values = result[prediction_column].to_numpy()
    assert np.isfinite(values).all()
    assert prediction_column == "prediction" or ((values >= 0) & (values <= 1)).all()


@pytest.mark.parametrize(
    ("model", "baseline"),
    [(churn_prediction, "missed_count"), (lead_scoring, "response_count")],
)
def test_scores_reach_single_feature_baseline_auc(spark, large_sample, model, baseline):
    test_set = model(spark, large_sample).where("is_test").toPandas()
    assert (
        auc(test_set.score, test_set.label)
        >= auc(test_set[baseline], test_set.label) - 0.01
    )
    assert test_set.score.mean() == pytest.approx(test_set.label.mean(), abs=0.05)


def test_ltv_prediction_beats_mean_baseline_and_ranks_as_well_as_early_revenue(
    spark, large_sample
):
    users = ltv_prediction(spark, large_sample).toPandas()
    test_set = users[users.is_test]
    train_mean = users[~users.is_test].later_net_revenue.mean()
    actual_revenue = test_set.later_net_revenue
    rank_correlation = test_set.rank().corr().later_net_revenue
    assert (test_set.prediction - actual_revenue).abs().mean() < (
        train_mean - actual_revenue
    ).abs().mean()
    assert rank_correlation.prediction >= rank_correlation.early_revenue - 0.03


def test_ltv_prediction_fits_sparse_revenue_despite_extreme_outlier(spark, tmp_path):
    early_payments = [(user, 1, 100) for user in range(2, 402)]
    later_payments = [(user, 2000, 200) for user in range(2, 402)] + [(1, 2000, 10**12)]
    payments = [
        {
            "payment_id": n,
            "user_id": user,
            "amount": amount,
            "payment_status": "SUCCESS",
            "payment_datetime": at(hour),
        }
        for n, (user, hour, amount) in enumerate(early_payments + later_payments)
    ]
    users = [
        {"user_id": user, "created_at": at(0), "updated_at": at(0)}
        for user in range(100_000)
    ]
    test_df = ltv_prediction(
        spark, write_archive(tmp_path, users=users, payments=payments)
    ).where("is_test")
    assert test_df.where("abs(prediction - later_net_revenue) > 5").isEmpty()


def test_no_leakage_from_test_labels_or_future_events(spark, tmp_path):
    def score_leads(folder, won_leads, late_responders):
        tables = {
            "opportunities": [
                {"opportunity_id": lead, "created_at": at(0)} for lead in range(40)
            ],
            "lead_status_history": [
                {"id": n, "opportunity_id": n, "status": "WON", "updated_at": at(999)}
                for n in won_leads
            ],
            "activities": [
                {
                    "activity_id": hour + n,
                    "opportunity_id": n,
                    "activity_type": "MEETING_HELD",
                    "activity_date": at(hour),
                }
                for hour, responders in {168: range(20), 269: late_responders}.items()
                for n in responders
            ],
        }
        result = lead_scoring(spark, write_archive(tmp_path / folder, **tables))
        return [
            score for _, score in collect_sorted_rows(result, "opportunity_id", "score")
        ]

    baseline_scores = score_leads("plain", won_leads=range(15), late_responders=[])
    assert baseline_scores[0] > baseline_scores[-1]
    assert score_leads(
        "altered", won_leads=[*range(15), 20, 25, 30], late_responders=range(15)
    ) == pytest.approx(baseline_scores)


def reference_kmeans_cost(points, rng):
    centroids = points[rng.choice(len(points), 1)]
    for _ in range(NUM_SEGMENTS - 1):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())],
            ]
        )
    for _ in range(100):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.mark.parametrize("folder", ["sample", "large_sample", "messy"])
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = customer_segments(spark, folder).toArrow()
    totals = run_sql(load_statement("customer_360"), folder)
    assert_same(
        result.drop_columns("segment"), totals.select(["user_id", *FEATURE_COLUMNS])
    )
    users = result.to_pandas()
    points, segments = (
        np.log1p(users[list(FEATURE_COLUMNS)].clip(lower=0).to_numpy()),
        users.segment.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(NUM_SEGMENTS))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(NUM_SEGMENTS)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.97
    best_cost = min(
        reference_kmeans_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 1.15 * best_cost


@pytest.mark.parametrize("distinct", [0, 1, 5, 6])
def test_uses_as_many_segments_as_distinct_feature_vectors_allow(
    spark, tmp_path, distinct
):
    call_counts = [0] * 300 + list(range(distinct)) if distinct else []
    users = [{"user_id": user, "updated_at": at(0)} for user in range(len(call_counts))]
    callers = [user for user, count in enumerate(call_counts) for _ in range(count)]
    calls = [
        {"call_id": call_id, "user_id": user} for call_id, user in enumerate(callers)
    ]
    result = customer_segments(spark, write_archive(tmp_path, users=users, calls=calls))
    pairs = set(collect_sorted_rows(result, "call_count", "segment"))
    assert len(pairs) == distinct and len({segment for _, segment in pairs}) == min(
        distinct, NUM_SEGMENTS
    )
