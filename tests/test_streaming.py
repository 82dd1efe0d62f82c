"""Streaming tables match their reference SQL queries despite a mid-run crash and duplicate input rows."""

from functools import partial

import pytest

from leadlake.entities import PAYMENT_FEED
from leadlake.plans.dimensions import LEAD_HISTORY
from leadlake.plans.loads import write_to_bronze
from leadlake.sources.archive import Archive
from leadlake.sqltext import load_statement
from leadlake.streaming import bursts, customer_value, leads, payment_health
from leadlake.streaming.bronze import bronze_stream
from leadlake.streaming.refine import stream_silver_refunds
from tests.support import (
    LOCAL_UTC_OFFSET,
    assert_same,
    at,
    crash_before_publishing,
    create_df,
    split_into_batches,
    write_file,
    collect_sorted_rows,
    run_sql,
)

JOBS = {
    "lead_history": (
        partial(leads.track_history, LEAD_HISTORY),
        ["opportunities"],
        LEAD_HISTORY.table,
    ),
    "lead_state": (
        leads.track_lead_state,
        ["lead_status_history"],
        leads.lead_state_table,
    ),
    "payment_health": (
        payment_health.track_payment_health,
        ["payments"],
        payment_health.payment_health_table,
    ),
    "activity_bursts": (
        bursts.track_activity_bursts,
        ["activities"],
        bursts.bursts_table,
    ),
    "customer_value": (
        customer_value.track_customer_value,
        ["payments", "refunds"],
        customer_value.customer_value_table,
    ),
}


@pytest.mark.parametrize(
    ("job", "unpublished"),
    [
        ("lead_history", "opportunities_history"),
        ("lead_state", "lead_state"),
        ("payment_health", "payment_health"),
        ("payment_health", "payment_outcomes"),
        ("activity_bursts", "activity_bursts"),
        ("activity_bursts", "activity_events"),
        ("customer_value", "customer_value"),
        ("customer_value", "customer_value_accounts"),
        ("customer_value", "customer_value_refunds"),
    ],
)
def test_stream_resumes_without_data_loss_or_double_counting(
    spark, lake, messy, job, unpublished
):
    start_query, source_names, get_table = JOBS[job]

    def run_batch(batch_index):
        for name in source_names:
            write_to_bronze(
                lake,
                name,
                split_into_batches(Archive(spark, messy).raw(name), 2)[batch_index],
            )
        start_query(
            *[bronze_stream(lake, name, job) for name in source_names], lake
        ).awaitTermination()

    run_batch(0)
    with crash_before_publishing(unpublished):
        run_batch(1)
    run_batch(0)
    assert_same(
        get_table(lake).read().drop("latest_id"),
        run_sql(load_statement(f"stream_{job}"), messy),
    )


def test_stream_handles_initially_empty_source_and_csv_header_changes(lake):
    def run_stream():
        leads.track_lead_state(
            bronze_stream(lake, "lead_status_history", "state"), lake
        ).awaitTermination()

    run_stream()
    bronze_dir = lake.bronze("lead_status_history")
    write_file(
        f"{bronze_dir}/run_id=a/rows.csv",
        "id,opportunity_id,status,updated_at\n1,7,NEW,2024-01-01\n",
    )
    run_stream()
    write_file(
        f"{bronze_dir}/run_id=b/rows.csv",
        "note,updated_at,status,opportunity_id,id\nok,2024-01-02,WON,7,2\n",
    )
    run_stream()
    assert collect_sorted_rows(
        leads.lead_state_table(lake).read(), "opportunity_id", "latest_status"
    ) == [(7, "WON")]


def test_resumed_refunds_stream_ingests_rows_exactly_once(spark, lake, messy):
    with crash_before_publishing("silver/refunds"):
        stream_silver_refunds(spark, messy, lake)
    assert_same(
        stream_silver_refunds(spark, messy, lake),
        run_sql(load_statement("stream_silver_refunds"), messy),
    )
    assert lake.raw("refunds").count() == Archive(spark, messy).raw("refunds").count()


def test_late_event_merges_bursts_across_gaps_of_exactly_one_day(spark, lake):
    def add_events(*hours):
        events = [
            {"activity_id": 1, "user_id": 1, "activity_date": at(hour)}
            for hour in hours
        ]
        bursts.add_activity_events(
            lake, create_df(spark, "activities", *events), label=str(hours)
        )
        return collect_sorted_rows(
            bursts.bursts_table(lake).read(), "burst_start", "event_count"
        )

    assert add_events(0, 48, 72.001) == [
        (at(hour) + LOCAL_UTC_OFFSET, 1) for hour in (0, 48, 72.001)
    ]
    assert add_events(0, 24) == [
        (at(0) + LOCAL_UTC_OFFSET, 3),
        (at(72.001) + LOCAL_UTC_OFFSET, 1),
    ]


def test_early_refund_is_buffered_and_payment_correction_removes_user(spark, lake):
    def process_batch(payments, refunds):
        batch_dfs = create_df(spark, "payments", *payments), create_df(
            spark, "refunds", *refunds
        )
        customer_value.update_customer_value(lake, *batch_dfs)
        return collect_sorted_rows(customer_value.customer_value_table(lake).read())

    payment = {"payment_id": 1, "user_id": 7, "amount": 100}
    assert (
        process_batch([], [{"refund_id": 1, "payment_id": 1, "refund_amount": 30}])
        == []
    )
    assert process_batch([{**payment, "payment_status": "SUCCESS"}], []) == [
        (7, 1, 100, 1, 30, 70)
    ]
    assert (
        process_batch(
            [{**payment, "payment_status": "FAILED", "extracted_at": at(1)}], []
        )
        == []
    )
