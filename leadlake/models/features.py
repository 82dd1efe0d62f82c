"""Point-in-time features, computed as of each user's or lead's cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES, FAILED, SUCCESS
from leadlake.functions.columns import coalesce_zero
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.sources.tables import Tables

HOLDOUT_MODULUS = 5


def is_held_out(key: str) -> Column:
    """Return whether a subject is in the test set. The split depends only on the id, so it is stable across runs."""
    return F.col(key) % HOLDOUT_MODULUS == 0


def event_features(
    tables: Tables, name: str, key: str, columns: Sequence[str], **feature_exprs: Column
) -> DataFrame:
    """Return one row per event with the subject key, the event time `at`, and its contribution to each feature."""
    time_col = ENTITIES[name].version
    events = tables.current(name, key, time_col, *columns)
    feature_cols = [
        expr.cast("bigint").alias(feature) for feature, expr in feature_exprs.items()
    ]
    return events.select(key, F.col(time_col).alias("at"), *feature_cols)


def activity_features(tables: Tables, key: str) -> DataFrame:
    """Return outreach and response features for users or leads."""
    activity_type = F.col("activity_type")
    return event_features(
        tables,
        "activities",
        key,
        ["activity_type"],
        outreach_count=activity_type.isin("EMAIL_SENT", "MEETING_SCHEDULED"),
        response_count=activity_type.isin("EMAIL_OPENED", "MEETING_HELD"),
    )


def call_features(tables: Tables, key: str) -> DataFrame:
    """Return connected and unanswered call features for users or leads."""
    outcome = F.col("call_outcome")
    return event_features(
        tables,
        "calls",
        key,
        ["call_outcome"],
        connected_count=outcome == "CONNECTED",
        unanswered_count=outcome == "NO_ANSWER",
    )


def attendance_features(tables: Tables) -> DataFrame:
    """Return attended and missed session features for users."""
    attended = F.col("attended_flag")
    return event_features(
        tables,
        "session_attendance",
        "user_id",
        ["attended_flag"],
        attended_count=attended,
        missed_count=~attended,
    )


def payment_features(tables: Tables) -> DataFrame:
    """Return user revenue and payment attempt features. Refunds are excluded, as they may occur after the cutoff."""
    status = F.col("payment_status")
    return event_features(
        tables,
        "payments",
        "user_id",
        ["amount", "payment_status"],
        early_revenue=F.when(status == SUCCESS, F.col("amount")),
        paid_count=status == SUCCESS,
        failed_count=status == FAILED,
    )


def with_features(
    subjects: DataFrame, key: str, sources: Sequence[DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Add `is_test` and each feature summed up to and including `cutoff`. Return the DataFrame and feature names."""
    events = union_by_name(sources)
    feature_names = [name for name in events.columns if name not in (key, "at")]
    events_as_of_cutoff = salted_join(
        events, subjects.select(key, "cutoff"), key, "inner"
    ).filter("at <= cutoff")
    totals = events_as_of_cutoff.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in feature_names]
    )
    result = subjects.join(totals, key, "left").withColumns(
        {name: coalesce_zero(name) for name in feature_names}
    )
    return result.withColumn("is_test", is_held_out(key)), feature_names
