"""Models that predict refunds, lead conversion and future revenue from early behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import coalesce_zero
from leadlake.functions.times import add_days
from leadlake.models import features
from leadlake.models.linear import (
    winsorize,
    damped,
    fit_linear_regression,
    fit_logistic_regression,
)
from leadlake.operators.joins import salted_join
from leadlake.plans.facts import successful_payments
from leadlake.runtime import materialize
from leadlake.sources.lake import open_tables

# Length of each model's observation window, in days before the prediction cutoff.
CHURN_DAYS, LEAD_DAYS, VALUE_DAYS = 21, 7, 30


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user's risk of a future refund, as of three weeks after their first payment."""
    tables = open_tables(spark, data_dir)
    cutoff = add_days(F.min("payment_datetime"), CHURN_DAYS)
    paying_users = (
        successful_payments(tables)
        .groupBy("user_id")
        .agg(
            cutoff.alias("cutoff"),
            coalesce_zero((F.max("last_refund_at") > cutoff).cast("int")).alias(
                "label"
            ),
        )
        .dropna()
    )
    feature_sources = [
        features.attendance_features(tables),
        features.activity_features(tables, "user_id"),
        features.call_features(tables, "user_id"),
    ]
    return _train_and_score(
        *features.with_features(paying_users, "user_id", feature_sources),
        "user_id",
        "missed_count"
    )


def lead_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the win probability of each lead that is still open after its first week."""
    tables = open_tables(spark, data_dir)
    status = F.col("status")
    status_changes = tables.current(
        "lead_status_history", "opportunity_id", "status", "updated_at"
    )
    wins = (
        status_changes.filter(status == "WON")
        .groupBy("opportunity_id")
        .agg(F.min("updated_at").alias("won_at"))
    )
    open_leads = (
        tables.current("opportunities", "created_at")
        .dropna()
        .withColumn("cutoff", add_days("created_at", LEAD_DAYS))
        .join(wins, "opportunity_id", "left")
        .filter("won_at IS NULL OR won_at > cutoff")
        .select(
            "opportunity_id",
            "cutoff",
            F.col("won_at").isNotNull().cast("int").alias("label"),
        )
    )
    status_conditions = {
        "contacted_count": status == "CONTACTED",
        "qualified_count": status == "QUALIFIED",
    }
    feature_sources = [
        features.activity_features(tables, "opportunity_id"),
        features.call_features(tables, "opportunity_id"),
        features.event_features(
            tables,
            "lead_status_history",
            "opportunity_id",
            ["status"],
            **status_conditions
        ),
    ]
    return _train_and_score(
        *features.with_features(open_leads, "opportunity_id", feature_sources),
        "opportunity_id",
        "response_count"
    )


def ltv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use each user's first 30 days to predict the net revenue of their subsequent payments."""
    tables = open_tables(spark, data_dir)
    signups = tables.current("users", "created_at").dropna()
    users = signups.select(
        "user_id", add_days("created_at", VALUE_DAYS).alias("cutoff")
    )
    future_revenue = (
        salted_join(successful_payments(tables), users, "user_id", "inner")
        .filter("payment_datetime > cutoff")
        .groupBy("user_id")
        .agg(F.sum("net_revenue").alias("later_net_revenue"))
    )
    feature_sources = [
        features.payment_features(tables),
        features.attendance_features(tables),
        features.activity_features(tables, "user_id"),
        features.call_features(tables, "user_id"),
    ]
    features_df, feature_names = features.with_features(
        users, "user_id", feature_sources
    )
    labeled_df = materialize(
        features_df.join(future_revenue, "user_id", "left").fillna(
            {"later_net_revenue": 0}
        )
    )
    training_df = labeled_df.filter("NOT is_test")
    early_revenue, label = winsorize(training_df, "early_revenue", "later_net_revenue")
    prediction = fit_linear_regression(
        training_df, [early_revenue, *map(damped, feature_names)], label
    )
    return labeled_df.select(
        "user_id",
        "is_test",
        "early_revenue",
        "later_net_revenue",
        prediction.alias("prediction"),
    )


def _train_and_score(
    labeled_df: DataFrame, feature_names: list[str], key: str, output_feature: str
) -> DataFrame:
    """Fit a logistic regression on the training split, then score all rows."""
    labeled_df = materialize(labeled_df)
    score = fit_logistic_regression(
        labeled_df.filter("NOT is_test"),
        [damped(name) for name in feature_names],
        "label",
    )
    return labeled_df.select(
        key, "label", "is_test", output_feature, score.alias("score")
    )
