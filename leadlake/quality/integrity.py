"""Cross-entity checks for referential integrity, temporal consistency and financial reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import ACTIVITIES, ENTITIES, PAYMENTS, REFUNDS, SUCCESS, Entity
from leadlake.functions.columns import coalesce_zero, total
from leadlake.functions.times import seconds_between
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import latest_per_key, union_by_name
from leadlake.operators.sequence import RunningSum, with_window_measures
from leadlake.sources.lake import open_tables


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of any declared foreign key that have no current parent row, with their child row counts.

    Each child table is read once for all its foreign keys, and ids are aggregated before the join.
    """
    tables = open_tables(spark, data_dir)

    def unpivot_foreign_keys(child: Entity) -> DataFrame:
        foreign_keys = [
            F.struct(
                F.lit(name).alias("child_column"),
                F.col(name).alias("missing_id"),
                F.lit(parent).alias("parent_table"),
            )
            for name, parent in child.parents.items()
        ]
        child_df = tables.current(child.name, *child.parents)
        return child_df.select(
            F.lit(child.name).alias("child_table"), F.inline(F.array(*foreign_keys))
        ).dropna()

    children = [entity for entity in ENTITIES.values() if entity.parents]
    parent_keys_df = union_by_name(
        tables.keys(name).toDF("missing_id").withColumn("parent_table", F.lit(name))
        for name in sorted(
            {parent for child in children for parent in child.parents.values()}
        )
    )
    foreign_keys_df = union_by_name(map(unpivot_foreign_keys, children))
    counts_df = foreign_keys_df.groupBy(*foreign_keys_df.columns).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.join(
        parent_keys_df, ["parent_table", "missing_id"], "left_anti"
    ).select(*counts_df.columns)


def temporal_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities and payments dated before their user was created."""
    tables = open_tables(spark, data_dir)
    events_df = union_by_name(
        tables.current(entity.name, "user_id", entity.version)
        .toDF("key_id", "user_id", "event_at")
        .withColumn("table_name", F.lit(entity.name))
        for entity in (ACTIVITIES, PAYMENTS)
    )
    users_df = tables.current("users", "created_at").withColumnRenamed(
        "created_at", "user_created_at"
    )
    violations_df = salted_join(events_df, users_df, "user_id", "inner").filter(
        "event_at < user_created_at"
    )
    seconds_early = seconds_between("event_at", "user_created_at")
    return violations_df.select(
        "table_name",
        "key_id",
        "user_id",
        "event_at",
        "user_created_at",
        seconds_early.alias("seconds_early"),
    )


def activity_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities whose user or campaign differs from their lead's, using null-safe comparison."""
    tables = open_tables(spark, data_dir)
    activities_df = tables.current(
        "activities", "opportunity_id", "user_id", "campaign_id"
    )
    leads_df = tables.current(
        "opportunities", "user_id", "campaign_id"
    ).withColumnsRenamed({"user_id": "lead_user_id", "campaign_id": "lead_campaign_id"})
    return (
        salted_join(activities_df, leads_df, "opportunity_id", "inner")
        .select(
            "activity_id",
            "opportunity_id",
            "user_id",
            "lead_user_id",
            "campaign_id",
            "lead_campaign_id",
            (~F.equal_null("user_id", "lead_user_id")).alias("user_differs"),
            (~F.equal_null("campaign_id", "lead_campaign_id")).alias(
                "campaign_differs"
            ),
        )
        .filter("user_differs OR campaign_differs")
    )


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund with the running total of its payment's refunds and its first failed check, or OK."""
    tables = open_tables(spark, data_dir)
    refunds_df = with_window_measures(
        tables.current("refunds", "payment_id", "refund_amount", "refund_datetime"),
        "payment_id",
        ["refund_datetime", "refund_id"],
        tables.cuts("payment_id", "refunds"),
        so_far=RunningSum(coalesce_zero("refund_amount")),
    )
    payments_df = tables.current(
        "payments", "amount", "payment_status", "payment_datetime"
    )
    finding = (
        F.when(F.col("found").isNull(), "NO_PAYMENT")
        .when(~F.col("payment_status").eqNullSafe(SUCCESS), "NOT_SUCCESSFUL")
        .when(F.col("refund_datetime") < F.col("payment_datetime"), "BEFORE_PAYMENT")
        .when(F.col("so_far") > coalesce_zero("amount"), "OVER_REFUNDED")
        .otherwise("OK")
    )
    return salted_join(
        refunds_df, payments_df.withColumn("found", F.lit(True)), "payment_id"
    ).select(
        "refund_id",
        "payment_id",
        F.when(F.col("payment_id").isNotNull(), F.col("so_far")).alias(
            "refunded_so_far"
        ),
        finding.alias("finding"),
    )


def stage_history_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose stage differs from the latest status in their history. Funnel reports can disagree on these."""
    tables = open_tables(spark, data_dir)
    history_df = tables.current(
        "lead_status_history", "opportunity_id", "status", "updated_at"
    ).dropna()
    latest_status_df = latest_per_key(
        history_df, ["opportunity_id"], ["updated_at", "id"]
    ).select(
        "opportunity_id",
        F.col("status").alias("last_status"),
        F.col("updated_at").alias("last_status_at"),
    )
    leads_df = tables.current("opportunities", "stage", "updated_at")
    return leads_df.join(latest_status_df, "opportunity_id", "left").filter(
        ~F.equal_null("stage", "last_status")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the extracted payment and refund rows and amounts by outcome, to reconcile net revenue with the source.

    A row is KEYLESS, SUPERSEDED by another row with the same key, or current. A current row is COUNTED if it is a
    successful payment or a refund of one. Otherwise it is NOT_SUCCESSFUL or, for an orphan refund, NO_PAYMENT.
    """
    tables = open_tables(spark, data_dir)
    payment_outcome = F.when(F.col("payment_status") == SUCCESS, "COUNTED").otherwise(
        "NOT_SUCCESSFUL"
    )
    payments_df = tables.current("payments", "amount", "payment_status").withColumn(
        "outcome", payment_outcome
    )
    refunds_df = tables.current("refunds", "payment_id", "refund_amount")
    refunds_df = salted_join(
        refunds_df, payments_df.select("payment_id", "outcome"), "payment_id"
    ).fillna({"outcome": "NO_PAYMENT"})

    def build_ledger(
        entity: Entity, amount_col: str, current_df: DataFrame
    ) -> DataFrame:
        """Record all rows with a key as SUPERSEDED, then reclassify the current ones with offsetting entries."""

        def build_entry(outcome: Column, sign: int) -> Column:
            return F.struct(
                outcome.alias("outcome"),
                F.lit(sign).alias("rows"),
                (sign * F.col(amount_col)).alias("money"),
            )

        initial_outcome = F.when(F.col(entity.key).isNull(), "KEYLESS").otherwise(
            "SUPERSEDED"
        )
        extracted_df = tables.raw(entity.name).select(
            F.inline(F.array(build_entry(initial_outcome, 1)))
        )
        adjustments_df = current_df.select(
            F.inline(
                F.array(
                    build_entry(F.lit("SUPERSEDED"), -1),
                    build_entry(F.col("outcome"), 1),
                )
            )
        )
        return extracted_df.union(adjustments_df).withColumn(
            "table_name", F.lit(entity.name)
        )

    return (
        build_ledger(PAYMENTS, "amount", payments_df)
        .union(build_ledger(REFUNDS, "refund_amount", refunds_df))
        .groupBy("table_name", "outcome")
        .agg(F.sum("rows").alias("row_count"), total("money").alias("money"))
        .filter("row_count > 0")
    )
