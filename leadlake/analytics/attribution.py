"""Marketing attribution: credit payments to the campaigns in the user's preceding touchpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import coalesce_zero, total
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.operators.markov import expected_visits
from leadlake.operators.sequence import (
    FirstKnown,
    LastKnown,
    Neighbor,
    RunningSum,
    with_window_measures,
)
from leadlake.operators.slicing import SliceBoundaries, settled
from leadlake.plans.facts import paying_users, successful_payments
from leadlake.runtime import materialize
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables

START, PAID, LOST = "START", "PAID", "LOST"


def get_touchpoints(tables: Tables) -> DataFrame:
    """Return activities with a non-null user, campaign and date."""
    return tables.current(
        "activities", "user_id", "campaign_id", "activity_date"
    ).dropna()


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per campaign under first-touch, last-touch and linear attribution.

    Payments with no touchpoints are attributed to a null campaign.

    Two window passes per user avoid joining payments to touchpoints. The forward pass finds each payment's first
    touch, last touch and touch count. The backward pass sums each touchpoint's linear credit from later payments.
    """
    tables = open_tables(spark, data_dir)
    boundaries = tables.cuts("user_id", "activities", "payments")
    touchpoints = get_touchpoints(tables).select(
        "user_id",
        F.col("activity_date").alias("at"),
        F.col("activity_id").alias("id"),
        "campaign_id",
    )
    # A user's payments with the same timestamp share their touchpoints, so aggregate them into one row. The maximum
    # id sorts that row after touchpoints with the same timestamp; a null timestamp sorts before all touchpoints.
    payments = (
        successful_payments(tables)
        .groupBy("user_id", F.col("payment_datetime").alias("at"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .withColumn("id", F.lit(2**63 - 1))
    )
    order_by = ["at", "id", "net_revenue"]
    with_touch_stats = with_window_measures(
        union_by_name([touchpoints, payments]),
        "user_id",
        order_by,
        boundaries,
        touch_count=RunningSum(F.col("campaign_id").isNotNull().cast("int")),
        first_campaign=FirstKnown("campaign_id"),
        last_campaign=LastKnown("campaign_id"),
    )
    credit_per_touch = F.try_divide("net_revenue", "touch_count")
    timeline = with_window_measures(
        settled(with_touch_stats, boundaries),
        "user_id",
        order_by,
        boundaries,
        owed=RunningSum(credit_per_touch, backward=True),
    )

    def build_credit(campaign_col: str, **amounts: Column) -> Column:
        field_types = {
            "first_touch": "bigint",
            "last_touch": "bigint",
            "linear_credit": "double",
        }
        fields = [
            amounts.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        ]
        return F.struct(F.col(campaign_col).alias("campaign_id"), *fields)

    revenue = F.col("net_revenue")
    payment_credits = F.array(
        build_credit(
            "first_campaign",
            first_touch=revenue,
            linear_credit=F.when(F.col("touch_count") == 0, revenue),
        ),
        build_credit("last_campaign", last_touch=revenue),
    )
    touch_credits = F.array(build_credit("campaign_id", linear_credit=F.col("owed")))
    credits = F.when(revenue.isNotNull(), payment_credits).when(
        F.col("owed").isNotNull(), touch_credits
    )
    return (
        timeline.select(F.inline(credits))
        .groupBy("campaign_id")
        .agg(
            *[
                total(name).alias(name)
                for name in ("first_touch", "last_touch", "linear_credit")
            ]
        )
    )


def campaign_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's removal effect: the share of conversions that would be lost without it.

    User journeys are modeled as a Markov chain, which is solved once for all campaigns. With V as the expected
    visits matrix, a journey reaches campaign c with probability V[START, c] / (1 + V[c, c]), and converts from
    there with probability V[c, PAID].
    """
    tables = open_tables(spark, data_dir)
    touchpoints = salted_join(
        get_touchpoints(tables),
        paying_users(tables).select("user_id", "first_paid_at"),
        "user_id",
    )
    boundaries = tables.cuts("user_id", "activities")
    journeys = settled(
        touchpoints.filter("first_paid_at IS NULL OR activity_date <= first_paid_at"),
        boundaries,
    )
    visits = expected_visits(_transition_probabilities(journeys, boundaries))

    origin, target = F.col("origin"), F.col("target")
    base_probability = F.lit(
        visits.filter((origin == START) & (target == PAID))
        .agg(total("weight"))
        .first()[0]
    )
    campaign_visits = (
        visits.filter((origin == START) | (origin == target) | (target == PAID))
        .groupBy(
            F.when(origin == START, target)
            .otherwise(origin)
            .try_cast("bigint")
            .alias("campaign_id")
        )
        .agg(
            total(F.when(origin == START, F.col("weight"))).alias("arrivals"),
            total(F.when(origin == target, F.col("weight"))).alias("returns"),
            total(F.when(target == PAID, F.col("weight"))).alias("converts"),
        )
    )
    probability_via_campaign = (
        F.col("arrivals") / (1 + F.col("returns")) * F.col("converts")
    )
    probability_without = F.greatest(
        base_probability - coalesce_zero(probability_via_campaign), F.lit(0.0)
    )
    return (
        journeys.groupBy("campaign_id")
        .agg(F.count_distinct("user_id").alias("journey_count"))
        .join(campaign_visits, "campaign_id", "left")
        .select(
            "campaign_id",
            "journey_count",
            base_probability.alias("base_probability"),
            probability_without.alias("probability_without"),
            (1 - F.try_divide(probability_without, base_probability)).alias(
                "removal_effect"
            ),
        )
    )


def _transition_probabilities(
    journeys: DataFrame, boundaries: SliceBoundaries | None
) -> DataFrame:
    state = F.col("campaign_id").cast("string")
    with_neighbors = with_window_measures(
        journeys,
        "user_id",
        ["activity_date", "activity_id"],
        boundaries,
        before=Neighbor("campaign_id"),
        after=Neighbor("campaign_id", backward=True),
    )
    incoming = F.struct(
        F.coalesce(F.col("before").cast("string"), F.lit(START)).alias("origin"),
        state.alias("target"),
    )
    outcome = F.when(F.col("first_paid_at").isNull(), LOST).otherwise(PAID)
    terminal = F.struct(state.alias("origin"), outcome.alias("target"))
    is_last = F.col("after").isNull()
    transitions = with_neighbors.select(
        F.inline(
            F.when(is_last, F.array(incoming, terminal)).otherwise(F.array(incoming))
        )
    )
    counts = materialize(
        transitions.groupBy("origin", "target").agg(F.count("*").alias("steps"))
    )
    origin_totals = counts.groupBy("origin").agg(F.sum("steps").alias("departures"))
    return salted_join(counts, origin_totals, "origin").withColumn(
        "weight", F.col("steps") / F.col("departures")
    )
