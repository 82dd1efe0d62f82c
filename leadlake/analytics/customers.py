"""Customer 360 view and identity resolution for duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import total
from leadlake.functions.text import standard_email
from leadlake.operators.components import connected_components
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.plans.facts import successful_payments
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables


def customer_totals(tables: Tables, *metrics: str) -> DataFrame:
    """Return the totals of `metrics` per known user. Defaults to all metrics plus the last contact time.

    The sources are unioned and aggregated once instead of being joined one by one, so each input task
    shuffles a single row per user.
    """
    one = F.lit(1)
    sources = [
        tables.current("opportunities", "user_id").select(
            "user_id", one.alias("opportunity_count")
        ),
        tables.current("activities", "user_id", "activity_date").select(
            "user_id",
            one.alias("activity_count"),
            F.col("activity_date").alias("contact_at"),
        ),
        tables.current("calls", "user_id", "call_datetime").select(
            "user_id",
            one.alias("call_count"),
            F.col("call_datetime").alias("contact_at"),
        ),
        tables.current("session_attendance", "user_id", "attended_flag")
        .filter("attended_flag")
        .select("user_id", one.alias("sessions_attended")),
        successful_payments(tables).select(
            "user_id", one.alias("payment_count"), "refund_count", "net_revenue"
        ),
    ]
    unioned = union_by_name(
        df for df in sources if not metrics or set(metrics) & set(df.columns)
    )
    sum_cols = metrics or [
        name for name in unioned.columns if name not in ("user_id", "contact_at")
    ]
    last_contact = [] if metrics else [F.max("contact_at").alias("last_contact_at")]
    return (
        union_by_name(
            [unioned, tables.keys("users").withColumn("is_known", F.lit(True))]
        )
        .groupBy("user_id")
        .agg(
            *[total(name).alias(name) for name in sum_cols],
            *last_contact,
            F.bool_or("is_known").alias("is_known")
        )
        .filter("is_known")
        .drop("is_known")
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's leads, contacts, attendance, payments and refunds, and derive their lifecycle stage."""
    stage = (
        F.when(F.col("refund_count") > 0, "REFUNDED")
        .when(F.col("payment_count") > 0, "PAYING")
        .when(F.col("opportunity_count") > 0, "LEAD")
        .otherwise("REGISTERED")
    )
    return customer_totals(open_tables(spark, data_dir)).withColumn(
        "lifecycle_stage", stage
    )


def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by current or past email addresses. The smallest user id is the cluster id.

    Each account is linked only to the smallest user id for each of its addresses. This gives the same connected
    components as linking all pairs, with just one edge per account and address.
    """
    accounts = open_tables(spark, data_dir).raw("users").dropna(subset=["user_id"])
    user_emails = (
        accounts.select("user_id", standard_email("email").alias("email"))
        .filter("email <> ''")
        .distinct()
    )
    email_stats = user_emails.groupBy("email").agg(
        F.min("user_id").alias("first_holder"), F.count("*").alias("holders")
    )
    edges = salted_join(
        user_emails, email_stats.filter("holders > 1"), "email", "inner"
    )
    components = connected_components(
        edges.select(F.col("user_id").alias("a"), F.col("first_holder").alias("b"))
    )
    clusters = components.groupBy("component").agg(
        F.min("vertex").alias("smallest"), F.count("*").alias("size")
    )
    clustered_users = salted_join(components, clusters, "component").withColumnRenamed(
        "vertex", "user_id"
    )
    return (
        accounts.select("user_id")
        .distinct()
        .join(clustered_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("smallest", "user_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
