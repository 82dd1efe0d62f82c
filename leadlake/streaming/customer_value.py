"""Incremental net revenue per user, from payments and refunds that may arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.entities import ENTITIES, PAYMENTS, REFUNDS, SUCCESS
from leadlake.functions.columns import coalesce_zero, total
from leadlake.operators.latest import latest_per_key, union_by_name
from leadlake.runtime import cached, parallel_map
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.table import CHANGE_SIGN_COLUMN, Table
from leadlake.streaming.runner import replay, start_batches

_PRECEDENCE = {
    "payments": PAYMENTS.precedence(["user_id", "amount", "payment_status"]),
    "refunds": REFUNDS.precedence(["payment_id", "refund_amount"]),
}


def customer_value_table(lake: Lake) -> Table:
    """Return the gold table of payments, refunds and net revenue, with one row per user with a successful payment."""
    return lake.gold("customer_value", "user_id")


def update_customer_value(lake: Lake, payments: DataFrame, refunds: DataFrame) -> None:
    """Propagate a batch through three tables: current refunds, per-payment balances and per-user totals.

    Each table consumes only the upstream table's changes, retracting old rows and adding new ones, so a user's
    other payments are never reread. It also records the last upstream version it processed. Changes left
    unapplied by a failure are therefore picked up on the next run, and replaying a batch is idempotent.
    """
    current_refunds = lake.state("customer_value_refunds", REFUNDS.key, followed=True)
    balances = lake.state("customer_value_accounts", PAYMENTS.key, followed=True)
    _merge_refunds(current_refunds, refunds)
    _update_accounts(balances, payments, current_refunds)
    _update_totals(customer_value_table(lake), balances)


def _merge_refunds(table: Table, refunds: DataFrame) -> None:
    precedence = _PRECEDENCE["refunds"]
    batch_df = refunds.filter(REFUNDS.is_usable()).select(REFUNDS.key, *precedence)
    key = REFUNDS.key
    table.merge_keys(
        batch_df,
        key,
        lambda existing_df: latest_per_key(
            existing_df.unionByName(batch_df), [key], precedence
        ),
    )


def _update_accounts(balances: Table, payments: DataFrame, refunds: Table) -> None:
    """Upsert each payment's balance: its latest record (null until one arrives) and its refund count and total."""
    changes_df = refunds.changed_since(balances.progress or 0)
    updates_df = union_by_name(
        [
            payments.select(
                "payment_id", F.struct(*_PRECEDENCE["payments"]).alias("payment")
            ),
            _apply_change_sign(
                changes_df,
                "payment_id",
                refund_count=F.lit(1),
                refunded=F.col("refund_amount"),
            ),
        ]
    )
    aggs = [
        F.max("payment").alias("payment"),
        *[total(name).alias(name) for name in ("refund_count", "refunded")],
    ]
    with cached(updates_df.filter("payment_id IS NOT NULL")) as batch_df:

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(batch_df).groupBy("payment_id").agg(*aggs)

        balances.merge_keys(
            batch_df, "payment_id", apply_updates, refunds.version.number
        )


def _update_totals(totals: Table, balances: Table) -> None:
    changes_df = balances.changed_since(totals.progress or 0).select(
        "payment.*", "refund_count", "refunded", CHANGE_SIGN_COLUMN
    )
    successful_df = changes_df.filter(
        (F.col("payment_status") == SUCCESS) & F.col("user_id").isNotNull()
    )
    measures = {
        "payment_count": F.lit(1),
        "revenue": coalesce_zero("amount"),
        "refund_count": F.col("refund_count"),
        "refunded": F.col("refunded"),
        "net_revenue": coalesce_zero("amount") - F.col("refunded"),
    }
    with cached(_apply_change_sign(successful_df, "user_id", **measures)) as deltas_df:

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            by_user = existing_df.unionByName(deltas_df).groupBy("user_id")
            return by_user.agg(*[F.sum(name).alias(name) for name in measures]).filter(
                "payment_count > 0"
            )

        totals.merge_keys(deltas_df, "user_id", apply_deltas, balances.version.number)


def _apply_change_sign(
    changes_df: DataFrame, key: str, **measures: Column
) -> DataFrame:
    return changes_df.select(
        key,
        *[
            (F.col(CHANGE_SIGN_COLUMN) * expr).alias(name)
            for name, expr in measures.items()
        ],
    )


def track_customer_value(
    payments: DataFrame, refunds: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep `customer_value_table` up to date. Both streams run in one query, so the table has a single writer."""
    combined_df = union_by_name(
        [
            payments.withColumn("is_refund", F.lit(False)),
            refunds.withColumn("is_refund", F.lit(True)),
        ]
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        update_customer_value(
            lake, batch_df.filter("NOT is_refund"), batch_df.filter("is_refund")
        )

    return start_batches(
        combined_df, lake.checkpoint("customer_value"), process_batch, every
    )


def stream_customer_value(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill and return each paying user's revenue and refunds by streaming all extracted payments and refunds."""
    lake = lake or Lake.scratch(spark)
    tables = open_tables(spark, data_dir)

    def replay_table(name: str) -> DataFrame:
        key = ENTITIES[name].key
        raw_df = tables.raw(name).select(key, *_PRECEDENCE[name])
        return replay(lake, f"customer_value_{name}", raw_df, "extracted_at", key)

    track_customer_value(
        *parallel_map(spark, ("payments", "refunds"), replay_table), lake
    ).awaitTermination()
    return customer_value_table(lake).read()
