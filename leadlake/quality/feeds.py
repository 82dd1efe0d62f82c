"""Feed checks for type errors, schema drift and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import FEEDS, INTEGER, TEXT, TIME, Feed
from leadlake.functions.parsing import parse_value
from leadlake.operators.joins import salted_join
from leadlake.plans.feeds import parse_feed_lines
from leadlake.runtime import materialize
from leadlake.sources.errors import LINE_KEY_COLUMNS
from leadlake.sources.lake import open_tables


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_lines(open_tables(spark, data_dir).feed_lines()).filter(
        "fields IS NOT NULL"
    )


def feed_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of known fields that fail to parse as their declared type, and so become null in silver."""

    def build_type_checks(feed: Feed) -> Column:
        checks = [
            F.when(
                F.col("fields")[name].isNotNull()
                & parse_value(F.col("fields")[name], dtype).isNull(),
                F.struct(
                    F.lit(name).alias("field_name"),
                    F.lit("timestamp" if dtype == TIME else dtype).alias(
                        "expected_type"
                    ),
                ),
            )
            for name, dtype in feed.fields.items()
            if dtype != TEXT
        ]
        return F.when(F.col("feed") == feed.name, F.array(*checks))

    return (
        _read_feed_records(spark, data_dir)
        .select(
            *LINE_KEY_COLUMNS,
            "feed",
            F.inline(F.coalesce(*map(build_type_checks, FEEDS.values())))
        )
        .filter("field_name IS NOT NULL")
        .select(*LINE_KEY_COLUMNS, "field_name", "feed", "expected_type")
        .distinct()
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every top-level feed field, declared or not: frequency, file count and when first and last seen.

    A file has few distinct record shapes, so records are counted by shape before being exploded into fields.
    """
    shape = F.map_entries(F.transform_values("fields", lambda _, value: value.isNull()))
    shape_counts_df = materialize(
        _read_feed_records(spark, data_dir)
        .select(*LINE_KEY_COLUMNS, "feed", "arrived_at", shape.alias("shape"))
        .distinct()
        .groupBy("feed", "object_key", "arrived_at", "shape")
        .agg(F.count("*").alias("records"))
    )
    field_stats_df = (
        shape_counts_df.select("*", F.inline("shape").alias("field_name", "is_null"))
        .groupBy("feed", "field_name")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(F.when(F.col("is_null"), F.col("records")).otherwise(0)).alias(
                "null_count"
            ),
            F.count_distinct("object_key").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    feed_totals_df = shape_counts_df.groupBy("feed").agg(
        F.sum("records").alias("feed_records")
    )
    is_known_exprs = [
        F.when(F.col("feed") == name, F.col("field_name").isin(*feed.fields))
        for name, feed in FEEDS.items()
    ]
    return salted_join(field_stats_df, feed_totals_df, "feed").select(
        "feed",
        "field_name",
        "record_count",
        "null_count",
        "file_count",
        (F.col("record_count") / F.col("feed_records")).alias("presence_rate"),
        "first_seen",
        "last_seen",
        F.coalesce(*is_known_exprs).alias("is_known"),
    )


def feed_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that appear in more than one file, and flag those whose amounts differ.

    Deduplication is per file, so summing a feed's mirror would count these ids more than once.
    """

    def parse_integer_field(field_by_feed: dict[str, str]) -> Column:
        raw_values = [
            F.when(F.col("feed") == feed, F.col("fields")[name])
            for feed, name in field_by_feed.items()
        ]
        return parse_value(F.coalesce(*raw_values), INTEGER)

    record_id = parse_integer_field({name: feed.key for name, feed in FEEDS.items()})
    amount = parse_integer_field({name: feed.money for name, feed in FEEDS.items()})
    return (
        _read_feed_records(spark, data_dir)
        .withColumns({"record_id": record_id, "money": amount})
        .dropna(subset=["record_id"])
        .groupBy("feed", "record_id")
        .agg(
            F.count_distinct("object_key").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            (~F.equal_null(F.min("money"), F.max("money"))).alias("money_differs"),
        )
        .filter("file_count > 1")
    )
