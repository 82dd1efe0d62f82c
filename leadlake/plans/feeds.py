"""Clean landed feed files and write them to silver, file by file.

The input has one row per line: `object_key` as announced, `line_no`, `line` and `arrived_at`. A line of a feed
file is a record if it is a single JSON object, blank if it contains only spaces, and otherwise a bad line.
"""

from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import (
    CAMPAIGN_FEED,
    FEEDS,
    INTEGER,
    PAYMENT_FEED,
    PAYMENTS,
    TIME,
    Feed,
    to_ddl,
)
from leadlake.functions import paths
from leadlake.functions.columns import evaluate_once
from leadlake.functions.parsing import json_fields, parse_value
from leadlake.functions.text import or_unknown
from leadlake.functions.times import timestamp_ntz_lit, to_local, utc_now
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import first_per_key, union_by_name
from leadlake.runtime import cached, create_small_df, run_parallel
from leadlake.sources.errors import LINE_KEY_COLUMNS, quarantine
from leadlake.sources.json_lines import (
    NEW_FIELDS,
    NEW_FIELDS_TYPE,
    new_fields,
    read_files,
    read_named_files,
    cast_fields,
    parse_json_fields,
)
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.table import PlainTable, Table, partition_by_key_range
from leadlake.sources.tables import Tables, get_latest_rows

ANNOUNCEMENTS_JOB = "announced"
MAX_ANNOUNCED_FILES = 50_000


def add_feed_routing(df: DataFrame) -> DataFrame:
    """Add the `decoded_key` of each `object_key`, and its `feed` if it has one."""
    decoded = df.withColumn(
        "decoded_key", evaluate_once(paths.decoded_key("object_key"))
    )
    return decoded.withColumn("feed", paths.feed_of("decoded_key"))


def parse_feed_lines(lines: DataFrame, *feeds: Feed) -> DataFrame:
    """Parse the non-blank lines of the given feeds (all feeds by default). `fields` is null for bad lines."""
    is_selected_feed = F.col("feed").isin([feed.name for feed in feeds] or list(FEEDS))
    return parse_json_fields(
        add_feed_routing(lines).filter(is_selected_feed & (F.trim("line") != ""))
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their `error_type`."""
    return parsed.select(
        *LINE_KEY_COLUMNS, "feed", _error_type().alias("error_type"), "line"
    ).dropna(subset="error_type")


def _error_type() -> Column:
    """Classify a bad line as BROKEN_OBJECT if it starts with `{`, otherwise NOT_AN_OBJECT. Null for other lines."""
    is_bad = (
        F.col("feed").isNotNull() & F.col("fields").isNull() & (F.trim("line") != "")
    )
    return F.when(
        is_bad,
        F.when(F.ltrim("line").startswith("{"), "BROKEN_OBJECT").otherwise(
            "NOT_AN_OBJECT"
        ),
    )


def _dedup_field_presence(feed: Feed) -> dict[str, Column]:
    """Return a presence flag for each field needed for deduplication, starting with the key."""
    return {
        f"_has_{name}": F.map_contains_key("fields", name)
        for name in (feed.key, *feed.recency)
    }


def _has_dedup_fields(feed: Feed) -> Column:
    has_key, *has_recency = map(F.col, _dedup_field_presence(feed))
    return has_key & reduce(or_, has_recency) if feed.needs_recency else has_key


def cast_feed_records(feed: Feed, parsed: DataFrame) -> DataFrame:
    """Cast a feed's records to its schema, adding undeclared fields and presence flags for deduplication."""
    records = parsed.filter((F.col("feed") == feed.name) & F.col("fields").isNotNull())
    presence_flags = [
        flag.alias(name) for name, flag in _dedup_field_presence(feed).items()
    ]
    values = [*cast_fields(feed.fields), new_fields(feed.fields)]
    return records.select(
        *LINE_KEY_COLUMNS, "decoded_key", "arrived_at", *values, *presence_flags
    )


def deduplicate_per_file(
    feed: Feed,
    records: DataFrame,
    now: datetime | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Build silver rows from `cast_feed_records`, keeping the latest record per file and id (first line on ties).

    The rule is chosen per file. A file in which no record contains the id field is not deduplicated, and
    the recency field is the first one present in any of the file's records. `records` is read twice unless
    the `files` summary supplies the field presence flags.
    """
    flags = list(_dedup_field_presence(feed))
    if files is None:
        files = records.groupBy("object_key").agg(
            *[F.bool_or(flag).alias(flag) for flag in flags]
        )
    recency = F.lit(None).cast(TIME)
    for name, presence_flag in reversed(list(zip(feed.recency, flags[1:]))):
        recency = F.when(F.col(presence_flag), F.col(name).cast(TIME)).otherwise(
            recency
        )

    candidates = salted_join(
        records.drop(*flags), files.select("object_key", *flags), "object_key", "inner"
    ).withColumns(
        {
            "_own_line": F.when(~_has_dedup_fields(feed), F.col("line_no")),
            "_recency": recency,
        }
    )
    deduplicated = first_per_key(
        candidates,
        ["object_key", feed.key, "_own_line"],
        [F.desc_nulls_last("_recency"), "line_no"],
    )
    values = [
        or_unknown(name).alias(name) if name in feed.defaulted else name
        for name in feed.fields
    ]
    return (
        deduplicated.select(
            *LINE_KEY_COLUMNS, "decoded_key", "arrived_at", *values, NEW_FIELDS
        )
        .withColumnRenamed("source", "campaign_source")
        .withColumns(
            {
                "ingested_datetime": to_local(timestamp_ntz_lit(now or utc_now())),
                "source": F.lit(feed.entity.source),
                "batch_id": paths.file_name("decoded_key"),
            }
        )
    )


def get_mirror_table(lake: Lake, feed: Feed) -> Table:
    """Return the silver table of a feed's cleaned files, which mirrors the hourly partitions in bronze."""
    return PlainTable(
        lake.spark,
        f"{lake.silver_root}/{feed.name}",
        paths.extract_hour_partitions("decoded_key"),
    )


def refined_files(lake: Lake, job: str = ANNOUNCEMENTS_JOB) -> Table:
    """Return a job's state table, with one outcome row per file. Jobs may run concurrently, so each has its own."""
    return Table(
        lake.spark,
        f"{lake.root}/state/{job}_refined_files",
        paths.extract_month_partitions("decoded_key"),
    )


def process_feed_files(
    lake: Lake, lines: DataFrame, job: str = ANNOUNCEMENTS_JOB
) -> None:
    """Clean whole files into the mirror tables, quarantine bad lines, and record each file's outcome.

    Reprocessing a file replaces its previous output, so this step is safe to rerun.
    """
    outcomes = refined_files(lake, job)
    parsed = add_feed_routing(lines.distinct()).withColumn(
        "fields", F.when(F.col("feed").isNotNull(), json_fields("line"))
    )
    with cached(parsed), cached(_summarize_files(parsed)) as files:
        hour = paths.build_partition_path(paths.extract_hour_partitions("decoded_key"))
        partitions = files.select(
            "feed",
            hour.alias("hour"),
            outcomes.partition().alias("month"),
            "error_types",
        )
        partitions = partitions.distinct().collect()

        def write_mirror(feed: Feed) -> None:
            if hours := {row.hour for row in partitions if row.feed == feed.name}:
                deduplicated = deduplicate_per_file(
                    feed, cast_feed_records(feed, parsed), files=files
                )
                _replace_files(get_mirror_table(lake, feed), files, deduplicated, hours)

        error_partitions = [
            (row.feed, error_type, row.month)
            for row in partitions
            for error_type in row.error_types
        ]
        steps = {name: partial(write_mirror, feed) for name, feed in FEEDS.items()}
        run_parallel(
            lake.spark,
            **steps,
            bad_lines=lambda: quarantine(
                bad_lines(parsed), lake.errors_root, error_partitions
            ),
        )
        _replace_files(
            outcomes,
            files,
            _get_file_outcomes(files),
            {row.month for row in partitions},
        )


def quarantine_bad_lines(lake: Lake, feed: str, files: list[str]) -> None:
    """Quarantine the bad lines of these bronze files as `process_feed_files` does, so each is stored only once."""
    with cached(
        bad_lines(parse_feed_lines(read_files(lake.spark, files, feed)))
    ) as lines:
        quarantine(lines, lake.errors_root)


def read_announced_lines(lake: Lake, announcements: DataFrame) -> DataFrame:
    """The lines of the feed files that a batch of `object_key`s names, such as `bronze/payments/...`.

    Other files are not opened. Every file also gets a blank line 0, so that it is reported even if it has no others.
    Spark's reader takes the names as a list, so a batch of more than `MAX_ANNOUNCED_FILES` is refused.
    """
    files = add_feed_routing(announcements.select("object_key").distinct())
    relative_path = F.regexp_substr("decoded_key", F.lit("(?s)(?<=^bronze/).+"))
    feed_files = (
        files.filter("feed IS NOT NULL")
        .select("object_key", relative_path.alias("name"))
        .dropna()
    )
    names = [
        row.name
        for row in feed_files.select("name").distinct().take(MAX_ANNOUNCED_FILES + 1)
    ]
    if len(names) > MAX_ANNOUNCED_FILES:
        raise ValueError(f"Announce at most {MAX_ANNOUNCED_FILES} feed files per batch")
    lines = salted_join(
        read_named_files(lake.spark, lake.bronze_root, names),
        feed_files,
        "name",
        "inner",
    ).drop("name")
    placeholder_lines = files.select(
        "object_key", F.lit(0).alias("line_no"), F.lit("").alias("line")
    )
    return union_by_name([lines, placeholder_lines])


def read_undeclared_fields(lake: Lake) -> DataFrame:
    """Return one row per record and undeclared field in the mirror tables, with the field's type and value."""
    empty_df = create_small_df(
        lake.spark,
        [],
        f"object_key string, line_no bigint, {NEW_FIELDS} {NEW_FIELDS_TYPE}",
    )
    fields = union_by_name(
        get_mirror_table(lake, feed)
        .read_or_empty(empty_df)
        .select(*LINE_KEY_COLUMNS, F.lit(name).alias("feed"), F.inline(NEW_FIELDS))
        for name, feed in FEEDS.items()
    )
    json_text = F.col("json")
    first_char = F.left("json", F.lit(1))
    is_string = first_char == '"'
    is_boolean = first_char.isin("t", "f")
    value_type = (
        F.when(is_string, "STRING")
        .when(is_boolean, "BOOLEAN")
        .when(first_char == "{", "OBJECT")
        .when(first_char == "[", "ARRAY")
    )
    unescaped = F.from_json(
        F.concat(F.lit("["), json_text, F.lit("]")), "array<string>"
    )[0]
    return fields.select(
        *LINE_KEY_COLUMNS,
        F.col("name").alias("field_name"),
        "feed",
        value_type.otherwise("NUMBER").alias("value_type"),
        F.when(is_string, unescaped).when(is_boolean, json_text).alias("text_value"),
        json_text.alias("json_value"),
    )


def _replace_files(
    table: Table, files: DataFrame, df: DataFrame, partitions: set[str]
) -> None:
    """Replace the stored rows of these files. In the common case that all files are new, append without rewriting."""
    keys = files.select("object_key")
    if (
        table.version.paths(partitions)
        and not salted_join(
            table.read(partitions), keys, "object_key", "inner"
        ).isEmpty()
    ):
        table.replace_keys(keys, df, partitions)
    elif partitions or not table.exists:
        table.append(df, partitions)


def _summarize_files(parsed: DataFrame) -> DataFrame:
    """Compute each file's counts, error types and field presence flags in one pass over its distinct lines."""
    presence_flags = {
        name: flag
        for feed in FEEDS.values()
        for name, flag in _dedup_field_presence(feed).items()
    }
    raw_id = F.coalesce(
        *[
            F.when(F.col("feed") == name, F.col("fields")[FEEDS[name].key])
            for name in FEEDS
        ]
    )
    # Wrap the id in a struct so that count_distinct counts null as a distinct value.
    record_id = F.when(
        F.col("fields").isNotNull(), F.struct(parse_value(raw_id, INTEGER))
    )
    return parsed.groupBy("object_key", "decoded_key", "feed").agg(
        F.count("fields").alias("record_count"),
        F.count(_error_type()).alias("bad_lines"),
        F.collect_set(_error_type()).alias("error_types"),
        F.count_distinct(record_id).alias("id_count"),
        *[F.bool_or(flag).alias(name) for name, flag in presence_flags.items()],
    )


def _get_file_outcomes(files: DataFrame) -> DataFrame:
    has_output = F.col("record_count") > 0
    is_deduplicated = reduce(
        or_,
        [
            (F.col("feed") == name) & _has_dedup_fields(feed)
            for name, feed in FEEDS.items()
        ],
    )
    return files.select(
        "object_key",
        "decoded_key",
        "feed",
        F.when(F.col("feed").isNull(), "IGNORED")
        .when(has_output, "WRITTEN")
        .otherwise("EMPTY")
        .alias("status"),
        "record_count",
        "bad_lines",
        F.when(is_deduplicated, F.col("id_count"))
        .otherwise(F.col("record_count"))
        .alias("rows_written"),
        F.when(has_output, paths.silver_key("decoded_key")).alias("silver_key"),
        F.when(has_output, paths.file_name("decoded_key")).alias("batch_id"),
    )


def get_merged_payments_table(lake: Lake) -> Table:
    """Return the silver table with one row per payment across the payments table and all feed files."""
    return PlainTable(
        lake.spark,
        f"{lake.silver_root}/payments_merged",
        partition_by_key_range(PAYMENTS.key),
    )


def upsert_payments(lake: Lake, updates: DataFrame) -> None:
    """Upsert mirror rows, or table rows with no `object_key`, into the merged payments table.

    Precedence is latest payment time, then feed rows over table rows, then the latest file and its earliest line.
    Candidate lines are tracked in a state table, so merging a file again does not double-count them.
    """
    lineage_schema = {"object_key": "string", "line_no": "bigint", "arrived_at": TIME}
    candidates = (
        union_by_name(
            [updates, create_small_df(lake.spark, [], to_ddl(lineage_schema))]
        )
        .withColumns({name: or_unknown(name) for name in PAYMENT_FEED.defaulted})
        .filter(PAYMENTS.is_usable())
        .select(*PAYMENTS.columns, *lineage_schema)
    )
    order = [
        *map(F.desc_nulls_last, ("payment_datetime", "arrived_at", "object_key")),
        "line_no",
    ]
    seen_lines = lake.state("merged_payment_lines", PAYMENTS.key)
    payments = get_merged_payments_table(lake)
    with cached(candidates):
        line_keys = candidates.select(PAYMENTS.key, *LINE_KEY_COLUMNS)
        partitions = seen_lines.merge(
            line_keys, lambda stored: stored.union(line_keys).distinct()
        )
        counts = (
            seen_lines.read(partitions)
            .groupBy(PAYMENTS.key)
            .agg(F.count("*").alias("candidate_count"))
        )
        stored = payments.read_or_empty(candidates, partitions).select(
            *candidates.columns
        )
        origin = F.when(F.col("object_key").isNull(), "TABLE").otherwise("FEED")
        latest = first_per_key(
            stored.union(candidates), [PAYMENTS.key], order
        ).withColumn("origin", origin)
        payments.rewrite(partitions, latest.join(counts, PAYMENTS.key))


def _rebuild_mirror(lake: Lake, tables: Tables, feed: Feed) -> DataFrame:
    with cached(
        cast_feed_records(feed, parse_feed_lines(tables.feed_lines(), feed))
    ) as records:
        return get_mirror_table(lake, feed).overwrite(
            deduplicate_per_file(feed, records)
        )


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per payment in each landed file, with UNKNOWN for a missing mode or currency."""
    df = _rebuild_mirror(
        Lake.scratch(spark), open_tables(spark, data_dir), PAYMENT_FEED
    )
    return df.drop("decoded_key", "arrived_at", NEW_FIELDS)


def silver_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per campaign in each landed file, by `updated_at` with `start_date` as fallback."""
    df = _rebuild_mirror(
        Lake.scratch(spark), open_tables(spark, data_dir), CAMPAIGN_FEED
    )
    return df.drop("decoded_key", "arrived_at", NEW_FIELDS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bad lines of all feed files and return them as stored."""
    with cached(
        bad_lines(
            parse_feed_lines(open_tables(spark, data_dir).feed_lines())
        ).distinct()
    ) as lines:
        return quarantine(lines, Lake.scratch(spark).errors_root)


def feed_merge_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payments from all landed files into the current payments, and return each row with its origin."""
    lake = Lake.scratch(spark)
    tables = open_tables(spark, data_dir)
    table_rows = get_latest_rows(
        PAYMENTS, tables.raw(PAYMENTS.name), *PAYMENTS.attributes
    )
    _, feed_rows = run_parallel(
        spark,
        table=lambda: upsert_payments(lake, table_rows),
        files=lambda: _rebuild_mirror(lake, tables, PAYMENT_FEED),
    )
    upsert_payments(lake, feed_rows)
    return (
        get_merged_payments_table(lake)
        .read()
        .select(*PAYMENTS.columns, "origin", "candidate_count")
    )
