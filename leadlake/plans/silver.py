"""Silver tables: one cleaned row per key, in local time, with lineage.

Each row is converted to local time and timestamped once, at ingestion (`prepare_valid_rows`). Deduplication and
cleaning always start from raw values, so they are safe to repeat. Any sequence of merges therefore produces the
same table as a full rebuild, and merging a batch is idempotent.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import entities
from leadlake.entities import Entity
from leadlake.functions.columns import column
from leadlake.functions.text import (
    known_activity_type,
    or_unknown,
    proper_name,
    standard_email,
)
from leadlake.functions.times import timestamp_ntz_lit, to_local, utc_now
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import first_per_key, union_by_name
from leadlake.runtime import cached
from leadlake.sources.lake import (
    RAW_COLUMN_PREFIX,
    Lake,
    open_tables,
    restore_raw_values,
)
from leadlake.sources.table import CHANGE_SIGN_COLUMN, Table
from leadlake.sources.tables import to_local_time

Cleaner = Callable[[str], Column]

INGESTED_AT_COLUMN = "ingested_datetime"
_IS_STORED_COLUMN = "_stored"
# At or above this ratio of batch rows to stored rows, sorting everything is cheaper than filtering by key twice.
BULK_LOAD_RATIO = 0.25


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one entity. A rule is skipped until its column appears in a load.

    Attributes:
        cleaners: Maps each column to the function that cleans it.
        derived: Maps each derived column to its source column and transform function.
        repeats_of: A parent id column that should be unique. All but the earliest row per id are flagged.
    """

    cleaners: Mapping[str, Cleaner] = field(default_factory=dict)
    derived: Mapping[str, tuple[str, Cleaner]] = field(default_factory=dict)
    repeats_of: str | None = None

    @property
    def flags(self) -> list[str]:
        return [f"{self.repeats_of}_discrepancy"] if self.repeats_of else []


CLEANING_RULES = {
    "users": CleaningRules(
        cleaners={"email": standard_email},
        derived={"proper_name": ("name", proper_name)},
    ),
    "counselors": CleaningRules(),
    "opportunities": CleaningRules(),
    "lead_status_history": CleaningRules(),
    "activities": CleaningRules(cleaners={"activity_type": known_activity_type}),
    "calls": CleaningRules(),
    "sessions": CleaningRules(),
    "session_attendance": CleaningRules(),
    "refunds": CleaningRules(repeats_of="payment_id"),
    "payments": CleaningRules(
        cleaners=dict.fromkeys(entities.PAYMENT_FEED.defaulted, or_unknown)
    ),
    # The lineage column is named `source`, so the campaign's own source is preserved as `campaign_source`.
    "campaigns": CleaningRules(derived={"campaign_source": ("source", F.col)}),
}


def require_key_and_version(entity: Entity, df: DataFrame) -> None:
    """Raise if the key or version column is missing. A merge needs both; all other columns are optional."""
    if missing := {entity.key, entity.version} - set(df.columns):
        raise ValueError(f"A load of {entity.name} lacks {', '.join(sorted(missing))}")


def prepare_valid_rows(
    entity: Entity, df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Filter to valid rows, convert them to local time and add the ingestion timestamp. `now` is given in UTC."""
    valid_df = to_local_time(entity, df.filter(entity.is_usable()))
    return valid_df.withColumn(
        INGESTED_AT_COLUMN, to_local(timestamp_ntz_lit(now or utc_now()))
    )


def build_silver_rows(entity: Entity, valid_df: DataFrame) -> DataFrame:
    """Build a full silver table from the output of `prepare_valid_rows`."""
    df = _deduplicate_and_clean(entity, valid_df)
    parent_key = CLEANING_RULES[entity.name].repeats_of
    return (
        flag_repeats_per_parent(entity, df, parent_key)
        if parent_key in df.columns
        else df
    )


def _deduplicate_and_clean(entity: Entity, df: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per key and clean it. Ties go to the stored row (`_IS_STORED_COLUMN`)."""
    rules = CLEANING_RULES[entity.name]
    input_cols = df.columns
    declared = [
        name
        for name in entity.precedence(entity.extracted_columns)
        if name in input_cols
    ]
    undeclared = sorted(
        set(input_cols)
        - {*entity.extracted_columns, INGESTED_AT_COLUMN, _IS_STORED_COLUMN}
    )
    order = [
        column(name).desc_nulls_last()
        for name in (*declared, *undeclared, _IS_STORED_COLUMN)
        if name in input_cols
    ]
    output_exprs = {
        **{
            name: clean(name)
            for name, clean in rules.cleaners.items()
            if name in input_cols
        },
        **{
            name: derive(source_col)
            for name, (source_col, derive) in rules.derived.items()
            if source_col in input_cols
        },
        "source": F.lit(entity.source),
        "batch_id": F.col("run_id"),
    }
    raw_exprs = {
        RAW_COLUMN_PREFIX + name: F.col(name)
        for name in output_exprs
        if name in input_cols
    }
    return first_per_key(df, [entity.key], order).withColumns(output_exprs | raw_exprs)


def flag_repeats_per_parent(
    entity: Entity, df: DataFrame, parent_key: str
) -> DataFrame:
    """Flag each parent's earliest row NO and the rest YES. Null timestamps sort first; null parents form one group.

    The earliest row is found by aggregation and joined back on its primary key, which avoids skew on the parent key.
    """
    earliest_key = F.min(F.struct(entity.version, entity.key))[entity.key]
    earliest_df = (
        df.groupBy(parent_key)
        .agg(earliest_key.alias(entity.key))
        .select(entity.key, F.lit("NO").alias("_flag"))
    )
    flagged_df = df.join(earliest_df, entity.key, "left")
    return flagged_df.withColumn(
        f"{parent_key}_discrepancy", F.coalesce("_flag", F.lit("YES"))
    ).drop("_flag")


def merge_into_silver(
    table: Table,
    entity: Entity,
    df: DataFrame,
    now: datetime | None = None,
    sizes: Mapping[str, int] | None = None,
) -> None:
    """Upsert extracted rows, matching columns by name. Nothing is deleted.

    The batch is merged only with the affected partitions; `sizes` gives its valid row count per partition, if known.
    Only key ranges with inserts or updates are rewritten, and a batch with neither commits nothing. A bulk load is
    sorted together with those ranges, or with all ranges if duplicates are flagged across them, and written in one
    pass. A smaller batch is sorted only with the stored rows that match its keys.
    """
    require_key_and_version(entity, df)
    batch_df = prepare_valid_rows(entity, df, now)
    sizes = table.sizes_of(batch_df) if sizes is None else sizes
    partitions = list(sizes)
    if not table.exists:
        table.rewrite(partitions, build_silver_rows(entity, batch_df))
        return
    stored_df = table.read(partitions)
    parent_key = CLEANING_RULES[entity.name].repeats_of
    flags = F.concat_ws(
        ",",
        *[
            name
            for name in CLEANING_RULES[entity.name].flags
            if name in stored_df.columns
        ],
    )

    def merge_batch_with(target_df: DataFrame) -> DataFrame:
        """Union and deduplicate. `_IS_STORED_COLUMN` is null for batch rows and holds the old flags for stored rows."""
        return _deduplicate_and_clean(
            entity,
            union_by_name(
                [
                    _revert_cleaning(
                        entity, target_df.withColumn(_IS_STORED_COLUMN, flags)
                    ),
                    batch_df,
                ]
            ),
        )

    bulk_partitions, bulk_target_df = (
        ({*partitions, *table.version.folders}, table.read())
        if parent_key
        else (partitions, stored_df)
    )
    merged_df = merge_batch_with(bulk_target_df)
    if parent_key in merged_df.columns:
        merged_df = flag_repeats_per_parent(entity, merged_df, parent_key)
    # A single pass needs an unchanged schema: it would otherwise clean a new column in rows that never had it.
    schema_unchanged = set(merged_df.columns) == {*stored_df.columns, _IS_STORED_COLUMN}
    if (
        sizes
        and schema_unchanged
        and sum(sizes.values()) >= BULK_LOAD_RATIO * bulk_target_df.count()
    ):
        is_changed = ~flags.eqNullSafe(F.col(_IS_STORED_COLUMN))
        table.revise(
            bulk_partitions,
            merged_df.select(
                *map(column, stored_df.columns), is_changed.alias("_differs")
            ),
            "_differs",
        )
        return
    deduplicated_df = merge_batch_with(
        stored_df.join(batch_df.select(entity.key).distinct(), entity.key, "left_semi")
    )
    with ExitStack() as caches:
        changed_df = caches.enter_context(
            cached(
                deduplicated_df.filter(F.isnull(_IS_STORED_COLUMN)).drop(
                    _IS_STORED_COLUMN
                )
            )
        )
        if parent_key in changed_df.columns:
            changed_df = caches.enter_context(
                cached(
                    _recompute_repeat_flags(
                        entity, parent_key, table, stored_df, changed_df
                    )
                )
            )
        table.replace_keys(changed_df.select(entity.key), changed_df)


def upsert_with_actions(table: Table, entity: Entity, df: DataFrame) -> DataFrame:
    """Run `merge_into_silver` and return each stored row with its merge action: INSERTED, UPDATED or KEPT."""
    previous_version = table.version.number
    merge_into_silver(table, entity, df)
    changes_df = (
        table.changed_since(previous_version, [entity.key, INGESTED_AT_COLUMN])
        .groupBy(entity.key)
        .agg(F.sum(CHANGE_SIGN_COLUMN).alias(CHANGE_SIGN_COLUMN))
    )
    action = (
        F.when(F.col(CHANGE_SIGN_COLUMN) == 1, "INSERTED")
        .when(F.col(CHANGE_SIGN_COLUMN) == 0, "UPDATED")
        .otherwise("KEPT")
    )
    merged_df = table.read().join(changes_df, entity.key, "left")
    return merged_df.select(*entity.columns, "run_id", action.alias("merge_action"))


def read_published(lake: Lake, entity: Entity) -> DataFrame:
    """Read the public columns of a silver table. Columns that have not appeared in any load are null."""
    rules = CLEANING_RULES[entity.name]
    table = lake.silver(entity.name)
    names = []
    for name in entity.columns:
        names += [
            name,
            *[
                derived
                for derived, (source_col, _) in rules.derived.items()
                if source_col == name
            ],
        ]
    names = [
        *[name for name in names if name != "source"],
        *rules.flags,
        "run_id",
        INGESTED_AT_COLUMN,
        "source",
        "batch_id",
    ]
    if table.exists and set(names) <= set((stored_df := table.read()).columns):
        return stored_df.select(*names)
    empty_df = build_silver_rows(
        entity, prepare_valid_rows(entity, lake.no_rows(entity))
    )
    return union_by_name([empty_df, table.read_or_empty(empty_df)]).select(*names)


def _revert_cleaning(entity: Entity, stored_df: DataFrame) -> DataFrame:
    rules = CLEANING_RULES[entity.name]
    added_cols = [*rules.derived, *rules.flags, "source", "batch_id"]
    return restore_raw_values(stored_df).drop(
        *[
            name
            for name in added_cols
            if RAW_COLUMN_PREFIX + name not in stored_df.columns
        ]
    )


def _recompute_repeat_flags(
    entity: Entity, parent_key: str, table: Table, target_df: DataFrame, won: DataFrame
) -> DataFrame:
    """Return the upserted rows (`won`) with their flags, plus any stored rows whose flag changes as a result.

    The scan is limited to the min/max range of the old and new parent ids, so Parquet statistics skip most files.
    """
    (flag_col,) = CLEANING_RULES[entity.name].flags
    empty_df = won.limit(0).withColumn(flag_col, F.lit(None).cast("string"))
    stored_df, target_df = (
        union_by_name([df, empty_df]) for df in (table.read(), target_df)
    )
    replaced_df = target_df.join(won, entity.key, "left_semi")
    parents_df = won.select(parent_key).union(replaced_df.select(parent_key))
    min_id, max_id = parents_df.agg(F.min(parent_key), F.max(parent_key)).first()
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(parent_key).alias("_family")
    candidates_df = stored_df.filter(
        F.col(parent_key).between(min_id, max_id) | F.isnull(parent_key)
    ).select("*", join_key)
    siblings_df = salted_join(
        candidates_df, parents_df.select(join_key).distinct(), "_family", "left_semi"
    ).drop("_family")
    unchanged_df = siblings_df.join(won, entity.key, "left_anti").withColumnRenamed(
        flag_col, "_stored_flag"
    )
    flagged_df = flag_repeats_per_parent(
        entity, union_by_name([unchanged_df, won]), parent_key
    )
    return flagged_df.filter(~F.col(flag_col).eqNullSafe(F.col("_stored_flag"))).drop(
        "_stored_flag"
    )


def _rebuild(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lake.scratch(spark)
    raw_df = open_tables(spark, data_dir).raw(entity.name)
    lake.silver(entity.name).overwrite(
        build_silver_rows(entity, prepare_valid_rows(entity, raw_df))
    )
    return read_published(lake, entity)


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per user, with a normalized email and a proper-case name. Undated rows are dropped."""
    return _rebuild(spark, data_dir, entities.USERS)


def silver_counselors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per counselor. Names keep their case and whitespace."""
    return _rebuild(spark, data_dir, entities.COUNSELORS)


def silver_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per lead. Nulls are never filled from older versions."""
    return _rebuild(spark, data_dir, entities.OPPORTUNITIES)


def silver_lead_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per stage change, regardless of status."""
    return _rebuild(spark, data_dir, entities.LEAD_STATUS_HISTORY)


def silver_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate activities across full loads. Any type other than the four known ones becomes OTHERS."""
    return _rebuild(spark, data_dir, entities.ACTIVITIES)


def silver_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls across full loads, keeping calls that are missing from later loads."""
    return _rebuild(spark, data_dir, entities.CALLS)


def silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mentor sessions across full loads."""
    return _rebuild(spark, data_dir, entities.SESSIONS)


def silver_session_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per session booking. An unknown flag stays null."""
    return _rebuild(spark, data_dir, entities.SESSION_ATTENDANCE)


def silver_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per refund, with `payment_id_discrepancy` YES on every refund after a payment's first."""
    return _rebuild(spark, data_dir, entities.REFUNDS)
