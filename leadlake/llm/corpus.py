"""Shared helpers for reading document columns, preserving passthrough columns and joining results back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.joins import salted_join
from leadlake.runtime import shuffle_tasks

MAX_ID = 2**63 - 1
ROW_KEY = ["seniority", "variant"]


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    return text_or_empty(text).cast("binary")


def seniority() -> Column:
    """Return `doc_id` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID))


def row_key_columns() -> dict[str, Column]:
    """Return the `ROW_KEY` expressions. `variant` is a hash used only to distinguish texts that share an id."""
    return {"seniority": seniority(), "variant": F.xxhash64(text_bytes())}


def project(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given expressions, aliased to their keyword names."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def with_passthrough_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns and give the input columns temporary names to avoid collisions. See `restore`."""
    return docs.select("*", *columns.values()).toDF(*_passthrough_names(docs), *columns)


def passthrough_column(docs: DataFrame, name: str) -> Column:
    """Return the passthrough column that corresponds to column `name` of `docs`."""
    return F.col(
        _passthrough_names(docs)[
            [column.lower() for column in docs.columns].index(name)
        ]
    )


def restore(
    df: DataFrame, docs: DataFrame, *names: str, **columns: Column
) -> DataFrame:
    """Restore the columns of `docs` from `df` and add the result columns, replacing any with the same name."""
    result_cols = {name: F.col(name) for name in names} | columns
    selected = []
    for temp_name, name in zip(_passthrough_names(docs), docs.columns):
        if name.lower() not in result_cols:
            selected.append((name, F.col(temp_name)))
        elif name.lower() not in dict(selected):
            selected.append((name.lower(), result_cols[name.lower()]))
    selected += [
        (name, expr) for name, expr in result_cols.items() if name not in dict(selected)
    ]
    return df.select(*[expr for _, expr in selected]).toDF(
        *[name for name, _ in selected]
    )


def deduplicate_rows(df: DataFrame, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per id-and-text key, choosing the first by the JSON of its non-text passthrough columns.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows do not cause skew.
    """
    tiebreak_cols = [
        temp_name
        for temp_name, name in zip(_passthrough_names(docs), docs.columns)
        if name.lower() != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.to_json(F.struct(*tiebreak_cols)))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _passthrough_names(docs: DataFrame) -> list[str]:
    return [f"_carried{position}" for position in range(len(docs.columns))]


def join_groups_salted(
    df: DataFrame, groups: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    """Join each row to its group's columns, salting the join key so large groups do not skew partitions.

    `salt` distributes a group's rows across buckets, and its single row in `groups` is replicated to each bucket used.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt), F.lit(shuffle_tasks(df.sparkSession)))
    )
    salted_groups = salted_join(
        salted_df.select(*on, "_salt").distinct(), groups, on, "inner"
    )
    return salted_df.join(salted_groups, [*on, "_salt"]).drop("_salt")


def assign_ordered_ids(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Globally sort rows by their unique `keys` and assign increasing, but not consecutive, ids."""
    return df.orderBy(*keys).withColumn(id_column, F.monotonically_increasing_id())
