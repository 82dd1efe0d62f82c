"""Deduplication of redelivered rows across micro-batches, with no limit on lateness."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from leadlake.runtime import cached
from leadlake.sources.table import Table


@contextmanager
def unseen(rows: DataFrame, seen: Table) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the distinct rows not yet in `seen` and their partitions, then append those rows to `seen`.

    `rows` must not contain nulls. Without a watermark, a state store could never evict entries, so the state is
    kept in a table and each batch reads only the partitions it touches. The table is updated last, so if the
    `with` block fails, the rows are still treated as new on retry.
    """
    partitions = seen.partitions_of(rows)
    with cached(
        rows.distinct().join(
            seen.read_or_empty(rows, partitions), rows.columns, "left_anti"
        )
    ) as new_df:
        yield new_df, partitions
        seen.append(new_df, partitions)
