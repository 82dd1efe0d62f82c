"""Pack documents into variable-length training sequences using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are placed longest first, each into the open bin with the tightest fit, regardless of bin
capacity. If none fits, a new bin is opened with the lowest cost per token. Finally, each bin is resized to the cheapest
capacity that holds its contents (based on Friesen and Langston, "Variable sized bin packing", 1986).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.corpus import project, seniority
from leadlake.operators.joins import salted_join
from leadlake.runtime import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens"]
_PACKED_DDL = ", ".join(
    f"{name} bigint"
    for name in [*_PIECE_COLUMNS, "bin_id", "bin_offset", "bin_tokens", "capacity"]
)


def sequence_costs(
    lengths: Iterable[int], overhead: float = 64, attention_crossover: int = 65_536
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: a fixed overhead, a linear term and a quadratic attention
    term. The linear and attention terms are equal at a length of `attention_crossover`.
    """
    return {
        length: overhead + length + length**2 / attention_crossover
        for length in lengths
    }


def pack_sequences(
    docs: DataFrame, costs: Mapping[int, float], pool_pieces: int = 20_000
) -> DataFrame:
    """Assign all tokens of the documents (`doc_id`, `n_tokens`) to bins. `costs` maps each allowed length to its cost.

    Returns one row per document `piece`, with its `token_start` and `n_tokens` in the document, its `bin_id` and
    `bin_offset`, and the bin's `bin_tokens` and `capacity`. Pieces are hash-partitioned into pools of about
    `pool_pieces`, which are packed in parallel. Each pool is a representative sample of the piece lengths, so the loss
    in packing efficiency is small.

    A document with a zero, null or negative token count produces one empty piece with null bin columns. Pieces of
    equal length are placed in ID order. Rows with duplicate IDs, including null, are all packed; the layout depends on
    input partitioning only when such rows exist. Other columns are ignored.
    """
    if not costs or min(costs) < 1 or pool_pieces < 1:
        raise ValueError("Need at least one length, and positive lengths and pools")
    pieces = materialize(
        _split_into_pieces(docs, max(costs)).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    non_empty = pieces.filter("n_tokens > 0")
    n_pools = non_empty.count() // pool_pieces + 1
    duplicate_keys = (
        non_empty.groupBy("seniority", "piece")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    pool_hash = F.xxhash64(
        "seniority", "piece", F.when(F.col("uses").isNotNull(), F.col("row_no"))
    )
    pooled = salted_join(non_empty, duplicate_keys, ["seniority", "piece"]).select(
        *_PIECE_COLUMNS, F.pmod(pool_hash, F.lit(n_pools)).alias("pool")
    )
    packed = pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, costs), _PACKED_DDL
    )
    return packed.unionByName(
        pieces.filter("n_tokens = 0").select(*_PIECE_COLUMNS), allowMissingColumns=True
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order. Return each piece's bin ID and offset, and each bin's token count."""
    bin_ids, offsets, bin_tokens = [], [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    unallocated_tokens = sum(sizes)
    for size in sizes:
        best_index = bisect_left(free_spaces, size)
        if best_index < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        else:
            free_space = _cheapest_capacity(
                costs, size, expected=max(size, unallocated_tokens)
            )
            bin_id = len(bin_tokens)
            unallocated_tokens -= free_space
            bin_tokens.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_tokens[bin_id])
        bin_tokens[bin_id] += size
        if free_space > size:
            if not bins_by_free_space[free_space - size]:
                insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets, bin_tokens


def _cheapest_capacity(costs: Mapping[int, float], size: int, expected: int) -> int:
    """Return the capacity that fits `size` at the lowest cost per token, given `expected` tokens to fill it."""
    candidates = [length for length in sorted(costs) if length >= size]
    return min(candidates, key=lambda length: costs[length] / min(length, expected))


def _split_into_pieces(docs: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    df = project(
        docs,
        doc_id=F.col("doc_id").cast("bigint"),
        seniority=seniority(),
        total=total_tokens,
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = df.select("*", F.posexplode(starts).alias("piece", "token_start"))
    size = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    return pieces.withColumns(
        {"piece": F.col("piece").cast("bigint"), "n_tokens": size}
    ).drop("total")


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pool = pool.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    bin_ids, offsets, bin_tokens = best_fit(pool["n_tokens"].to_pylist(), costs)
    capacities = [
        _cheapest_capacity(costs, n_tokens, expected=n_tokens)
        for n_tokens in bin_tokens
    ]
    bin_columns = {
        "bin_id": (pool["pool"][0].as_py() << 32) + np.array(bin_ids),
        "bin_offset": offsets,
        "bin_tokens": np.take(bin_tokens, bin_ids),
        "capacity": np.take(capacities, bin_ids),
    }
    return pa.table({name: pool[name] for name in _PIECE_COLUMNS} | bin_columns)
