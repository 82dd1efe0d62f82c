import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlake.llm import queries
from leadlake.llm.packing import best_fit, pack_sequences
from leadlake.llm.tokens import get_tokenizer_path
from leadlake.runtime import create_small_df
from tests.llm.corpora import read_corpus
from tests.support import collect_sorted_rows

COSTS = {4: 6.0, 10: 10.0, 20: 25.0}


def create_lengths_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, n_tokens bigint").withColumns(
        {"pool": F.lit(1), "piece": F.lit(2)}
    )


def assert_valid_packing(result, token_counts, costs):
    """Assert that each token is packed once and bins have no gaps and minimal capacity. Return bin utilization."""
    packed_counts, bins = Counter(), defaultdict(list)
    for row in result.to_pylist():
        packed_counts[row["doc_id"]] += row["n_tokens"]
        assert row["token_start"] == row["piece"] * max(costs)
        assert (row["bin_id"] is None) == (row["n_tokens"] == 0)
        if row["n_tokens"]:
            bins[row["bin_id"], row["bin_tokens"], row["capacity"]].append(
                (row["bin_offset"], row["n_tokens"])
            )
    assert dict(packed_counts) == dict(token_counts)
    assert len({bin_id for bin_id, _, _ in bins}) == len(bins)
    for (_, bin_tokens, capacity), segments in bins.items():
        segments.sort()
        assert [0, *map(sum, segments)] == [
            *[offset for offset, _ in segments],
            bin_tokens,
        ]
        assert capacity == min(length for length in costs if length >= bin_tokens)
    return (
        packed_counts.total() / sum(capacity for _, _, capacity in bins) if bins else 1
    )


@given(st.lists(st.integers(1, 10)))
def test_single_capacity_matches_standard_best_fit(sizes):
    bin_loads = []
    for size in sizes:
        candidates = [load for load in bin_loads if load + size <= 10]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += size
        else:
            bin_loads.append(size)
    assert sorted(best_fit(sizes, {10: 1.0})[2]) == sorted(bin_loads)


def test_selects_lowest_cost_capacity_and_shrinks_bins_to_fit(spark):
    lengths_df = create_lengths_df(spark, [(1, 37), (2, 7), (3, 7), (4, 4), (5, 3)])
    assert collect_sorted_rows(
        pack_sequences(lengths_df, COSTS),
        "doc_id",
        "piece",
        "n_tokens",
        "bin_id",
        "bin_offset",
        "capacity",
    ) == [
        (1, 0, 20, 0, 0, 20),
        (1, 1, 17, 1, 0, 20),
        (2, 0, 7, 2, 0, 10),
        (3, 0, 7, 3, 0, 10),
        (4, 0, 4, 4, 0, 4),
        (5, 0, 3, 3, 7, 10),
    ]
    one_per_bin_df = create_lengths_df(spark, [(doc_id, 6) for doc_id in range(4)])
    assert (
        collect_sorted_rows(
            pack_sequences(one_per_bin_df, {6: 9.0, 10: 10.0}), "capacity"
        )
        == [(6,)] * 4
    )


def test_packs_nulls_and_duplicate_rows_efficiently_across_pools(spark):
    rng = random.Random(1)
    rows = (
        [(doc_id, rng.randint(1, 45)) for doc_id in range(600)]
        + [(None, 3)] * 300
        + [(700, None), (701, -1)]
    )
    token_counts = Counter()
    for doc_id, count in rows:
        token_counts[doc_id] += max(count or 0, 0)
    result = pack_sequences(
        create_lengths_df(spark, rows), COSTS, pool_pieces=200
    ).toArrow()
    assert assert_valid_packing(result, token_counts, COSTS) > 0.95
    assert (
        len(
            {
                bin_id >> 32
                for doc_id, bin_id in collect_sorted_rows(result, "doc_id", "bin_id")
                if doc_id is None
            }
        )
        > 4
    )


def test_query_packs_all_tokens(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    token_counts = Counter()
    for doc_id, text in read_corpus(corpus):
        token_counts[doc_id] += len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )
    assert (
        assert_valid_packing(
            queries.best_fit_packing(spark, corpus).toArrow(),
            token_counts,
            queries.SEQUENCE_COSTS,
        )
        > 0.97
    )
