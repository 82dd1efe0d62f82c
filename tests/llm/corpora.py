"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows

Doc = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "seniority",
    "variant",
    "digest",
    "size",
    "words",
    "votes",
    "_salt",
    "_place",
    "_carried0",
    "a.b",
]


def prose(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build exact and near duplicates, shared passages, null and duplicate IDs, and empty, long and unusual texts."""
    base_text = prose(200, 1)
    passage = prose(70, 2)
    long_text = prose(12_000, 3)
    return [
        (1, base_text),
        (2, base_text),
        (2, base_text),
        (3, replace_words(base_text, 2, 4)),
        (4, replace_words(base_text, 30, 5)),
        (5, base_text.replace(" ", " \t\n")),
        (6, base_text.upper()),
        (7, f"{prose(90, 6)} {passage} {prose(40, 7)}"),
        (8, f"{passage} {prose(120, 8)}"),
        (8, f"{prose(100, 9)} {passage}"),
        (10, None),
        (11, ""),
        (12, " \n "),
        (13, "\t"),
        (14, "two words"),
        (15, "TWO  words"),
        (16, "a" * 700),
        (17, "b" + "a" * 400 + "ab" * 60),
        (18, "日本語のテキスト🙂 é́ İK ß " * 6),
        (19, "€" + "日本語のテキスト🙂 é́ İK ß " * 3 + "旦"),
        (20, prose(60, 10)),
        (20, prose(60, 10)),
        (-5, f"{prose(80, 11)} {prose(80, 11)}"),
        (2**40, long_text),
        (2**40 + 1, f"{prose(30, 12)} {long_text[-900:]}"),
        (None, base_text),
        (None, prose(55, 13)),
        (None, f"{prose(55, 13)} more"),
        (None, None),
    ]


def age(doc_id: int | None) -> float:
    """Return the sort key for a document ID, ordering nulls last."""
    return float("inf") if doc_id is None else doc_id


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to exercise name collisions."""
    return (
        _create_docs_df(spark, docs)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_passed_through(result: pa.Table) -> None:
    assert result.column_names[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert set(collect_sorted_rows(result, *CONFLICTING_COLUMNS)) <= {
        tuple(CONFLICTING_COLUMNS)
    }


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort expected rows in the same order as `collect_sorted_rows` (nulls first)."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(
    corpus_dir: Path,
    docs: Sequence[Doc],
    labels: Sequence[tuple[int | None, int | None]] = (),
) -> str:
    """Write the `documents` and `labels` Parquet files and return their directory. Metadata columns include nulls."""
    metadata_columns = {
        "lang": pa.array(
            [None if i % 4 else "xx" for i in range(len(docs))], pa.string()
        ),
        "source": pa.array(
            [f"host{i % 3}" if i % 5 else None for i in range(len(docs))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in docs], pa.int64()
        ),
    }
    pq.write_table(
        pa.table(_to_arrow_columns(docs) | metadata_columns),
        corpus_dir / "documents.parquet",
    )
    label_rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def read_corpus(corpus_dir: str) -> list[Doc]:
    return collect_sorted_rows(
        pq.read_table(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
    )


def _to_arrow_columns(docs: Sequence[Doc]) -> dict[str, pa.Array]:
    return {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
    }


def _create_docs_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    return spark.createDataFrame(pa.table(_to_arrow_columns(docs)))
