"""Pipeline from raw documents to training sequences: toxicity filtering, deduplication and sequence packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains `documents.parquet` and `labels.parquet`. All stages
except the last preserve the input columns, regardless of their names. Every stage processes the full text, treats null
text as empty, sorts null ids last, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm.chunk_dedup import drop_duplicate_passages
from leadlake.llm.exact_dedup import drop_exact_duplicates
from leadlake.llm.jaccard import SimilarityConfig, drop_near_duplicates
from leadlake.llm.packing import pack_sequences
from leadlake.llm.queries import (
    SEQUENCE_COSTS,
    read_documents,
    read_training_labels,
    load_training_tokenizer,
)
from leadlake.llm.tokens import count_tokens
from leadlake.llm.toxicity import drop_toxic, train_toxicity
from leadlake.runtime import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`.

    Empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs,
        train_toxicity(
            read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
        ),
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id.

    Exactly one row is kept per text, even for tied ids, duplicate rows or empty texts.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents that this leaves empty.

    Documents with the same id are not deduplicated against each other.
    """
    return drop_duplicate_passages(docs, length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into training sequences. A text with no tokens yields one piece with no bin."""
    return pack_sequences(count_tokens(docs, load_training_tokenizer()), SEQUENCE_COSTS)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
