"""Each operator with its production settings, on the whole table `documents.parquet` of a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.bpe import Vocabulary, decode_ids, encode_texts
from leadlake.llm.chunk_dedup import remove_duplicate_chunks
from leadlake.llm.exact_dedup import find_exact_duplicates, normalized_text
from leadlake.llm.jaccard import SimilarityConfig, find_similar_groups
from leadlake.llm.license_templates import FAMILY_NAMES
from leadlake.llm.licenses import scan_licenses
from leadlake.llm.packing import pack_sequences, sequence_costs
from leadlake.llm.quality import evaluate_quality
from leadlake.llm.records import read_records, write_records
from leadlake.llm.suffix_dedup import remove_duplicate_substrings
from leadlake.llm.tokens import PretrainedTokenizer, count_tokens, get_tokenizer_path
from leadlake.llm.toxicity import score_toxicity, train_toxicity
from leadlake.runtime import new_work_folder

EOS_TOKEN_ID = 2
SEQUENCE_COSTS = sequence_costs([512, 1024, 2048, 4096, 8192])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())


def load_training_tokenizer() -> PretrainedTokenizer:
    """Load the tokenizer used to write records and compute sequence lengths."""
    return PretrainedTokenizer(get_tokenizer_path("word_bpe_49k.json"), by_word=True)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and return per-document removal stats."""
    deduped = remove_duplicate_substrings(read_documents(spark, data_dir), min_bytes=50)
    return deduped.select(
        "doc_id",
        *_removal_stats("kept_bytes"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The base columns cover only the MIT, Apache and GPL family names."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda m: m["template"] < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records to the shared folder, then read back and summarize each record."""
    folder = new_work_folder(spark, "records")
    write_records(
        read_documents(spark, data_dir), folder, load_training_tokenizer(), EOS_TOKEN_ID
    )
    return read_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates after whitespace normalization."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens and return the bin assignments."""
    return pack_sequences(
        count_tokens(read_documents(spark, data_dir), load_training_tokenizer()),
        SEQUENCE_COSTS,
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level filters."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    doc_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *doc_cols, "host", "host_docs", "host_rate", "host_rejected"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    groups = find_similar_groups(
        read_documents(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token IDs and decoded text."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return decode_ids(
        encode_texts(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that occur in earlier documents and return the remaining text, removed spans and removal stats."""
    deduped = remove_duplicate_chunks(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        *_removal_stats("kept_text"),
        F.col("kept_text").alias("text"),
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def _removal_stats(deduped_col: str) -> list[Column]:
    return [
        (F.octet_length(deduped_col) + F.col("n_removed")).alias("n_bytes"),
        F.col("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
    ]
