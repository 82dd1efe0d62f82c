"""Document toxicity scoring. A `ToxicityModel` is fitted on a bounded sample and then applied to every row."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import make_batch_udf
from leadlake.llm.corpus import with_passthrough_columns, project, restore, text_bytes
from leadlake.llm.string_kernel import SubsequenceKernel
from leadlake.llm.toxicity_model import ToxicityModel, TrainingConfig, fit_model

_MODEL_PARAMS_DDL = "landmarks array<string>, coefficients array<float>, bias double, scaling array<double>"


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a sample, bounded by `training`, of the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    A labeled text may contain one or more sentences. All sentences in a clean text are treated as clean. In a
    multi-sentence toxic text, a sentence is treated as toxic if it contains a word that is significantly
    underrepresented in clean texts. Null labels and ids are ignored, an id with both labels is toxic, and duplicates
    count once. Without toxic examples, the model predicts everything as clean.
    """
    doc_labels = project(
        labels, doc_id=F.col("doc_id"), toxic=F.col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(training.texts_per_label)
        for label in (0, 1)
    )
    texts = project(docs, doc_id=F.col("doc_id"), text=text_bytes()).filter(
        F.length("text") <= training.longest_text
    )
    sample = (
        texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    sample = (
        sample.orderBy(F.xxhash64("text"), "toxic")
        .limit(2 * training.texts_per_label)
        .coalesce(1)
    )
    param_rows = sample.mapInArrow(
        partial(_fit, training=training), _MODEL_PARAMS_DDL
    ).collect()
    if not param_rows:
        return fit_model([], [])
    ((landmarks, coefficients, bias, scaling),) = param_rows
    return ToxicityModel(
        SubsequenceKernel(landmarks), np.array(coefficients, np.float32), bias, scaling
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column in [0, 1] and a `predicted` column, which is 1 when the score is at least 0.5.

    The score depends only on the text, which is never truncated. Null and empty texts score the same as an empty
    sentence. Each row is scored independently, regardless of its id or any duplicates. Other columns pass through.
    """
    return restore(
        _with_score(docs, model), docs, "score", predicted=_is_toxic().cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return restore(_with_score(docs, model).filter(~_is_toxic()), docs)


def _fit(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield one `_MODEL_PARAMS_DDL` row. Runs on an executor because it needs a few hundred MB."""
    rows = [
        (row["text"], row["toxic"]) for batch in batches for row in batch.to_pylist()
    ]
    model = fit_model(
        [text for text, _ in rows], [label for _, label in rows], training
    )
    yield pa.record_batch(
        {
            "landmarks": pa.array([model.kernel.landmarks], pa.list_(pa.string())),
            "coefficients": pa.array([model.coefficients], pa.list_(pa.float32())),
            "bias": [model.bias],
            "scaling": [model.scaling],
        }
    )


def _with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return with_passthrough_columns(
        docs,
        score=make_batch_udf(docs.sparkSession, model.score, "double")(text_bytes()),
    )


def _is_toxic() -> Column:
    return F.col("score") >= 0.5
