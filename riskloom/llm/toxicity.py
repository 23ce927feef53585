"""Scores document toxicity by running a recurrent network over every window of the text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from riskloom.llm import window_classifier
from riskloom.llm.blocks import blocks
from riskloom.llm.documents import (
    ID,
    KEY,
    TEXT,
    bounded_sample,
    doc_id_from_key,
    select_keyed_text,
)
from riskloom.llm.recurrent import sigmoid
from riskloom.llm.window_classifier import TrainingSchedule, WindowClassifier
from riskloom.session import checkpoint


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_documents: int = 10_000,
    max_fit_bytes: int = 24 << 20,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> WindowClassifier:
    """Train a classifier on the documents whose `doc_id` has `toxic` set to 0 or 1 in `labels`.

    Training uses a hash-based stratified sample of whole texts, with each class limited to half of
    `max_fit_documents` and `max_fit_bytes`. The bias is then corrected for the true class priors.
    Other labels and null ids are ignored, rows are deduplicated, and an id with conflicting labels
    is treated as toxic. If there are no toxic examples, all scores are close to 0.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy(ID).agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    doc_sizes = select_keyed_text(docs).select(
        KEY, doc_id_from_key(), octet_length(TEXT).alias("n_bytes")
    )
    labelled = checkpoint(doc_sizes.join(valid_labels, ID).drop(ID).distinct())
    clean_keys, toxic_keys = (
        _sample_training_keys(
            labelled.filter(col("label") == label),
            max_fit_documents // 2,
            max_fit_bytes // 2,
        )
        for label in (0, 1)
    )
    sample = (
        select_keyed_text(docs)
        .join(broadcast(clean_keys.union(toxic_keys)), KEY)
        .select(xxhash64(KEY).alias("draw"), TEXT, "label")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    texts = sample[TEXT].combine_chunks()
    model = window_classifier.fit(texts, sample["label"].to_numpy(), schedule)
    label_counts = dict(labelled.groupBy("label").count().collect())
    model.weights["bias"] += math.log(
        (label_counts.get(1, 0) + 0.001) / (label_counts.get(0, 0) + 1)
    )
    return model


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return each row's `doc_id` and `score`, the highest toxicity probability across its windows.

    Scores depend only on the text and require no shuffle. A text with no words scores 0.
    """
    # Safe to broadcast: the sample size bounds the vocabulary, and all other weights are fixed-size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = WindowClassifier(*broadcast_model.value)
        for block in blocks(batches, TEXT):
            scores = sigmoid(classifier.log_odds(block[TEXT]))
            yield pa.record_batch({ID: block[ID], "score": scores})

    return (
        select_keyed_text(docs)
        .select(doc_id_from_key(), TEXT)
        .mapInArrow(score_partition, f"{ID} bigint, score double")
    )


def _sample_training_keys(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample document keys and labels in hash order, up to `max_documents` and `max_bytes`."""
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy(xxhash64(KEY))
    )
    sample = bounded_sample(labelled.filter(col("n_bytes") <= max_bytes), max_documents)
    return (
        sample.withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= max_bytes)
        .select(KEY, "label")
    )
