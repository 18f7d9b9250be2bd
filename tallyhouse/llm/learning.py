"""Label preparation and logistic regression helpers shared by the two classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

MAX_BROADCAST_LABELS = 2_000_000
_NEWTON_STEPS = 50


def in_fold(num_folds: int, fold: int) -> Column:
    """Match rows in ``fold``, assigned by the CRC-32 of ``doc_id`` as text. Nulls never match."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-binary values and conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter("label IN (0, 1)")
    )
    return materialize(consistent_df.withColumn("label", F.col("label").cast("int")))


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for labelled documents, broadcasting small label tables."""
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return docs.select("doc_id", "text").join(labels, "doc_id").drop("doc_id")


def balanced_sample(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_per_class`` labels from each class."""
    positives, negatives = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (1, 0)
    )
    return positives.union(negatives)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimize the summed logistic loss plus ``l2_penalty / 2`` times the squared weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.linalg.norm(step) / 2)
        if np.linalg.norm(step) < 1e-9:
            break
    return weights
