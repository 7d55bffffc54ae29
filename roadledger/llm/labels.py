"""Labelled documents to learn from, and a small logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import settled, whole_text

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """The fold of a document by the CRC of its id; fold 0 is held out from all learning."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents to learn from, drawn at random: ``text``, ``label``, ``fold``.

    None is held out. The draw is by a hash of the id, so it repeats.
    """
    drawn = (labels.where(fold() != 0).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .select(F.col("doc_id").alias("drawn_id"), F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("drawn_id"), "drawn_id", "label").limit(limit))
    return settled(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn_id"))
                   .select("text", "label", fold().alias("fold")))


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (the last one the constant) of a logistic regression, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = probability(x @ weights)
        gradient = x.T @ (p - labels) + ridge @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(weights)), gradient)
    return weights
