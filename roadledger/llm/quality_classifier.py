"""Score texts for quality, learning from good examples and unlabelled text only."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import settled, whole_text
from roadledger.llm.labels import fold, labelled_sample, probability

SYMBOLS, MARKS, ENDS = "#*$%&|<>{}[]=_^~@\\", "!?", ".,;:"


def share(count: float, of: float) -> float:
    return count / of if of else 0.0


def measures(text: str) -> list[float]:
    """What a text looks like, whatever its language: repetition, symbols, case, words and lines."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n, chars, seen = len(words), max(1, len(text)), Counter(words)
    pairs = set(zip(words, words[1:]))
    letters = sum(map(len, words))
    return [
        np.log1p(n), share(letters, n) / 10, share(sum(len(w) ** 2 for w in words), letters) / 10,
        1 - share(len(seen), n), 1 - share(len(pairs), n - 1), share(max(seen.values(), default=0), n),
        share(sum(a == b for a, b in zip(words, words[1:])), n - 1),
        share(sum(map(text.count, SYMBOLS)), n), share(sum(map(text.count, MARKS)), n), share(sum(map(text.count, ENDS)), n),
        share(sum(map(str.isupper, words)), n), share(sum(map(str.istitle, words)), n), share(sum(map(text.count, "0123456789")), chars),
        1 - share(len(set(lines)), len(lines)), share(len(lines), n), float(n == 0),
    ]


def features(texts: list[str]) -> np.ndarray:
    """The measures, and each again on a scale that tells small values apart."""
    rows = np.array([measures(text) for text in texts], float).reshape(len(texts), -1)
    return np.hstack([rows, np.log(rows + 0.01)])


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03,
                            penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last one the constant) that minimise the non-negative unbiased risk.

    ``prior`` is the share of positives in the unlabelled rows. Their risk as
    negatives, less what their hidden positives add to it, estimates the risk on true
    negatives. That can't be below zero, so where it is, the step undoes it. The
    loss is logistic, which makes the outputs probabilities.
    """
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    weights, mean, square = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        on_p, on_u = p @ weights, u @ weights
        negative_risk = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        negative = u.T @ probability(on_u) / len(u) - prior * (p.T @ probability(on_p)) / len(p)
        gradient = -prior * (p.T @ probability(-on_p)) / len(p) + negative if negative_risk >= 0 else -negative
        gradient = gradient + penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, max_positive: int = 10_000, max_unlabelled: int = 10_000) -> DataFrame:
    """How likely each whole text is of good quality: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A logistic model over the text's measures is fitted to trusted good documents
    and to documents taken as they come; no document is used as a bad example. The
    share of good ones among the latter is estimated from all labels. ``predicted``
    is 1 from 0.3 on.

    Fitting takes random draws of at most ``max_positive`` and ``max_unlabelled``
    documents outside the held-out fold. All documents are scored. NULL text counts
    as empty and is scored as such; without good examples every score is 0.
    """
    usable = labels.where((fold() != 0) & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    prior = usable.agg(F.avg("quality")).first()[0]
    anything = docs.select("doc_id", F.lit(0).alias("unlabelled"))
    drawn = settled(labelled_sample(docs, usable.where("quality = 1"), "quality", max_positive).select("text", "label")
                    .unionAll(labelled_sample(docs, anything, "unlabelled", max_unlabelled).select("text", "label")))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"])

    rows = drawn.mapInArrow(described, "label int, features array<double>").collect()
    x, known = np.array([row.features for row in rows]), np.array([row.label for row in rows])
    if prior and known.any() and not known.all():
        center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = np.clip((x - center) / scale, -8, 8)
        weights = fit_positive_unlabelled(x[known == 1], x[known == 0], min(prior, 0.999))
    else:
        center, scale, weights = np.zeros(32), np.ones(32), np.append(np.zeros(32), -30.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.clip((features(batch["text"].to_pylist()) - center) / scale, -8, 8) if batch.num_rows else np.zeros((0, len(center)))
            scores = probability(rows @ weights[:-1] + weights[-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores)], ["doc_id", "held_out", "score"])

    whole = docs.select("doc_id", (fold() == 0).alias("held_out"), whole_text().alias("text"))
    schema = whole.select("doc_id", "held_out", F.lit(0.0).alias("score")).schema
    return whole.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
