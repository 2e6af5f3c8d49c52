"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.rows import settled, with_text_columns
from strata.sources.tables import read_table

GRAM = 5
FEATURE_BITS = 18
# Character n-grams are hashed into this many features, so a model has a fixed size (2 MB).
FEATURES = 1 << FEATURE_BITS
# The model is fitted on at most this many labelled documents of each class.
FITTED_PER_CLASS = 1000
# Features are left out if fewer fitted documents have them, or if their log-count
# ratio is within this many standard errors of zero.
LEAST_DOCUMENTS = 3
LEAST_ERRORS = 2.5
PREDICT_FROM = 0.7


def features(text: bytes) -> np.ndarray:
    """Distinct hashed character n-grams of a whole lower-cased text, padded with one blank on each side."""
    chars = np.frombuffer(f" {text.decode().lower()} ".encode("utf-32-le"), np.uint32)
    n = len(chars) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int32)
    h = np.zeros(n, np.uint32)
    for i in range(GRAM):
        h = h * np.uint32(0x01000193) + chars[i : n + i] * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    h = np.sort(h >> np.uint32(32 - FEATURE_BITS))
    return h[np.append(True, h[1:] != h[:-1])].astype(np.int32)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Naive Bayes log ratio of each feature's smoothed share among toxic and other documents; ``counts``: 2 x features."""
    smoothed = counts + 1.0
    ratio = np.log(smoothed[1] / smoothed[1].sum()) - np.log(smoothed[0] / smoothed[0].sum())
    error = np.sqrt((1 / smoothed).sum(axis=0))
    return np.where((counts.sum(axis=0) >= LEAST_DOCUMENTS) & (np.abs(ratio) >= LEAST_ERRORS * error), ratio, 0.0)


class Model:
    """Weights per feature, already scaled by the log-count ratios, and the intercept."""

    def __init__(self, ratio: np.ndarray, weight: np.ndarray, intercept: float):
        self.square = (ratio**2).astype(np.float32)
        self.weight, self.intercept = (ratio * weight).astype(np.float32), intercept

    def score(self, text: bytes) -> float:
        """Probability that ``text`` is toxic; a text without known n-grams gets the intercept's."""
        seen = features(text)
        length = float(self.square[seen].sum(dtype=np.float64)) ** 0.5
        z = float(self.weight[seen].sum(dtype=np.float64)) / max(length, 1e-9) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit(rows: Sequence[np.ndarray], toxic: np.ndarray, share: float, l2: float = 0.1, rounds: int = 120) -> Model:
    """Logistic regression on features scaled by their log-count ratios, each document at unit length.

    ``rows`` are the documents' features, ``toxic`` their labels. Classes are
    weighted so that toxic documents count as ``share`` of all, whatever the
    sample holds. Without documents of both classes every text scores 1/2.
    """
    if not len(rows) or toxic.all() or not toxic.any():
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0)
    counts = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == c]), minlength=FEATURES) for c in (False, True)]
    ratio = log_count_ratios(np.array(counts, float))
    rows = [r[ratio[r] != 0] for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    index = np.concatenate(rows).astype(np.int64)
    value = ratio[index]
    value /= np.sqrt(np.bincount(owner, value**2, len(rows)))[owner]
    part = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    # Adam on the whole sample; the last weight is the intercept.
    w, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for t in range(1, rounds + 1):
        z = np.bincount(owner, w[index] * value, len(rows)) + w[-1]
        error = part * (1 / (1 + np.exp(-z)) - toxic)
        slope = np.append(np.bincount(index, error[owner] * value, FEATURES) + l2 / FEATURES * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.3 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return Model(ratio, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = FITTED_PER_CLASS, seed: int = 3) -> Model:
    """A model from ``docs`` (doc_id, text) whose ids are in ``labels`` (doc_id, toxic).

    Per class the ``per_class`` ids with the least seeded hashes are used, so
    the sample is the same on every run. Null labels are left out; an id
    labelled twice is toxic if any of its labels is.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    picked = [known.where(c).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(per_class) for c in ("toxic", "not toxic")]
    sample = settled(picked[0].union(picked[1]))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    fields = T.StructType([T.StructField("seen", T.ArrayType(T.IntegerType()))])
    chosen = docs.join(F.broadcast(sample), "doc_id")  # at most 2 * per_class short rows
    table = with_text_columns(chosen, "text", fields, lambda texts: [[features(t) for t in texts]], ["doc_id", "toxic"]).toArrow()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    seen = table["seen"].combine_chunks()
    rows = np.split(seen.flatten().to_numpy(), np.asarray(seen.offsets)[1:-1]) if len(seen) else []
    return fit([rows[i] for i in order], table["toxic"].to_numpy(zero_copy_only=False)[order].astype(bool), share)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the model's probability that the whole text is toxic.

    Null and empty texts are scored like any other. An existing column
    ``score`` is replaced; ``carry`` names the columns to return.
    """
    fields = T.StructType([T.StructField("score", T.DoubleType())])
    return with_text_columns(docs, text, fields, lambda texts: [[model.score(t) for t in texts]], carry)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(part != 1)
    scored = score_toxicity(docs, train(docs, labels), carry=["doc_id"])
    return scored.select("doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
