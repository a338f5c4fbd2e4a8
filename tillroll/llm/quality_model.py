"""A quality classifier learned from trusted positives and unlabelled text.

Trusted positives are documents that people marked as good. All other text is
unlabelled: some of it is good as well, by a share (the class prior) that is
estimated from the labelled rows. Training minimises the non-negative unbiased
risk: the loss of the positives as positives, plus the loss of the unlabelled as
negatives less the part that its hidden positives cause. That part is an estimate,
so the second term can fall below zero when the model overfits; then its gradient
is reversed.

A document is described by the make-up of its text alone: shares of character
classes and signs, word lengths, repetition and length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import slices, texts_of
from tillroll.llm.documents import read_documents
from tillroll.sources.tables import read_table

# Labelled rows used for training at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HELD_OUT_FOLDS = 5
ACCEPTED = 0.3

_SIGNS = "!#$%&*|<>@=_/\\{}[]+~^`"
_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:?", b"'\"()-",
           bytes(range(128, 256)), *(c.encode() for c in _SIGNS)]


def describe(text: str) -> np.ndarray:
    """The features of one text; all are finite, for empty texts too."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n = max(1, len(words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    shares = np.array([counts[list(g)].sum() for g in _GROUPS]) / max(1, len(raw))
    return np.array([*np.sqrt(shares), sum(map(len, words)) / n / 10, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
                     len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)) / 100, np.log1p(len(words)) / 10])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of being good, from 0 to 1."""
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit(features: np.ndarray, positive: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02,
        decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a logistic model with Adam steps.

    All rows count as unlabelled; those marked ``positive`` are also the trusted positives.
    """
    mean, spread = features.mean(0), features.std(0) + 1e-3
    x = np.hstack([np.clip((features - mean) / spread, -8, 8), np.ones((len(features), 1))])
    trusted = x[positive]
    w, m, v = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        z_p, z_u = trusted @ w, x @ w
        s_p, s_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        as_positive = prior * trusted.T @ (s_p - 1) / len(trusted)
        negatives = x.T @ s_u / len(x) - prior * trusted.T @ s_p / len(trusted)
        risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        slope = (as_positive + negatives if risk >= 0 else -negatives) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold.

    Their labels give the trusted positives and the class prior; which of the others
    are bad isn't used. Only the features of these rows reach the driver. Labels that
    are NULL or without a text are ignored. Without any positive, every document is
    scored by a model that knows nothing and answers one half.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long"), "quality")
              .dropDuplicates(["doc_id"]).filter(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(t) for t in texts_of(batch).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(
                [f.tolist() for f in found], pa.list_(pa.float64()))], ["doc_id", "quality", "features"])

    found = texts.select("doc_id", F.col("quality").cast("int"), "text").mapInArrow(
        features, "doc_id long, quality int, features array<double>").collect()
    found.sort(key=lambda r: (r["doc_id"], r["features"]))
    positive = np.array([r["quality"] == 1 for r in found], bool)
    if not positive.any():
        size = len(describe(""))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    return fit(np.array([r["features"] for r in found]), positive, prior=float(positive.mean()))


def held_out():
    """Whether a row belongs to the fold that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    NULL texts count as empty and get a score like any other. Repeated rows are scored
    alike, other columns are ignored, and ``held_out`` is NULL where doc_id is.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.scores(np.array([describe(t) for t in texts_of(part).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn quality from the ``labels`` table and score the whole corpus."""
    docs = read_documents(spark, root)
    return score(docs, train(docs, read_table(spark, root, "labels")))
