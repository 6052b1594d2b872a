"""A quality classifier learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning needs no trusted negatives.  With class prior p, the risk of the
unseen negative class is that of the unlabelled texts less p times that of the positives read as
negatives; where this estimate falls below zero the model has begun to overfit, and the
non-negative form lets it fall no further.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.texts import SPACES, map_texts, read_documents
from winback.sources.storage import join_path

#: labelled rows that the model is fitted on, at most; those with the smallest hashes are taken
SAMPLE_ROWS = 20_000
MARKS = (b"#*$%&<>@^~", b"!", b"|", b"0123456789", b".,;:?", bytes(range(65, 91)), bytes(range(97, 123)))


def describe(text: bytes) -> list[float]:
    """Language-independent shares that tell prose from junk; all zero for an empty text."""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [1.0] + [0.0] * (len(MARKS) + 8)
    marks = [(size - len(text.translate(None, m))) / n for m in MARKS]
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        0.0,
        *(math.log1p(4 * m) for m in marks),
        math.log1p(n) / 5,
        min(n, 50) / 50,
        len(text.translate(None, SPACES)) / n / 5,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        1 - pairs / max(n - 1, 1),
        1 - len(set(lines)) / len(lines),
        math.log1p(n / len(lines)) / 3,
        math.log1p(max(map(len, words))) / 3,
    ]


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, rounds: int = 600) -> np.ndarray:
    """Weights (bias last) of a logistic model with the least non-negative unbiased risk."""

    def with_bias(x: np.ndarray) -> np.ndarray:
        return np.c_[x, np.ones(len(x))]

    good, mixed = with_bias(good), with_bias(mixed)
    weights, speed, scale = np.zeros(good.shape[1]), np.zeros(good.shape[1]), np.zeros(good.shape[1])
    for turn in range(1, rounds + 1):
        good_score, mixed_score = good @ weights, mixed @ weights
        as_good = -(good * (1 / (1 + np.exp(good_score)))[:, None]).mean(0)
        good_as_bad = (good * (1 / (1 + np.exp(-good_score)))[:, None]).mean(0)
        mixed_as_bad = (mixed * (1 / (1 + np.exp(-mixed_score)))[:, None]).mean(0)
        negative_risk = np.logaddexp(0, mixed_score).mean() - prior * np.logaddexp(0, good_score).mean()
        # below zero the step goes back up, as the risk of real negatives can't be negative
        slope = prior * as_good + mixed_as_bad - prior * good_as_bad if negative_risk >= 0 else (
            prior * good_as_bad - mixed_as_bad
        )
        slope = slope + 1e-4 * np.r_[weights[:-1], 0]
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights = weights - 0.05 * (speed / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Fit the classifier on at most ``sample_rows`` labelled documents.

    Documents labelled 1 are the trusted positives; all sampled documents, without their labels,
    are the unlabelled set, and the share of ones estimates the class prior.  Rows with a null
    label are left out.  Without any positive the model scores every text 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select(F.col("doc_id").alias("doc_id"), F.col("quality").cast("string").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
    rows = map_texts(
        known, lambda: lambda texts: [(describe(t),) for t in texts], "features array<double>", {"quality": F.col("quality")}
    ).collect()
    features = np.array([r["features"] for r in rows], float).reshape(len(rows), len(describe(b"")))
    good = np.array([r["quality"] == "1" for r in rows], bool)
    centre, spread = np.zeros(features.shape[1]), np.ones(features.shape[1])
    weights = np.zeros(features.shape[1] + 1)
    if good.any():
        centre, spread = features.mean(0), features.std(0) + 1e-3
        scaled = np.clip((features - centre) / spread, -8, 8)
        weights = fit_positive_unlabelled(scaled[good], scaled, good.mean())
    return {"centre": centre, "spread": spread, "weights": weights}


def score(
    docs: DataFrame, model: dict[str, np.ndarray], threshold: float = 0.3, carry: dict[str, Column] | None = None
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` for every whole text.

    A null text is scored as an empty one; repeated rows stay repeated; other columns are ignored but
    for those named in ``carry``.
    """

    def scores(texts: list[bytes]) -> list[tuple[float]]:
        features = (np.array([describe(t) for t in texts]) - model["centre"]) / model["spread"]
        raw = np.clip(features, -8, 8) @ model["weights"][:-1] + model["weights"][-1]
        return [(x,) for x in (1 / (1 + np.exp(-raw))).tolist()]

    scored = map_texts(docs, lambda: scores, "score double", carry)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a classifier learned from ``labels`` predicts to be bad."""
    scored = score(docs, train(docs, labels), carry={"row": F.struct(*docs.columns)})
    return scored.where("predicted = 1").select("row.*")


def is_held_out(doc_id: str = "doc_id"):
    """One document in five, by the checksum of its id, is never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(join_path(folder, "labels.parquet"))
    model = train(docs, labels.where(~is_held_out()))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
