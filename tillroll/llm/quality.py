"""Quality scores from document statistics: random Fourier features and ridge regression.

Random cosine features of a few text statistics approximate a Gaussian kernel.
Each partition sums its share of the normal equations, so fitting needs one
pass and a matrix whose size depends on the number of features only.  Isotonic
regression then turns the ridge scores into shares of good documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import whole_texts

FEATURES = 128
BANDWIDTH = 3.0
RIDGE = 1e-2
SCORE_STEPS = 200
_WORD = re.compile(r"\S+")
_SYMBOLS = "!?.,;:|#$%&*@<>{}[]()=+/\\_~^\"'-"


def text_statistics(text: str) -> list[float]:
    """Shares and averages that tell prose from shouting, lists, symbols and repetition."""
    words = _WORD.findall(text)
    chars, n = max(1, len(text)), max(1, len(words))
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    capitals = sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]+", text)))
    lines = text.split("\n")
    return [
        np.log1p(len(text)), np.log1p(len(words)), letters / chars, capitals / max(1, letters),
        len(re.findall(r"\d", text)) / chars, sum(map(len, words)) / n,
        len(set(words)) / n ** 0.8, sum(a == b for a, b in zip(words, words[1:])) / n,
        np.log1p(len(words) / len(lines)), len(set(lines)) / len(lines),
        *(min(1.0, text.count(symbol) / n) for symbol in _SYMBOLS),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scores texts; plain arrays, so that it travels to the tasks."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -4, 4)
        waves = np.cos(scaled @ self.directions + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.hstack([waves, scaled / 10, np.ones((len(scaled), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.shares)


def _statistics(text: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t or "") for t in text])


def fit_quality(docs: DataFrame, labels: DataFrame, features: int = FEATURES) -> QualityModel:
    """Learn from every labelled document.

    ``docs`` is (doc_id, text) and ``labels`` (doc_id, quality), 1 for good.
    Labels that are null are ignored and repeated ones averaged.  Without any
    label all scores are 0.5.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("quality"))
    measure = F.pandas_udf(_statistics, "array<double>")
    known = whole_texts(docs).select("doc_id", measure("text").alias("x")).join(marks, "doc_id").cache()
    try:
        n = len(text_statistics(""))
        sums = known.agg(F.count("*"), *(f(F.col("x")[i]) for i in range(n)
                                         for f in (F.avg, F.stddev_pop))).first()
        if not sums[0]:
            return QualityModel(np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1),
                                np.zeros(n + 2), np.array([0.0]), np.array([0.5]))
        draws = np.random.default_rng(7)
        model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-3),
                             draws.normal(size=(n, features)) / (BANDWIDTH * n ** 0.5),
                             draws.uniform(0, 2 * np.pi, features), np.zeros(0), np.zeros(0),
                             np.zeros(0))
        weights = _ridge(known, model)
        return _calibrated(known, QualityModel(**model.__dict__ | {"weights": weights}))
    finally:
        known.unpersist()


def _ridge(known: DataFrame, model: QualityModel) -> np.ndarray:
    """Weights from the normal equations, summed by partition and then by row."""
    size = model.directions.shape[1] + len(model.mean) + 1

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(np.stack(batch["x"]))
            total += z.T @ np.column_stack([z, batch["quality"]])
        out = pd.DataFrame(total, columns=[f"c{i}" for i in range(size + 1)])
        out.insert(0, "row", range(size))
        yield out

    names = [f"c{i}" for i in range(size + 1)]
    summed = known.select("x", "quality").mapInPandas(
        equations, "row int, " + ", ".join(f"{c} double" for c in names)).groupBy("row").agg(
            *(F.sum(c).alias(c) for c in names)).toPandas().sort_values("row")
    table = summed[names].to_numpy()
    damping = RIDGE * np.trace(table[:, :size]) / size * np.eye(size)
    return np.linalg.solve(table[:, :size] + damping, table[:, size])


def _calibrated(known: DataFrame, model: QualityModel) -> QualityModel:
    """Isotonic regression over the ridge scores, counted in steps of 1 / SCORE_STEPS."""
    raw = F.pandas_udf(lambda x: pd.Series(np.clip(
        model.features(np.stack(x)) @ model.weights, -1, 2)), "double")
    rows = known.select(F.round(raw("x") * SCORE_STEPS).alias("step"), "quality").groupBy(
        "step").agg(F.sum("quality"), F.count("*")).orderBy("step").collect()
    blocks: list[list[float]] = []  # good, all, first step, last step
    for step, good, count in rows:
        blocks.append([good, count, step, step])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]):
            good, count, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + count, blocks[-1][2], last]
    steps = np.array([s / SCORE_STEPS for b in blocks for s in (b[2], b[3])])
    # A half good document more on each side keeps scores of small blocks off 0 and 1.
    shares = np.repeat([(b[0] + 0.5) / (b[1] + 1) for b in blocks], 2)
    return QualityModel(**model.__dict__ | {"steps": steps, "shares": np.maximum.accumulate(shares)})


def quality_score(text: Column, model: QualityModel) -> Column:
    """Between 0 and 1, higher for texts more likely to be good; null counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t or "") for t in texts])))

    return F.pandas_udf(score, "double")(text)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw a third of the labels.

    Rows whose ``crc32(doc_id)`` leaves 1 when divided by 3 are held out.  Returns
    doc_id, held_out, score, predicted; a null doc_id is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    model = fit_quality(docs.select("doc_id", "text").where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely good than not, with all their columns."""
    model = fit_quality(docs.select("doc_id", "text"), labels)
    return docs.where(quality_score(F.col("text"), model) >= 0.5)
