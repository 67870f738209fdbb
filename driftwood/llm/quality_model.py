"""Text quality by a linear support vector machine on naive Bayes features.

A text is the set of its character n-grams.  Each n-gram is scaled by the log
ratio of its shares in good and bad texts, and a linear model with hinge loss
is fitted to the scaled, length-normalised indicators by dual coordinate
descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: n-grams of 1 to 4 bytes are hashed into this many features.
FEATURES = 1 << 18
SIZES = (1, 2, 3, 4)


class Indicators:
    """Finds which n-grams a text has."""

    def __init__(self):
        self.seen = np.zeros(FEATURES, bool)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        grams = np.zeros(len(data), np.uint32)
        for size in SIZES:
            if len(data) < size:
                break
            grams = (grams[: len(data) - size + 1] << np.uint32(8)) | data[size - 1 :]
            mixed = (grams + np.uint32(size)) * np.uint32(2654435761)
            self.seen[(mixed ^ mixed >> np.uint32(15)) >> np.uint32(14)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the indicators, ``weights`` belong to the scaled and normalised ones."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        ratios = self.ratios[features]
        length = np.sqrt(ratios @ ratios) or 1.0
        return float(ratios @ self.weights[features]) / length + self.bias


def fit_margins(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float, passes: int) -> QualityModel:
    """Dual coordinate descent for the hinge loss: one multiplier per row, kept within 0 and its cost."""
    weights, bias = np.zeros(len(ratios)), 0.0
    # Scaled rows are made anew when needed: all of them would be several times the sample.
    lengths = np.array([np.sqrt(ratios[row] @ ratios[row]) or 1.0 for row in rows])
    signs = np.where(labels == 1, 1.0, -1.0)
    # Both classes weigh the same in sum.
    most = cost * len(rows) / (2.0 * np.where(labels == 1, (labels == 1).sum(), (labels != 1).sum()))
    alpha, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            scaled = ratios[rows[i]] / lengths[i]
            slope = signs[i] * (scaled @ weights[rows[i]] + bias) - 1.0
            new = min(max(alpha[i] - slope / (scaled @ scaled + 1.0), 0.0), most[i])
            if step := (new - alpha[i]) * signs[i]:
                weights[rows[i]] += step * scaled
                bias += step
                alpha[i], moved = new, max(moved, abs(step))
        if moved < 1e-3:
            break
    return QualityModel(ratios, weights, bias)


def learn_quality(sample: DataFrame, cost: float = 10.0, passes: int = 50) -> QualityModel:
    """Fit the model to texts with a ``label`` (1: good).

    The sample's n-grams go to Spark's driver, so the sample must be bounded:
    about 10 KB a text.  With texts of one class only, that class is always
    predicted; with none, every score is 0.5.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = Indicators()
        for batch in batches:
            yield pd.DataFrame({"grams": [find(t).astype("<u4").tobytes() for t in batch["text"]], "label": batch["label"]})

    found = sample.mapInPandas(extract, "grams binary, label int").toPandas().sort_values(["label", "grams"])
    rows, labels = [np.frombuffer(g, "<u4") for g in found["grams"]], found["label"].to_numpy()
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), float(2 * labels[0] - 1) if len(labels) else 0.0)
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, labels):
        counts[label, row] += 1.0
    bad, good = counts / (np.bincount(labels, minlength=2)[:, None] + 2.0)
    return fit_margins(rows, np.log(good / bad), labels, cost, passes)


def quality(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of every whole text; at 0.5 and above the model calls it good."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find, fitted = Indicators(), sent.value
        for texts in batches:
            margins = np.array([fitted.margin(find(t)) for t in texts], float)
            yield pd.Series(1.0 / (1.0 + np.exp(-np.clip(2.0 * margins, -30, 30))))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
