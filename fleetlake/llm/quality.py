"""Text quality by naive Bayes support vectors.

A text is described by which n-grams it holds: runs of three bytes, and runs of words that repeat
the word before. Each indicator is scaled by its log-count ratio between the classes, and a linear
hinge-loss model is fitted to the scaled vectors by dual coordinate descent. The margin becomes a
probability by a logistic curve fitted to margins that the model gave to rows left out of its fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.labelled import training_rows
from fleetlake.llm.workers import ship_package

BITS = 18  # n-grams are hashed to this many bits
REPEATS = 4  # indicators of 1, 2, ... words in a row that repeat the word before
DIMENSIONS = (1 << BITS) + REPEATS
SMOOTHING = 1.0
PENALTY = 1.0  # cost of a margin error
EPOCHS = 30
PER_LABEL = 3_000  # labelled documents of each class the model is fitted on, at most


class Model(NamedTuple):
    """Weights that hold the log-count ratios, the ratios for a text's norm, and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float


def ngrams(text: str) -> np.ndarray:
    """The indices of the n-grams that occur in a text, ascending."""
    data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    there = np.zeros(DIMENSIONS, dtype=bool)
    if len(data) > 2:
        codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        there[(codes * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    words = text.split()
    same = bytes(map(eq, words, words[1:]))
    for n in range(REPEATS):
        there[(1 << BITS) + n] = b"\1" * (n + 1) in same
    return np.flatnonzero(there)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of its share among texts of label 1 over that among texts of label 0."""
    shares = []
    for value in (1, 0):
        own = [r for r, y in zip(rows, labels, strict=True) if y == value]
        counts = SMOOTHING + np.bincount(np.concatenate(own or [np.zeros(0, np.int64)]), minlength=DIMENSIONS)
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """A text's log-count ratios, at unit length: long texts hold more n-grams."""
    values = ratios[row]
    return values / max(np.sqrt(values @ values), 1e-9)


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray,
                            seed: int = 7) -> np.ndarray:
    """Weights (the bias last) of the linear model of least hinge loss, one dual variable at a time."""
    weights, duals = np.zeros(DIMENSIONS + 1), np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        most = 0.0
        for i in order.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            gradient = sign * (weights[row] @ value + weights[-1]) - 1
            new = min(max(duals[i] - gradient / (value @ value + 1), 0), PENALTY)
            if new != duals[i]:
                step = (new - duals[i]) * sign
                weights[row] += step * value
                weights[-1] += step
                most, duals[i] = max(most, abs(step)), new
        if most < 1e-3:
            break
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of least loss from margins to label 1, by Newton's method.

    Targets are drawn in a little, so that classes which margins part cleanly have a finite curve.
    """
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * at)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit(texts: list[str], labels: list[int]) -> Model:
    """The model of some labelled texts. With one class only, every text gets that class's probability."""
    y, rows = np.array(labels, dtype=np.int64), [ngrams(t) for t in texts]
    if len(set(labels)) < 2:
        zero = np.zeros(DIMENSIONS, dtype=np.float32)
        return Model(zero, zero, 0.0, 1.0, 0.0 if not labels else 2.0 if labels[0] else -2.0)
    part, margins = np.arange(len(rows)) % 4, np.zeros(len(rows))
    for left_out in (*range(4), None):
        use = [i for i in range(len(rows)) if part[i] != left_out]
        ratios = log_count_ratios([rows[i] for i in use], y[use])
        weights = dual_coordinate_descent([rows[i] for i in use], [scaled(rows[i], ratios) for i in use], 2 * y[use] - 1)
        for i in np.flatnonzero(part == left_out) if left_out is not None else []:
            margins[i] = weights[rows[i]] @ scaled(rows[i], ratios) + weights[-1]
    slope, shift = logistic_curve(margins, y)
    return Model((weights[:-1] * ratios).astype(np.float32), ratios.astype(np.float32), float(weights[-1]), slope, shift)


def score(model: Model, text: str | None) -> float:
    """The probability that a text is good; a null text is empty."""
    row = ngrams(text or "")
    ratios = model.ratios[row]
    margin = model.weights[row].sum() / max(np.sqrt(ratios @ ratios), 1e-9) + model.bias
    return float(1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, per_label: int = PER_LABEL) -> Model:
    """Fits the model on a bounded sample of labelled documents outside the held-out fold."""
    rows = training_rows(docs, labels, "quality", folds, fold, per_label).orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["label"].tolist())


def scorer(model: Model) -> Column:
    """A column function from text to the probability that it is good."""
    ship_package()

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([score(model, t) for t in batch], dtype="float64")

    return probability
