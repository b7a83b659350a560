"""Gradient-boosted decision trees for two classes, on a few thousand rows of small numbers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32
LEAST_WEIGHT = 1.0  # of the second derivatives in a leaf
SHRINK = 0.2
RIDGE = 1.0


class Trees(NamedTuple):
    """Complete trees of one depth: feature and threshold of each inner node by level, value of each leaf."""

    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves


def _split(x: np.ndarray, edges: list[np.ndarray], g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """The feature and threshold of the greatest gain; no gain gives a threshold that sends all rows left."""
    best, found = 1e-6, (0, np.inf)
    whole = g.sum() ** 2 / (h.sum() + RIDGE)
    for f, cuts in enumerate(edges):
        if not len(cuts):
            continue
        at = np.searchsorted(cuts, x[:, f], side="left")
        left_g = np.cumsum(np.bincount(at, g, len(cuts) + 1))[:-1]
        left_h = np.cumsum(np.bincount(at, h, len(cuts) + 1))[:-1]
        right_h = h.sum() - left_h
        gain = left_g ** 2 / (left_h + RIDGE) + (g.sum() - left_g) ** 2 / (right_h + RIDGE) - whole
        gain[(left_h < LEAST_WEIGHT) | (right_h < LEAST_WEIGHT)] = 0
        if gain.max(initial=0) > best:
            best, found = gain.max(), (f, float(cuts[gain.argmax()]))
    return found


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3) -> Trees:
    """Trees fitted one after another to the slope of the logistic loss."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1), method="lower"))[:-1] for c in x.T] if len(x) else []
    margin, inner = np.full(len(y), base), (1 << depth) - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        g, h, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            if len(own):
                features[t, k], thresholds[t, k] = _split(x[own], edges, g[own], h[own])
                node[own] = 2 * k + 1 + (x[own, features[t, k]] > thresholds[t, k])
        node -= inner
        leaves[t] = -SHRINK * np.bincount(node, g, inner + 1) / (np.bincount(node, h, inner + 1) + RIDGE)
        margin += leaves[t][node]
    return Trees(base, features, thresholds, leaves)


def predict(model: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row."""
    margin, inner = np.full(len(x), model.base), model.features.shape[1]
    rows = np.arange(len(x))
    for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves, strict=True):
        node = np.zeros(len(x), np.int64)
        while len(x) and node[0] < inner:  # every row is on the same level
            node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
        margin += leaves[node - inner]
    return 1 / (1 + np.exp(-margin))
