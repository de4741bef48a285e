"""A small gradient-boosted classifier for tables that fit one task, with vectorised prediction."""

from __future__ import annotations

import numpy as np

BINS = 16


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> list[tuple]:
    """Boost complete trees of logistic loss; each is (features, thresholds, leaf values).

    Node i has the children 2i+1 and 2i+2; values up to the threshold go to the first.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1])) for column in x.T]
    trees, score = [], np.zeros(len(y))
    inner = 2**depth - 1
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p) + 1e-6
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), int)
        for at in range(inner):
            own = np.nonzero(node == at)[0]
            best = gradient[own].sum() ** 2 / (weight[own].sum() + 1)
            for f, values in enumerate(cuts):
                place = np.searchsorted(values, x[own, f])  # x <= values[k] where place <= k
                g = np.bincount(place, gradient[own], len(values) + 1).cumsum()
                h = np.bincount(place, weight[own], len(values) + 1).cumsum()
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1)
                k = int(gain[:-1].argmax())
                if gain[k] > best + 1e-9:
                    best, feature[at], threshold[at] = gain[k], f, values[k]
            node[own] = 2 * at + 1 + (x[own, feature[at]] > threshold[at])
        leaf = node - inner
        values = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        trees.append((feature, threshold, values))
        score += values[leaf]
    return trees


def log_odds(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    """Summed leaf values of every row."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for feature, threshold, values in trees:
        node = np.zeros(len(x), int)
        while len(x) and node[0] < len(feature):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += values[node - len(feature)]
    return total
