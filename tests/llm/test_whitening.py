"""Whitening against the covariance matrix worked out in full."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm.whitening import leading_pairs, whiten

SCHEMA = "id long, component string, embedding array<float>"


def lines(df) -> dict:
    out = {}
    for r in df.collect():
        out.setdefault(r["row"]["id"], []).append(r)
    return {k: sorted(v, key=lambda r: r["component"]) for k, v in out.items()}


def test_matches_the_full_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(0.2, 2, 12)).round(3).tolist()
    odd = [None, [], [1.0, None] * 6, [math.nan] * 12, [math.inf] * 12, [0.5] * 3]
    rows = vectors + [vectors[0]] * 150 + odd
    df = spark.createDataFrame([(i, "mine", v) for i, v in enumerate(rows)], SCHEMA)
    got = lines(whiten(df))
    x = np.floor(256 * np.float32(rows[:550]).astype(float)).astype(int)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    assert sorted(got) == list(range(550))
    table = np.array([[r["whitened"] for r in got[i]] for i in range(550)])
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-9) and np.allclose(np.abs((table * want).sum(axis=0)), (want**2).sum(axis=0))
    for i, own in got.items():
        assert [r["component"] for r in own] == [1, 2, 3, 4] and own[0]["row"]["component"] == "mine"
        assert {r["deviation"] for r in own} == {int(((n * x[i] - sums) ** 2).sum())} and own[0]["n"] == n
        assert np.allclose([r["explained"] for r in own], values[:4] / values.sum()) and own[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors,components", [([], 0), ([[1.0, 2.0]] * 5, 0), ([[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]], 1), ([[1e30, 0.0], [0.0, 0.0]], 1)])
def test_directions_without_variance_are_left_out(spark, vectors, components):
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(vectors)], SCHEMA)
    assert whiten(df).count() == components * len(vectors)


@pytest.mark.parametrize("size,rank,wanted", [(90, 300, 6), (40, 15, 4), (7, 50, 7), (1, 3, 4)])
def test_pairs_reach_double_precision(size, rank, wanted):
    x = np.random.default_rng(size).standard_normal((rank, size))
    x = np.hstack((x, -x)).reshape(-1, size)  # pairs of opposite vectors
    matrix = x.T @ x / len(x)
    values, vectors = leading_pairs(lambda u: x.T @ (x @ u) / len(x), size, wanted, np.trace(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=1e-12) and len(values) == min(size, wanted)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
