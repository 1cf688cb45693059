"""Whitened vectors against a plain eigensolver, and the solver on hard matrices."""

import numpy as np
import pytest

from vitrina.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int, x string"


def made_up(n=300, width=12):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, width)) @ draw.normal(size=(width, width)) * np.logspace(0, -1, width)
    x[:, 3] = x[:, 2]  # a direction without variance
    rows = [(i, [float(v) for v in r], 1, "x") for i, r in enumerate(x.astype(np.float32))]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] + [1.0] * 11, [float("inf")] * 12, [0.5] * 5]
    return rows + rows[:9] + [(None, rows[0][1], 1, "x")], [(900 + k, v, 1, "x") for k, v in enumerate(odd)]


def test_whitened_vectors_equal_a_plain_solver(spark):
    good, odd = made_up()
    x = np.array([[np.floor(64 * np.float64(np.float32(v))) + 1_000_000 for v in r[1]] for r in good], np.int64)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:11], vectors[:, ::-1][:, :11]
    out, model = whitening.whiten(spark.createDataFrame(good + odd, SCHEMA).repartition(5))
    assert np.allclose(model.values, values, rtol=1e-9) and model.n == n
    assert np.allclose(model.explained, values / values.sum(), rtol=1e-9)
    expected = centred @ vectors / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    signs = np.sign((model.components * vectors).sum(axis=0))
    got = sorted(out.collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    order = sorted(range(n), key=lambda k: (good[k][0] is None, good[k][0]))
    assert len(got) == n and out.columns == ["vec_id", "embedding", "whitened", "x", "deviation"]
    assert np.allclose([r.whitened for r in got], expected[order] * signs, atol=1e-8)
    assert [r.deviation for r in got] == deviation[order].tolist()
    assert whitening.identity_error(out) < 1e-9


@pytest.mark.parametrize("width", [1, 2, 7, 20])
def test_solver_keeps_small_eigenvalues(width):
    draw = np.random.default_rng(width)
    scale = np.logspace(0, -7, width)
    a = draw.normal(size=(width, width)) * 0.1 + np.eye(width)
    a = (a.T @ a) * np.outer(scale, scale)
    values, vectors = whitening.jacobi(whitening.cholesky(a))
    assert np.allclose(vectors.T @ vectors, np.eye(width), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, a, rtol=1e-9, atol=1e-30)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")], [(1, [2.0, 3.0], 1, "x"), (2, [2.0, 3.0], 1, "x")]])
def test_nothing_to_whiten(spark, rows):
    out, model = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert [r.whitened for r in out.collect()] == [[] for r in rows if r[1]]
    assert model.explained == [] and whitening.identity_error(out) == 0
