"""Whitening against a direct eigendecomposition, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def vectors(rows: int, width: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((rows, width)) * np.linspace(3, 1, width) @ np.linalg.qr(rng.standard_normal((width, width)))[0]).astype("f4")


@pytest.mark.parametrize("width", [3, 40, 90])
def test_matches_direct_eigenvectors(spark, width):
    table = vectors(400, width)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [float("nan")] * width, "x"), (903, [None] * width, "x"), (904, [float("inf")] + [0.0] * (width - 1), "x"), (905, [1.0], "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()
    k = min(8, width)
    assert len(found) == 400 * k and set(found.vec_id) == set(range(400)) and set(found.n) == {400}
    x = np.floor(1024 * table.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ turn[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:k] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-10
    exact = {i: sum((400 * int(a) - int(b)) ** 2 for a, b in zip(v, x.sum(axis=0))) for i, v in enumerate(x)}
    assert all(exact[i] == int(d) for i, d in zip(found.vec_id, found.deviation))


def test_repeated_rows_and_missing_variance(spark):
    rows = [(1, [0.0, 1.0, 2.0], "x"), (1, [0.0, 1.0, 2.0], "x"), (None, [4.0, 1.0, 2.0], "x")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert found.component.tolist() == [1, 1, 1] and np.allclose(found.explained, 1)
    assert np.allclose(sorted(found.whitened.abs()), [0.5**0.5, 0.5**0.5, 2**0.5])
    assert whiten(spark.createDataFrame(rows[:2], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
