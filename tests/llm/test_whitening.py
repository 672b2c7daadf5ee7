"""Whitening against a plain eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from revlens.llm import whitening
from revlens.llm.whitening import Spectrum

SCHEMA = "vec_id long, embedding array<double>, n string"


def made_up(n, d, seed=1):
    draw = np.random.default_rng(seed)
    return draw.normal(size=(n, d)) @ np.diag(np.linspace(0.1, 1.5, d)) @ draw.normal(size=(d, d)) / d


def scatter(x):
    away = x - x.mean(axis=0)
    return away.T @ away


def same(spectrum, x):
    want = scatter(x)
    np.testing.assert_allclose(spectrum.mean, x.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(spectrum.basis.T @ spectrum.basis, np.eye(x.shape[1]), atol=1e-11)
    np.testing.assert_allclose(spectrum.basis @ np.diag(spectrum.values) @ spectrum.basis.T, want, atol=1e-11 * max(abs(want).max(), 1))


def grown(x):
    spectrum = Spectrum.empty(x.shape[1])
    for row in x:
        spectrum = spectrum.add(row)
    return spectrum


@pytest.mark.parametrize("n", [1, 2, 9, 200])
def test_updates_follow_the_scatter(n):
    x = np.floor(256 * made_up(n, 12))
    x[:, 3] = 0  # a dimension without variance, and two that move together
    x[:, 5] = x[:, 4]
    same(grown(x), x)
    same(grown(np.repeat(x, 3, axis=0)), np.repeat(x, 3, axis=0))


def test_spectra_combine():
    x = np.floor(256 * made_up(90, 8))
    for cut in (0, 1, 5, 60, 90):
        same(grown(x[:cut]).merge(grown(x[cut:])), x)


def plain(rows, k=4):
    """(id, component) -> expected columns, by numpy on all rows at once."""
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows if v is not None and None not in v and len(v) == 6 and np.isfinite(v).all()}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(scatter(fit) / n)
    return {
        (i, c): (n, int(((n * x - sums) ** 2).sum()), (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c]), values[-c] / values.sum())
        for i, x in whole.items() for c in range(1, k + 1)
    }


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    vectors = made_up(120, 6).tolist()
    rows = [*enumerate(vectors), *((500 + i, vectors[0]) for i in range(50))]
    rows += [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0]), (906, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA).repartition(5)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    signs = {c: np.sign(got[0, c].whitened * want[0, c][2]) for c in range(1, 5)}
    for key, (n, deviation, white, explained) in want.items():
        row = got[key]
        assert (row.n, row.deviation) == (n, deviation)
        assert row.whitened * signs[key[1]] == pytest.approx(white, abs=1e-9)
        assert row.explained == pytest.approx(explained, rel=1e-10) and row.identity_error < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[1 << 40, 0], [3, 4]])
    assert whitening._deviation(x, 2, np.array([0, 0])) == [None, 100]
