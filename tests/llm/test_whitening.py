"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from txnguard.llm import whitening


def test_rank_one_updates_match_whole_decomposition():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 40):
        values, axes, whole = np.zeros(size), np.eye(size), np.zeros((size, size))
        rows = [*rng.normal(size=(30, size)), np.zeros(size), *np.eye(size), *np.eye(size)[:1] * 1e-9]
        for row in rows + rows[:5]:
            values, axes = whitening.add_rank_one(values, axes, row)
            whole += np.outer(row, row)
        assert np.allclose(axes.T @ axes, np.eye(size), atol=1e-10)
        assert np.allclose(axes * values @ axes.T, whole, atol=1e-9 * max(1, np.abs(whole).max()))


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, whitened double")


@pytest.mark.parametrize("rows,width", [(400, 20), (9, 12)])
def test_whitened_vectors_match_eigenvectors(spark, rows, width):
    rng = np.random.default_rng(rows)
    good = (rng.normal(size=(rows, width)) @ rng.normal(size=(width, width))).tolist()
    odd = [None, [1.0, None], [float("nan")] * width, [float("inf")] * width, good[0], good[0]]
    got = whitening.whiten(whitening.integer_vectors(table(spark, good + odd).repartition(7))).collect()
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    centred = np.unique(x, axis=0) - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(16, n - 1, width)
    assert len(got) == (rows + 2) * count
    by_id = {(r.vec_id, r.component): r for r in got}
    for i in [*range(rows), rows + 4]:
        whole = n * x[i % rows if i < rows else 0] - sums
        for k in range(count):
            r = by_id[i, k + 1]
            assert r.n == n and r.deviation == int((whole**2).sum()) and r.identity_error < 1e-6
            assert np.isclose(abs(r.whitened), abs(whole / n @ vectors[:, k]) / np.sqrt(values[k]), atol=1e-6)
            assert np.isclose(r.explained, values[k] / values.sum(), rtol=1e-8)


def test_spectra_joined_in_many_steps(spark):
    rng = np.random.default_rng(3)
    parts = spark.range(70).repartition(70)
    total = whitening._reduced(parts, lambda frames: np.array([float(sum(f["id"].sum() for f in frames))]),
                               lambda states: np.sum(states, axis=0), fan_in=4)
    assert total.tolist() == [69 * 35.0]
    whole, halves = whitening.Spectrum.empty(5), [whitening.Spectrum.empty(5) for _ in range(2)]
    rows = rng.normal(size=(50, 5))
    whole.add(rows)
    for part, half in zip((rows[:20], rows[20:]), halves):
        half.add(part)
    halves[0].join(halves[1])
    assert np.allclose(np.sort(halves[0].values), np.sort(whole.values)) and np.allclose(halves[0].mean, whole.mean)


def test_vectors_without_spread(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        assert whitening.whiten(whitening.integer_vectors(table(spark, vectors))).count() == 0


def test_very_large_components_are_held(spark):
    rows = whitening.whiten(whitening.integer_vectors(table(spark, [[1e300, 1.0], [-1e300, 2.0], [0.0, 0.0]]))).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2} and all(np.isfinite(r.whitened) for r in rows)
