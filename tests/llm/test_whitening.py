"""Whitening against numpy, on made-up vectors."""

import numpy as np
import pytest

from paddock.llm import whitening


def table(spark, vectors):
    """Vectors with further columns whose names the operator uses itself."""
    rows = [(i, v, "x", "y", "z") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, v array<double>, vector string, n string, whitened string")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    distinct = (rng.normal(size=(40, 5)) * [9, 5, 3, 2, 1] + 1e6).round(3)
    return [*distinct.tolist(), *[distinct[0].tolist()] * 30, *[distinct[1].tolist()] * 3]


@pytest.mark.parametrize("each_once", [False, True])
@pytest.mark.parametrize("hot", [2, 1000])
def test_whitened_vectors_match_numpy(spark, vectors, each_once, hot, monkeypatch):
    monkeypatch.setattr(whitening, "HOT", hot)
    rows, groups, model = whitening.whiten(table(spark, vectors), "v", components=3, each_once=each_once)
    fit = np.array(sorted({tuple(v) for v in vectors}) if each_once else vectors)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (np.array(vectors) - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert set(rows.columns) == {"id", "v", "vector", "n", "whitened"}
    found = np.array([r.whitened for r in sorted(rows.collect(), key=lambda r: r.id)])
    found *= np.sign((found * wanted).sum(axis=0))
    assert found == pytest.approx(wanted, abs=1e-6)
    assert model.explained == pytest.approx(variances[::-1][:3] / variances.sum())
    assert groups.count() == 40
    if not each_once:
        assert whitening.identity_error(groups) < 1e-6


def test_incomplete_vectors_are_left_out(spark, vectors):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows, _, model = whitening.whiten(table(spark, [*odd, [1.0, 2.0], [3.0, 2.0], [3.0, 2.0]]), "v")
    assert sorted(r.id for r in rows.collect()) == [5, 6, 7]
    assert model.spread.n == 3 and len(model.variances) == 1  # the second entry never varies
    rows, groups, model = whitening.whiten(table(spark, odd), "v")
    assert (rows.count(), groups.count(), model) == (0, 0, None)


def test_equal_vectors_have_no_directions(spark):
    rows, groups, _ = whitening.whiten(table(spark, [[1.0, 2.0]] * 4), "v")
    assert [r.whitened for r in rows.collect()] == [[]] * 4
    assert whitening.identity_error(groups) == 0


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(table(spark, [[1.0], [1.0, 2.0]]), "v")
