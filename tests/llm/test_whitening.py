"""Whitening against a plain eigendecomposition, over vectors made up for these tests."""

import numpy as np
import pytest

from relgraph.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def plainly(vectors, components):
    """n, sums, components and variances of the distinct grid vectors."""
    x = np.unique(np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    return len(x), x.sum(axis=0), axes[:, ::-1][:, :components], values[::-1]


@pytest.mark.parametrize("spread", [np.ones(9), 2.0 ** -np.arange(9), [1, 1, 0, 0, 0, 0, 0, 0, 0]])
def test_components_are_those_of_a_plain_decomposition(spark, spread):
    rnd = np.random.default_rng(4)
    vectors = (rnd.normal(size=(400, 9)) * spread + 0.3).astype(np.float32)
    vectors[50:80] = vectors[0]  # copies count once
    rows = [(i, v.tolist(), "clash", 0) for i, v in enumerate(vectors)]
    odd = [(900, None, None, None), (901, [None] * 9, "", 1), (902, [float("nan")] * 9, "", 1), (903, [float("inf")] * 9, "", 1), (904, [], "", 1), (905, [1.0], "", 1)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).toPandas()
    n, sums, axes, values = plainly(vectors, 4)
    k = int((values[:4] > 1e-9 * values[0]).sum())
    assert len(found) == 400 * k and set(found.n) == {n}
    x = np.floor(vectors.astype(float) * 256)
    for c in range(k):
        own = found[found.component == c + 1].sort_values("id")
        want = (x - sums / n) @ axes[:, c] / np.sqrt(values[c])
        assert min(np.abs(own.whitened - want).max(), np.abs(own.whitened + want).max()) < 1e-7
        assert np.allclose(own.explained, values[c] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9
    assert own.deviation.tolist() == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]


def test_equal_variances_are_all_found(spark):
    """The corners of a cross: every direction has the same variance."""
    vectors = [((np.arange(6) == i) * sign).astype(float).tolist() for i in range(6) for sign in (1, -1)]
    found = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).toPandas()
    assert len(found) == 48 and np.allclose(found.explained, 1 / 6) and found.identity_error.max() < 1e-9


def test_without_variance_there_is_no_component(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert whitening.whiten(df).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0


def test_large_deviations_are_exact():
    x, sums = np.array([[2 ** 20, 1]]), np.array([5, 7])
    assert whitening._deviation(x, 2000, sums).tolist() == [(2000 * 2 ** 20 - 5) ** 2 + (2000 - 7) ** 2]
    with pytest.raises(OverflowError):
        whitening._deviation(x, 2 ** 40, sums)
