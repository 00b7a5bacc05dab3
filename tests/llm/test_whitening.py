"""Whitened coordinates equal those of a direct eigendecomposition."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>"


def by_eigenvectors(vectors):
    grid = np.floor(np.array(vectors) * 1024)
    centred = grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(grid))
    return centred @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def table(rows, components):
    """Rows as {component: {column: values in the order of the ids}}."""
    return {c: sorted((r for r in rows if r["component"] == c), key=lambda r: r["vec_id"]) for c in range(1, components + 1)}


# A far mean and scales that fall by 10^4 would spoil a covariance that is not centred, or squared in one step.
@pytest.mark.parametrize("mean, fall", [(0, 1), (1000, 1.2), (-3000, 4)])
def test_against_eigenvectors(spark, mean, fall):
    generator = np.random.default_rng(3)
    vectors = generator.normal(size=(400, 10)) * 1000 / fall ** np.arange(10) @ np.linalg.qr(generator.normal(size=(10, 10)))[0] + mean
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    expected, explained = by_eigenvectors(vectors)
    assert len(found) == 400 * 8 and {r["n"] for r in found} == {400} and found[0]["identity_error"] < 1e-9
    grid = [[math.floor(x * 1024) for x in v] for v in vectors.tolist()]
    sums = [sum(c) for c in zip(*grid)]
    for c, part in table(found, 8).items():
        own, mine = expected[:, c - 1], np.array([r["whitened"] for r in part])
        assert np.allclose(mine * np.sign(mine[0] * own[0]), own, rtol=1e-6, atol=1e-6)
        assert part[0]["explained"] == pytest.approx(explained[c - 1], rel=1e-8)
        assert [r["deviation"] for r in part] == [sum((400 * x - s) ** 2 for x, s in zip(v, sums)) for v in grid]


def test_odd_vectors(spark):
    usable = [[1.0, 2.0, 3.0], [2.0, 4.0, 1.0], [2.0, 4.0, 1.0], [0.0, 0.0, 5.0]]
    rows = [(i % 3, v) for i, v in enumerate(usable)] + [
        (None, [3.0, 6.0, 0.0]), (5, None), (6, []), (7, [1.0]), (8, [1.0, None, 2.0]), (9, [math.nan, 0.0, 0.0]), (10, [math.inf, 0.0, 0.0]), (11, [1e300, 0.0, 0.0])]
    # The second dimension depends on the first, so one component has no variance.
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("other").alias(c) for c in ("id", "vector", "n", "component", "cell", "value")])
    found = whitening.whiten(docs).collect()
    assert len(found) == 5 * 3 and {r["n"] for r in found} == {5}
    assert all((r["whitened"] is None) == (r["component"] == 3) for r in found)
    assert found[0]["identity_error"] < 1e-12 and sum(r["explained"] for r in found) == pytest.approx(5)
    alike = whitening.whiten(docs.where("vec_id = 1").limit(1)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in alike] == [(0, None, None)] * 3
    assert whitening.whiten(docs.limit(0)).count() == 0 == whitening.whiten(docs.where("vec_id = 5")).count()


def test_squares_beyond_64_bits():
    assert whitening.whole_squares(np.array([[3, 4], [5 << 29, 0], [1 << 31, 1 << 31], [1 << 32, 0]])) == [25, 25 << 58, None, None]
