"""Whitening against a dense eigendecomposition of the same made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.whitening import whitened_components


def rows_of(vectors):
    return [(i, v, "clash") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("kind", ["long", "double"])
def test_components_equal_a_dense_decomposition(spark, kind):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((300, 60)) * np.linspace(90, 30, 60) + 1e5
    data = np.floor(data) if kind == "long" else data
    number = int if kind == "long" else float
    odd = [None, [], [1] * 59, [None] + [1] * 59]
    if kind == "double":
        odd += [[float("nan")] * 60, [float("inf")] * 60]
    vectors = [v and [x if x is None else number(x) for x in v] for v in data.tolist() + odd]
    table = spark.createDataFrame(rows_of(vectors), f"vec_id long, embedding array<{kind}>, component string")
    found = whitened_components(table, count=5).toPandas()
    assert set(found.vec_id) == set(range(300)) and set(found.n) == {300}
    gap = data - data.mean(axis=0)
    values, axes = np.linalg.eigh(gap.T @ gap / 300)
    want = gap @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert found.identity_error.max() < 1e-9
    np.testing.assert_allclose(found.groupby("component").explained.first(), values[::-1][:5] / values.sum())
    far = found[found.component == 1].sort_values("vec_id").deviation
    if kind == "long":
        whole = data.astype(int).astype(object)
        exact = ((whole * 300 - whole.sum(axis=0)) ** 2).sum(axis=1)
        assert [int(x) for x in far] == exact.tolist()
    else:
        np.testing.assert_allclose(far, (gap ** 2).sum(axis=1) * 300 ** 2)


def test_few_directions_and_no_variance(spark):
    line = spark.createDataFrame(rows_of([[i, 2 * i, 7] for i in range(4)] * 2),
                                 "vec_id long, embedding array<long>, n string")
    found = whitened_components(line).toPandas()  # all on one line, each there twice
    assert set(found.component) == {1} and found.explained.round(9).eq(1).all() and len(found) == 8
    assert whitened_components(line.where("vec_id = 1")).count() == 0
    assert whitened_components(line.where(F.lit(False))).count() == 0
