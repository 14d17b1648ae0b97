"""Whitening against numpy on vectors far from zero, and eigenvectors of hard matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.whitening import eigenvectors, fixed_point, whiten


def vectors(spark, rows, kind="array<bigint>"):
    return spark.createDataFrame(rows, f"vec_id bigint, vector {kind}, n string, `a.b` int")


def test_matches_numpy_and_is_the_identity(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 20).astype(int) + 1_000_000
    x[100:200] = x[100]
    got = whiten(vectors(spark, [(i, v.tolist(), None, None) for i, v in enumerate(x)]).repartition(5), components=4).toPandas()
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for k in range(4):
        mine = got[got["component"] == k + 1].sort_values("vec_id")
        want = centred @ axes[:, k] / np.sqrt(values[k])
        want *= np.sign(want @ mine["whitened"].to_numpy())
        assert np.allclose(mine["whitened"], want, atol=1e-11)
        assert np.allclose(mine["explained"], values[k] / values.sum(), rtol=1e-12)
        assert [int(d) for d in mine["deviation"]] == ((n * x - total) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.1], [2, 2, 2, 1, 1], [1e8, 1e8 - 1e-3, 1, 0, 0], [0, 0, 0, 0, 0]])
def test_eigenvectors_of_clustered_values(values):
    axes = np.linalg.qr(np.random.default_rng(5).normal(size=(5, 5)))[0].astype(np.longdouble)
    a = (axes * np.array(values, dtype=np.longdouble)) @ axes.T
    found, x = eigenvectors(((a + a.T) / 2).astype(float))
    assert np.allclose(found, values, rtol=1e-13, atol=1e-15 * max(values))
    assert np.abs(x.T @ x - np.eye(5)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() <= 1e-14 * max(1, max(values))


def test_odd_rows(spark):
    rows = [(1, [0, 0], "x", 1), (2, [2, 0], "x", 1), (2, [2, 0], "x", 1), (None, [0, 0], None, None), (4, None, "x", 1),
            (5, [None, 1], "x", 1), (6, [7], "x", 1), (7, [], "x", 1)]
    got = whiten(vectors(spark, rows)).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"], int(r["deviation"]), round(r["whitened"], 9)) for r in got) == [
        (0, 1, 4, 16, -1), (1, 1, 4, 16, -1), (2, 1, 4, 16, 1), (2, 1, 4, 16, 1)]
    # Beyond 64 bits.
    far = whiten(vectors(spark, [(1, [0], "x", 1), (2, [1 << 40], "x", 1)])).collect()
    assert {int(r["deviation"]) for r in far} == {1 << 80}


@pytest.mark.parametrize("rows", [[], [(1, [3, 4], None, None)], [(1, [3, 4], None, None)] * 3])
def test_nothing_to_whiten(spark, rows):
    assert whiten(vectors(spark, rows)).collect() == []


def test_fixed_point(spark):
    rows = [(1, [0.5, -0.01], None, None), (2, [float("nan")], None, None), (3, [float("-inf")], None, None),
            (4, [None], None, None), (5, None, None, None), (6, [], None, None)]
    got = vectors(spark, rows, "array<float>").select(fixed_point(F.col("vector"), 64, 10).alias("v")).collect()
    assert [r["v"] for r in got] == [[42, 9], None, None, None, None, []]
