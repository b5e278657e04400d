"""Grouped PCA against numpy, and its laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import matrices_from_dense
from pyspark.sql import functions as F

from countmatrix.operators import reduce, sketched
from countmatrix.plans import cells


def _points(spark, groups: dict[int, np.ndarray], partitions: int = 5):
    rows = [(g, i, [float(v) for v in x[i]]) for g, x in groups.items() for i in range(x.shape[0])]
    return spark.createDataFrame(rows, "g long, id long, f array<double>").repartition(partitions)


def _numpy_pca(x: np.ndarray, k: int):
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:k]
    v = v[:, order]
    idx = np.argmax(np.abs(v), axis=0)
    v = v * np.sign(v[idx, np.arange(v.shape[1])])
    return w[order], v, x @ v


def test_grouped_pca_matches_numpy(spark):
    rng = np.random.default_rng(11)
    groups = {
        1: rng.normal(size=(60, 5)) @ np.diag([5, 3, 2, 1, 0.5]) + 3.0,
        2: rng.poisson(4, size=(35, 8)).astype(float),
        3: rng.normal(size=(4, 6)),
    }
    comps, scores = reduce.pca(_points(spark, groups), "g", "id", "f", k_max=4)
    comps = {(r["grp"], r["component"]): r for r in comps.collect()}
    got_scores = {(r["grp"], r["id"], r["component"]): r["score"] for r in scores.collect()}
    for g, x in groups.items():
        k = min(4, x.shape[1])
        w, v, s = _numpy_pca(x, k)
        for c in range(k):
            row = comps[(g, c + 1)]
            assert np.isclose(row["eigenvalue"], w[c], rtol=1e-9, atol=1e-12)
            if g != 3 or c < 3:
                assert np.allclose(row["loading"], v[:, c], atol=1e-9)
                assert np.allclose([got_scores[(g, i, c + 1)] for i in range(x.shape[0])], s[:, c], atol=1e-8)


def test_loadings_are_orthonormal_and_variances_descend(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 6)) * np.array([4, 3, 2, 1.5, 1, 0.5])
    comps, _ = reduce.pca(_points(spark, {7: x}), "g", "id", "f", k_max=6)
    rows = sorted(comps.collect(), key=lambda r: r["component"])
    v = np.array([r["loading"] for r in rows])
    assert np.allclose(v @ v.T, np.eye(6), atol=1e-10)
    values = [r["eigenvalue"] for r in rows]
    assert all(a >= b for a, b in zip(values, values[1:]))
    for r in rows:
        lv = np.array(r["loading"])
        assert lv[np.argmax(np.abs(lv))] > 0


def test_points_limit_components(spark):
    x = np.array([[1.0, 2.0, 0.0], [2.0, 0.5, 1.0], [0.0, 1.0, 3.0]])
    comps, scores = reduce.pca(_points(spark, {1: x}), "g", "id", "f", k_max=10, limit_by_points=True)
    assert comps.count() == 2
    assert scores.count() == 6


def test_randomized_pca_matches_exact_on_a_clear_spectrum(spark):
    from countmatrix.operators.randomized import randomized_pca

    rng = np.random.default_rng(31)
    n, d = 60, 14
    basis = np.linalg.qr(rng.normal(size=(d, d)))[0]
    x = (rng.normal(size=(n, d)) * np.array([9, 7, 5, 3, 2, 1.5, 1, .5, .4, .3, .2, .1, .05, .01])) @ basis.T
    rows = [(1, i, j, float(x[i, j])) for i in range(n) for j in range(d)]
    entries = spark.createDataFrame(rows, "grp long, row long, col long, value double")
    row_axis = spark.createDataFrame([(1, i) for i in range(n)], "grp long, row long")
    col_axis = spark.createDataFrame([(1, j) for j in range(d)], "grp long, col long")
    loadings, eigenvalues = randomized_pca(entries, row_axis, col_axis, n, k=3, oversample=6)
    w, v, _ = _numpy_pca(x, 3)
    got_w = sorted((r["component"], r["eigenvalue"]) for r in eigenvalues.collect())
    assert np.allclose([e for _, e in got_w], w, rtol=1e-6)
    got = {(r["col"], r["component"]): r["loading"] for r in loadings.collect()}
    for c in range(3):
        vec = np.array([got[(j, c + 1)] for j in range(d)])
        assert abs(abs(vec @ v[:, c]) - 1) < 1e-6


def test_randomized_pca_of_small_groups_runs_few_jobs_and_spread_ones_agree(spark, monkeypatch):
    from countmatrix.operators import randomized

    monkeypatch.setattr(randomized, "BLOCK_COLUMNS", 5)
    rng = np.random.default_rng(5)
    groups = {g: rng.poisson(1.0, size=(40, 12)) * rng.integers(1, 9, size=12) for g in (1, 2)}
    rows = [(g, i, j, float(x[i, j])) for g, x in groups.items() for i in range(40) for j in range(12) if x[i, j] and j != 3]
    entries = spark.createDataFrame(rows, "grp long, row long, col long, value double")
    row_axis = spark.createDataFrame([(g, i) for g in groups for i in range(40)], "grp long, row long")
    col_axis = spark.createDataFrame([(g, j) for g in groups for j in range(12)], "grp long, col long")
    found = {}
    spark.sparkContext.setJobGroup("small-groups", "iterations within tasks")
    found["whole"] = [t.collect() for t in randomized.randomized_pca(entries, row_axis, col_axis, 40, k=3, oversample=4)]
    # Iterations of small groups are no jobs of their own.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-groups")) < 30
    spark.sparkContext.setJobGroup("spread-groups", "iterations over blocks")
    found["spread"] = [t.collect() for t in randomized.randomized_pca(entries, row_axis, col_axis, 40, k=3, oversample=4, whole_values=0)]
    for loadings, eigenvalues in found.values():
        values = {(r["grp"], r["component"]): r["eigenvalue"] for r in eigenvalues}
        got = {(r["grp"], r["col"], r["component"]): r["loading"] for r in loadings}
        assert len(got) == 2 * 12 * 3
        for g, x in groups.items():
            w, v, _ = _numpy_pca(np.where(np.arange(12) == 3, 0, x).astype(float), 3)
            assert np.allclose([values[g, c + 1] for c in range(3)], w, rtol=1e-6)
            for c in range(3):
                assert abs(abs(sum(got[g, j, c + 1] * v[j, c] for j in range(12))) - 1) < 1e-5


@pytest.mark.parametrize("partitions", [8, 256])
def test_partial_sums_are_smaller_than_the_points(spark, partitions):
    rng = np.random.default_rng(8)
    x = rng.normal(3, 1, (900, 6))
    points = spark.createDataFrame([(i % 3, i, row.tolist()) for i, row in enumerate(x)], "g long, id long, x array<double>").repartition(partitions)
    sums = []

    def solve(grp, n, total, gram):
        return pd.DataFrame({"grp": [grp], "n": [n], "gram": [gram.reshape(-1)]})

    for whole in (0, 10**9):
        got = reduce.solve_grams(points, "g", "id", "x", solve, "grp long, n long, gram array<double>", whole).collect()
        sums.append({r["grp"]: np.array(r["gram"]) for r in got})
        assert {r["n"] for r in got} == {300}
    for g in range(3):
        own = x[np.arange(900) % 3 == g]
        np.testing.assert_allclose(sums[0][g], (own.T @ own).reshape(-1))
        np.testing.assert_allclose(sums[1][g], (own.T @ own).reshape(-1))
    dealt = points.select(F.col("g").alias("grp"), (F.col("id") % (300 // (6 * reduce.ROWS_PER_FEATURE))).alias("part"), F.col("x").alias("features"))
    assert reduce.partial_grams(dealt).select(F.sum(F.size("row"))).first()[0] < x.size


def test_a_constant_gene_has_no_variance(spark):
    values = [0.1, 0.7, 1 / 3, 5.123456789]
    for cells_count in (3, 7, 49):
        m = matrices_from_dense(spark, np.array([[v] * cells_count for v in values] + [[0.0] * cells_count, [1.5] + [0.0] * (cells_count - 1)]))
        got = {r["gene_id"]: r["variance"] for r in cells.gene_moments(m.entries, m.cells, m.genes).collect()}
        assert [got[i] for i in range(1, 6)] == [0.0] * 5
        assert got[6] == pytest.approx(np.var([1.5] + [0.0] * (cells_count - 1), ddof=1))


def test_sketched_scores_match_numpy(spark, monkeypatch):
    # Small blocks, so that every product runs over several.
    monkeypatch.setattr(sketched, "BLOCK", 16)
    rng = np.random.default_rng(14)
    strong = rng.normal(size=(70, 4)) @ np.diag([9, 6, 4, 2.5]) @ rng.normal(size=(4, 50))
    groups = {1: strong + rng.normal(size=(70, 50)) * 0.1 + 2, 2: np.outer(np.arange(40.0), np.arange(1.0, 19))}
    points = _points(spark, groups).select(F.col("g").alias("grp"), "id", F.col("f").alias("x"))
    got = {(r["grp"], r["id"], r["component"]): r["score"] for r in sketched.sketched_scores(points, 4, oversample=6, passes=3).collect()}
    for g, x in groups.items():
        _, _, want = _numpy_pca(x, 4)
        found = np.array([[got[g, i, c + 1] for c in range(4)] for i in range(len(x))])
        rank = 4 if g == 1 else 1
        np.testing.assert_allclose(found[:, :rank], want[:, :rank], atol=1e-6 * np.abs(want).max())
        assert np.abs(found[:, rank:]).max(initial=0) < 1e-6 * np.abs(want).max()


def test_scattered_arrays_need_no_python_worker(spark):
    from countmatrix.functions.arrays import scatter_dense

    rows = [(1, [4, 0, 2], [5.0, 1.0, 3.0], 6), (2, None, None, 3), (3, [0], [7.0], 1), (4, [1, 1], [2.0, 2.0], 2), (5, [], [], 0)]
    table = spark.createDataFrame(rows, "id int, at array<int>, value array<double>, width int")
    dense = table.select("id", scatter_dense(table["at"], table["value"], table["width"]).alias("x"))
    assert {r["id"]: r["x"] for r in dense.collect()} == {
        1: [1.0, 0.0, 3.0, 0.0, 5.0, 0.0], 2: [0.0] * 3, 3: [7.0], 4: [0.0, 2.0], 5: []}
    # A worker would hold the arrays of a whole batch of rows.
    assert "EvalPython" not in dense._jdf.queryExecution().toString()
