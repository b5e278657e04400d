"""Golden cases: the 5 x 3 example, zero rows and columns, constant columns."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import dense_result, matrices_from_dense
from countmatrix.operators import normalize
from countmatrix.operators.stats import cell_statistics

EXAMPLE = np.array([[1, 2, 2], [0, 9, 7], [2, 3, 0], [0, 0, 8], [7, 2, 1]], dtype=float)

NORMALIZED = np.array([
    [1.291588834, 1.698916626, 1.647873877],
    [0, 7.645124816, 5.767558569],
    [2.583177668, 2.548374939, 0],
    [0, 0, 6.591495507],
    [9.041121838, 1.698916626, 0.823936938],
])

LOG_NORMALIZED = np.array([
    [1.240429821, 1.481526175, 1.453431821],
    [0, 3.180462830, 2.824779097],
    [1.897386920, 1.883096694, 0],
    [0, 0, 2.991743830],
    [3.397641973, 1.481526175, 0.902493186],
])


def test_example_normalization(spark):
    m = matrices_from_dense(spark, EXAMPLE)
    got = dense_result(normalize.pareto_normalize(m.entries, m.n_genes), "normalized", EXAMPLE.shape)
    assert np.allclose(got, NORMALIZED, atol=1e-8)


def test_example_statistics(spark):
    m = matrices_from_dense(spark, EXAMPLE)
    stats = {r["cell_id"]: r for r in cell_statistics(m.entries, m.cells, m.n_genes).collect()}
    assert [stats[100 + j]["library_size"] for j in range(3)] == [10, 16, 18]
    for j, expected in enumerate([math.log(48), math.log(360), math.log(432)]):
        assert stats[100 + j]["log_sum"] == pytest.approx(expected, rel=1e-12)
    alpha = {r["cell_id"]: r["alpha"] for r in normalize.pareto_alpha(
        cell_statistics(m.entries, m.cells, m.n_genes), m.n_genes).collect()}
    assert [alpha[100 + j] for j in range(3)] == pytest.approx([1.291588834, 0.849458313, 0.823936938], abs=1e-8)


def test_example_size_factors_and_log_normalization(spark):
    m = matrices_from_dense(spark, EXAMPLE)
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    factors = {r["cell_id"]: r for r in normalize.size_factors(stats, m.n_genes).collect()}
    assert [factors[100 + j]["size_factor"] for j in range(3)] == pytest.approx(
        [0.774240202, 1.177220806, 1.213685118], abs=1e-8)
    assert [factors[100 + j]["size_factor_scaled"] for j in range(3)] == pytest.approx(
        [0.733843088, 1.115797590, 1.150359322], abs=1e-8)
    got = dense_result(normalize.log_normalized_entries(m), "value", EXAMPLE.shape)
    assert np.allclose(got, LOG_NORMALIZED, atol=1e-8)


def test_zero_row_and_zero_column(spark):
    x = np.array([[1, 0], [3, 0], [0, 0]], dtype=float)
    m = matrices_from_dense(spark, x)
    got = dense_result(normalize.pareto_normalize(m.entries, m.n_genes), "normalized", x.shape)
    assert np.allclose(got[:, 0], [1.442695041, 4.328085123, 0], atol=1e-8)
    assert np.all(got[:, 1] == 0)
    unguarded = normalize.pareto_normalize_unguarded(m).where(F.col("cell_id") == 101).collect()
    assert len(unguarded) == 3 and all(math.isnan(r["normalized"]) for r in unguarded)
    alpha = {r["cell_id"]: r["alpha"] for r in normalize.pareto_alpha(
        cell_statistics(m.entries, m.cells, m.n_genes), m.n_genes).collect()}
    assert alpha[101] is None


def test_column_without_zeros(spark):
    x = np.array([[1, 2], [3, 2], [7, 2]], dtype=float)
    m = matrices_from_dense(spark, x)
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    plain = {r["cell_id"]: r["alpha"] for r in normalize.pareto_alpha(stats, m.n_genes).collect()}
    full = {r["cell_id"]: r["alpha"] for r in normalize.pareto_alpha_with_min(stats, m.n_genes).collect()}
    assert plain[100] == pytest.approx(0.721347520, abs=1e-8)
    assert full[100] == pytest.approx(1.442695041, abs=1e-8)
    assert full[101] is None


def test_adding_zero_gene_scales_by_n_plus_one_over_n(spark):
    m = matrices_from_dense(spark, EXAMPLE)
    bigger = matrices_from_dense(spark, np.vstack([EXAMPLE, np.zeros((1, 3))]))
    a = dense_result(normalize.pareto_normalize(m.entries, m.n_genes), "normalized", EXAMPLE.shape)
    b = dense_result(normalize.pareto_normalize(bigger.entries, bigger.n_genes), "normalized", (6, 3))
    assert np.allclose(b[:5], a * 6 / 5, rtol=1e-12)


def test_normalization_ignores_partitioning(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, size=(40, 7)).astype(float)
    a = dense_result(normalize.pareto_normalize(matrices_from_dense(spark, x, partitions=1).entries, 40),
                     "normalized", x.shape)
    b = dense_result(normalize.pareto_normalize(matrices_from_dense(spark, x, partitions=7).entries, 40),
                     "normalized", x.shape)
    assert np.allclose(a, b, rtol=1e-12)
    s = np.log1p(x).sum(axis=0)
    assert np.allclose(a, np.where(s > 0, x * 40 / np.where(s > 0, s, 1), 0), rtol=1e-12)
