"""Pareto normalization and the transforms around it.

For a matrix with n rows (genes) and a column (cell) j:

    S[j]     = sum over i of ln(1 + x[i, j])      the column log-sum
    alpha[j] = n / S[j]                           Pareto shape estimate
    y[i, j]  = x[i, j] * n / S[j]                 normalized value

An all-zero column has S = 0: by default it stays all zero (the zero guard);
the unguarded variant gives NaN for each of its entries.  Size factors are
1 / alpha, optionally rescaled to mean 1 within the experiment, and the
log-normalized value is log2(1 + x / size_factor).

The per-cell log-sum is a window over (experiment_id, cell_id): the window
partition is one column of one matrix, bounded by the panel size, and the
entries are normally already hash-partitioned by that key, so it costs no
extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmatrix.operators.matrix import CountMatrices, dense_grid
from countmatrix.operators.stats import CELL_KEY, cell_statistics, per_experiment_mean


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 (ANSI mode makes x / 0 an error)."""
    return F.when(den != 0, num / den)


def with_log_sums(entries: DataFrame, key: list[str] = CELL_KEY, value: str = "value") -> DataFrame:
    per_column = Window.partitionBy(*key)
    return entries.withColumn("log_sum", F.sum(F.log1p(value)).over(per_column))


def pareto_alpha(stats: DataFrame, n_genes: int) -> DataFrame:
    """alpha = n / S per cell; null for an all-zero cell."""
    return stats.select(*CELL_KEY, _safe_div(F.lit(float(n_genes)), F.col("log_sum")).alias("alpha"))


def pareto_alpha_with_min(stats: DataFrame, n_genes: int) -> DataFrame:
    """The full estimator n / (S - n ln(1 + m)), m the cell's minimum count.

    The denominator is zero exactly when the cell is constant over the genes
    (min = max); that case is tested directly, because the floating-point
    difference of a sum of n equal terms and n times the term need not be 0.
    """
    n = F.lit(float(n_genes))
    constant = F.col("min_count") == F.col("max_count")
    den = F.col("log_sum") - n * F.log1p("min_count")
    return stats.select(*CELL_KEY, F.when(~constant & (den != 0), n / den).alias("alpha"))


def size_factors(stats: DataFrame, n_genes: int) -> DataFrame:
    """size_factor = S / n (null for an all-zero cell) and its mean-1 rescaling."""
    raw = stats.select(
        *CELL_KEY,
        F.when(F.col("log_sum") != 0, F.col("log_sum") / F.lit(float(n_genes))).alias("size_factor"),
    )
    with_mean = per_experiment_mean(raw, "size_factor", "_mean_sf")
    return with_mean.select(
        *CELL_KEY, "size_factor", _safe_div(F.col("size_factor"), F.col("_mean_sf")).alias("size_factor_scaled")
    )


def pareto_normalize(entries: DataFrame, n_genes: int, guard: bool = True, keep: tuple[str, ...] = (),
                     key: list[str] = CELL_KEY) -> DataFrame:
    """x * n / S per stored entry, beside the columns to ``keep``; S is summed by ``key``.

    Every stored entry is non-zero, so S > 0 for its cell and the guard only
    matters for entries of value 0, should a caller keep them.
    """
    normalized = F.col("value") * F.lit(float(n_genes)) / F.col("log_sum")
    guarded = F.when(F.col("log_sum") != 0, normalized).otherwise(F.lit(0.0 if guard else float("nan")))
    return with_log_sums(entries, key).select("experiment_id", "gene_id", "cell_id", *keep, guarded.alias("normalized"))


def pareto_normalize_unguarded(m: CountMatrices) -> DataFrame:
    """Normalization without the zero guard.

    Stored entries are normalized as usual; every gene of an all-zero cell
    gets NaN, which is what dividing 0 by S = 0 gives.
    """
    stored = pareto_normalize(m.entries, m.n_genes, guard=False)
    empty_cells = m.cells.select(*CELL_KEY).join(m.entries.select(*CELL_KEY), CELL_KEY, "left_anti")
    nan_rows = dense_grid(empty_cells, m.genes).select(
        "experiment_id", "gene_id", "cell_id", F.lit(float("nan")).alias("normalized")
    )
    return stored.unionByName(nan_rows)


def log_normalize(entries: DataFrame, factors: DataFrame) -> DataFrame:
    """log2(1 + x / f) with f the cell's mean-1 size factor; stays sparse."""
    joined = entries.join(factors.select(*CELL_KEY, "size_factor_scaled"), CELL_KEY)
    return joined.select(
        "experiment_id", "gene_id", "cell_id",
        F.log2(F.lit(1.0) + F.col("value") / F.col("size_factor_scaled")).alias("value"),
    )


def log1p_values(entries: DataFrame) -> DataFrame:
    return entries.select("experiment_id", "gene_id", "cell_id", F.log1p("value").alias("value"))


def subtract_log_min(m: CountMatrices) -> DataFrame:
    """ln(1 + x) - ln(min over genes of (1 + x)), per cell.

    A cell lacking any gene has minimum 1, so nothing is subtracted and its
    zeros stay zeros; only a cell with every gene stored is shifted, and then
    all its entries are stored, so the result stays sparse over the entries.
    """
    stats = cell_statistics(m.entries, m.cells, m.n_genes).select(*CELL_KEY, "min_count")
    shifted = m.entries.join(stats, CELL_KEY).select(
        "experiment_id", "gene_id", "cell_id",
        (F.log1p("value") - F.log1p("min_count")).alias("value"),
    )
    return shifted.where(F.col("value") != 0)


def log_normalized_entries(m: CountMatrices) -> DataFrame:
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    return log_normalize(m.entries, size_factors(stats, m.n_genes))


def expression_layers(m: CountMatrices) -> DataFrame:
    """Raw, log, Pareto-normalized and log-normalized values on one key."""
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    factors = size_factors(stats, m.n_genes).select(*CELL_KEY, "size_factor_scaled")
    n = F.lit(float(m.n_genes))
    joined = m.entries.join(stats.select(*CELL_KEY, "log_sum"), CELL_KEY).join(factors, CELL_KEY)
    return joined.select(
        "experiment_id", "gene_id", "cell_id",
        F.col("value").alias("counts"),
        F.log1p("value").alias("log_counts"),
        F.when(F.col("log_sum") != 0, F.col("value") * n / F.col("log_sum")).otherwise(F.lit(0.0)).alias("pareto"),
        F.log2(F.lit(1.0) + F.col("value") / F.col("size_factor_scaled")).alias("log_normalized"),
    )
