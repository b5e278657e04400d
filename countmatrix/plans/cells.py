"""Cell-level reduction: log-normalize, select variable genes, standardize and
take principal components of the cells of each triplet experiment.

The selected genes of an experiment are at most ``n_top`` (500), which bounds
the covariance each experiment needs; the number of cells is unbounded and
only ever streams through partial sums and blocked projections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.functions.arrays import scatter_dense
from countmatrix.functions.columns import group_label
from countmatrix.operators import normalize, reduce
from countmatrix.operators.matrix import CountMatrices
from countmatrix.operators.stats import CELL_KEY, cell_statistics
from countmatrix.plans.triplet import load_matrices

N_TOP_GENES = 500
N_COMPONENTS = 10


def cells_per_experiment(cells: DataFrame) -> DataFrame:
    return cells.groupBy("experiment_id").agg(F.count("*").alias("n_cells"))


def log_normalized(m: CountMatrices) -> DataFrame:
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    return normalize.log_normalize(m.entries, normalize.size_factors(stats, m.n_genes))


def gene_moments(values: DataFrame, cells: DataFrame, genes: DataFrame, min_cells: int = 2) -> DataFrame:
    """Mean and sample variance of every panel gene over an experiment's cells.

    Sums run over the stored entries only; the zeros enter through the cell
    count.  Experiments with fewer than ``min_cells`` cells are skipped.
    """
    counts = cells_per_experiment(cells).where(F.col("n_cells") >= min_cells)
    # Centered sums of the stored values, and the distance of their mean from 0: both are 0 for a constant gene.
    stored = values.groupBy("experiment_id", "gene_id").agg(
        F.count("*").alias("_n"), F.avg("value").alias("_mean"), F.var_pop("value").alias("_var"),
        (F.min("value") == F.max("value")).alias("_flat"))
    grid = counts.crossJoin(F.broadcast(genes.select("gene_id")))
    t = grid.join(stored, ["experiment_id", "gene_id"], "left")
    n = F.coalesce("_n", F.lit(0)).cast("double")
    absent = F.col("n_cells") - n
    within = F.when(F.col("_flat"), F.lit(0.0)).otherwise(n * F.col("_var"))
    squares = F.coalesce(within + F.col("_mean") * F.col("_mean") * n * absent / F.col("n_cells"), F.lit(0.0))
    return t.select("experiment_id", "gene_id", "n_cells", F.coalesce(F.col("_mean") * n / F.col("n_cells"), F.lit(0.0)).alias("mean"),
                    (squares / (F.col("n_cells") - 1)).alias("variance"))


def top_variable_genes(values: DataFrame, cells: DataFrame, genes: DataFrame, n_top: int = N_TOP_GENES) -> DataFrame:
    """The ``n_top`` genes of highest variance per experiment (ties: smaller id).

    The ranking window holds one experiment's panel, a fixed-size set.
    Variances are compared at 12 decimals so that genes whose variances are
    equal up to summation order tie exactly and fall back to gene_id.
    """
    moments = gene_moments(values, cells, genes)
    w = Window.partitionBy("experiment_id").orderBy(F.desc(F.round("variance", 12)), F.asc("gene_id"))
    ranked = moments.withColumn("var_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("var_rank") <= n_top).select("experiment_id", "gene_id", "mean", "variance", "var_rank")


def standardized_genes(values: DataFrame, cells: DataFrame, top: DataFrame) -> DataFrame:
    """(v - mean) / sd for every selected non-constant gene and every cell."""
    selected = top.where(F.col("variance") > 0)
    grid = cells.select("experiment_id", "cell_id").join(selected, "experiment_id")
    t = grid.join(values.select("experiment_id", "gene_id", "cell_id", "value"),
                  ["experiment_id", "gene_id", "cell_id"], "left")
    z = (F.coalesce(F.col("value"), F.lit(0.0)) - F.col("mean")) / F.sqrt("variance")
    return t.select("experiment_id", "gene_id", "cell_id", z.alias("value"))


@dataclass(frozen=True)
class CellReduction:
    """Fitted cell-level reduction of every experiment, and the cell scores."""

    features: DataFrame     # experiment_id, gene_id, idx, mean, sd
    vectors: DataFrame      # experiment_id, cell_id, z (standardized array)
    components: DataFrame   # experiment_id, component, eigenvalue, loading
    scores: DataFrame       # experiment_id, cell_id, component, score


def feature_table(top: DataFrame) -> DataFrame:
    """Selected non-constant genes with their position in the feature arrays."""
    selected = top.where(F.col("variance") > 0)
    w = Window.partitionBy("experiment_id").orderBy("var_rank")
    return selected.select(
        "experiment_id", "gene_id", (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "mean", F.sqrt("variance").alias("sd"),
    )


def standardized_vectors(values: DataFrame, cells: DataFrame, features: DataFrame) -> DataFrame:
    """One dense standardized array per cell (zeros filled through the means)."""
    per_exp = features.groupBy("experiment_id").agg(
        F.sort_array(F.collect_list(F.struct("idx", "mean", "sd"))).alias("_f")
    ).select("experiment_id", F.size("_f").alias("d"), F.col("_f.mean").alias("means"), F.col("_f.sd").alias("sds"))
    placed = values.join(features.select("experiment_id", "gene_id", "idx"), ["experiment_id", "gene_id"])
    sparse = placed.groupBy("experiment_id", "cell_id").agg(F.collect_list(F.struct("idx", "value")).alias("_pv"))
    t = cells.select("experiment_id", "cell_id").join(per_exp, "experiment_id").join(sparse, CELL_KEY, "left")
    dense = scatter_dense(F.col("_pv.idx"), F.col("_pv.value"), F.col("d"))
    centered = F.zip_with(dense, F.col("means"), lambda v, mu: v - mu)
    z = F.zip_with(centered, F.col("sds"), lambda v, sd: v / sd)
    return t.select("experiment_id", "cell_id", z.alias("z"))


def reduce_cells(m: CountMatrices, n_top: int = N_TOP_GENES, n_components: int = N_COMPONENTS) -> CellReduction:
    """Log-normalize, select and standardize genes, and take the cell PCA.

    Cells of experiments with at least 2 cells and one non-constant selected
    gene are scored on k = min(n_components, genes, cells - 1) components.
    """
    values = log_normalized(m).checkpoint(eager=True)
    top = top_variable_genes(values, m.cells, m.genes, n_top)
    features = feature_table(top).checkpoint(eager=True)
    eligible = cells_per_experiment(m.cells).where(F.col("n_cells") >= 2).select("experiment_id")
    cells = m.cells.join(eligible, "experiment_id", "left_semi")
    vectors = standardized_vectors(values, cells, features).checkpoint(eager=True)
    comps, scores = reduce.pca(vectors, "experiment_id", "cell_id", "z", n_components, limit_by_points=True)
    comps = comps.withColumnRenamed("grp", "experiment_id")
    scores = scores.select(F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), "component", "score")
    return CellReduction(features, vectors, comps, scores)


def score_vectors(scores: DataFrame) -> DataFrame:
    """(experiment_id, cell_id, scores array in component order)."""
    return scores.groupBy("experiment_id", "cell_id").agg(
        F.sort_array(F.collect_list(F.struct("component", "score"))).alias("_s")
    ).select("experiment_id", "cell_id", F.col("_s.score").alias("scores"))


def labeled_cells(cells: DataFrame) -> DataFrame:
    """Cells with a curated group, as a cleaned label."""
    return cells.where(F.col("group_name").isNotNull()).select(
        "experiment_id", "cell_id", group_label("group_name").alias("label")
    )


# --- jobs -------------------------------------------------------------------------

def top_variable_genes_job(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return top_variable_genes(log_normalized(m), m.cells, m.genes)


def standardize_genes_job(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    values = log_normalized(m)
    return standardized_genes(values, m.cells, top_variable_genes(values, m.cells, m.genes))


def pca_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return reduce_cells(load_matrices(spark, root)).scores


def scores_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    scores = reduce_cells(m).scores
    wide = scores.groupBy("experiment_id", "cell_id").agg(
        F.max(F.when(F.col("component") == 1, F.col("score"))).alias("pc1"),
        F.max(F.when(F.col("component") == 2, F.col("score"))).alias("pc2"),
    )
    labels = m.cells.select("cell_id", F.when(F.col("group_name").isNotNull(), group_label("group_name")).alias("group_label"))
    return wide.join(labels, "cell_id").select("experiment_id", "cell_id", "pc1", "pc2", "group_label")
