"""Saved models: fit on cells, write the fitted parameters, read them back and
label cells with what was read.

A model table has one folder per experiment (partitioned Parquet), so
models of different experiments can be replaced independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.operators import cluster, normalize, reduce
from countmatrix.operators.matrix import CountMatrices
from countmatrix.operators.stats import CELL_KEY, cell_statistics
from countmatrix.plans.cells import (
    N_COMPONENTS,
    N_TOP_GENES,
    cells_per_experiment,
    feature_table,
    score_vectors,
    standardized_vectors,
    top_variable_genes,
)
from countmatrix.plans.clusters import KMEANS_SEED, cell_kmeans, cell_points, distinct_enough
from countmatrix.plans.triplet import load_matrices
from countmatrix.session import scratch_path
from countmatrix.sources.tables import overwriting, read_partitioned

DISTANCE_MEASURE = "euclidean"
DEFAULT_CUTOFF = "2025-07-01"


def save_kmeans(fit: cluster.KMeansFit, path: str) -> None:
    """One model per experiment: k, distance measure, training cost, centers."""
    ks = fit.centers.groupBy("grp").agg(F.count("*").cast("int").alias("k"))
    model = fit.centers.join(ks, "grp").join(fit.cost.select("grp", "cost"), "grp").select(
        F.col("grp").alias("experiment_id"), "k", F.lit(DISTANCE_MEASURE).alias("distance_measure"),
        F.col("cost").alias("training_cost"), "cluster", "center",
    )
    overwriting(model).partitionBy("experiment_id").parquet(path)


def load_kmeans(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path)


def kmeans_save_load(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Fit two-means on cell scores, save, load back and label every cell."""
    path = out_path or scratch_path(spark, "kmeans_models")
    _, scores = cell_points(spark, root)
    fit = cell_kmeans(spark, root, points=scores)
    save_kmeans(fit, path)
    loaded = load_kmeans(spark, path).select(F.col("experiment_id").cast("long").alias("grp"), "cluster", "center")
    fitted = fit.assignments.select("grp", "id")
    labeled = cluster.assign_to_centers(scores, loaded, "experiment_id", "cell_id", "scores")
    return labeled.join(fitted, ["grp", "id"], "left_semi").select(
        F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), F.col("cluster").cast("int"), "distance"
    )


# --- training on earlier cells, labelling later ones -------------------------------------

@dataclass(frozen=True)
class CellModel:
    size_factor_mean: DataFrame   # experiment_id, mean_size_factor
    features: DataFrame           # experiment_id, gene_id, idx, mean, sd
    components: DataFrame         # experiment_id, component, eigenvalue, loading
    centers: DataFrame            # experiment_id, cluster, center


def fit_cell_model(m: CountMatrices, n_top: int = N_TOP_GENES, n_components: int = N_COMPONENTS,
                   k: int = 2, seed: int = KMEANS_SEED) -> CellModel:
    """Size factors, variable genes, standardization, PCA and two-means on ``m``."""
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    factors = normalize.size_factors(stats, m.n_genes)
    sf_mean = factors.groupBy("experiment_id").agg(F.avg("size_factor").alias("mean_size_factor"))
    values = normalize.log_normalize(m.entries, factors).checkpoint(eager=True)
    top = top_variable_genes(values, m.cells, m.genes, n_top)
    features = feature_table(top).checkpoint(eager=True)
    eligible = cells_per_experiment(m.cells).where(F.col("n_cells") >= 2).select("experiment_id")
    cells = m.cells.join(eligible, "experiment_id", "left_semi")
    vectors = standardized_vectors(values, cells, features).checkpoint(eager=True)
    comps, scores = reduce.pca(vectors, "experiment_id", "cell_id", "z", n_components, limit_by_points=True)
    points = score_vectors(scores.select(F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"),
                                         "component", "score"))
    fit = cluster.kmeans(distinct_enough(points), "experiment_id", "cell_id", "scores", k=k, seed=seed)
    centers = fit.centers.select(F.col("grp").alias("experiment_id"), "cluster", "center")
    return CellModel(sf_mean, features, comps.withColumnRenamed("grp", "experiment_id"), centers)


def save_cell_model(model: CellModel, path: str) -> None:
    for name in ("size_factor_mean", "features", "components", "centers"):
        overwriting(getattr(model, name)).partitionBy("experiment_id").parquet(f"{path}/{name}")


def load_cell_model(spark: SparkSession, path: str) -> CellModel:
    return CellModel(*(read_partitioned(spark, f"{path}/{name}")
                       for name in ("size_factor_mean", "features", "components", "centers")))


def label_cells(m: CountMatrices, model: CellModel) -> DataFrame:
    """Label cells with a saved model: scale by own size factor over the
    training mean, log-normalize, standardize with the saved means and
    deviations, project on the saved components, take the nearest center."""
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    sf = stats.select(*CELL_KEY, F.when(F.col("log_sum") != 0, F.col("log_sum") / F.lit(float(m.n_genes)))
                      .alias("size_factor"))
    scaled = sf.join(model.size_factor_mean, "experiment_id").select(
        *CELL_KEY, (F.col("size_factor") / F.col("mean_size_factor")).alias("size_factor_scaled")
    )
    values = normalize.log_normalize(m.entries, scaled)
    cells = m.cells.join(model.components.select("experiment_id").distinct(), "experiment_id", "left_semi")
    vectors = standardized_vectors(values, cells, model.features)
    scores = reduce.project(vectors, model.components.withColumnRenamed("experiment_id", "grp"),
                            "experiment_id", "cell_id", "z")
    points = score_vectors(scores.select(F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"),
                                         "component", "score"))
    centers = model.centers.select(F.col("experiment_id").cast("long").alias("grp"), "cluster", "center")
    return cluster.assign_to_centers(points, centers, "experiment_id", "cell_id", "scores").select(
        F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), F.col("cluster").cast("int"), "distance"
    )


def kmeans_assign_new_cells(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                            out_path: str | None = None) -> DataFrame:
    """Train on cells captured before ``cutoff``, save, load, label later cells."""
    m = load_matrices(spark, root)
    before = F.col("captured_at") < F.to_timestamp(F.lit(cutoff))
    train_cells = m.cells.where(before)
    enough = cells_per_experiment(train_cells).where(F.col("n_cells") >= 2).select("experiment_id")
    train_cells = train_cells.join(enough, "experiment_id", "left_semi")
    train = CountMatrices(m.entries.join(train_cells.select(*CELL_KEY), CELL_KEY, "left_semi"),
                          train_cells, m.genes, m.n_genes)
    path = out_path or scratch_path(spark, "cell_models")
    save_cell_model(fit_cell_model(train), path)
    model = load_cell_model(spark, path)
    later_cells = m.cells.where(~before).join(enough, "experiment_id", "left_semi")
    later = CountMatrices(m.entries.join(later_cells.select(*CELL_KEY), CELL_KEY, "left_semi"),
                          later_cells, m.genes, m.n_genes)
    return label_cells(later, model)
