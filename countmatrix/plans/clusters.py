"""Clustering and cluster-quality jobs over the cell-level component scores.

Cell scores come from ``countmatrix.plans.cells.reduce_cells``.  Curated
groups are compared after cleaning (white space removed, lower case);
cells without a group take no part in group metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.operators import cluster, evaluate, silhouette
from countmatrix.plans.cells import labeled_cells, reduce_cells, score_vectors
from countmatrix.plans.triplet import load_matrices
from countmatrix.session import scratch_path
from countmatrix.sources.tables import overwriting

KMEANS_SEED = 1
CLARA_SEED = 1234
SILHOUETTE_SAMPLE = 2000


def cell_points(spark: SparkSession, root: str):
    """(matrices, cell score vectors): one row per scored cell."""
    m = load_matrices(spark, root)
    points = score_vectors(reduce_cells(m).scores).checkpoint(eager=True)
    return m, points


def distinct_enough(points: DataFrame, min_distinct: int = 2) -> DataFrame:
    """Points of groups holding at least ``min_distinct`` distinct vectors."""
    distinct = points.select("experiment_id", "scores").distinct().groupBy("experiment_id").agg(
        F.count("*").alias("_d")
    ).where(F.col("_d") >= min_distinct)
    return points.join(distinct.select("experiment_id"), "experiment_id", "left_semi")


def cell_kmeans(spark: SparkSession, root: str, k: int = 2, points: DataFrame | None = None) -> cluster.KMeansFit:
    if points is None:
        _, points = cell_points(spark, root)
    return cluster.kmeans(distinct_enough(points), "experiment_id", "cell_id", "scores", k=k, seed=KMEANS_SEED)


def kmeans_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    fit = cell_kmeans(spark, root)
    return fit.assignments.groupBy("grp", "cluster").agg(F.count("*").alias("n_cells")).select(
        F.col("grp").alias("experiment_id"), "cluster", "n_cells"
    )


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    fit = cell_kmeans(spark, root)
    return fit.assignments.select(F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), "cluster", "distance")


def kmeans_centers(spark: SparkSession, root: str) -> DataFrame:
    fit = cell_kmeans(spark, root)
    return fit.centers.select(
        F.col("grp").alias("experiment_id"), "cluster", F.posexplode("center").alias("pos", "value")
    ).select("experiment_id", "cluster", (F.col("pos") + 1).cast("int").alias("dim"), "value")


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    fit = cell_kmeans(spark, root)
    return fit.cost.select(F.col("grp").alias("experiment_id"), F.col("n").alias("n_cells"), "cost")


# --- CLARA and group metrics ----------------------------------------------------------

def group_counts(labels: DataFrame) -> DataFrame:
    """(experiment_id, k = distinct labels, n_labeled)."""
    return labels.groupBy("experiment_id").agg(
        F.countDistinct("label").cast("int").alias("k"), F.count("*").alias("n_labeled")
    )


def clara_on_cells(m, points: DataFrame) -> cluster.ClaraFit:
    labels = labeled_cells(m.cells)
    n_points = points.groupBy("experiment_id").agg(F.count("*").alias("_n"))
    ks = group_counts(labels).join(n_points, "experiment_id").where(
        (F.col("k") >= 2) & (F.col("_n") > F.col("k"))
    ).select(F.col("experiment_id").cast("long").alias("grp"), "k")
    eligible = points.join(ks.select(F.col("grp").alias("experiment_id")), "experiment_id", "left_semi")
    return cluster.clara(eligible, "experiment_id", "cell_id", "scores", ks, seed=CLARA_SEED)


def clara_cells(spark: SparkSession, root: str) -> DataFrame:
    m, points = cell_points(spark, root)
    fit = clara_on_cells(m, points)
    return fit.assignments.select(
        F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), F.col("cluster").cast("int"),
        "medoid_id", "distance",
    )


def labeled_points(m, points: DataFrame) -> DataFrame:
    return points.join(labeled_cells(m.cells).select("cell_id", "label"), "cell_id")


def silhouette_squared(spark: SparkSession, root: str) -> DataFrame:
    m, points = cell_points(spark, root)
    widths = silhouette.squared_silhouette(labeled_points(m, points), "experiment_id", "cell_id", "label", "scores")
    return widths.groupBy("grp").agg(F.count("*").alias("n_cells"), F.avg("width").alias("silhouette")).select(
        F.col("grp").alias("experiment_id"), "n_cells", "silhouette"
    )


def silhouette_widths_of(m, points: DataFrame) -> DataFrame:
    widths = silhouette.euclidean_widths(labeled_points(m, points), "experiment_id", "cell_id", "label", "scores")
    return widths.select(
        F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), F.col("label").alias("group_label"),
        "neighbor_label", "width",
    )


def silhouette_widths(spark: SparkSession, root: str) -> DataFrame:
    m, points = cell_points(spark, root)
    return silhouette_widths_of(m, points)


def mean_widths(widths: DataFrame) -> DataFrame:
    return widths.groupBy("experiment_id").agg(F.count("*").alias("n_cells"), F.avg("width").alias("mean_width"))


def silhouette_mean(spark: SparkSession, root: str) -> DataFrame:
    m, points = cell_points(spark, root)
    return mean_widths(silhouette_widths_of(m, points))


def silhouette_sampled(spark: SparkSession, root: str, size: int = SILHOUETTE_SAMPLE, seed: int = 7) -> DataFrame:
    """Mean group silhouette over a seeded uniform sample of labeled cells."""
    m, points = cell_points(spark, root)
    labeled = labeled_points(m, points)
    sample = silhouette.sample_per_group(labeled, "experiment_id", "cell_id", size, seed)
    widths = silhouette.euclidean_widths(sample, "experiment_id", "cell_id", "label", "scores")
    return widths.groupBy("grp").agg(F.count("*").alias("n_sampled"), F.avg("width").alias("mean_width")).select(
        F.col("grp").alias("experiment_id"), "n_sampled", "mean_width"
    )


def pairwise_distances(spark: SparkSession, root: str) -> DataFrame:
    _, points = cell_points(spark, root)
    pairs = silhouette.pairwise_distances(points, "experiment_id", "cell_id", "scores")
    return pairs.select(
        F.col("grp").alias("experiment_id"), F.col("id_a").alias("cell_a"), F.col("id_b").alias("cell_b"), "distance"
    )


def cluster_group_agreement(spark: SparkSession, root: str) -> DataFrame:
    """k-means with k = number of curated groups, and its ARI against them."""
    m, points = cell_points(spark, root)
    labeled = labeled_points(m, points)
    ks = group_counts(labels := labeled_cells(m.cells).join(points.select("cell_id"), "cell_id", "left_semi"))
    ks = ks.where((F.col("k") >= 2) & (F.col("n_labeled") > F.col("k")))
    eligible = labeled.join(ks.select("experiment_id"), "experiment_id", "left_semi")
    fit = cluster.kmeans(eligible, "experiment_id", "cell_id", "scores",
                         k=ks.select(F.col("experiment_id").cast("long").alias("grp"), "k"), seed=KMEANS_SEED)
    pairs = fit.assignments.select(F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), "cluster").join(
        labels.select("cell_id", "label"), "cell_id"
    )
    ari = evaluate.adjusted_rand_index(pairs, "experiment_id", "cluster", "label")
    return ari.join(ks, "experiment_id").select(
        "experiment_id", "k", F.col("n_items").alias("n_cells"), "ari"
    )


def _short_number(col) -> F.Column:
    """A rounded value without trailing zeros: 0.5, -0.042, 1."""
    text = F.format_number(col, 3)
    text = F.regexp_replace(text, ",", "")
    text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Group silhouette and group-vs-sample ARI, rounded and as text lines."""
    from countmatrix.plans.triplet import adjusted_rand_index

    m, points = cell_points(spark, root)
    sil = mean_widths(silhouette_widths_of(m, points)).select(
        "experiment_id", F.lit("group_silhouette").alias("metric"), F.col("mean_width").alias("v"),
        F.lit("Silhouette of groups: ").alias("_prefix"),
    )
    ari = adjusted_rand_index(spark, root).select(
        "experiment_id", F.lit("group_sample_ari").alias("metric"), F.col("ari").alias("v"),
        F.lit("ARI of groups vs samples: ").alias("_prefix"),
    )
    both = sil.select("experiment_id").join(ari.select("experiment_id"), "experiment_id")
    stacked = sil.unionByName(ari).join(both, "experiment_id", "left_semi")
    value = F.round("v", 3)
    return stacked.select(
        "experiment_id", "metric", value.alias("value"), F.concat(F.col("_prefix"), _short_number(value)).alias("line")
    )


def analyze_cells(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Log-normalize, reduce and CLARA-cluster cells; report ARI and silhouette.

    Stores the measures and, beside them, two text lines for each experiment.
    """
    m, points = cell_points(spark, root)
    fit = clara_on_cells(m, points)
    labels = labeled_cells(m.cells)
    pairs = fit.assignments.select(F.col("grp").alias("experiment_id"), F.col("id").alias("cell_id"), "cluster").join(
        labels.select("cell_id", "label"), "cell_id"
    )
    ari = evaluate.adjusted_rand_index(pairs, "experiment_id", "cluster", "label")
    sil = mean_widths(silhouette_widths_of(m, points))
    ks = group_counts(labels.join(points.select("cell_id"), "cell_id", "left_semi"))
    ks = ks.where((F.col("k") >= 2) & (F.col("n_labeled") >= F.col("k") + 1))
    out = ks.join(ari, "experiment_id").join(sil.select("experiment_id", "mean_width"), "experiment_id").select(
        "experiment_id", F.col("n_labeled").alias("n_cells"), "k",
        F.round("ari", 3).alias("ari"), F.round("mean_width", 3).alias("group_silhouette"),
    )
    path = out_path or scratch_path(spark, "cell_analysis")
    overwriting(out).parquet(f"{path}/measures")
    measures = spark.read.parquet(f"{path}/measures")
    lines = F.array(F.concat(F.lit("ARI from normalized data: "), _short_number(F.col("ari"))),
                    F.concat(F.lit("Silhouette from normalized data: "), _short_number(F.col("group_silhouette"))))
    overwriting(measures.select("experiment_id", F.explode(lines).alias("line"))).parquet(f"{path}/lines")
    return measures
