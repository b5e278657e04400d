"""Jobs over the triplet-delivered experiments.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame (jobs whose purpose is to write a table write it first and
return what they wrote).  The current count table is rebuilt from the raw
triplets by ``countmatrix.sources.triplets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.functions.columns import group_label, round_by_magnitude, sample_label, seeded_choice
from countmatrix.operators import evaluate, matrix, normalize
from countmatrix.operators.matrix import CountMatrices, count_matrices
from countmatrix.operators.stats import CELL_KEY, cell_statistics
from countmatrix.session import scratch_path
from countmatrix.sources import triplets
from countmatrix.sources.tables import overwriting, read_partitioned, read_tables, sized_by

ENTRY_KEY = ["experiment_id", "gene_id", "cell_id"]


def load_matrices(spark: SparkSession, root: str) -> CountMatrices:
    t = read_tables(spark, root)
    return count_matrices(t["umi_counts"], t["cells"], t["genes"], t["experiments"])


# --- ingest -----------------------------------------------------------------

def current_counts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Validate, de-duplicate and keep each experiment's latest release.

    Writes the current table (partitioned by experiment) and its quarantine,
    then returns the written table.
    """
    t = read_tables(spark, root)
    out = out_path or scratch_path(spark, "current_counts")
    counts = triplets.current_counts(t["umi_counts"], t["cells"], t["genes"])
    triplets.write_current_counts(counts, f"{out}/counts")
    triplets.write_quarantine(triplets.rejected_rows(t["umi_counts"], t["cells"], t["genes"]), f"{out}/quarantine")
    written = read_partitioned(spark, f"{out}/counts")
    return written.select(*triplets.CURRENT_COLUMNS)


def umi_count_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return triplets.rejected_rows(t["umi_counts"], t["cells"], t["genes"])


# --- shape and per-cell statistics --------------------------------------------

def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shape, stored entries, density, total counts and empty cells per experiment."""
    t = read_tables(spark, root)
    m = count_matrices(t["umi_counts"], t["cells"], t["genes"], t["experiments"])
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    per_exp = stats.groupBy("experiment_id").agg(
        F.count("*").alias("n_cells"),
        F.sum("n_detected").alias("n_entries"),
        F.sum("library_size").alias("total_umi"),
        F.sum(F.when(F.col("n_detected") == 0, 1).otherwise(0)).alias("n_empty_cells"),
    )
    valid = triplets.valid_rows(t["umi_counts"], t["cells"], t["genes"]).select("experiment_id").distinct()
    release = triplets.current_release(t["umi_counts"]).join(valid, "experiment_id", "left_semi")
    n = F.lit(m.n_genes).cast("bigint")
    return per_exp.join(release, "experiment_id", "left").select(
        "experiment_id",
        F.col("current_release").cast("int").alias("release_no"),
        n.alias("n_genes"),
        F.col("n_cells").cast("bigint").alias("n_cells"),
        F.col("n_entries").cast("bigint").alias("n_entries"),
        (F.col("n_entries") / (n * F.col("n_cells"))).alias("density"),
        F.col("total_umi").cast("double").alias("total_umi"),
        F.col("n_empty_cells").cast("bigint").alias("n_empty_cells"),
    )


def cell_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    stats = cell_statistics(m.entries, m.cells, m.n_genes)
    alpha = normalize.pareto_alpha(stats, m.n_genes)
    factors = normalize.size_factors(stats, m.n_genes)
    return stats.join(alpha, CELL_KEY).join(factors, CELL_KEY).select(
        "experiment_id", "cell_id", "library_size", "n_detected", "log_sum", "alpha",
        "size_factor", "size_factor_scaled",
    )


def cell_library_sizes(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return cell_statistics(m.entries, m.cells, m.n_genes).select(
        "experiment_id", "cell_id", F.col("library_size").alias("total")
    )


def column_log_sums(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return cell_statistics(m.entries, m.cells, m.n_genes).select("experiment_id", "cell_id", "log_sum")


def column_mins(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return cell_statistics(m.entries, m.cells, m.n_genes).select(
        "experiment_id", "cell_id", F.col("n_detected").alias("n_entries"), "min_count", "max_count"
    )


def pareto_alpha(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return normalize.pareto_alpha(cell_statistics(m.entries, m.cells, m.n_genes), m.n_genes)


def pareto_alpha_with_min(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return normalize.pareto_alpha_with_min(cell_statistics(m.entries, m.cells, m.n_genes), m.n_genes)


def size_factors(spark: SparkSession, root: str) -> DataFrame:
    m = load_matrices(spark, root)
    return normalize.size_factors(cell_statistics(m.entries, m.cells, m.n_genes), m.n_genes)


# --- element-wise layers ------------------------------------------------------

def pareto_normalized(m: CountMatrices) -> DataFrame:
    return normalize.pareto_normalize(m.entries, m.n_genes)


def pareto_normalize(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The flagship job: normalize every triplet matrix and write the result.

    The table is written partitioned by experiment and returned as read back.
    """
    m = load_matrices(spark, root)
    out = out_path or scratch_path(spark, "pareto_normalized")
    normalized = pareto_normalized(m)
    overwriting(sized_by(normalized)).partitionBy("experiment_id").parquet(out)
    return read_partitioned(spark, out).select("experiment_id", "gene_id", "cell_id", "normalized")


def pareto_normalize_unguarded(spark: SparkSession, root: str) -> DataFrame:
    return normalize.pareto_normalize_unguarded(load_matrices(spark, root))


def log_normalize(spark: SparkSession, root: str) -> DataFrame:
    return normalize.log_normalized_entries(load_matrices(spark, root))


def log1p_counts(spark: SparkSession, root: str) -> DataFrame:
    return normalize.log1p_values(load_matrices(spark, root).entries)


def subtract_log_min(spark: SparkSession, root: str) -> DataFrame:
    return normalize.subtract_log_min(load_matrices(spark, root))


def add_scalar(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    return matrix.add_scalar(load_matrices(spark, root), c)


def transpose_counts(spark: SparkSession, root: str) -> DataFrame:
    return matrix.transpose(load_matrices(spark, root).entries)


def expression_layers(spark: SparkSession, root: str) -> DataFrame:
    return normalize.expression_layers(load_matrices(spark, root))


def assemble_gene_vectors(spark: SparkSession, root: str) -> DataFrame:
    return matrix.gene_vectors(load_matrices(spark, root))


def preview(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """Stored normalized entries of the ``rows`` lowest gene ids of the panel."""
    m = load_matrices(spark, root)
    first = m.genes.select("gene_id").orderBy("gene_id").limit(rows)
    return pareto_normalized(m).join(F.broadcast(first), "gene_id", "left_semi").select(
        "experiment_id", "gene_id", "cell_id", "normalized"
    )


def round_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Normalized values beside their export rounding."""
    normalized = pareto_normalized(load_matrices(spark, root))
    return normalized.select(
        "experiment_id", "gene_id", "cell_id", F.col("normalized").alias("value"),
        round_by_magnitude("normalized").alias("rounded"),
    )


# --- labels ---------------------------------------------------------------------

def assign_random_groups(spark: SparkSession, root: str, seed: int = 1234,
                         groups: tuple[str, ...] = ("Group1", "Group2", "Group3")) -> DataFrame:
    """Stand-in labels: a seeded uniform draw per cell_id, order independent."""
    cells = read_tables(spark, root, ["cells"])["cells"]
    return cells.select("cell_id", "experiment_id", seeded_choice(seed, list(groups), "cell_id").alias("random_group"))


def adjusted_rand_index(spark: SparkSession, root: str) -> DataFrame:
    """ARI between curated groups and samples, per experiment."""
    cells = read_tables(spark, root, ["cells"])["cells"]
    labeled = cells.where(F.col("group_name").isNotNull() & F.col("sample_name").isNotNull()).select(
        "experiment_id", group_label("group_name").alias("g"), sample_label("sample_name").alias("s")
    )
    return evaluate.adjusted_rand_index(labeled, "experiment_id", "g", "s").select(
        "experiment_id", F.col("n_items").alias("n_cells"), "ari"
    )


# --- releases -------------------------------------------------------------------

def _reprocessed(spark: SparkSession, root: str):
    t = read_tables(spark, root)
    both, stored = triplets.reprocessed_counts(t["umi_counts"], t["cells"], t["genes"])
    a = stored.where(F.col("release_no") == 1).select(*ENTRY_KEY, F.col("umi").alias("value"))
    b = stored.where(F.col("release_no") == 2).select(*ENTRY_KEY, F.col("umi").alias("value"))
    return t, both, a, b


def percent_delta(spark: SparkSession, root: str) -> DataFrame:
    _, _, a, b = _reprocessed(spark, root)
    return evaluate.percent_delta(a, b, ENTRY_KEY)


def percent_delta_summary(spark: SparkSession, root: str) -> DataFrame:
    t, both, a, b = _reprocessed(spark, root)
    n_genes = t["genes"].select("gene_id").distinct().count()
    grid = (
        t["cells"].join(both, "experiment_id", "left_semi")
        .groupBy("experiment_id").agg((F.count("*") * F.lit(n_genes)).alias("n_entries"))
    )
    return evaluate.percent_delta_summary(evaluate.percent_delta(a, b, ENTRY_KEY), grid)
