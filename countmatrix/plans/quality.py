"""Quality control of cells and genes, bulk profiles, and comparison with stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.functions.columns import group_label, sample_label
from countmatrix.operators import evaluate
from countmatrix.operators.matrix import count_matrices, triplet_cells
from countmatrix.operators.positions import consecutive_index
from countmatrix.operators.stats import CELL_KEY, cell_statistics
from countmatrix.plans.triplet import ENTRY_KEY, load_matrices, pareto_normalized
from countmatrix.sources import triplets
from countmatrix.sources.tables import read_table, read_tables

# Makes the median absolute deviation of normal values their standard deviation.
MAD_SCALE = 1.4826


def is_mitochondrial() -> F.Column:
    return F.lower("symbol").startswith("mt-")


def medians(values: DataFrame, group: list[str], name: str) -> DataFrame:
    """Exact median of ``v`` per group, from positions in a distributed sort."""
    placed = consecutive_index(values.select(*group, "cell_id", "v"), group, ["v", "cell_id"], "pos")
    sizes = values.groupBy(*group).agg(F.count("*").alias("n"))
    middle = (F.col("pos") == F.floor((F.col("n") - 1) / 2)) | (F.col("pos") == F.floor(F.col("n") / 2))
    return placed.join(sizes, group).where(middle).groupBy(*group).agg(F.avg("v").alias(name))


def cell_qc_flags(spark: SparkSession, root: str, deviations: float = 3.0) -> DataFrame:
    """Cells far from their experiment's median in library size, detected genes or mitochondrial share."""
    m = load_matrices(spark, root)
    stats = cell_statistics(m.entries, m.cells, m.n_genes).select(*CELL_KEY, "library_size", "n_detected")
    mito = m.entries.join(F.broadcast(m.genes.where(is_mitochondrial()).select("gene_id")), "gene_id", "left_semi")
    mito = mito.groupBy(*CELL_KEY).agg(F.sum("value").alias("mt"))
    cells = stats.join(mito, CELL_KEY, "left").select(
        *stats.columns, F.when(F.col("library_size") != 0, F.coalesce("mt", F.lit(0.0)) / F.col("library_size")).alias("mt_share"))
    cells = cells.checkpoint(eager=True)
    # Each measure is signed so that a flagged value lies below its limit.
    measures = {"low_library_size": F.log1p("library_size"), "few_genes": F.log1p("n_detected"), "high_mt_share": -F.col("mt_share")}
    long = cells.select(*CELL_KEY, F.explode(F.array(*[F.struct(F.lit(k).alias("flag"), v.cast("double").alias("v")) for k, v in measures.items()])).alias("m"))
    long = long.select(*CELL_KEY, "m.flag", "m.v").where(F.col("v").isNotNull())
    group = ["experiment_id", "flag"]
    centers = medians(long, group, "median").checkpoint(eager=True)
    spread = medians(long.join(centers, group).withColumn("v", F.abs(F.col("v") - F.col("median"))), group, "mad")
    below = long.join(centers.join(spread, group), group).where(
        F.col("v") < F.col("median") - deviations * MAD_SCALE * F.col("mad"))
    flags = below.groupBy(*CELL_KEY).agg(F.collect_set("flag").alias("flags"))
    return cells.join(flags, CELL_KEY, "left").select(
        *cells.columns, *[F.coalesce(F.array_contains("flags", k), F.lit(False)).alias(k) for k in measures])


def gene_panel_qc(spark: SparkSession, root: str) -> DataFrame:
    """How widely and strongly each panel gene is seen over all cells, and what its symbol says."""
    m = load_matrices(spark, root)
    n = F.lit(m.cells.count()).cast("double")
    seen = pareto_normalized(m).groupBy("gene_id").agg(
        F.count("*").cast("double").alias("k"), F.avg("normalized").alias("mu"), F.var_pop("normalized").alias("var"))
    k, mu = F.coalesce("k", F.lit(0.0)), F.coalesce("mu", F.lit(0.0))
    # Squared deviations of the stored values, and what the absent zeros add to them.
    squares = k * F.coalesce("var", F.lit(0.0)) + k * (n - k) / n * mu * mu
    shared = m.genes.groupBy(F.lower("symbol").alias("lowered")).agg((F.count("*") > 1).alias("is_repeated_symbol"))
    return m.genes.join(seen, "gene_id", "left").join(shared, F.lower("symbol") == F.col("lowered")).select(
        "gene_id", "symbol", F.when(n > 0, k / n).alias("detection_rate"), F.when(n > 0, k * mu / n).alias("mean"),
        F.when(n > 1, squares / (n - 1)).alias("variance"), is_mitochondrial().alias("is_mitochondrial"), "is_repeated_symbol")


def pseudobulk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each sample's cells added up by curated group."""
    m = load_matrices(spark, root)
    profile = ["experiment_id", "sample", "group_label"]
    cells = m.cells.where("sample_name is not null and group_name is not null").select(
        *CELL_KEY, sample_label("sample_name").alias("sample"), group_label("group_name").alias("group_label"))
    sums = m.entries.join(cells, CELL_KEY).groupBy(*profile, "gene_id").agg(F.sum("value").alias("umi"))
    totals = sums.groupBy(*profile).agg(F.sum("umi").alias("total"))
    sizes = cells.groupBy(*profile).agg(F.count("*").alias("n_cells"))
    return sums.join(totals.join(sizes, profile), profile).select(
        *profile, "gene_id", "n_cells", "umi", (F.col("umi") * 1_000_000 / F.col("total")).alias("per_million"))


def compare_with_stored_values(spark: SparkSession, root: str) -> DataFrame:
    """Percentage differences of first-release normalized values from those another program wrote.

    Stored rows that repeat, or name a gene or cell outside the tables, are left out.
    """
    t = read_tables(spark, root)
    stored = read_table(spark, root, "normalized_reference").dropDuplicates(ENTRY_KEY)
    cells = triplet_cells(t["cells"], t["experiments"]).join(stored.select("experiment_id").distinct(), "experiment_id", "left_semi")
    rows = triplets.valid_rows(t["umi_counts"], cells, t["genes"]).where("release_no = 1")
    counts = triplets.latest_per_key(rows, [*ENTRY_KEY]).where("umi > 0")
    m = count_matrices(t["umi_counts"], cells, t["genes"], counts=counts)
    known = stored.join(triplets.panel_ids(t["genes"]), "gene_id", "left_semi").join(cells, CELL_KEY, "left_semi")
    deltas = evaluate.percent_delta(known, pareto_normalized(m).withColumnRenamed("normalized", "value"), ENTRY_KEY)
    grid = cells.groupBy("experiment_id").agg((F.count("*") * F.lit(m.n_genes)).alias("n_entries"))
    return evaluate.percent_delta_summary(deltas, grid)
