"""One count table for all experiments, whether delivered as triplets or as dense lines.

Dense files know genes by name and cells by position.  A gene name counts only if
exactly one gene of the panel has it; other lines are set apart with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.operators.matrix import triplet_cells
from countmatrix.session import scratch_path
from countmatrix.sources import dense, triplets
from countmatrix.sources.tables import overwriting, read_partitioned, read_tables, sized_by

MERGED_COLUMNS = ["experiment_id", "gene_id", "cell_id", "umi"]


def matched_genes(rows: DataFrame, genes: DataFrame) -> DataFrame:
    """``rows`` with the ``gene_id`` whose symbol is their gene_label, or the ``reason`` why there is none."""
    symbols = genes.groupBy(F.col("symbol").alias("gene_label")).agg(F.min("gene_id").alias("gene_id"), F.countDistinct("gene_id").alias("shared"))
    reason = F.when(F.col("shared").isNull(), "unknown_gene").when(F.col("shared") > 1, "ambiguous_gene")
    found = rows.join(symbols, "gene_label", "left").withColumn("reason", reason)
    return found.withColumn("gene_id", F.when(F.col("reason").isNull(), F.col("gene_id"))).drop("shared")


def dense_counts(entries: DataFrame, rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Counts by gene and cell id from entries by position; lines of the same gene are added up.

    Positions without a cell are left out.  Of several cells at one position the smallest id counts.
    """
    placed = cells.groupBy("experiment_id", F.col("col_index").cast("long").alias("col_id")).agg(F.min("cell_id").alias("cell_id"))
    known = rows.where("reason is null").select("experiment_id", "row_id", "gene_id")
    return entries.join(known, ["experiment_id", "row_id"]).join(placed, ["experiment_id", "col_id"]).groupBy(
        "experiment_id", "gene_id", "cell_id").agg(F.sum("value").alias("umi")).where("umi > 0")


def merge_deliveries(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write and return the merged counts of all experiments.

    Beside ``counts``, by experiment, this writes the ``quarantine`` of lines without a
    single matching gene and the ``unmatched`` experiments, whose files name no genes.
    """
    t = read_tables(spark, root)
    out = out_path or scratch_path(spark, "merged_counts")
    experiments = t["experiments"]
    named = experiments.where("delivery = 'dense' and has_gene_column")
    parsed = dense.parse_lines(dense.data_lines(t["matrix_lines"], named)).where("reason is null").checkpoint(eager=True)
    rows = matched_genes(dense.valid_rows(parsed).drop("counts", "n_cells"), t["genes"]).checkpoint(eager=True)
    overwriting(rows.where("reason is not null").drop("gene_id")).parquet(f"{out}/quarantine")
    unmatched = experiments.where("delivery = 'dense' and not coalesce(has_gene_column, false)")
    overwriting(unmatched.select("experiment_id", "accession", F.lit("no gene column").alias("reason"))).parquet(f"{out}/unmatched")
    known = triplet_cells(t["cells"], experiments).select("experiment_id").distinct()
    sparse = triplets.current_counts(t["umi_counts"], t["cells"], t["genes"]).join(known, "experiment_id", "left_semi")
    merged = sparse.select(*MERGED_COLUMNS).unionByName(dense_counts(dense.entries(parsed), rows, t["cells"]))
    overwriting(sized_by(merged)).partitionBy("experiment_id").parquet(f"{out}/counts")
    return read_partitioned(spark, f"{out}/counts").select(*MERGED_COLUMNS)
