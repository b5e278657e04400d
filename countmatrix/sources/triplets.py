"""Ingest of sparse UMI triplets.

Raw triplets arrive with repeats, re-sends, corrections, late rows and a few
invalid values.  A row is valid when its count is a finite number >= 0, its
gene is in the panel and its cell belongs to the same experiment.  The
current table keeps, per experiment, only its latest release and, per
(experiment, cell, gene), the latest loaded row (larger count on a tie).

Plan shape: one shuffle of the triplets on (experiment_id, cell_id) serves
the cell-membership join and the de-duplication aggregate, which Spark can
satisfy from the same hash partitioning.  The panel is a fixed-size table and
is broadcast; the cells table grows with the data and is joined by shuffle
(adaptive execution may still broadcast it when it is measured small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countmatrix.sources.tables import overwriting, sized_by

KEY = ["experiment_id", "cell_id", "gene_id"]

# Quarantine reasons, checked in this order; the first that applies is kept.
REJECT_REASONS = ("null_umi", "not_finite", "negative_umi", "unknown_gene", "unknown_cell")

CURRENT_COLUMNS = ["experiment_id", "gene_id", "cell_id", "release_no", "umi", "loaded_at"]


def _finite(col: Column) -> Column:
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def row_is_valid(umi: Column | None = None) -> Column:
    """The part of validity that needs no other table."""
    umi = F.col("umi") if umi is None else umi
    return umi.isNotNull() & _finite(umi) & (umi >= 0)


def panel_ids(genes: DataFrame) -> DataFrame:
    """Gene ids of the panel; the panel has a fixed size, so it is broadcast."""
    return F.broadcast(genes.select("gene_id").distinct())


def cell_keys(cells: DataFrame) -> DataFrame:
    return cells.select("experiment_id", "cell_id")


def classify_rows(umi_counts: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Every input row with a ``reason`` column: null when the row is valid."""
    known_genes = panel_ids(genes).withColumn("_gene_known", F.lit(True))
    known_cells = cell_keys(cells).withColumn("_cell_known", F.lit(True))
    umi = F.col("umi")
    reason = (
        F.when(umi.isNull(), F.lit("null_umi"))
        .when(~_finite(umi), F.lit("not_finite"))
        .when(umi < 0, F.lit("negative_umi"))
        .when(F.col("_gene_known").isNull(), F.lit("unknown_gene"))
        .when(F.col("_cell_known").isNull(), F.lit("unknown_cell"))
    )
    return (
        umi_counts.join(known_genes, "gene_id", "left")
        .join(known_cells, ["experiment_id", "cell_id"], "left")
        .withColumn("reason", reason)
        .drop("_gene_known", "_cell_known")
    )


def rejected_rows(umi_counts: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected input row, repeats kept."""
    return classify_rows(umi_counts, cells, genes).where(F.col("reason").isNotNull()).select(
        "experiment_id", "release_no", "cell_id", "gene_id", "umi", "loaded_at", "reason"
    )


def valid_rows(umi_counts: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Valid triplets only, via semi joins (no payload from the other tables)."""
    return (
        umi_counts.where(row_is_valid())
        .join(panel_ids(genes), "gene_id", "left_semi")
        .join(cell_keys(cells), ["experiment_id", "cell_id"], "left_semi")
    )


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per key, the row with the latest loaded_at, then the larger umi.

    ``max`` over a struct compares field by field, so exact repeats collapse
    and the aggregate is computed partially before the shuffle.
    """
    win = F.max(F.struct("loaded_at", "umi")).alias("_w")
    return rows.groupBy(*key).agg(win).select(
        *key, F.col("_w.umi").alias("umi"), F.col("_w.loaded_at").alias("loaded_at")
    )


def current_release(umi_counts: DataFrame) -> DataFrame:
    """Highest release_no among all rows of each experiment (a small table)."""
    return umi_counts.groupBy("experiment_id").agg(F.max("release_no").alias("current_release"))


def current_rows(umi_counts: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Valid triplets of each experiment's latest release.

    The latest release travels with the cells and meets the triplets by cell;
    joined by experiment alone, a large experiment would land in one task.  No
    release is newer than the latest, so ``>=`` selects it and leaves the
    triplets partitioned by (experiment_id, cell_id) for the next steps.
    """
    keys = cell_keys(cells).join(current_release(umi_counts), "experiment_id").select(
        F.col("experiment_id").alias("_experiment"), F.col("cell_id").alias("_cell"), "current_release")
    rows = umi_counts.where(row_is_valid()).join(panel_ids(genes), "gene_id", "left_semi")
    return rows.join(keys, (F.col("experiment_id") == F.col("_experiment")) & (F.col("cell_id") == F.col("_cell"))
                     & (F.col("release_no") >= F.col("current_release")), "left_semi")


def current_counts(umi_counts: DataFrame, cells: DataFrame, genes: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """The current sparse count table.

    Rows of releases older than the experiment's latest are dropped before
    de-duplication, so a newer release replaces an experiment's matrix whole.
    Zeros mean "absent" and are dropped unless ``keep_zeros``.
    """
    latest = latest_per_key(current_rows(umi_counts, cells, genes), ["experiment_id", "release_no", "cell_id", "gene_id"])
    if not keep_zeros:
        latest = latest.where(F.col("umi") > 0)
    return latest.select(*CURRENT_COLUMNS)


def reprocessed_counts(umi_counts: DataFrame, cells: DataFrame, genes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Experiments with valid rows in releases 1 and 2, and their counts in both (zeros dropped)."""
    valid = valid_rows(umi_counts, cells, genes).where(F.col("release_no").isin(1, 2))
    both = valid.groupBy("experiment_id").agg(F.countDistinct("release_no").alias("_n")).where("_n = 2").select("experiment_id")
    keys = cell_keys(cells).join(both, "experiment_id", "left_semi")
    rows = valid.join(keys, ["experiment_id", "cell_id"], "left_semi")
    return both, latest_per_key(rows, ["experiment_id", "release_no", "cell_id", "gene_id"]).where(F.col("umi") > 0)


def write_current_counts(counts: DataFrame, path: str) -> None:
    """Write the whole table, partitioned by experiment.

    An experiment that holds a large share of all rows is written by several
    tasks.  Experiments without current counts vanish from the table.
    """
    overwriting(sized_by(counts)).partitionBy("experiment_id").parquet(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    overwriting(rejects).partitionBy("reason").parquet(path)
