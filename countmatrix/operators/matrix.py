"""The long-form matrix model and reshaping operators.

A matrix of one experiment has genes as rows and cells as columns.  It is
held as three DataFrames:

* ``entries``  (experiment_id, gene_id, cell_id, value): stored, non-zero
  entries only; an absent entry is 0.
* ``cells``    (experiment_id, cell_id, col_index, ...): every column,
  including all-zero cells.
* ``genes``    (gene_id, ...): every row of the shared gene panel.

Because ln(1 + 0) = 0 and 0 * factor = 0, most operators never touch the
zeros.  Counts of rows, minima, means and variances therefore come from the
axis tables, never from counting stored entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countmatrix.functions.arrays import scatter_dense
from countmatrix.operators.positions import consecutive_index
from countmatrix.sources import triplets

ENTRY_COLUMNS = ["experiment_id", "gene_id", "cell_id", "value"]


@dataclass(frozen=True)
class CountMatrices:
    """The current matrices of all triplet experiments, sharing one panel."""

    entries: DataFrame
    cells: DataFrame
    genes: DataFrame
    n_genes: int


def triplet_cells(cells: DataFrame, experiments: DataFrame) -> DataFrame:
    """Cells of experiments delivered as triplets."""
    triplet_experiments = experiments.where(F.col("delivery") == "triplets").select("experiment_id")
    return cells.join(triplet_experiments, "experiment_id", "left_semi")


def count_matrices(
    umi_counts: DataFrame,
    cells: DataFrame,
    genes: DataFrame,
    experiments: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> CountMatrices:
    """Build the matrices from raw triplets (or from an already current table).

    Built from raw triplets, the current entries are checkpointed once:
    every downstream job reads them several times (statistics, joins back),
    and re-running the de-duplication for each read would repeat its shuffle.
    The panel size is a fixed, small number and is read once on the driver.
    """
    materialize = counts is None
    if counts is None:
        counts = triplets.current_counts(umi_counts, cells, genes)
    axis = triplet_cells(cells, experiments) if experiments is not None else cells
    entries = counts.join(axis.select("experiment_id", "cell_id"), ["experiment_id", "cell_id"], "left_semi")
    entries = entries.select("experiment_id", "gene_id", "cell_id", F.col("umi").alias("value"))
    if materialize:
        entries = entries.checkpoint(eager=True)
    panel = genes.select("gene_id", "symbol").dropDuplicates(["gene_id"])
    n_genes = panel.count()
    return CountMatrices(entries, axis, panel, n_genes)


def transpose(entries: DataFrame) -> DataFrame:
    """Swap rows and columns: a rename of the two ids, no shuffle."""
    return entries.select(
        "experiment_id",
        F.col("cell_id").alias("row_id"),
        F.col("gene_id").alias("col_id"),
        F.col("value"),
    )


def dense_grid(cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Every (gene, cell) pair of each experiment.

    This is the dense result itself (its size is the output), and the panel
    has a fixed size, so it is broadcast to the cells.
    """
    return cells.select("experiment_id", "cell_id").crossJoin(F.broadcast(genes.select("gene_id")))


def add_scalar(m: CountMatrices, c: float = 1.0) -> DataFrame:
    """x + c over the full grid, zeros included: a dense result."""
    grid = dense_grid(m.cells, m.genes)
    return grid.join(m.entries, ["experiment_id", "cell_id", "gene_id"], "left").select(
        "experiment_id", "gene_id", "cell_id", (F.coalesce(F.col("value"), F.lit(0.0)) + F.lit(float(c))).alias("value")
    )


def gene_vectors(m: CountMatrices, values: DataFrame | None = None) -> DataFrame:
    """Pack each gene's values across an experiment's cells into one array.

    Element k belongs to the cell with the k-th smallest col_index.  Each
    array has the experiment's width, so a row is bounded by the width of the
    matrix, never by the number of genes or experiments.
    """
    values = m.entries if values is None else values
    positions = cell_positions(m.cells)
    widths = positions.groupBy("experiment_id").agg(F.count("*").alias("width"))
    placed = values.join(positions, ["experiment_id", "cell_id"]).select(
        "experiment_id", "gene_id", F.struct(F.col("pos").cast("int").alias("pos"), "value").alias("pv")
    )
    sparse = placed.groupBy("experiment_id", "gene_id").agg(F.collect_list("pv").alias("pvs"))
    grid = widths.crossJoin(F.broadcast(m.genes.select("gene_id")))
    out = grid.join(sparse, ["experiment_id", "gene_id"], "left")
    features = scatter_dense(F.col("pvs.pos"), F.col("pvs.value"), F.col("width"))
    return out.select("experiment_id", "gene_id", features.alias("features"))


def cell_positions(cells: DataFrame) -> DataFrame:
    """0-based position of each cell among its experiment's cells by col_index."""
    keyed = cells.select("experiment_id", "cell_id", "col_index")
    return consecutive_index(keyed, ["experiment_id"], ["col_index", "cell_id"], "pos").drop("col_index")
