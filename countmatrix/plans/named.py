"""Reading delivered count files from disk, with their names and field types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countmatrix.session import scratch_path
from countmatrix.sources import dense
from countmatrix.sources.named import named_entries, read_named_lines
from countmatrix.sources.tables import overwriting


def read_named_matrices(spark: SparkSession, path: str, settings: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Non-zero entries of the count files below ``path``, named by gene and cell.

    Files lie in folders experiment_id=<id>; ``settings`` has each experiment's delimiter,
    has_header, has_gene_column and n_cells.  Rows and columns are told apart by
    position, so names may repeat.  Types are inferred from all data lines, and
    invalid lines are written to the quarantine with their reason.
    """
    lines, headers = read_named_lines(spark, path, settings)
    lines = lines.checkpoint(eager=True)
    parsed = dense.parse_lines(lines)
    overwriting(dense.rejected_lines(parsed)).parquet(quarantine_path or scratch_path(spark, "named_quarantine"))
    return named_entries(parsed, headers, dense.inferred_schema(lines))
