"""Per-cell (column) statistics of the long-form matrices.

All statistics are one grouped aggregate over the stored entries, computed
partially before the shuffle, then attached to the axis table so that cells
without entries get their zero values.  The sums never need the zeros; the
minimum does, and it is recovered from the entry count: a cell with fewer
entries than genes holds a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["experiment_id", "cell_id"]


def cell_statistics(entries: DataFrame, cells: DataFrame, n_genes: int) -> DataFrame:
    """library_size, n_detected, log_sum, min_count and max_count per cell.

    ``min_count`` counts implicit zeros: it is 0 unless every gene has an
    entry.  Cells without entries get zeros throughout.
    """
    per_cell = entries.groupBy(*CELL_KEY).agg(
        F.sum("value").alias("library_size"),
        F.count("*").alias("n_detected"),
        F.sum(F.log1p("value")).alias("log_sum"),
        F.min("value").alias("_min"),
        F.max("value").alias("max_count"),
    )
    stats = cells.select(*CELL_KEY).join(per_cell, CELL_KEY, "left")
    n_detected = F.coalesce(F.col("n_detected"), F.lit(0)).cast("bigint")
    return stats.select(
        *CELL_KEY,
        F.coalesce(F.col("library_size"), F.lit(0.0)).alias("library_size"),
        n_detected.alias("n_detected"),
        F.coalesce(F.col("log_sum"), F.lit(0.0)).alias("log_sum"),
        F.when(n_detected >= F.lit(n_genes), F.col("_min")).otherwise(F.lit(0.0)).alias("min_count"),
        F.coalesce(F.col("max_count"), F.lit(0.0)).alias("max_count"),
    )


def per_experiment_mean(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Attach the experiment mean of ``value_col`` (nulls skipped).

    A grouped aggregate joined back, rather than a window over the
    experiment, so that one large experiment is not sorted in one task.
    """
    means = df.groupBy("experiment_id").agg(F.avg(value_col).alias(out_col))
    return df.join(means, "experiment_id", "left")
