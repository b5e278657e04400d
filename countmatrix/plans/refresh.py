"""Incremental batch refresh of the written normalized table.

A run reads the high-water mark (largest loaded_at) stored by the previous
run, finds the experiments holding any row loaded after it (a new release, a
correction, a re-send or a late row), recomputes those experiments whole
from all of their rows, and replaces their partitions with dynamic partition
overwrite (an experiment whose new result is empty still replaces its
folder, see ``replace_partitions``); every other experiment's folder stays
as written.  Each
experiment's folder is replaced as a unit, so a run that fails midway leaves
every experiment either wholly old or wholly new.  The new mark is stored
only after the table was written, so a failed run is simply repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.operators import normalize
from countmatrix.operators.matrix import count_matrices
from countmatrix.sources.tables import read_partitions, replace_partitions


def read_mark(spark: SparkSession, mark_path: str):
    """The stored high-water mark, or None before the first run."""
    try:
        rows = spark.read.parquet(mark_path).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows[0]["loaded_at_us"] if rows else None


def refresh_normalized(spark: SparkSession, umi_counts: DataFrame, cells: DataFrame, genes: DataFrame,
                       experiments: DataFrame, table_path: str, mark_path: str) -> DataFrame:
    """Bring the normalized table at ``table_path`` up to date with ``umi_counts``."""
    mark = read_mark(spark, mark_path)
    recent = umi_counts if mark is None else umi_counts.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    changed = recent.select("experiment_id").distinct()
    rows = umi_counts.join(changed, "experiment_id", "left_semi")
    m = count_matrices(rows, cells, genes, experiments)
    fresh = normalize.pareto_normalize(m.entries, m.n_genes)
    replace_partitions(fresh, table_path, changed, "gene_id")
    new_mark = umi_counts.agg(F.max(F.unix_micros("loaded_at")).alias("loaded_at_us"))
    new_mark.write.mode("overwrite").parquet(mark_path)
    return read_partitions(spark, table_path, "gene_id").select("experiment_id", "gene_id", "cell_id", "normalized")
