"""A seeded random sparse count matrix, generated in parallel.

Each entry (row, column) of an n_rows x n_cols matrix is absent (zero) with
probability ``zero_fraction`` and otherwise a uniform integer in
0..max_value.  Both draws are hashes of (seed, row, column), so the matrix is
the same however the work is split, and it is produced by ``spark.range``
without any driver-side loop.  Useful to size and time the normalization
jobs at shapes no delivered table has (for instance 10,000 x 100,000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(1 << 52)


def _unit(seed: int, salt: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("row_id"), F.col("col_id")),
                  F.lit(1 << 52)).cast("double") / _SCALE


def generate_sparse_counts(spark: SparkSession, n_rows: int, n_cols: int, zero_fraction: float = 0.8,
                           max_value: int = 3000, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Sparse entries (row_id, col_id, value) of a random count matrix.

    A drawn value of 0 is also absent, as in any stored matrix.
    """
    cells = spark.range(0, n_rows * n_cols, numPartitions=partitions) if partitions else spark.range(0, n_rows * n_cols)
    ids = cells.select((F.col("id") / F.lit(n_cols)).cast("long").alias("row_id"),
                       F.pmod(F.col("id"), F.lit(n_cols)).alias("col_id"))
    kept = ids.where(_unit(seed, 1) >= F.lit(zero_fraction))
    value = F.floor(_unit(seed, 2) * F.lit(max_value + 1)).cast("double")
    return kept.select("row_id", "col_id", value.alias("value")).where(F.col("value") > 0)
