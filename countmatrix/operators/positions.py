"""Consecutive positions within groups, without one task per group.

A rank over an unbounded group (every line of a file, every cell of a large
experiment) cannot be a window partitioned by the group: one task would have
to sort the whole group.  Instead the rows are range-partitioned and sorted
globally, each partition counts the rows it holds of each group, a small
prefix sum over those counts gives every (group, partition) its starting
offset, and a row's position is that offset plus its place inside the
partition.  The sorted, numbered rows are checkpointed once so that the
partition numbers seen by the count and by the final projection are the same
ones even if adaptive execution would re-plan a second evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_index(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str = "pos") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its group.

    Rows are ordered by ``order_cols`` inside each group; the order columns
    must make rows unique within a group.
    """
    numbered = (
        df.orderBy(*group_cols, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = numbered.groupBy(*group_cols, "_part").agg(
        F.count("*").alias("_n"), F.min("_mid").alias("_first")
    )
    # One row per (group, partition it touches): bounded by groups + partitions.
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *group_cols,
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        numbered.join(offsets, [*group_cols, "_part"])
        .withColumn(out_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_part", "_mid", "_first", "_offset")
    )
