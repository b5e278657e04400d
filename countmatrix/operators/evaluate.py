"""Comparison and agreement measures: ARI and percentage differences.

Silhouettes live in ``countmatrix.operators.silhouette``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjusted_rand_index(labels: DataFrame, group_col: str, first: str, second: str) -> DataFrame:
    """ARI per group between two labelings of the same items.

    ``labels`` has one row per item: ``group_col``, ``first``, ``second``.
    The contingency table is one grouped count; pair counts are summed in
    doubles.  Returns (group, n_items, ari) for groups with at least 2 items;
    ari is 1 when its denominator is 0 (both labelings trivial).
    """
    def pairs(c):
        c = c.cast("double")
        return c * (c - 1) / 2

    cells = labels.groupBy(group_col, first, second).agg(F.count("*").alias("_nij"))
    index = cells.groupBy(group_col).agg(
        F.sum(pairs(F.col("_nij"))).alias("_pairs_ij"), F.sum("_nij").alias("_n_items")
    )
    rows = cells.groupBy(group_col, first).agg(F.sum("_nij").alias("_ni")).groupBy(group_col).agg(
        F.sum(pairs(F.col("_ni"))).alias("_pairs_i")
    )
    cols = cells.groupBy(group_col, second).agg(F.sum("_nij").alias("_nj")).groupBy(group_col).agg(
        F.sum(pairs(F.col("_nj"))).alias("_pairs_j")
    )
    t = index.join(rows, group_col).join(cols, group_col).where(F.col("_n_items") >= 2)
    expected = F.col("_pairs_i") * F.col("_pairs_j") / pairs(F.col("_n_items"))
    den = (F.col("_pairs_i") + F.col("_pairs_j")) / 2 - expected
    ari = F.when(den == 0, F.lit(1.0)).otherwise((F.col("_pairs_ij") - expected) / den)
    return t.select(group_col, F.col("_n_items").cast("bigint").alias("n_items"), ari.alias("ari"))


def percent_delta(a: DataFrame, b: DataFrame, key: list[str]) -> DataFrame:
    """Signed percentage difference of b against a, entry by entry.

    ``a`` and ``b`` hold (key..., value) rows of stored entries; an absent
    entry is 0.  delta = (b - a) / a * 100, or (b - a) * 100 where a = 0.
    Entries absent from both have delta 0 and are not produced.
    """
    joined = a.select(*key, F.col("value").alias("_va")).join(
        b.select(*key, F.col("value").alias("_vb")), key, "full"
    )
    av = F.coalesce(F.col("_va"), F.lit(0.0))
    bv = F.coalesce(F.col("_vb"), F.lit(0.0))
    delta = F.when(av == 0, (bv - av) * 100).otherwise((bv - av) / av * 100)
    return joined.select(*key, av.alias("a"), bv.alias("b"), delta.alias("delta"))


def percent_delta_summary(deltas: DataFrame, grid_sizes: DataFrame, group_col: str = "experiment_id") -> DataFrame:
    """max(0, largest delta), mean over the whole grid, and their |delta| forms.

    Entries zero in both inputs are not among ``deltas``; they contribute 0
    to every sum and are counted through the grid size, so the full grid is
    never materialized.
    """
    sums = deltas.groupBy(group_col).agg(
        F.max("delta").alias("_max"),
        F.sum("delta").alias("_sum"),
        F.max(F.abs("delta")).alias("_max_abs"),
        F.sum(F.abs("delta")).alias("_sum_abs"),
    )
    t = grid_sizes.join(sums, group_col, "left")
    n = F.col("n_entries").cast("double")
    return t.select(
        group_col,
        F.col("n_entries").cast("bigint").alias("n_entries"),
        F.greatest(F.coalesce(F.col("_max"), F.lit(0.0)), F.lit(0.0)).alias("max_delta"),
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / n).alias("mean_delta"),
        F.greatest(F.coalesce(F.col("_max_abs"), F.lit(0.0)), F.lit(0.0)).alias("max_abs_delta"),
        (F.coalesce(F.col("_sum_abs"), F.lit(0.0)) / n).alias("mean_abs_delta"),
    )
