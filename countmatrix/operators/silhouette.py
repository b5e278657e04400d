"""Silhouettes and pairwise distances of labeled points, per group.

* Squared Euclidean silhouette: the mean squared distance from a point x to
  a set L is (n_L |x|^2 - 2 x . S_L + Q_L) / n_L, with S_L the sum and Q_L the
  sum of squared norms of L.  One grouped aggregate of (n, S, Q) per label
  gives every point's a and b in linear time.
* Plain Euclidean silhouette needs every pair.  Points are hashed into
  blocks of a fixed number of rows, and every pair of blocks meets in one pandas
  call that sums distances per (point, label).  Only those sums leave the task,
  never the pairs; they are added up per point, and no task holds more than two
  blocks.  The work is quadratic in a group's size, which is what the exact
  value costs; the sampled variant bounds it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from countmatrix.functions.arrays import dot


def _labeled(points: DataFrame, group_col: str, id_col: str, label_col: str, features_col: str) -> DataFrame:
    return points.select(
        F.col(group_col).cast("long").alias("grp"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"), F.col(features_col).alias("x"),
    )


def squared_silhouette(points: DataFrame, group_col: str, id_col: str, label_col: str,
                       features_col: str) -> DataFrame:
    """Per point: silhouette under squared Euclidean distance.

    Returns (grp, id, label, width); groups need at least 2 labels.
    """
    pts = _labeled(points, group_col, id_col, label_col, features_col)
    sq = F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v)
    parts = pts.select("grp", "label", F.posexplode("x").alias("dim", "v"))
    sums = parts.groupBy("grp", "label", "dim").agg(F.sum("v").alias("s"))
    vec = sums.groupBy("grp", "label").agg(F.sort_array(F.collect_list(F.struct("dim", "s"))).alias("_s")).select(
        "grp", "label", F.col("_s.s").alias("S")
    )
    scal = pts.groupBy("grp", "label").agg(F.count("*").alias("n"), F.sum(sq).alias("Q"))
    stats = vec.join(scal, ["grp", "label"])
    per_grp = stats.groupBy("grp").agg(F.collect_list(F.struct("label", "n", "S", "Q")).alias("L")).where(
        F.size("L") >= 2
    )
    t = pts.join(per_grp, "grp").withColumn("xx", sq)
    mean_d = F.transform(
        "L",
        lambda s: F.struct(
            s["label"].alias("label"),
            s["n"].alias("n"),
            (s["n"] * F.col("xx") - 2 * dot(F.col("x"), s["S"]) + s["Q"]).alias("total"),
        ),
    )
    t = t.withColumn("_m", mean_d)
    own = F.filter("_m", lambda s: s["label"] == F.col("label"))[0]
    others = F.filter("_m", lambda s: s["label"] != F.col("label"))
    a = F.when(own["n"] > 1, F.greatest(own["total"], F.lit(0.0)) / (own["n"] - 1))
    b = F.array_min(F.transform(others, lambda s: F.greatest(s["total"], F.lit(0.0)) / s["n"]))
    width = F.when(
        (own["n"] <= 1) | (F.greatest(a, b) == 0), F.lit(0.0)
    ).otherwise((b - a) / F.greatest(a, b))
    return t.select("grp", "id", "label", width.alias("width"))


_PAIR_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("id_a", LongType()),
    StructField("id_b", LongType()),
    StructField("distance", DoubleType()),
])


def _distance_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums of distances from every point of one block to each label of the other, and back."""
    x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
    labels, label = np.unique(pdf["label"].to_numpy(dtype=object), return_inverse=True)
    own = pdf["own"].to_numpy()
    low, high = np.flatnonzero(own == pdf["low"].iloc[0]), np.flatnonzero(own == pdf["high"].iloc[0])
    sums, one_block = np.zeros((len(x), len(labels))), pdf["low"].iloc[0] == pdf["high"].iloc[0]
    member = np.eye(len(labels))[label]
    for start in range(0, len(low), 256):
        part = low[start:start + 256]
        square = np.zeros((len(part), len(high)))
        for a, b in zip(x[part].T, x[high].T, strict=True):
            square += (a[:, None] - b[None, :]) ** 2
        distance = np.sqrt(square)
        sums[part] += distance @ member[high]
        if not one_block:
            sums[high] += distance.T @ member[part]
    # Labels that don't occur in the other block add nothing.
    point, other = np.nonzero(sums > 0)
    return pd.DataFrame({"grp": pdf["grp"].to_numpy()[point], "id": pdf["id"].to_numpy()[point], "other": labels[other],
                         "total": sums[point, other]})


def euclidean_widths(points: DataFrame, group_col: str, id_col: str, label_col: str, features_col: str,
                     block_rows: int = 2048) -> DataFrame:
    """Per point: silhouette width under plain Euclidean distance.

    Returns (grp, id, label, neighbor_label, width) for groups with at least
    2 labels; the neighbor is the label of least mean distance (ties: the
    smallest label).
    """
    pts = _labeled(points, group_col, id_col, label_col, features_col)
    blocks = pts.groupBy("grp").agg(F.ceil(F.count("*") / F.lit(block_rows)).alias("blocks"))
    own = pts.join(blocks, "grp").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    met = own.withColumn("pair", F.explode(pairs)).select("grp", "id", "label", "x", "own", "pair.*")
    sums = met.groupBy("grp", "low", "high").applyInPandas(_distance_sums, "grp long, id long, other string, total double")
    totals = sums.groupBy("grp", "id", "other").agg(F.sum("total").alias("total"))
    sizes = pts.groupBy("grp", "label").agg(F.count("*").alias("n"))
    # Every point and every label of its group, with a sum of 0 where all distances are.
    named = sizes.groupBy("grp").agg(F.collect_list(F.struct(F.col("label").alias("other"), "n")).alias("labels")).where(F.size("labels") > 1)
    grid = pts.select("grp", "id", "label").join(named, "grp").select("grp", "id", "label", F.inline("labels"))
    total = F.coalesce("total", F.lit(0.0))
    same = F.col("other") == F.col("label")
    near = grid.join(totals, ["grp", "id", "other"], "left").groupBy("grp", "id", "label").agg(
        F.max(F.when(same, F.col("n"))).alias("n"), F.max(F.when(same, total / F.greatest(F.col("n") - 1, F.lit(1)))).alias("a"),
        F.min(F.when(~same, F.struct((total / F.col("n")).alias("mean"), "other"))).alias("b"))
    most = F.greatest("a", "b.mean")
    width = F.when((F.col("n") <= 1) | (most == 0), F.lit(0.0)).otherwise((F.col("b.mean") - F.col("a")) / most)
    return near.select("grp", "id", "label", F.col("b.other").alias("neighbor_label"), width.alias("width"))


def _pair_fn(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({"grp": pd.Series([], dtype="int64"), "id_a": pd.Series([], dtype="int64"),
                             "id_b": pd.Series([], dtype="int64"), "distance": pd.Series([], dtype="float64")})
    xl = np.stack(left["x"].to_numpy()).astype(np.float64)
    xr = np.stack(right["x"].to_numpy()).astype(np.float64)
    il = left["id"].to_numpy()
    ir = right["id"].to_numpy()
    d = np.sqrt(((xl[:, None, :] - xr[None, :, :]) ** 2).sum(axis=2))
    a_idx, b_idx = np.nonzero(il[:, None] < ir[None, :])
    return pd.DataFrame({
        "grp": left["grp"].to_numpy()[a_idx], "id_a": il[a_idx], "id_b": ir[b_idx], "distance": d[a_idx, b_idx],
    })


def pairwise_distances(points: DataFrame, group_col: str, id_col: str, features_col: str,
                       block_rows: int = 1024) -> DataFrame:
    """Euclidean distance of every pair id_a < id_b within each group.

    The output itself has c(c - 1) / 2 rows per group; blocks of the left
    side meet blocks of the right side so no task holds more than two blocks.
    """
    pts = points.select(
        F.col(group_col).cast("long").alias("grp"), F.col(id_col).cast("long").alias("id"),
        F.col(features_col).alias("x"),
    )
    nb = pts.groupBy("grp").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("nb"))
    keyed = pts.join(nb, "grp").withColumn("b", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int"))
    left = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nb") - 1))).select(
        "grp", F.col("b").alias("ba"), F.col("other").alias("bb"), "id", "x")
    right = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nb") - 1))).select(
        F.col("grp").alias("grp"), F.col("other").alias("ba"), F.col("b").alias("bb"),
        F.col("id").alias("id"), F.col("x").alias("x"))
    return (
        left.groupBy("grp", "ba", "bb").cogroup(right.groupBy("grp", "ba", "bb"))
        .applyInPandas(_pair_fn, _PAIR_SCHEMA)
    )


def sample_per_group(points: DataFrame, group_col: str, id_col: str, size: int, seed: int) -> DataFrame:
    """A uniform sample of at most ``size`` rows per group (seeded hash rank).

    The rank filter has a constant bound, so each task keeps only its own
    ``size`` best rows per group before the shuffle.
    """
    allow_group_limit(points.sparkSession, size)
    w = Window.partitionBy(group_col).orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
    return points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size).drop("_r")


GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def allow_group_limit(spark, size: int) -> None:
    """Let the optimizer trim each group to ``size`` rows inside every task.

    The rank filter becomes a per-task group limit only when its bound is at
    most this setting (1000 by default); raise it when needed.
    """
    current = int(spark.conf.get(GROUP_LIMIT_KEY, "1000"))
    if current < size:
        spark.conf.set(GROUP_LIMIT_KEY, str(size))
