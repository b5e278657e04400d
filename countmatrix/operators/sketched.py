"""Principal components of matrices with both many rows and many columns.

Exact components need a square matrix over rows or columns in one task.  Here a
random sketch of the column space is sharpened by subspace iteration (Halko,
Martinsson and Tropp, 2011), and every product runs over blocks.

A matrix is cut into blocks of BLOCK rows and columns.  A panel is a thin matrix,
one array per row or column of the big one, cut likewise.  One task multiplies one
block with one piece of a panel, and partial products are added up per row or column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countmatrix.operators.reduce import solve_grams
from countmatrix.session import written

BLOCK = 1024
SMALLEST = 1e-14


def matrix_blocks(points: DataFrame) -> DataFrame:
    """(grp, rb, cb, id, x): rows (grp, id, x) cut into pieces of BLOCK columns, by block of rows and columns."""
    blocks = points.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pieces = F.sequence(F.lit(0), F.floor((F.size("x") - 1) / BLOCK).cast("int"))
    placed = points.join(blocks, "grp").withColumn("cb", F.explode(pieces))
    return placed.select("grp", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("rb"), "cb", "id",
                         F.slice("x", F.col("cb") * BLOCK + 1, F.lit(BLOCK)).alias("x"))


def renewed(df: DataFrame) -> DataFrame:
    """``df`` with columns of its own, so that it can meet a table it was made from."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def added_up(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of the arrays ``v`` per key; there is one for each block along the other side."""
    zero = F.transform(F.element_at("all", 1), lambda _: F.lit(0.0))
    total = F.aggregate("all", zero, lambda a, v: F.zip_with(a, v, lambda x, y: x + y))
    return parts.groupBy(*keys).agg(F.collect_list("v").alias("all")).select(*keys, total.alias("v"))


def times_columns(blocks: DataFrame, panel: DataFrame) -> DataFrame:
    """X W: (grp, rb, id, v) from a panel (grp, cb, id = column, v)."""
    def product(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"grp": [], "rb": [], "id": [], "v": []})
        w = np.stack(right.sort_values("id")["v"].to_numpy())
        return pd.DataFrame({"grp": left["grp"], "rb": left["rb"], "id": left["id"], "v": list(np.stack(left["x"].to_numpy()) @ w)})

    copies = renewed(panel).join(blocks.select("grp", "rb", "cb").distinct(), ["grp", "cb"])
    key = ["grp", "rb", "cb"]
    parts = blocks.groupBy(*key).cogroup(renewed(copies).groupBy(*key)).applyInPandas(product, "grp long, rb int, id long, v array<double>")
    return added_up(parts, ["grp", "rb", "id"])


def times_rows(blocks: DataFrame, panel: DataFrame) -> DataFrame:
    """X^T Q: (grp, cb, id = column, v) from a panel (grp, rb, id, v)."""
    def product(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"grp": [], "cb": [], "id": [], "v": []})
        x, q = np.stack(left.sort_values("id")["x"].to_numpy()), np.stack(right.sort_values("id")["v"].to_numpy())
        grp, cb = left["grp"].iloc[0], left["cb"].iloc[0]
        return pd.DataFrame({"grp": grp, "cb": cb, "id": cb * BLOCK + np.arange(x.shape[1]), "v": list(x.T @ q)})

    copies = renewed(panel).join(blocks.select("grp", "rb", "cb").distinct(), ["grp", "rb"])
    key = ["grp", "rb", "cb"]
    parts = blocks.groupBy(*key).cogroup(renewed(copies).groupBy(*key)).applyInPandas(product, "grp long, cb int, id long, v array<double>")
    return added_up(parts, ["grp", "cb", "id"])


def turned(panel: DataFrame, turns: DataFrame, block: str) -> DataFrame:
    """Every array of a panel times its group's small matrix (grp, i, t), a block at a time."""
    def product(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"grp": [], block: [], "id": [], "v": []})
        t = np.stack(right.sort_values("i")["t"].to_numpy())
        return left[["grp", block, "id"]].assign(v=list(np.stack(left["v"].to_numpy()) @ t))

    copies = renewed(turns).join(panel.select("grp", block).distinct(), "grp")
    return panel.groupBy("grp", block).cogroup(renewed(copies).groupBy("grp", block)).applyInPandas(
        product, f"grp long, {block} int, id long, v array<double>")


def whitening(panel: DataFrame, most: int | None = None) -> DataFrame:
    """(grp, i, t): turns a panel's arrays into orthonormal columns, the strongest first; empty directions become 0."""
    def solve(grp: int, n: int, total: np.ndarray, gram: np.ndarray) -> pd.DataFrame:
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
        real = values > SMALLEST * max(values[0], 0)
        t = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), 0)
        return pd.DataFrame({"grp": grp, "i": np.arange(len(t), dtype=np.int32), "t": list(t)})

    return solve_grams(panel, "grp", "id", "v", solve, "grp long, i int, t array<double>")


def orthonormal(panel: DataFrame, block: str) -> DataFrame:
    """The same column space with orthonormal columns; the second turn removes what rounding left in the first."""
    panel = written(panel, "panel")
    once = written(turned(panel, whitening(panel), block), "panel")
    return written(turned(once, whitening(once), block), "panel")


def sketched_scores(points: DataFrame, k: int, oversample: int = 20, passes: int = 6, seed: int = 17) -> DataFrame:
    """(grp, id, component, score): uncentered rows times the top components of their group's covariance.

    ``points`` has rows (grp, id, x) of equal length within a group.  Each component's
    largest loading is positive.  Every pass sharpens the components by the squared ratio of
    their eigenvalues to those beyond the sketch.  Groups of lower rank than k score 0 on the rest.
    """
    raw = matrix_blocks(points).checkpoint(eager=True)
    ones = raw.where("cb = 0").select("grp", "rb", "id", F.array(F.lit(1.0)).alias("v"))
    rows = points.groupBy("grp").agg(F.count("*").alias("n"))
    means = times_rows(raw, ones).join(rows, "grp").groupBy("grp", "cb").agg(
        F.sort_array(F.collect_list(F.struct("id", (F.col("v")[0] / F.col("n")).alias("mean")))).alias("m"))
    centered = raw.join(means, ["grp", "cb"]).select("grp", "rb", "cb", "id", F.zip_with("x", "m.mean", lambda x, m: x - m).alias("x"))
    centered = centered.checkpoint(eager=True)

    def draw(i) -> F.Column:
        """Sums of seeded uniform numbers, near enough to normal ones."""
        parts = [F.pmod(F.xxhash64(F.lit(seed), F.lit(j), "grp", "id", i), F.lit(1 << 40)) / float(1 << 40) for j in range(4)]
        return sum(parts[1:], parts[0]) - 2.0

    columns = raw.groupBy("grp", "cb").agg(F.max(F.size("x")).alias("width")).select(
        "grp", "cb", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("j"))
    panel = columns.select("grp", "cb", (F.col("cb") * BLOCK + F.col("j")).cast("long").alias("id")).withColumn(
        "v", F.transform(F.sequence(F.lit(1), F.lit(k + oversample)), draw))
    for _ in range(passes):
        space = orthonormal(times_columns(centered, panel), "rb")
        panel = written(times_rows(centered, space), "panel")
    loadings = written(turned(panel, whitening(panel, k), "cb"), "loadings")
    largest = loadings.select("grp", "id", F.posexplode("v").alias("i", "loading")).groupBy("grp", "i").agg(
        F.max_by("loading", F.struct(F.abs("loading"), -F.col("id"))).alias("top"))
    scores = times_columns(raw, loadings).select("grp", "id", F.posexplode("v").alias("i", "score")).join(largest, ["grp", "i"])
    return scores.select("grp", "id", (F.col("i") + 1).alias("component"), F.when(F.col("top") < 0, -F.col("score")).otherwise(F.col("score")).alias("score"))
