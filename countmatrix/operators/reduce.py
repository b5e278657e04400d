"""Principal components of many small matrices at once, one per group.

Points carry a dense feature array whose length is the same within a group
(an experiment).  The work is split in three Spark steps:

1. Gram matrices X^T X.  A small group is one block: its points meet in one task,
   which solves it at once.  The points of a larger group are dealt into
   parts of several times as many rows as features.  A task streams through a part and adds up
   its count, feature sums and d x d Gram matrix, so the partial sums are always
   smaller than the points, whatever the number of tasks.
2. Eigenvectors of each group's summed Gram matrix, in one pandas call bounded
   by the feature count, not by the number of points.
3. ``project``: points are split into blocks of a fixed number of rows and
   each block is multiplied by its group's components in one pandas call
   (a co-grouped join, components replicated per block).

Signs are fixed so that each component's largest-magnitude loading is
positive (the first such feature on a tie).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

_PARTIAL_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("i", IntegerType()),
    StructField("row", ArrayType(DoubleType())),
])

_COMPONENT_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("component", IntegerType()),
    StructField("eigenvalue", DoubleType()),
    StructField("loading", ArrayType(DoubleType())),
])

_SCORE_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("id", LongType()),
    StructField("component", IntegerType()),
    StructField("score", DoubleType()),
])


# A group of at most this many values is solved where its points meet.
WHOLE_VALUES = 4_000_000
ROWS_PER_FEATURE = 4
MOST_PARTS = 256


def _partial_moments(batches):
    """Moments of each part's points; rows arrive sorted by group and part.

    Only one part's d x d Gram matrix is held at a time.  Each finished part is
    emitted as d records (grp, i, [n, sum_i, G_i...]).
    """
    held, n, total, gram = None, 0, None, None

    def records() -> pd.DataFrame:
        rows = np.column_stack((np.full(len(total), float(n)), total, gram))
        return pd.DataFrame({"grp": held[0], "i": np.arange(len(total), dtype=np.int32), "row": list(rows)})

    for pdf in batches:
        for key, part in pdf.groupby(["grp", "part"], sort=False):
            x = np.stack(part["features"].to_numpy()).astype(np.float64)
            if key != held:
                if held is not None:
                    yield records()
                held, n, total, gram = key, 0, np.zeros(x.shape[1]), np.zeros((x.shape[1], x.shape[1]))
            n += len(x)
            total += x.sum(axis=0)
            gram += x.T @ x
    if held is not None:
        yield records()


def partial_grams(dealt: DataFrame) -> DataFrame:
    """(grp, i, row): the Gram rows of every part of (grp, part, features)."""
    return dealt.repartition("grp", "part").sortWithinPartitions("grp", "part").mapInPandas(_partial_moments, _PARTIAL_SCHEMA)


def solve_grams(points: DataFrame, group_col: str, id_col: str, features_col: str, solve, schema: StructType,
                whole_values: int = WHOLE_VALUES) -> DataFrame:
    """``solve(grp, n, feature sums, Gram matrix)`` for every group, one table of all results."""
    src = points.select(F.col(group_col).cast("long").alias("grp"), F.col(id_col).cast("long").alias("id"),
                        F.col(features_col).alias("features"))
    size = src.groupBy("grp").agg(F.count("*").alias("n"), F.max(F.size("features")).alias("d"))
    parts = F.greatest(F.lit(1), F.least(F.lit(MOST_PARTS), F.floor(F.col("n") / (ROWS_PER_FEATURE * F.col("d"))))).cast("int")
    size = size.select("grp", (F.col("n") * F.col("d") <= whole_values).alias("whole"), parts.alias("parts"))
    sized = src.join(size, "grp")

    def solve_points(pdf: pd.DataFrame) -> pd.DataFrame:
        # In order of id, so that reruns add up alike.
        x = np.stack(pdf.sort_values("id")["features"].to_numpy()).astype(np.float64)
        return solve(int(pdf["grp"].iloc[0]), len(x), x.sum(axis=0), x.T @ x)

    def solve_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(pdf.sort_values("i")["row"].to_numpy())
        return solve(int(pdf["grp"].iloc[0]), int(round(rows[0, 0])), rows[:, 1], rows[:, 2:])

    whole = sized.where("whole").select("grp", "id", "features").groupBy("grp").applyInPandas(solve_points, schema)
    if size.where("not whole").isEmpty():
        return whole
    dealt = sized.where("not whole").select("grp", F.pmod(F.xxhash64("id"), "parts").alias("part"), "features")
    # At most MOST_PARTS arrays meet in one row.
    summed = partial_grams(dealt).groupBy("grp", "i").agg(F.collect_list("row").alias("rows")).select(
        "grp", "i", F.aggregate("rows", F.transform(F.element_at("rows", 1), lambda x: F.lit(0.0)),
                                lambda acc, r: F.zip_with(acc, r, lambda a, b: a + b)).alias("row"))
    return whole.union(summed.groupBy("grp").applyInPandas(solve_sums, schema))


def _sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive."""
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def components_frame(grp: int, values: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"grp": np.full(len(values), grp), "component": np.arange(1, len(values) + 1, dtype=np.int32),
                         "eigenvalue": values.astype(float), "loading": [vectors[:, c] for c in range(len(values))]})


def covariance_components(points: DataFrame, group_col: str, id_col: str, features_col: str, k_max: int,
                          limit_by_points: bool = False, whole_values: int = WHOLE_VALUES) -> DataFrame:
    """Top components of each group's sample covariance.

    k = min(k_max, d), or also at most n - 1 when ``limit_by_points``; groups of one point have none.
    Output (grp, component (1 = largest), eigenvalue, loading array).
    """
    def solve(grp: int, n: int, total: np.ndarray, gram: np.ndarray) -> pd.DataFrame:
        k = min(k_max, len(total), n - 1) if limit_by_points else min(k_max, len(total))
        k = k if n > 1 else 0
        cov = (gram - np.outer(total, total) / n) / max(n - 1, 1)
        values, vectors = np.linalg.eigh((cov + cov.T) / 2)
        order = np.argsort(values)[::-1][:k]
        return components_frame(grp, values[order], _sign_fixed(vectors[:, order]))

    return solve_grams(points, group_col, id_col, features_col, solve, _COMPONENT_SCHEMA, whole_values)


def _project_fn(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({"grp": pd.Series([], dtype="int64"), "id": pd.Series([], dtype="int64"),
                             "component": pd.Series([], dtype="int32"), "score": pd.Series([], dtype="float64")})
    x = np.stack(left["features"].to_numpy()).astype(np.float64)
    right = right.sort_values("component")
    w = np.stack(right["loading"].to_numpy()).astype(np.float64)
    scores = x @ w.T
    n, k = scores.shape
    return pd.DataFrame({
        "grp": np.repeat(left["grp"].to_numpy(), k),
        "id": np.repeat(left["id"].to_numpy(), k),
        "component": np.tile(right["component"].to_numpy(), n),
        "score": scores.reshape(-1),
    })


def project(points: DataFrame, components: DataFrame, group_col: str, id_col: str, features_col: str,
            block_rows: int = 1024) -> DataFrame:
    """Scores of every point on its group's components: rows (grp, id, component, score).

    Points are hashed into blocks of about ``block_rows`` rows; each block
    meets its group's components (at most k x d values) in one pandas call.
    """
    pts = points.select(
        F.col(group_col).cast("long").alias("grp"), F.col(id_col).cast("long").alias("id"),
        F.col(features_col).alias("features"),
    )
    blocks = pts.groupBy("grp").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("nb"))
    left = pts.join(blocks, "grp").withColumn("blk", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int"))
    right = components.join(blocks, "grp").withColumn("blk", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
    return (
        left.select("grp", "blk", "id", "features").groupBy("grp", "blk")
        .cogroup(right.select("grp", "blk", "component", "loading").groupBy("grp", "blk"))
        .applyInPandas(_project_fn, _SCORE_SCHEMA)
    )


def pca(points: DataFrame, group_col: str, id_col: str, features_col: str, k_max: int,
        limit_by_points: bool = False) -> tuple[DataFrame, DataFrame]:
    """Components and uncentered scores of every group's points."""
    components = covariance_components(points, group_col, id_col, features_col, k_max, limit_by_points)
    scores = project(points, components, group_col, id_col, features_col)
    return components, scores


def dual_components(columns: DataFrame, group_col: str, id_col: str, features_col: str,
                    k_max: int) -> tuple[DataFrame, DataFrame]:
    """Covariance components when a group has more features than points.

    ``columns`` holds one row per feature (e.g. a cell) with its values over
    the group's points (e.g. the gene panel) already centered.  The
    points x points Gram matrix of the columns is bounded by the point
    count, however many columns there are; its eigenvectors give every
    column's loading by a blocked projection.  Returns (loadings (grp, id,
    component, score=loading), eigenvalues (grp, component, eigenvalue)),
    loadings not yet sign-fixed.
    """
    def solve(grp: int, n_columns: int, total: np.ndarray, gram: np.ndarray) -> pd.DataFrame:
        # Projecting a column on u / sigma gives its loading.
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        order = np.argsort(values)[::-1][:min(k_max, n_columns)]
        sigma = np.sqrt(np.maximum(values[order], 0.0))
        return components_frame(grp, sigma**2 / (len(gram) - 1), vectors[:, order] / np.where(sigma > 0, sigma, 1.0))

    comps = solve_grams(columns, group_col, id_col, features_col, solve, _COMPONENT_SCHEMA).checkpoint(eager=True)
    loadings = project(columns, comps, group_col, id_col, features_col)
    return loadings, comps.select("grp", "component", "eigenvalue")
