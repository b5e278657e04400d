"""Randomized principal components of wide sparse matrices (Halko, Martinsson
and Tropp, 2011), many groups at once.

For a group's matrix X (n rows x d columns, sparse, absent = 0) with column
means mu over the rows, the covariance is C = Xc^T Xc / (n - 1), Xc = X - 1 mu^T.
C is never formed: every step is a product with a thin block of ``width`` vectors.

* Z = Xc^T Q (d x width) for an orthonormal Q over the rows;
* Y = Xc Z (n x width), whose QR gives the next Q.

Subspace iteration repeats these until the Ritz values of C (from the Gram matrix
Z^T Z) settle.  Then eig(Z^T Z) = U S^2 U^T gives the loadings V = Z U / S and the
eigenvalue estimates S^2 / (n - 1).  The start Q is drawn by a seeded generator over
the sorted rows, so reruns agree whatever the partitioning.

A column's entries are packed into one record once.  A group of at most
``whole_values`` values iterates within one task.  The columns of larger ones are
dealt into blocks; both products of a block happen in one task, and only thin
blocks over the fixed row axis leave it.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from countmatrix.functions.arrays import dot, sum_of_arrays
from countmatrix.operators.reduce import WHOLE_VALUES
from countmatrix.session import written

log = logging.getLogger(__name__)

BLOCK_COLUMNS = 1024

_ORTH_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("row", LongType()),
    StructField("v", ArrayType(DoubleType())),
])

_PRODUCT_SCHEMA = StructType([StructField("gram", BooleanType()), *_ORTH_SCHEMA.fields])

_RITZ_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("component", IntegerType()),
    StructField("u", ArrayType(DoubleType())),
    StructField("eigenvalue", DoubleType()),
])

_WHOLE_SCHEMA = StructType([
    StructField("grp", LongType()),
    StructField("col", LongType()),
    StructField("loading", ArrayType(DoubleType())),
    StructField("eigenvalue", ArrayType(DoubleType())),
])


def packed_columns(entries: DataFrame, cols: DataFrame, n_rows: int, whole_values: int) -> DataFrame:
    """(grp, whole, block, col, row, value): every column with the arrays of its stored entries."""
    size = cols.groupBy("grp").agg(F.count("*").alias("d"))
    size = size.select("grp", (F.col("d") * n_rows <= whole_values).alias("whole"), F.ceil(F.col("d") / BLOCK_COLUMNS).alias("blocks"))
    block = F.when(F.col("whole"), 0).otherwise(F.pmod(F.xxhash64("col"), "blocks")).cast("int")
    empty = cols.select("grp", F.lit(None).cast("long").alias("row"), "col", F.lit(None).cast("double").alias("value"))
    stored = entries.select("grp", "row", "col", "value").union(empty).join(F.broadcast(size), "grp").withColumn("block", block)
    entry = F.when(F.col("row").isNotNull(), F.struct("row", "value"))
    return stored.groupBy("grp", "whole", "block", "col").agg(F.collect_list(entry).alias("_e")).select(
        "grp", "whole", "block", "col", F.col("_e.row").alias("row"), F.col("_e.value").alias("value"))


def centered(columns: pd.DataFrame, axis: np.ndarray, n_rows: int) -> np.ndarray:
    """Xc^T of packed columns as a dense array; ``axis`` holds the sorted rows, and any others are all zero."""
    place = np.repeat(np.arange(len(columns)), columns["row"].map(len)) * n_rows
    if len(place):
        place += np.searchsorted(axis, np.concatenate(columns["row"].to_numpy()))
    value = np.concatenate([np.zeros(0), *columns["value"]])
    x = np.bincount(place, value, len(columns) * n_rows).reshape(len(columns), n_rows)
    return x - x.mean(axis=1, keepdims=True)


def start_basis(n_rows: int, width: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(n_rows, width)))[0]


def ritz(gram: np.ndarray, n_rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalue estimates and U / S from the Gram matrix Z^T Z."""
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    order = np.argsort(values)[::-1][:k]
    sigma = np.sqrt(np.maximum(values[order], 0.0))
    return sigma**2 / (n_rows - 1), vectors[:, order] / np.where(sigma > 0, sigma, 1.0)


def _orthonormalize(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("row")
    y = np.stack(pdf["v"].to_numpy()).astype(np.float64)
    q, _ = np.linalg.qr(y)
    return pd.DataFrame({"grp": pdf["grp"].to_numpy(), "row": pdf["row"].to_numpy(), "v": list(q)})


def whole_groups(columns: DataFrame, n_rows: int, k: int, width: int, max_iter: int, tol: float, seed: int) -> DataFrame:
    """(grp, col, loading, eigenvalue): arrays over the components of groups that fit one task."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("col")
        x = centered(pdf, np.unique(np.concatenate(pdf["row"].to_numpy())), n_rows)
        q, previous = start_basis(n_rows, width, seed), None
        for _ in range(max_iter):
            z = x @ q
            values, u = ritz(z.T @ z, n_rows, k)
            # Components without variance hold only rounding, which never settles.
            least = max(1e-6 * values.max(), 1e-300)
            if previous is not None and (np.abs(values - previous) < tol * np.maximum(values, least)).all():
                break
            previous = values
            q, _ = np.linalg.qr(x.T @ z)
        return pd.DataFrame({"grp": pdf["grp"].to_numpy(), "col": pdf["col"].to_numpy(), "loading": list(z @ u),
                             "eigenvalue": [values] * len(pdf)})

    return columns.groupBy("grp").applyInPandas(solve, _WHOLE_SCHEMA)


def _with_basis(columns: DataFrame, blocks: DataFrame, q: DataFrame):
    """Every block of columns beside its group's Q."""
    return columns.groupBy("grp", "block").cogroup(q.join(blocks, "grp").groupBy("grp", "block"))


def blocked_groups(columns: DataFrame, rows: DataFrame, n_rows: int, k: int, width: int, max_iter: int, tol: float,
                   seed: int) -> tuple[DataFrame, DataFrame]:
    """Loadings (grp, col, component, loading) and eigenvalues of groups whose columns are spread over tasks."""
    blocks = written(columns.select("grp", "block").distinct(), "blocks")

    def start(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values("row").assign(v=list(start_basis(len(pdf), width, seed)))

    def thin(part: pd.DataFrame, q: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        q = q.sort_values("row")
        axis = q["row"].to_numpy()
        x = centered(part, axis, n_rows)
        return axis, x, x @ np.stack(q["v"].to_numpy())

    def multiply(part: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        axis, x, z = thin(part, q)
        made = np.concatenate([x.T @ z, z.T @ z])
        return pd.DataFrame({"gram": np.arange(len(made)) >= len(axis), "grp": part["grp"].iloc[0],
                             "row": np.concatenate([axis, np.arange(z.shape[1])]), "v": list(made)})

    def load(part: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"grp": part["grp"].to_numpy(), "row": part["col"].to_numpy(), "v": list(thin(part, q)[2])})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        values, u = ritz(np.stack(pdf.sort_values("row")["v"].to_numpy()), n_rows, k)
        return pd.DataFrame({"grp": pdf["grp"].iloc[0], "component": np.arange(1, len(values) + 1, dtype=np.int32),
                             "u": list(u.T), "eigenvalue": values})

    q = rows.select("grp", "row").join(blocks.select("grp").distinct(), "grp", "left_semi").groupBy("grp").applyInPandas(start, _ORTH_SCHEMA)
    previous = None
    for it in range(max_iter):
        made = _with_basis(columns, blocks, q).applyInPandas(multiply, _PRODUCT_SCHEMA)
        made = written(made.groupBy("gram", "grp", "row").agg(sum_of_arrays(F.collect_list("v")).alias("v")), "panel")
        found = written(made.where("gram").groupBy("grp").applyInPandas(solve, _RITZ_SCHEMA), "ritz")
        if previous is not None:
            # Components without variance hold only rounding, which never settles.
            top = found.withColumn("least", 1e-6 * F.max("eigenvalue").over(Window.partitionBy("grp")))
            change = top.alias("a").join(previous.alias("b"), ["grp", "component"]).agg(
                F.max(F.abs(F.col("a.eigenvalue") - F.col("b.eigenvalue"))
                      / F.greatest(F.abs(F.col("a.eigenvalue")), F.col("a.least"), F.lit(1e-300))).alias("c")
            ).first()["c"]
            if change is None or change < tol:
                log.info("randomized PCA converged after %d iterations", it + 1)
                break
        previous = found
        if it + 1 < max_iter:
            q = made.where("not gram").select("grp", "row", "v").groupBy("grp").applyInPandas(_orthonormalize, _ORTH_SCHEMA)
    z = _with_basis(columns, blocks, q).applyInPandas(load, _ORTH_SCHEMA)
    loadings = z.join(found, "grp").select("grp", F.col("row").alias("col"), "component", dot("v", "u").alias("loading"))
    return loadings, found.select("grp", "component", "eigenvalue")


def randomized_pca(entries: DataFrame, rows: DataFrame, cols: DataFrame, n_rows: int, k: int,
                   oversample: int = 10, max_iter: int = 30, tol: float = 1e-8, seed: int = 17,
                   whole_values: int = WHOLE_VALUES):
    """Top-k loadings and eigenvalue estimates of every group's covariance.

    ``entries`` (grp, row, col, value), ``rows`` (grp, row) and ``cols``
    (grp, col) list the stored entries and both axes; ``n_rows`` is the number
    of rows of every group (the shared row axis).  Returns (loadings (grp,
    col, component, loading), eigenvalues (grp, component, eigenvalue)).
    A group stops once no top-k Ritz value changes by more than ``tol``, relatively;
    groups that are spread over tasks stop together.
    """
    width = k + oversample
    columns = written(packed_columns(entries, cols, n_rows, whole_values), "columns")
    whole = written(whole_groups(columns.where("whole"), n_rows, k, width, max_iter, tol, seed), "loadings")
    component = (F.col("pos") + 1).cast("int").alias("component")
    loadings = whole.select("grp", "col", F.posexplode("loading").alias("pos", "loading")).select("grp", "col", component, "loading")
    eigenvalues = whole.groupBy("grp").agg(F.first("eigenvalue").alias("_v")).select(
        "grp", F.posexplode("_v").alias("pos", "eigenvalue")).select("grp", component, "eigenvalue")
    spread = columns.where("not whole")
    if spread.isEmpty():
        return loadings, eigenvalues
    more_loadings, more_eigenvalues = blocked_groups(spread, rows, n_rows, k, width, max_iter, tol, seed)
    return loadings.union(more_loadings), eigenvalues.union(more_eigenvalues)
