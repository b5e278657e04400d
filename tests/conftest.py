"""Shared fixtures: one local session, and the folder of the delivered tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from countmatrix.operators.matrix import CountMatrices
from countmatrix.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def matrices_from_dense(spark: SparkSession, x: np.ndarray, experiment_id: int = 1,
                        partitions: int = 3) -> CountMatrices:
    """A one-experiment matrix from a dense genes x cells array (zeros absent)."""
    x = np.asarray(x, dtype=float)
    rows = [(experiment_id, i + 1, 100 + j, float(x[i, j]))
            for i in range(x.shape[0]) for j in range(x.shape[1]) if x[i, j] != 0]
    entries = spark.createDataFrame(rows, "experiment_id long, gene_id long, cell_id long, value double")
    entries = entries.repartition(partitions)
    cells = spark.createDataFrame(
        [(experiment_id, 100 + j, j, f"Group{j % 3 + 1}") for j in range(x.shape[1])],
        "experiment_id long, cell_id long, col_index int, group_name string",
    )
    genes = spark.createDataFrame([(i + 1, f"G{i + 1}") for i in range(x.shape[0])], "gene_id long, symbol string")
    return CountMatrices(entries, cells, genes, x.shape[0])


def dense_result(df, value_col: str, shape: tuple[int, int], row="gene_id", col="cell_id",
                 row_base=1, col_base=100) -> np.ndarray:
    out = np.zeros(shape)
    for r in df.select(F.col(row).alias("r"), F.col(col).alias("c"), F.col(value_col).alias("v")).collect():
        out[r["r"] - row_base, r["c"] - col_base] = r["v"]
    return out
