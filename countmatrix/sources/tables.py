"""Reading the delivered tables.

Every table is one Parquet dataset below a root folder.  Reads stay lazy so
that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# The project's own tables: the gene panel, submitted experiments, cells
# (matrix columns), sparse UMI triplets and raw lines of dense files.
MATRIX_TABLES = ("genes", "experiments", "cells", "umi_counts", "matrix_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; columns are pruned later by the plans that use it."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=MATRIX_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def overwriting(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces the whole table at its path, whatever the session's settings.

    Partitions that ``df`` no longer has are removed with the rest.
    """
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def sized_by(df: DataFrame, partition_col: str = "experiment_id") -> DataFrame:
    """``df`` ready to be written by ``partition_col``, with files whose number follows the data's size.

    Rows of one key come together, small keys share a task, and adaptive execution
    splits a key that holds too much for one.
    """
    return df.hint("rebalance", partition_col)


def replace_partitions(df: DataFrame, path: str, touched: DataFrame, marker_col: str,
                       partition_col: str = "experiment_id", dealt: bool = False) -> None:
    """Replace the partitions of the ``touched`` keys whole, even when empty.

    Dynamic partition overwrite replaces only the partitions the output
    contains, so a key whose new result is empty would keep its old rows.
    Every touched key therefore also writes one placeholder row whose
    ``marker_col`` is null; ``read_partitions`` drops placeholders.  Rows ``dealt`` so that
    few tasks hold a key are written as they lie.
    """
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name != partition_col]
    markers = touched.select(F.col(partition_col).cast(df.schema[partition_col].dataType).alias(partition_col),
                             *others).select(*df.columns)
    rows = df.unionByName(markers)
    rows = rows if dealt else sized_by(rows, partition_col)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, partition_col: str = "experiment_id") -> DataFrame:
    """Read a table partitioned by experiment, keeping the key a BIGINT.

    Partition discovery would type small key values as INT.
    """
    return spark.read.parquet(path).withColumn(partition_col, F.col(partition_col).cast("bigint"))


def read_partitions(spark: SparkSession, path: str, marker_col: str) -> DataFrame:
    """Read a table written by ``replace_partitions``, without placeholders."""
    return read_partitioned(spark, path).where(F.col(marker_col).isNotNull())
