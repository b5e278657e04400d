"""Dense count files on disk whose rows and columns have names.

A file's first line may name the cells and the first field of each line the gene.
Spark reads a large file in several splits, and only the first one holds the
header.  Lines are therefore numbered across splits and files first; the header is
the line at position 0, one row per experiment, and joins the others by experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.operators.positions import consecutive_index
from countmatrix.sources import text


def bare_name(field: Column) -> Column:
    """A name without white space around it and without one pair of double quotes."""
    return F.regexp_replace(F.trim(field), r'(?s)^"(.*)"$', "$1")


def read_named_lines(spark: SparkSession, path: str, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data lines, headers) of files below ``path``, in folders experiment_id=<id>.

    ``settings`` has (experiment_id, delimiter, has_header, has_gene_column, n_cells).
    Data lines are numbered by ``row_id`` across an experiment's files in name order; blank
    lines don't count.  Headers are (experiment_id, names), by field position.
    """
    lines = text.text_lines_by_group(spark, path, "experiment_id").join(settings, "experiment_id")
    is_header = F.coalesce("has_header", F.lit(False)) & (F.col("line_no") == 0)
    names = F.transform(F.split("line", F.concat(F.lit(r"\Q"), F.col("delimiter"), F.lit(r"\E")), -1), bare_name)
    headers = lines.where(is_header).select("experiment_id", names.alias("names"))
    data = lines.where(~is_header & (F.trim("line") != "")).withColumnRenamed("file_path", "file_name")
    return consecutive_index(data.drop("line_index"), ["experiment_id"], ["line_no"], "row_id"), headers


def named_entries(parsed: DataFrame, headers: DataFrame, schema: DataFrame) -> DataFrame:
    """Entries of valid lines with the names and the inferred type of their position.

    ``parsed`` comes from ``dense.parse_lines`` and ``schema`` from ``dense.inferred_schema``.
    """
    offset = F.coalesce("has_gene_column", F.lit(False)).cast("int")
    types = schema.groupBy("experiment_id").agg(F.sort_array(F.collect_list(F.struct("field_index", "inferred_type"))).alias("_t"))
    axis = types.join(headers, "experiment_id", "left").select("experiment_id", F.col("_t.inferred_type").alias("types"), "names")
    cells = parsed.where("reason is null").select("experiment_id", "row_id", F.col("gene_label").alias("gene_name"), offset.alias("offset"), F.posexplode("counts").alias("col_id", "text"))
    cells = cells.withColumn("value", F.col("text").try_cast("double")).where("value <> 0").join(axis, "experiment_id")
    field = F.col("col_id") + F.col("offset")
    return cells.select("experiment_id", "row_id", F.col("col_id").cast("long").alias("col_id"), "gene_name",
                        F.get("names", field).alias("cell_name"), F.get("types", field).alias("inferred_type"), "value")
