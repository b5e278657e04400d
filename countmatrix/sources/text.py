"""Delimited text matrices: reading lines back in order, and writing them.

A text line has no id; its position in the file is its identity.  Spark
reads a file in splits, each split in order, so a line's position is the
number of lines in earlier splits of its file plus its place in its own
split.  The split start offset comes from the file metadata, the place in
the split from ``monotonically_increasing_id`` (consecutive within a task),
and the per-split counts are prefix-summed in a small table.  The numbered
lines are checkpointed once so that both uses see the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Every line below ``path`` with its file and 0-based position in it.

    Partition folders (``key=value``) become columns as usual.
    """
    raw = spark.read.text(path)
    partition_cols = [c for c in raw.columns if c != "value"]
    numbered = raw.select(
        *partition_cols,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    per_block = numbered.groupBy("file_path", "_block").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, ["file_path", "_block"]).select(
        *partition_cols, "file_path",
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias("line_index"),
        "line",
    )


def number_lines_across_files(lines: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``line_no``: position across a group's files, in file-name order."""
    per_file = lines.groupBy(*group_cols, "file_path").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(*group_cols, "file_path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return lines.join(offsets, [*group_cols, "file_path"]).withColumn(
        "line_no", (F.col("_off") + F.col("line_index")).cast("bigint")
    ).drop("_off")


def read_delimited_matrix(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """A headerless numeric text matrix as sparse entries (row_id, col_id, value).

    Rows are numbered by position across the files in name order; zeros are
    dropped.  A line of another width than the first, or a field that is not a
    finite number >= 0, is an error that names the first such line.
    """
    lines = number_lines_across_files(read_lines_in_order(spark, path), [])
    return _parse_matrix(lines.withColumn("_delim", F.lit(delimiter)), [])


def read_delimited_matrices(spark: SparkSession, path: str, delimiters: DataFrame,
                            group_col: str = "experiment_id") -> DataFrame:
    """Several matrices stored as ``group_col=<key>`` folders, each with its
    own delimiter (``delimiters``: group_col, delimiter).  Returns
    (group_col, row_id, col_id, value) with the same rules as
    ``read_delimited_matrix``."""
    lines = text_lines_by_group(spark, path, group_col)
    keyed = lines.join(delimiters.select(F.col(group_col).cast("bigint").alias(group_col),
                                         F.col("delimiter").alias("_delim")), group_col)
    return _parse_matrix(keyed, [group_col])


def text_lines_by_group(spark: SparkSession, path: str, group_col: str) -> DataFrame:
    lines = read_lines_in_order(spark, path).withColumn(group_col, F.col(group_col).cast("bigint"))
    return number_lines_across_files(lines, [group_col])


def _parse_matrix(lines: DataFrame, group_cols: list[str]) -> DataFrame:
    fields = F.split(F.col("line"), F.concat(F.lit(r"\Q"), F.col("_delim"), F.lit(r"\E")), -1)
    widths = lines.select(*group_cols, "line_no", F.size(fields).alias("_n")).groupBy(*group_cols).agg(
        F.min_by("_n", "line_no").alias("_width"))
    checked = (lines.join(widths, group_cols) if group_cols else lines.crossJoin(widths)).withColumn(
        "_fields", fields)
    numbers = F.transform("_fields", lambda f: F.trim(f).try_cast("double"))
    is_count = lambda v: v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v < float("inf"))
    wrong = F.filter(F.arrays_zip(F.col("_fields").alias("text"), numbers.alias("number")), lambda f: ~is_count(f["number"]))
    place = F.concat(F.lit("line "), F.col("line_no").cast("string"), F.lit(" of "), F.col("file_path"))
    fault = F.when(F.size("_fields") != F.col("_width"), F.concat(F.lit("ragged "), place)).when(
        F.size(wrong) > 0, F.concat(F.lit("not a count: '"), wrong[0]["text"], F.lit("' on "), place))
    first = checked.agg(F.min_by(fault, F.when(fault.isNotNull(), F.struct(*group_cols, "line_no")))).first()[0]
    if first:
        raise ValueError(first)
    parsed = checked.select(*group_cols, F.col("line_no").alias("row_id"), F.posexplode(numbers).alias("col_id", "value"))
    return parsed.where(F.col("value") != 0).select(*group_cols, "row_id", F.col("col_id").cast("bigint").alias("col_id"), "value")
