"""Ingest of dense delimited count files delivered as raw lines.

Each data line is one matrix row (a gene) holding ``n_cells`` count fields
separated by the experiment's delimiter, optionally preceded by a gene label.
Rows carry no ids: a line's position across the experiment's files, in
(file_name, line_no) order, is its identity.

Steps, all as DataFrame expressions:

1. keep the latest delivery of each (experiment, file, line_no) (ties: the
   greater text), drop one trailing carriage return, skip the header line of
   the experiment's first file and blank lines;
2. number the remaining data lines consecutively per experiment with a
   global sort (no per-experiment window, see ``operators.positions``);
3. split on the delimiter exactly, check every field with higher-order array
   functions, and explode the valid lines into sparse entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countmatrix.operators.positions import consecutive_index

LINE_KEY = ["experiment_id", "file_name", "line_no"]

# Rejection reasons of a data line, checked in this order.
LINE_REASONS = ("field_count", "empty_field", "not_numeric", "negative", "not_finite")

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
UNSIGNED_PATTERN = r"\+?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def dense_experiments(experiments: DataFrame) -> DataFrame:
    return experiments.where(F.col("delivery") == "dense").select(
        "experiment_id", "delimiter", "has_header", "has_gene_column", "n_cells"
    )


def latest_lines(matrix_lines: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per line key of a dense experiment: its latest delivery."""
    lines = matrix_lines.join(dense_experiments(experiments).select("experiment_id"), "experiment_id", "left_semi")
    latest = lines.groupBy(*LINE_KEY).agg(F.max(F.struct("loaded_at", "line")).alias("_w"))
    text = F.col("_w.line")
    stripped = F.when(text.endswith("\r"), F.expr("substring(_w.line, 1, length(_w.line) - 1)")).otherwise(text)
    return latest.select(*LINE_KEY, stripped.alias("line"), F.col("_w.loaded_at").alias("loaded_at"))


def data_lines(matrix_lines: DataFrame, experiments: DataFrame) -> DataFrame:
    """Data lines with their experiment settings and a consecutive row_id."""
    exps = dense_experiments(experiments)
    latest = latest_lines(matrix_lines, experiments)
    first_file = latest.groupBy("experiment_id").agg(F.min("file_name").alias("_first_file"))
    joined = latest.join(exps, "experiment_id").join(first_file, "experiment_id")
    is_header = (
        F.coalesce(F.col("has_header"), F.lit(False))
        & (F.col("file_name") == F.col("_first_file"))
        & (F.col("line_no") == 0)
    )
    is_blank = F.trim(F.col("line")) == ""
    kept = joined.where(~is_header & ~is_blank).drop("_first_file")
    return consecutive_index(kept, ["experiment_id"], ["file_name", "line_no"], "row_id")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (every field, gene field included) by exact splitting."""
    pattern = F.concat(F.lit(r"\Q"), F.col("delimiter"), F.lit(r"\E"))
    return lines.withColumn("fields", F.split(F.col("line"), pattern, -1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split and check every data line.

    Adds ``gene_label``, ``counts`` (the count fields, trimmed of spaces),
    ``n_fields`` and ``reason`` (null for a valid line).
    """
    with_fields = split_fields(lines)
    gene = F.coalesce(F.col("has_gene_column"), F.lit(False))
    counts = F.when(gene, F.expr("slice(fields, 2, greatest(size(fields) - 1, 0))")).otherwise(F.col("fields"))
    parsed = with_fields.withColumn("counts", F.transform(counts, lambda f: F.trim(f))).withColumn(
        "gene_label",
        F.when(gene, F.regexp_replace(F.trim(F.element_at("fields", 1)), r'^"(.*)"$', "$1")),
    )
    fields = F.col("counts")
    # Fast path: the count part of the line is a run of unsigned decimals
    # joined by the delimiter (spaces allowed around fields unless the
    # delimiter is itself a space) and holds no exponent that could overflow.
    # Only lines failing it are checked field by field.  The repeated group is
    # possessive: it keeps no state per field, so lines may have any width.
    pad = F.when(F.col("delimiter") == " ", F.lit("")).otherwise(F.lit(" *"))
    number = F.lit(UNSIGNED_PATTERN)
    whole = F.concat(F.lit("^"), pad, number, pad, F.lit("(?:\\Q"), F.col("delimiter"), F.lit("\\E"),
                     pad, number, pad, F.lit(")*+$"))
    body = F.when(gene, F.expr("array_join(slice(fields, 2, greatest(size(fields) - 1, 0)), delimiter)")).otherwise(
        F.col("line"))
    fast_ok = (F.size(fields) == F.col("n_cells")) & F.rlike(body, whole) & ~body.rlike("[eE]")
    empty = F.exists(fields, lambda f: f == "")
    not_numeric = F.exists(fields, lambda f: ~f.rlike(NUMBER_PATTERN))
    negative = F.exists(fields, lambda f: f.try_cast("double") < 0)
    not_finite = F.exists(fields, lambda f: F.isnan(f.try_cast("double")) | (F.abs(f.try_cast("double")) == F.lit(float("inf"))))
    reason = (
        F.when(fast_ok, F.lit(None).cast("string"))
        .when(F.size(fields) != F.col("n_cells"), F.lit("field_count"))
        .when(empty, F.lit("empty_field"))
        .when(not_numeric, F.lit("not_numeric"))
        .when(negative, F.lit("negative"))
        .when(not_finite, F.lit("not_finite"))
    )
    return parsed.withColumn("n_fields", F.size(fields)).withColumn("reason", reason).drop("fields")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "experiment_id", "file_name", "line_no", "row_id", "reason", F.col("n_fields").cast("int").alias("n_fields")
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """The row table: valid lines with their row_id and gene label."""
    return parsed.where(F.col("reason").isNull()).select(
        "experiment_id", "row_id", "file_name", "line_no", "gene_label", "counts", "n_cells"
    )


def entries(parsed: DataFrame) -> DataFrame:
    """Sparse entries of the valid lines: one row per non-zero field."""
    rows = valid_rows(parsed)
    exploded = rows.select("experiment_id", "row_id", F.posexplode("counts").alias("col_id", "text"))
    return exploded.select(
        "experiment_id", "row_id", F.col("col_id").cast("bigint").alias("col_id"),
        F.col("text").try_cast("double").alias("value"),
    ).where(F.col("value") != 0)


def dense_values(parsed: DataFrame) -> DataFrame:
    """Valid rows with their counts as a dense double array, in column order."""
    return valid_rows(parsed).select(
        "experiment_id", "row_id", F.transform("counts", lambda f: f.try_cast("double")).alias("values")
    )


# --- schema inference over the raw fields ------------------------------------------

# Types from the narrowest to the widest; each holds the values of those before it.
FIELD_TYPES = ("int", "bigint", "double", "string")


def bare_text(field: Column) -> Column:
    """A field without spaces around it, nor one pair of quotes."""
    text = F.trim(field)
    return F.when(text.startswith('"'), F.regexp_replace(text, r'^"(.*)"$', "$1")).otherwise(text)


def inferred_schema(lines: DataFrame) -> DataFrame:
    """The type a CSV reader with inference would give each field position.

    Values are trimmed of spaces and of one pair of surrounding quotes; empty
    values and positions missing from short lines are ignored.  Per position
    the type is the narrowest of int, bigint, double and string that holds
    every value.  One grouped aggregate, computed partially per task.
    """
    with_fields = split_fields(lines)
    exploded = with_fields.select("experiment_id", F.posexplode("fields").alias("field_index", "raw"))
    v = F.col("v")
    whole = v.try_cast("bigint")
    integer = F.when(whole.between(-(2**31), 2**31 - 1), 0).when(whole.isNotNull(), 1).otherwise(2)
    # The place of each value's own type; null for an empty value.
    place = F.when(v != "", F.when(v.rlike(INTEGER_PATTERN), integer).when(v.rlike(NUMBER_PATTERN), 2).otherwise(3))
    placed = exploded.select("experiment_id", "field_index", bare_text(F.col("raw")).alias("v")).withColumn("_place", place)
    per_pos = placed.groupBy("experiment_id", "field_index").agg(F.count("_place").alias("n_values"), F.max("_place").alias("_place"))
    widths = with_fields.groupBy("experiment_id").agg((F.max(F.array_size("fields")) - 1).alias("_max_pos"))
    positions = widths.select("experiment_id", F.explode(F.sequence(F.lit(0), F.col("_max_pos"))).alias("field_index"))
    t = positions.join(per_pos, ["experiment_id", "field_index"], "left")
    inferred = F.get(F.array(*map(F.lit, FIELD_TYPES)), F.coalesce("_place", F.lit(3)))
    return t.select(
        "experiment_id",
        F.col("field_index").cast("int").alias("field_index"),
        inferred.alias("inferred_type"),
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
    )


def numeric_fields(lines: DataFrame, schema: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each line's numeric fields as doubles, and the experiments without any.

    The numeric positions of an experiment are one small array (bounded by
    the file width) joined to its lines; a missing or empty field is null.
    """
    numeric = schema.where(F.col("inferred_type").isin("int", "bigint", "double"))
    positions = numeric.groupBy("experiment_id").agg(F.sort_array(F.collect_list("field_index")).alias("_pos"))
    # Both results need them, and inferring the types reads every field.
    positions = positions.checkpoint(eager=True)
    with_fields = split_fields(lines).join(positions, "experiment_id")
    value = lambda p: bare_text(F.get(F.col("fields"), p)).try_cast("double")
    rows = with_fields.select("experiment_id", "row_id", F.transform("_pos", value).alias("features"))
    errors = (
        lines.select("experiment_id").distinct()
        .join(positions, "experiment_id", "left_anti")
        .withColumn("error", F.concat(F.lit("experiment "), F.col("experiment_id").cast("string"),
                                      F.lit(" has no numeric fields")))
    )
    return rows, errors
