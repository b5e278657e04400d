"""Array helpers that Spark SQL has no direct built-in for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scatter_dense(positions: Column, values: Column, width: Column) -> Column:
    """A dense array of ``width`` zeros with ``values`` placed at ``positions``.

    Each value is led up to by the zeros between it and the one before.  A task
    so holds one array at a time, however wide the rows are.
    """
    placed = F.array_sort(F.zip_with(
        F.coalesce(positions, F.array().cast("array<int>")), F.coalesce(values, F.array().cast("array<double>")),
        lambda at, value: F.struct(at.cast("int").alias("at"), value.cast("double").alias("value"))))
    end = F.array(F.struct(width.cast("int").alias("at"), F.lit(0.0).alias("value")))
    before = F.concat(F.array(F.lit(-1)), F.transform(placed, lambda x: x["at"]))
    # A repeated position counts once.
    runs = F.zip_with(F.concat(placed, end), before, lambda x, last: F.when(
        x["at"] > last, F.concat(F.array_repeat(F.lit(0.0), x["at"] - last - 1), F.array(x["value"]))
    ).otherwise(F.array().cast("array<double>")))
    return F.slice(F.flatten(runs), F.lit(1), width.cast("int"))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sum_of_arrays(arrays: Column) -> Column:
    """Element-wise sum of one or more arrays of equal length."""
    rest = F.slice(arrays, F.lit(2), F.size(arrays))
    return F.aggregate(rest, F.element_at(arrays, 1), lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
