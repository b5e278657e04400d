"""Column expressions shared by the jobs: labels, rounding, seeded draws.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Curated groups are compared after removing every white-space character
# (Unicode separators such as the no-break space U+00A0 included) and
# lower-casing: 'GROUP 2', ' group2' and 'Group2 ' are the same label.
_WHITE_SPACE = r"[\s\p{Z}]+"


def group_label(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, _WHITE_SPACE, ""))


def sample_label(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def round_by_magnitude(col: Column | str, small_scale: int = 15, large_scale: int = 14) -> Column:
    """Round a double for export, on its shortest decimal representation.

    Values below 1 (negatives too) keep ``small_scale`` decimals and a tie
    rounds toward zero (half down); other values keep ``large_scale``
    decimals and a tie rounds away from zero (half up).  The decimal is the
    shortest one that reads back to the double (the JVM's text form), and the
    result is the double nearest to the rounded decimal, read back from text
    so that the conversion is correctly rounded.  Magnitudes from 1e15 have
    no digits to drop at these scales and pass through unchanged.
    """
    x = F.col(col) if isinstance(col, str) else col
    text = x.cast("string")
    as_decimal = text.try_cast("decimal(38, 22)")
    half = F.lit("0." + "0" * small_scale + "5").cast("decimal(38, 22)")
    magnitude = F.ceil(F.abs(as_decimal) - half, F.lit(small_scale)).cast("string").cast("double")
    small = F.when(as_decimal < 0, -magnitude).otherwise(magnitude)
    large = F.round(as_decimal, large_scale).cast("string").cast("double")
    back = F.when(x < 1, small).otherwise(large)
    keep = x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(1e15)) | (x == 0)
    return F.when(keep, x).otherwise(back)


def jvm_double_text(col: Column | str) -> Column:
    """The JVM's text form of a double ('2.0', '1.0E-4', '1.0E7')."""
    x = F.col(col) if isinstance(col, str) else col
    return x.cast("string")


def export_text(col: Column | str) -> Column:
    """A matrix value as written to CSV: '0' for zero, else the rounded text."""
    x = F.col(col) if isinstance(col, str) else col
    return F.when(x == 0, F.lit("0")).otherwise(jvm_double_text(round_by_magnitude(x)))


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A reproducible draw in [0, 1) from the seed and the given columns.

    It depends only on the values, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def seeded_choice(seed: int, choices: list[str], *cols: Column | str) -> Column:
    """One of ``choices`` uniformly at random, reproducibly for the seed."""
    idx = F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(len(choices))).cast("int")
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx + 1)
