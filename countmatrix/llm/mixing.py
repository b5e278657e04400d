"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order (a hash of the document's key), running totals of their sizes
are formed, and the source is cut where its budget ends.  A budget above the
source's size takes the whole source once or more (epochs) before the cut.

The running totals are distributed.  The hash range is cut into equal slices,
so a source with a third of all rows is spread over as many windows as there
are slices; a small table of slice totals gives each slice its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.llm.common import WORD, word_count
from countmatrix.sources.tables import read_table

SLICE_BITS = 12


def cycling_weight(weights: tuple[float, ...] = (1, 2, 3)) -> Column:
    """Weights dealt to the sources in order of their names, null last, over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, share: float = 1.0, most_epochs: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size).  The total of all
    sizes times ``share`` is dealt out by weight.  No source gives more than
    ``most_epochs`` times its size; what it can't give is dealt to the others
    by weight.  Sources fill up in order of cap / weight, so the common level
    is found from running totals in that order, without iterating.
    """
    s = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    s = s.withColumn(
        "level",
        (F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    # The first source that its level does not fill sets the level of all the later ones.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)
    return s.withColumn("open_level", open_level["level"]).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = (1, 2, 3),
                share: float = 1.0, most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Add to each document what the mix takes of it.

    Columns added: mix_size (words), mix_source_size, mix_target (the source's
    budget) and mix_taken, the words taken with repeats.  A source's taken
    words add up to its budget rounded to a word: the document at the cut gives
    only its first words.  Null texts have no words and give none.  Rows with
    equal keys and sizes are interchangeable.  Reruns give equal results.
    """
    d = docs.withColumn("mix_size", word_count(F.col("text")))
    # The seed comes first, so each seed gives an order of its own.
    d = d.withColumn("mix_key", F.xxhash64(F.lit(seed), F.col(key)))
    d = d.withColumn("mix_slice", F.shiftrightunsigned("mix_key", 64 - SLICE_BITS))
    slices = d.groupBy("source", "mix_slice").agg(F.sum("mix_size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             cycling_weight(weights), share, most_epochs)
    earlier = Window.partitionBy("source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("of_source"), F.col("mix_slice").alias("of_slice"), "slice_start",
        F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    within = Window.partitionBy("source", "mix_slice").orderBy("mix_key", key, "mix_size")
    d = d.withColumn("in_slice", F.sum("mix_size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_size"))
    d = d.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("mix_slice") == F.col("of_slice")))
    budget = F.round("mix_target").cast("long")
    epochs = F.when(F.col("mix_source_size") > 0, F.floor(budget / F.col("mix_source_size"))).otherwise(0)
    rest = budget - epochs * F.col("mix_source_size") - F.col("slice_start") - F.col("in_slice")
    taken = epochs * F.col("mix_size") + F.greatest(F.lit(0), F.least(F.col("mix_size"), rest))
    return d.withColumn("mix_taken", taken.cast("long")).drop(
        "mix_key", "mix_slice", "in_slice", "of_source", "of_slice", "slice_start")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a document is taken.

    Where a budget ends inside a document, that copy holds its first words up to
    the cut.  Documents that the mix does not take, empty ones among them, go.
    """
    mixed = mix_sources(docs, **options).where("mix_taken > 0")
    whole = F.floor(F.col("mix_taken") / F.col("mix_size")).cast("int")
    rest = (F.col("mix_taken") % F.col("mix_size")).cast("int")
    parts = F.concat(F.array_repeat(F.lit(0), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*" + WORD + ")"), F.lit(1))
    cut = F.when(F.col("mix_part") == 0, F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), F.greatest(F.col("mix_part"), F.lit(1))), ""))
    out = mixed.withColumn("mix_part", F.explode(parts)).withColumn("text", cut)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))
