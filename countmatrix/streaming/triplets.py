"""Triplets as a stream: continuous validation, de-duplication and the tables
that follow from the current counts.

Source: a landing folder where new Parquet files of raw triplets appear
(append-only; rows may arrive in any order and arbitrarily late).

Micro-batches: rows are checked against the static cells and genes tables, and
``foreachBatch`` writes them with their reason, if rejected, to
``log/batch_id=<id>`` with overwrite, so a micro-batch replayed after a failure
rewrites the same folder and nothing is counted twice.  It then recomputes, for
the experiments touched by the batch only, the derived tables (current counts,
normalized values, per-cell log-sums, experiment summary), replacing those
experiments' partitions whole.  The latest row of each (experiment, release, cell,
gene) counts (latest loaded_at, larger umi on a tie), found by the same grouped
aggregate as in batch runs.  No watermark is used: no row is ever dropped for
lateness, and no state is held in memory between micro-batches.  Progress (source
offsets) lives in the query's checkpoint folder; restarting the query from it
resumes exactly after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from countmatrix.operators import normalize
from countmatrix.operators.matrix import triplet_cells
from countmatrix.session import written
from countmatrix.sources import triplets
from countmatrix.sources.tables import read_partitions, replace_partitions

# Cells whose entries share a task and a file.
CELLS_PER_PART = 256

UMI_SCHEMA = StructType([
    StructField("experiment_id", LongType()),
    StructField("release_no", IntegerType()),
    StructField("cell_id", LongType()),
    StructField("gene_id", LongType()),
    StructField("umi", DoubleType()),
    StructField("loaded_at", TimestampType()),
])

LOG_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("experiment_id", LongType()),
    StructField("release_no", IntegerType()),
    StructField("cell_id", LongType()),
    StructField("gene_id", LongType()),
    StructField("umi", DoubleType()),
    StructField("loaded_at", TimestampType()),
    StructField("reason", StringType()),
])


def checked_rows(rows: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Raw triplets as they are logged: valid ones as entries, the others as rejects with their reason."""
    kind = F.when(F.col("reason").isNull(), F.lit("entry")).otherwise(F.lit("reject"))
    return triplets.classify_rows(rows, cells, genes).withColumn("kind", kind).select(*LOG_SCHEMA.fieldNames())


# --- reading the log -------------------------------------------------------------------

def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType(LOG_SCHEMA.fields + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/log")


def latest_entries(log: DataFrame, deal: str = "cell_id") -> DataFrame:
    """The latest valid row of every (experiment, release, cell, gene), zeros included.

    Few rows repeat, so they are dealt by experiment and ``deal`` before they are grouped, not
    grouped before and after.  ``deal`` is the cell or a column that follows from it.
    """
    rows = log.where(F.col("kind") == "entry").repartition("experiment_id", deal)
    return triplets.latest_per_key(rows, list(dict.fromkeys(["experiment_id", deal, "release_no", "cell_id", "gene_id"])))


def newest_releases(log: DataFrame) -> DataFrame:
    """(experiment_id, newest, has_entries): the newest release counts every row seen, rejected ones included."""
    return log.groupBy("experiment_id").agg(F.max("release_no").alias("newest"), F.max(F.col("kind") == "entry").alias("has_entries"))


def stored_entries(log: DataFrame, releases: DataFrame, cells: DataFrame, n_genes: int) -> DataFrame:
    """The latest entries with their normalized values; ``current`` marks the counts of the newest release.

    An experiment's cells are dealt into parts of about CELLS_PER_PART.  One shuffle by part serves
    the grouping, the sums of each cell and the writing of few files for each experiment.
    """
    parts = cells.groupBy("experiment_id").agg(F.ceil(F.count("*") / F.lit(CELLS_PER_PART)).alias("parts"))
    dealt = log.join(F.broadcast(parts), "experiment_id").withColumn("part", F.pmod(F.xxhash64("cell_id"), "parts"))
    latest = latest_entries(dealt, "part").withColumn("value", F.col("umi"))
    normalized = normalize.pareto_normalize(latest, n_genes, keep=("release_no", "umi", "loaded_at"),
                                            key=["experiment_id", "part", "release_no", "cell_id"])
    current = (F.col("release_no") == F.col("newest")) & (F.col("umi") > 0)
    return normalized.join(F.broadcast(releases.select("experiment_id", "newest")), "experiment_id").withColumn(
        "current", current).drop("newest")


def cell_log_sums(entries: DataFrame, n_genes: int) -> DataFrame:
    """Log-sum, number of entries and alpha of each cell and release, and the sum of its current counts."""
    sums = entries.groupBy("experiment_id", "release_no", "cell_id").agg(
        F.sum(F.log1p("umi")).alias("log_sum"),
        F.sum(F.when(F.col("umi") > 0, 1).otherwise(0)).cast("bigint").alias("n_entries"),
        F.sum(F.when(F.col("current"), F.col("umi"))).alias("current_total"),
    )
    return sums.select(
        "experiment_id", "release_no", "cell_id", "log_sum", "n_entries",
        F.when(F.col("log_sum") != 0, F.lit(float(n_genes)) / F.col("log_sum")).alias("alpha"), "current_total",
    )


def summary_from_sums(sums: DataFrame, releases: DataFrame, cells: DataFrame, n_genes: int,
                      experiments: DataFrame) -> DataFrame:
    """Per triplet experiment: release, shape, entries, density, total, empty cells."""
    filled = sums.where(F.col("current_total").isNotNull()).select("experiment_id", "cell_id", "n_entries", "current_total")
    stats = triplet_cells(cells, experiments).select("experiment_id", "cell_id").join(filled, ["experiment_id", "cell_id"], "left")
    per_exp = stats.groupBy("experiment_id").agg(
        F.count("*").alias("n_cells"), F.coalesce(F.sum("n_entries"), F.lit(0)).alias("n_entries"),
        F.coalesce(F.sum("current_total"), F.lit(0.0)).alias("total_umi"),
        F.sum(F.when(F.col("n_entries").isNull(), 1).otherwise(0)).alias("n_empty_cells"),
    )
    release = releases.where("has_entries").select("experiment_id", F.col("newest").alias("_r"))
    n = F.lit(n_genes).cast("bigint")
    return per_exp.join(release, "experiment_id", "left").select(
        "experiment_id", F.col("_r").cast("int").alias("release_no"), n.alias("n_genes"),
        F.col("n_cells").cast("bigint").alias("n_cells"), F.col("n_entries").cast("bigint").alias("n_entries"),
        (F.col("n_entries") / (n * F.col("n_cells"))).alias("density"),
        F.col("total_umi").cast("double").alias("total_umi"), F.col("n_empty_cells").cast("bigint").alias("n_empty_cells"),
    )


# --- the streaming job --------------------------------------------------------------------

def refresh_derived(spark: SparkSession, out_dir: str, touched: DataFrame, cells: DataFrame, genes: DataFrame,
                    experiments: DataFrame) -> None:
    """Recompute the derived tables of the touched experiments only."""
    touched_only = lambda rows: rows.join(F.broadcast(touched), "experiment_id", "left_semi")
    log, touched_cells = touched_only(read_log(spark, out_dir)), touched_only(cells)
    n_genes = genes.select("gene_id").distinct().count()
    releases = written(newest_releases(log), "releases")
    # The log only grows, so an experiment with entries never loses all of them.
    replace_partitions(stored_entries(log, releases, touched_cells, n_genes), f"{out_dir}/entries",
                       releases.where("not has_entries"), "gene_id", dealt=True)
    entries = touched_only(read_partitions(spark, f"{out_dir}/entries", "gene_id"))
    sums = written(cell_log_sums(entries, n_genes), "cell-log-sums")
    replace_partitions(sums, f"{out_dir}/cell_log_sums", touched, "cell_id")
    replace_partitions(summary_from_sums(sums, releases, touched_cells, n_genes, experiments), f"{out_dir}/summary",
                       touched, "n_cells")


def start_triplet_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         cells: DataFrame, genes: DataFrame, experiments: DataFrame,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) the triplet stream."""
    reader = spark.readStream.schema(UMI_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)
    cells_static = cells.select("experiment_id", "cell_id")
    genes_static = genes.select("gene_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/log/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        touched = written(spark.read.schema(LOG_SCHEMA).parquet(path).select("experiment_id").distinct(), "touched")
        if not touched.isEmpty():
            refresh_derived(spark, out_dir, touched, cells, genes, experiments)

    writer = checked_rows(rows, cells_static, genes_static).writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


MARKERS = {"entries": "gene_id", "cell_log_sums": "cell_id", "summary": "n_cells"}


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A derived table as maintained by the stream; ``current`` counts and their ``normalized`` values are stored with the entries."""
    if name in ("current", "normalized"):
        kept = read_table(spark, out_dir, "entries").where("current")
        return kept.select(*(triplets.CURRENT_COLUMNS if name == "current" else ["experiment_id", "gene_id", "cell_id", "normalized"]))
    return read_partitions(spark, f"{out_dir}/{name}", MARKERS[name])


def read_summary(spark: SparkSession, out_dir: str, cells: DataFrame, genes: DataFrame,
                 experiments: DataFrame) -> DataFrame:
    """The maintained experiment summary, plus experiments the stream has not
    reached yet (cells but no rows: no release, no entries)."""
    kept = read_table(spark, out_dir, "summary")
    n_genes = genes.select("gene_id").distinct().count()
    axis = triplet_cells(cells, experiments)
    missing = axis.groupBy("experiment_id").agg(F.count("*").alias("n_cells")).join(
        kept.select("experiment_id"), "experiment_id", "left_anti"
    )
    filler = missing.select(
        "experiment_id", F.lit(None).cast("int").alias("release_no"), F.lit(n_genes).cast("bigint").alias("n_genes"),
        F.col("n_cells").cast("bigint").alias("n_cells"), F.lit(0).cast("bigint").alias("n_entries"),
        F.lit(0.0).alias("density"), F.lit(0.0).alias("total_umi"), F.col("n_cells").cast("bigint").alias("n_empty_cells"),
    )
    return kept.select(*filler.columns).unionByName(filler)
