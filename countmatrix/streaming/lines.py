"""Dense count lines as a stream.

Lines of delivered files land as Parquet files in a folder; a later delivery
of the same (experiment, file, line_no) replaces the earlier text, and a
line's row_id depends on every data line of its experiment.  The stream
therefore keeps the raw lines (written per micro-batch with overwrite, so a
replayed batch writes the same folder) and, for every experiment touched by
a batch, re-parses that experiment's lines as a whole and replaces its
partitions of the entry, row and quarantine tables (an experiment whose new
result is empty still replaces its partition, see ``replace_partitions``).
Untouched experiments are never rewritten.  The query checkpoint records which source files were
committed; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from countmatrix.sources import dense
from countmatrix.sources.tables import read_partitions, replace_partitions

LINE_SCHEMA = StructType([
    StructField("experiment_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("loaded_at", TimestampType()),
])


def refresh_experiments(spark: SparkSession, out_dir: str, touched: DataFrame, experiments: DataFrame) -> None:
    """Re-parse every line of the touched experiments and replace their tables."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{out_dir}/lines").join(touched, "experiment_id", "left_semi")
    parsed = dense.parse_lines(dense.data_lines(lines, experiments)).checkpoint(eager=True)
    replace_partitions(dense.entries(parsed), f"{out_dir}/entries", touched, "row_id")
    replace_partitions(dense.valid_rows(parsed).drop("counts"), f"{out_dir}/rows", touched, "row_id")
    replace_partitions(dense.rejected_lines(parsed), f"{out_dir}/quarantine", touched, "reason")


def start_line_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      experiments: DataFrame, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) the dense-line stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/lines/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        touched = spark.read.schema(LINE_SCHEMA).parquet(path).select("experiment_id").distinct()
        refresh_experiments(spark, out_dir, touched, experiments)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_partitions(spark, f"{out_dir}/entries", "row_id").select("experiment_id", "row_id", "col_id", "value")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_partitions(spark, f"{out_dir}/quarantine", "reason")
