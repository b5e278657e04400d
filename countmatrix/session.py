"""Session construction and shared scratch locations.

Jobs that must cut lineage or persist intermediate tables write below the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage every executor can reach; it is read from the running session, and a
default is only set when the session has none (as in local tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "countmatrix",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    the session time zone is pinned to UTC, and Arrow batches Python UDF
    input.  ``shuffle_partitions`` should be sized so one partition of the
    largest shuffle fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="countmatrix-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it from there.

    For tables that a loop builds from their last version: a checkpoint would keep
    the estimated size of the whole past plan, which each round squares.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint folder for tables written by a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/countmatrix/{name}-{uuid.uuid4().hex[:12]}"
