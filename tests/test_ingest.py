"""Ingest: reruns into the same folder, very wide lines, and the shuffles of the triplets."""

from __future__ import annotations

import datetime
import math
import re

import pytest

from countmatrix.plans import triplet
from countmatrix.session import scratch_path
from countmatrix.sources import triplets

DAY = datetime.datetime(2025, 1, 1)
COUNTS = "experiment_id long, release_no int, cell_id long, gene_id long, umi double, loaded_at timestamp"


def write_tables(spark, rows):
    """A folder with two experiments of one cell each, one gene, and the given counts."""
    root = scratch_path(spark, "made-tables")
    tables = {
        "umi_counts": ([(*r, DAY) for r in rows], COUNTS),
        "cells": ([(1, 10, 0), (2, 20, 0)], "experiment_id long, cell_id long, col_index int"),
        "genes": ([(1, "A")], "gene_id long, symbol string"),
        "experiments": ([(1, "triplets"), (2, "triplets")], "experiment_id long, delivery string"),
        "matrix_lines": ([], "experiment_id long"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_rerun_replaces_what_no_longer_holds(spark):
    out = scratch_path(spark, "rerun-replaced")
    before = write_tables(spark, [(1, 1, 10, 1, 5.0), (2, 1, 20, 1, 7.0), (2, 1, 20, 9, 1.0)])
    assert {r["experiment_id"] for r in triplet.current_counts(spark, before, out).collect()} == {1, 2}
    assert [r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["unknown_gene"]
    # The second release of experiment 2 holds an invalid row only.
    after = write_tables(spark, [(1, 1, 10, 1, 5.0), (2, 1, 20, 1, 7.0), (2, 2, 20, 1, -1.0)])
    assert {r["experiment_id"] for r in triplet.current_counts(spark, after, out).collect()} == {1}
    assert [r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["negative_umi"]


def test_triplets_are_never_shuffled_by_experiment_alone(spark):
    t = {n: spark.read.parquet(f"{write_tables(spark, [(1, 1, 10, 1, 5.0)])}/{n}.parquet") for n in ("umi_counts", "cells", "genes")}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [triplets.current_counts(**t), triplets.reprocessed_counts(**t)[1]]
        for df in plans:
            plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning\(([^)]*)\)", plan)
            keys = [keys for columns, keys in moved if "gene_id" in columns and "cell_id" in columns]
            assert keys and all("cell_id" in k for k in keys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_current_counts_rerun_has_no_duplicates(spark, small_dir):
    out = scratch_path(spark, "rerun-current")
    first = sorted(tuple(r) for r in triplet.current_counts(spark, small_dir, out_path=out).collect())
    second = sorted(tuple(r) for r in triplet.current_counts(spark, small_dir, out_path=out).collect())
    assert first == second and len(first) > 0
    assert len({r[:3] for r in second}) == len(second)
