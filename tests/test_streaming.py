"""Stream jobs over small files the test writes, with a stop and a restart.

The triplets here are made up for the test: two experiments, a re-sent
row, a correction, a late row, invalid rows and a second release.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from countmatrix.operators import normalize
from countmatrix.plans.refresh import refresh_normalized
from countmatrix.session import scratch_path
from countmatrix.sources import triplets
from countmatrix.sources.tables import read_partitions, replace_partitions
from countmatrix.streaming import lines as line_stream
from countmatrix.streaming import triplets as triplet_stream
from sql_oracle import _close

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


ARRIVALS = [
    [(1, 1, 10, 1, 3.0, _t(0)), (1, 1, 10, 2, 1.0, _t(0)), (1, 1, 11, 1, 2.0, _t(1)), (2, 1, 20, 3, 5.0, _t(1))],
    [(1, 1, 10, 1, 3.0, _t(0)), (1, 1, 10, 2, 4.0, _t(9)), (1, 1, 11, 4, None, _t(9)), (1, 1, 12, 1, 1.0, _t(9))],
    [(2, 2, 20, 3, 6.0, _t(20)), (2, 2, 21, 2, 0.0, _t(20)), (1, 1, 10, 99, 1.0, _t(21)), (1, 1, 11, 2, 1.5, _t(2))],
    [(1, 1, 10, 2, 2.0, _t(9)), (1, 1, 13, 1, -1.0, _t(30))],
]


def _tables(spark):
    cells = spark.createDataFrame(
        [(1, 10, 0, "Group1"), (1, 11, 1, "Group2"), (1, 12, 2, None), (2, 20, 0, "Group1"), (2, 21, 1, "Group3")],
        "experiment_id long, cell_id long, col_index int, group_name string",
    )
    genes = spark.createDataFrame([(g, f"G{g}") for g in range(1, 6)], "gene_id long, symbol string")
    experiments = spark.createDataFrame([(1, "triplets"), (2, "triplets")], "experiment_id long, delivery string")
    return cells, genes, experiments


def _write_arrival(spark, landing, i, rows):
    df = spark.createDataFrame(rows, triplet_stream.UMI_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/chunk-{i:04d}")


def test_triplet_stream_equals_batch_after_restart(spark):
    cells, genes, experiments = _tables(spark)
    base = scratch_path(spark, "test-triplet-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    for phase in ((0, 1), (2, 3)):
        for i in phase:
            _write_arrival(spark, landing, i, ARRIVALS[i])
        q = triplet_stream.start_triplet_stream(spark, f"{landing}/*", out, ckpt, cells, genes, experiments,
                                                max_files_per_trigger=1)
        q.awaitTermination()
        q.stop()
    everything = spark.createDataFrame([r for batch in ARRIVALS for r in batch], triplet_stream.UMI_SCHEMA)
    want = {(r["experiment_id"], r["gene_id"], r["cell_id"]): r["umi"]
            for r in triplets.current_counts(everything, cells, genes).collect()}
    got = {(r["experiment_id"], r["gene_id"], r["cell_id"]): r["umi"]
           for r in triplet_stream.read_table(spark, out, "current").collect()}
    assert got == want
    assert want[(1, 2, 10)] == 4.0 and (2, 3, 20) in want and want[(2, 3, 20)] == 6.0
    plain = triplets.current_counts(everything, cells, genes).withColumnRenamed("umi", "value")
    normalized = {(r["experiment_id"], r["gene_id"], r["cell_id"]): r["normalized"]
                  for r in triplet_stream.read_table(spark, out, "normalized").collect()}
    assert normalized == {(r["experiment_id"], r["gene_id"], r["cell_id"]): r["normalized"]
                          for r in normalize.pareto_normalize(plain, 5).collect()}
    rejects = triplet_stream.read_log(spark, out).where(F.col("kind") == "reject").count()
    assert rejects == triplets.rejected_rows(everything, cells, genes).count() == 3
    sums = {(r["experiment_id"], r["release_no"], r["cell_id"]): r for r in
            triplet_stream.read_table(spark, out, "cell_log_sums").collect()}
    assert sums[(2, 1, 20)]["n_entries"] == 1 and sums[(2, 2, 21)]["n_entries"] == 0


def test_latest_rows_are_grouped_after_one_shuffle(spark):
    rows = [("entry", 1, 1, 10, 1, 3.0, _t(0), None), ("entry", 1, 1, 10, 1, 2.0, _t(5), None), ("reject", 1, 2, 10, 1, 9.0, _t(9), "unknown_cell")]
    log = spark.createDataFrame(rows, triplet_stream.LOG_SCHEMA)
    latest = triplet_stream.latest_entries(log)
    assert [(r["release_no"], r["umi"]) for r in latest.collect()] == [(1, 2.0)]
    plan = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    # No sort of all rows before the shuffle.
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert [tuple(r) for r in triplet_stream.newest_releases(log).collect()] == [(1, 2, True)]


def test_entries_are_stored_after_one_shuffle_of_the_rows(spark):
    cells, _, _ = _tables(spark)
    rows = [("entry", 1, 1, 10, 1, 3.0, _t(0), None), ("entry", 1, 2, 10, 1, 2.0, _t(5), None), ("entry", 1, 2, 10, 2, 0.0, _t(5), None)]
    log = spark.createDataFrame(rows, triplet_stream.LOG_SCHEMA)
    stored = triplet_stream.stored_entries(log, triplet_stream.newest_releases(log), cells, 5)
    got = {(r["release_no"], r["gene_id"]): (r["umi"], r["current"]) for r in stored.collect()}
    assert got == {(1, 1): (3.0, False), (2, 1): (2.0, True), (2, 2): (0.0, False)}
    plan = stored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    # The latest rows, the sums of each cell and the files share the parts of the cells.
    assert plan.count("REPARTITION_BY_COL") == 1 and "hashpartitioning(cell_id" not in plan
    assert plan.count("hashpartitioning(experiment_id#") == plan.count("Exchange hashpartitioning")


def test_replaced_partitions_hold_few_files(spark):
    path = f"{scratch_path(spark, 'test-replaced')}/t"
    rows = spark.range(6000, numPartitions=12).selectExpr("id", "id % 3 AS experiment_id")
    replace_partitions(rows, path, rows.select("experiment_id").distinct(), "id")
    assert read_partitions(spark, path, "id").count() == 6000
    # One task for each small experiment, not a file from every task.
    assert len(spark.read.parquet(path).inputFiles()) <= 6


def test_line_stream_equals_batch_after_restart(spark):
    base = scratch_path(spark, "test-line-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    experiments = spark.createDataFrame(
        [(5, "dense", ",", False, False, 2)],
        "experiment_id long, delivery string, delimiter string, has_header boolean, has_gene_column boolean, n_cells int",
    )
    arrivals = [
        [(5, "a-00001.csv", 0, "3,4", _t(1)), (5, "a-00000.csv", 1, "1,x", _t(0))],
        [(5, "a-00000.csv", 0, "1,2", _t(2)), (5, "a-00000.csv", 1, "1,5", _t(3))],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, line_stream.LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/chunk-{i:04d}")
        q = line_stream.start_line_stream(spark, f"{landing}/*", out, ckpt, experiments)
        q.awaitTermination()
        q.stop()
    got = sorted(tuple(r) for r in line_stream.read_entries(spark, out).collect())
    assert got == [(5, 0, 0, 1.0), (5, 0, 1, 2.0), (5, 1, 0, 1.0), (5, 1, 1, 5.0), (5, 2, 0, 3.0), (5, 2, 1, 4.0)]
    assert line_stream.read_quarantine(spark, out).count() == 0


def test_refresh_replaces_only_changed_experiments(spark):
    cells, genes, experiments = _tables(spark)
    base = scratch_path(spark, "test-refresh")
    table, mark = f"{base}/normalized", f"{base}/mark"
    first = spark.createDataFrame([r for batch in ARRIVALS[:2] for r in batch], triplet_stream.UMI_SCHEMA)
    everything = spark.createDataFrame([r for batch in ARRIVALS for r in batch], triplet_stream.UMI_SCHEMA)
    refresh_normalized(spark, first, cells, genes, experiments, table, mark)
    got = refresh_normalized(spark, everything, cells, genes, experiments, table, mark)
    from countmatrix.operators.matrix import count_matrices
    m = count_matrices(everything, cells, genes, experiments)
    want = {(r["experiment_id"], r["gene_id"], r["cell_id"]): r["normalized"]
            for r in normalize.pareto_normalize(m.entries, m.n_genes).collect()}
    rows = {(r["experiment_id"], r["gene_id"], r["cell_id"]): r["normalized"] for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(_close(rows[k], want[k]) for k in want)
