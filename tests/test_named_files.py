"""Dense files whose lines and fields have names: reading, merging and clustering them.

All tables and files here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from countmatrix.plans import merged
from countmatrix.plans.named import read_named_matrices

T = datetime(2025, 1, 1)
SETTINGS = "experiment_id long, delimiter string, has_header boolean, has_gene_column boolean, n_cells int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """One triplet experiment, and three dense ones: named genes, numbered genes and none."""
    root = str(tmp_path_factory.mktemp("named"))
    tables = {
        "genes": ("gene_id long, symbol string", [(1, "Abc"), (2, "101"), (3, "Dup"), (4, "Dup"), (5, "abc")]),
        "experiments": ("experiment_id long, accession string, delivery string, delimiter string, has_header boolean, has_gene_column boolean, n_cells int", [
            (1, "A1", "triplets", None, None, None, None), (2, "A2", "dense", ",", True, True, 3), (3, "A3", "dense", ";", False, None, 2),
            (4, "A4", "dense", ",", False, True, 2)]),
        "cells": ("experiment_id long, cell_id long, col_index int, barcode string, sample_name string, group_name string, captured_at timestamp", [
            (1, 10, 0, "A", None, None, T), (2, 21, 0, "B", None, None, T), (2, 20, 0, "C", None, None, T), (2, 22, 2, "D", None, None, T)]),
        "umi_counts": ("experiment_id long, release_no int, cell_id long, gene_id long, umi double, loaded_at timestamp", [(1, 1, 10, 5, 7.0, T), (1, 1, 10, 1, 0.0, T)]),
        "matrix_lines": ("experiment_id long, file_name string, line_no long, line string, loaded_at timestamp", [
            (2, "x", i, line, T) for i, line in enumerate(['"",c0,"c1",c2', '"Abc",1,9,2', " Abc ,3,9,0", "101,0,1,5", "Dup,1,1,1", "none,1,1,1", "abc,1,1"])] + [
            (3, "y", 0, "1;2", T)] + [(4, "z", i, f"{i * 1000},{i % 2},{3 + i % 2}", T) for i in range(6)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_deliveries_merge_on_shared_ids(spark, folder, tmp_path):
    out = str(tmp_path / "merged")
    for _ in range(2):
        got = {tuple(r) for r in merged.merge_deliveries(spark, folder, out).collect()}
        # Lines of one gene add up; positions without a cell are left out; the smaller of two cells counts.
        assert got == {(1, 5, 10, 7.0), (2, 1, 20, 4.0), (2, 1, 22, 2.0), (2, 2, 22, 5.0)}
    apart = {(r["experiment_id"], r["gene_label"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert {x for x in apart if x[0] == 2} == {(2, "Dup", "ambiguous_gene"), (2, "none", "unknown_gene")}
    assert [r["experiment_id"] for r in spark.read.parquet(f"{out}/unmatched").collect()] == [3]


def test_named_files_in_several_splits(spark, tmp_path):
    rng = np.random.default_rng(31)
    counts = {1: rng.poisson(1, (400, 4)), 2: rng.poisson(1, (150, 3)) + 0.5}
    files = {
        "experiment_id=1/a.csv": ['"";"left ";" right";left'] + [f'"g;"{i}'.replace(";", "") + ";" + ";".join(map(str, row)) for i, row in enumerate(counts[1][:250])],
        "experiment_id=1/b.csv": [f" g{i} ;" + ";".join(map(str, row)) for i, row in enumerate(counts[1][250:])] + ["", "short;1"],
        "experiment_id=2/a.csv": [",".join(map(str, row)) for row in counts[2]],
    }
    for name, lines in files.items():
        os.makedirs(tmp_path / name.split("/")[0], exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    settings = spark.createDataFrame([(1, ";", True, True, 4), (2, ",", False, False, 3)], SETTINGS)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "500")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        quarantine = str(tmp_path.parent / f"{tmp_path.name}-quarantine")
        got = {tuple(r) for r in read_named_matrices(spark, str(tmp_path), settings, quarantine).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = set()
    for (i, j), v in np.ndenumerate(counts[1]):
        name = f'"g"{i}' if i < 250 else f"g{i - 250}"
        if v:
            want.add((1, i, j, name, ["left ", " right", "left", None][j], "int", float(v)))
    want |= {(2, i, j, None, None, "double", float(v)) for (i, j), v in np.ndenumerate(counts[2])}
    assert got == want
    assert [(r["row_id"], r["reason"]) for r in spark.read.parquet(quarantine).collect()] == [(400, "field_count")]
