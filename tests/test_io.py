"""Positions, ordered text round trips, export formatting and line parsing."""

from __future__ import annotations

import decimal
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from countmatrix.functions.columns import export_text, round_by_magnitude
from countmatrix.operators.positions import consecutive_index
from countmatrix.sources import dense, text


def test_consecutive_index_over_many_partitions(spark):
    rows = [(g, i * 7 % 1000) for g in (1, 2, 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "g long, k long").repartition(13)
    out = consecutive_index(df, ["g"], ["k"], "pos").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["k"], r["pos"]))
    for pairs in by_group.values():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_read_delimited_matrix(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    with open(f"{folder}/m.txt", "w") as fh:
        fh.write("1.0;2.0;2.0\n0.0;9.0;7.0\n2.0;3.0;0.0\n0.0;0.0;8.0\n7.0;2.0;1.0")
    got = {(r["row_id"], r["col_id"]): r["value"] for r in text.read_delimited_matrix(spark, folder, ";").collect()}
    assert got[(1, 1)] == 9.0 and got[(4, 0)] == 7.0 and (1, 0) not in got and len(got) == 11


def _decimal_round(x: float) -> float:
    d = decimal.Decimal(repr(x))
    if x < 1:
        return float(d.quantize(decimal.Decimal("1e-15"), rounding=decimal.ROUND_HALF_DOWN))
    return float(d.quantize(decimal.Decimal("1e-14"), rounding=decimal.ROUND_HALF_UP))


def test_round_by_magnitude_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    values = [0.1234567890123455, 1.000000000000005, 0.5, 2.0, 1 / 3, 12345.678901234567, -0.1234567890123455]
    values += [rng.random() * 10 ** rng.randint(-6, 7) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_by_magnitude("x").alias("r")).collect():
        assert r["r"] == _decimal_round(r["x"]), r["x"]


@pytest.mark.parametrize("value,written", [
    (0.0, "0"), (2.0, "2.0"), (0.1234567890123455, "0.123456789012345"),
    (1.000000000000005, "1.00000000000001"), (0.0001, "1.0E-4"), (1.0e7, "1.0E7"), (123.5, "123.5"),
])
def test_export_text(spark, value, written):
    assert spark.createDataFrame([(value,)], "x double").select(export_text("x")).first()[0] == written


def _parse(spark, lines, delimiter=",", n_cells=3, has_gene_column=False, has_header=False):
    rows = [(1, "f-00000.csv", i, line, None) for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "experiment_id long, file_name string, line_no long, line string, loaded_at timestamp")
    raw = raw.withColumn("loaded_at", F.current_timestamp())
    exps = spark.createDataFrame(
        [(1, "dense", delimiter, has_header, has_gene_column, n_cells)],
        "experiment_id long, delivery string, delimiter string, has_header boolean, has_gene_column boolean, n_cells int",
    )
    return dense.parse_lines(dense.data_lines(raw, exps))


@pytest.mark.parametrize("delimiter", [",", ";", " ", "\t"])
def test_separators_give_the_same_matrix(spark, delimiter):
    lines = [delimiter.join(r) for r in (["1", "2", "2"], ["0", "9", "7"], ["2", "3", "0"])]
    got = sorted((r["row_id"], r["col_id"], r["value"]) for r in dense.entries(_parse(spark, lines, delimiter)).collect())
    assert got == [(0, 0, 1.0), (0, 1, 2.0), (0, 2, 2.0), (1, 1, 9.0), (1, 2, 7.0), (2, 0, 2.0), (2, 1, 3.0)]


def test_bad_lines_are_quarantined_with_a_reason(spark):
    lines = ["1,2", "1,,2", "1,NA,2", "1,-2,3", "1,1e999,2", "1,2,3,", " 4 , 5.0 ,1e3", "", "1,2,3\r"]
    parsed = _parse(spark, lines)
    reasons = {r["line_no"]: r["reason"] for r in parsed.select("line_no", "reason").collect()}
    assert reasons == {0: "field_count", 1: "empty_field", 2: "not_numeric", 3: "negative", 4: "not_finite",
                       5: "field_count", 6: None, 8: None}
    values = sorted(r["value"] for r in dense.entries(parsed).where(F.col("row_id") == 6).collect())
    assert values == [4.0, 5.0, 1000.0]


def test_header_and_gene_column(spark):
    lines = ['gene,c1,c2', '"g1",1,2', 'g2,0,3.5']
    parsed = _parse(spark, lines, n_cells=2, has_gene_column=True, has_header=True)
    rows = {r["row_id"]: r["gene_label"] for r in dense.valid_rows(parsed).collect()}
    assert rows == {0: "g1", 1: "g2"}
    assert sorted((r["row_id"], r["col_id"], r["value"]) for r in dense.entries(parsed).collect()) == [
        (0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.5)]


def test_inferred_schema_types(spark):
    lines = ["g1,1,2.5,10000000000", "g2,4,3.5,7"]
    rows = [(1, "f", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "experiment_id long, file_name string, line_no long, line string").withColumn(
        "delimiter", F.lit(","))
    types = {r["field_index"]: r["inferred_type"] for r in dense.inferred_schema(df).collect()}
    assert types == {0: "string", 1: "int", 2: "double", 3: "bigint"}
    numeric, errors = dense.numeric_fields(df.withColumn("row_id", F.col("line_no")), dense.inferred_schema(df))
    assert sorted(tuple(r["features"]) for r in numeric.collect()) == [(1.0, 2.5, 1e10), (4.0, 3.5, 7.0)]
    assert errors.count() == 0
    # The types are inferred before, not again for each result.
    for result in (numeric, errors):
        assert "Generate" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_fields_take_the_narrowest_type_that_holds_all_values(spark):
    lines = ['"1",-2147483649,99999999999999999999,1e3,"x", ,+7', '2147483647,5,1,.5,1,"",NA', '3', ' 4 ,,2,+1.,2,,1']
    df = spark.createDataFrame([(1, line) for line in lines], "experiment_id long, line string").withColumn("delimiter", F.lit(","))
    found = [(r["inferred_type"], r["n_values"]) for r in dense.inferred_schema(df).orderBy("field_index").collect()]
    assert found == [("int", 4), ("bigint", 2), ("double", 3), ("double", 3), ("string", 3), ("string", 0), ("string", 3)]


def test_generated_counts_are_reproducible_and_have_the_asked_density(spark):
    from countmatrix.sources.generate import generate_sparse_counts

    a = generate_sparse_counts(spark, 200, 300, zero_fraction=0.8, max_value=3000, seed=5, partitions=3)
    b = generate_sparse_counts(spark, 200, 300, zero_fraction=0.8, max_value=3000, seed=5, partitions=11)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    density = len(rows_a) / (200 * 300)
    assert 0.18 < density < 0.22
    values = [r[2] for r in rows_a]
    assert min(values) >= 1 and max(values) <= 3000
    assert 1350 < sum(values) / len(values) < 1650


@pytest.mark.parametrize("content, named", [
    ("1,2,3\n4,5", "ragged line 1 "), ("1,2,3\n4,5,6\n7,8,9,10", "ragged line 2 "), ("1,2,3\n4,,6", "line 1 "),
    ("1,2,3\n4,x,6", "'x'"), ("1,2,3,\n4,5,6,", "line 0 "), ("1,NaN", "'NaN'"), ("1,Infinity", "'Infinity'"), ("1,-2", "'-2'")])
def test_delimited_matrix_rejects_bad_input(spark, content, named):
    folder = tempfile.mkdtemp(prefix="delimited-bad-")
    with open(f"{folder}/m.txt", "w") as fh:
        fh.write(content)
    with pytest.raises(Exception, match=named):
        text.read_delimited_matrix(spark, folder, ",").collect()


def test_delimited_matrices_per_group_delimiters(spark):
    base = tempfile.mkdtemp(prefix="delimited-groups-")
    for key, body in ((1, "1;0\n0;2"), (2, "3 4\n0 0\n5 0")):
        import os
        os.makedirs(f"{base}/experiment_id={key}")
        with open(f"{base}/experiment_id={key}/part-00000.txt", "w") as fh:
            fh.write(body)
    delims = spark.createDataFrame([(1, ";"), (2, " ")], "experiment_id long, delimiter string")
    got = sorted(tuple(r) for r in text.read_delimited_matrices(spark, base, delims).collect())
    assert got == [(1, 0, 0, 1.0), (1, 1, 1, 2.0), (2, 0, 0, 3.0), (2, 0, 1, 4.0), (2, 2, 0, 5.0)]
