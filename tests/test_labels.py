"""Seeded stand-in groups and curated-label cleaning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from countmatrix.functions.columns import group_label
from countmatrix.plans.triplet import assign_random_groups


def test_random_groups_are_uniform_and_reproducible(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    first = {r["cell_id"]: r["random_group"] for r in assign_random_groups(spark, root).collect()}
    again = {r["cell_id"]: r["random_group"]
             for r in assign_random_groups(spark, root).repartition(7).collect()}
    assert first == again
    shares = Counter(first.values())
    assert set(shares) == {"Group1", "Group2", "Group3"}
    assert all(abs(n / len(first) - 1 / 3) <= 0.02 for n in shares.values())
    other_seed = {r["cell_id"]: r["random_group"] for r in assign_random_groups(spark, root, seed=7).collect()}
    assert other_seed != first


def test_group_label_cleaning(spark):
    rows = [("Group2",), (" group2",), ("GROUP 2",), ("Group2 ",), ("Group3 ",), (None,)]
    df = spark.createDataFrame(rows, "g string")
    labels = [r[0] for r in df.select(group_label(F.col("g"))).collect()]
    assert labels == ["group2", "group2", "group2", "group2", "group3", None]
