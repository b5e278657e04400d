"""The conversation trie against one built in plain Python.  The turns are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from countmatrix.llm.conversations import digested_trie, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, shard string"


def plain_trie(rows: list[tuple], ids: set[int]) -> set[tuple]:
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, below = defaultdict(list), defaultdict(list)
    for c in ids:
        path = tuple(t[2:] for t in sorted(own[c]))
        for k in range(len(path) + 1):
            members[path[:k]].append((c, k == len(path)))
    for path in members:
        if path:
            below[path[:-1]].append(path)
    out, sums = set(), {}
    for path in sorted(members, key=len, reverse=True):
        m = members[path]
        leaves = sum(sums[b][0] for b in below[path]) or 1
        saved = sum(sums[b][1] for b in below[path]) + (len(m) - 1) * (len(path[-1][1]) if path else 0)
        sums[path] = leaves, saved
        ends = ",".join(str(c) for c, last in sorted(m) if last)
        out.add((min(m)[0], len(path), min(members[path[:-1]])[0] if path else None, len(m), len(below[path]), leaves, saved,
                 sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """One opening shared by most, hundreds of equal conversations, one long one, null turns, roles and texts, repeated rows."""
    r = np.random.default_rng(4)
    out = [(c, t, ["user", None][t % 2], "héllo" * int(r.integers(0, 3))) for c in range(-20, 200) for t in range(int(r.integers(1, 6)))]
    out += [(c, t, "user", "same") for c in range(1000, 1400) for t in (1, 2)]
    out += [(5000, t, "user", "same") for t in range(300)] + [(5001, None, None, None), (5001, 0, "user", "x"), (5002, 1, "u", "ser"), (5002, 1, "u", "ser")]
    return out


@pytest.mark.parametrize("partitions", [1, 13])
def test_trie_equals_plain_python(spark, rows, partitions):
    table = spark.createDataFrame([(*x, 7, "x") for x in [*rows, (None, 1, "user", "lost")]], TURNS).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ids = {x[0] for x in rows} | {-99, 7000}
        got = digested_trie(table, spark.createDataFrame([(i,) for i in [*ids, 7000, None]], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert len(got) == len({tuple(r[n] for n in names) for r in got})
    assert {tuple(r[n] for n in names) for r in got} == plain_trie(rows, ids)


def test_no_conversations_have_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
