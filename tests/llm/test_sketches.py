"""Near copies by sketches against a comparison of all pairs.  The texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from countmatrix.llm import sketches

SCHEMA = "doc_id long, text string, n long, node string, part int"


def plain_groups(rows: list[tuple]) -> set[tuple]:
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if group[i] != group[j] and 100 * both >= 85 * (len(a) + len(sets[j]) - both) > 0:
                group = [group[j] if g == group[i] else g for g in group]
    named = {g: min((k for (k, _), h in zip(rows, group, strict=True) if h == g and k is not None), default=None) for g in group}
    return {(k, len(s), named[g] if s else k, k is not None and (k == named[g] or not s)) for (k, _), s, g in zip(rows, sets, group, strict=True)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Chains of small changes, copies of one text, a shared passage, short, empty, null and long texts, large ids beside a null."""
    r = np.random.default_rng(6)
    words = lambda n: [f"w{x}" for x in r.integers(0, 5000, n)]
    texts, passage = [None, "", " \n", "one two", "One TWO", "a b c d e f g h i j", "a b c d e f g h i"], words(60)
    for length in (12, 45, 70, 300):
        for _ in range(4):
            text = words(length)
            for _ in range(9):
                texts.append(" ".join(text))
                text = list(text)
                text[int(r.integers(length))] = "changed"
    center = words(400)
    for i in range(60):
        # Copies of one text with their own changes: most are only linked through it.
        own = list(center)
        for at in r.integers(0, 400, 7 if i else 0):
            own[at] = f"own{i}"
        texts.append(" ".join(own))
    texts += [" ".join(passage + words(20)) for _ in range(40)] + [" ".join(words(40_000))] + ["same text for all of us here"] * 30
    big = 2**60
    return [(None if i == 40 else big + 2 * i + 1, t) for i, t in enumerate(texts)] + [(big + 101, texts[50])]


@pytest.mark.parametrize("block", [1000, 25])
def test_groups_equal_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK", block)
    table = spark.createDataFrame([(*x, 1, "x", 2) for x in rows], SCHEMA).repartition(4)
    got = sketches.group_similar_documents(table).collect()
    assert len(got) == len(rows)
    assert {tuple(x) for x in got} == plain_groups(rows)


def test_empty_table_has_no_groups(spark):
    assert sketches.group_similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
