"""Phrase collocations against a plain count of all phrases.  The texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from countmatrix.llm import phrases


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    total, count = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                count[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        frequent = {g for g, a in f.items() if len(g) > 1 and a >= least}
        inside = {g[i:j] for g in frequent for i in range(len(g)) for j in range(i + 2, len(g) + 1) if j - i < len(g) and f[g[i:j]] <= f[g]}
        scored = []
        for g in frequent - inside:
            score, k = min((1000 * f[g] * total[lang] // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -f[g], " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    r = np.random.default_rng(3)
    words = ["a", "A", "été", "the", "the", "x" * 90, "ß", "\x00", "b."]
    texts = [" ".join(r.choice(words, r.integers(1, 60))) for _ in range(120)]
    fixed = "One two three four five six seven, eight\tnine;the end"
    rows = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)]
    rows += [(fixed, "en")] * 12 + [(None, "en"), ("", None), (" \t.,\n", "fr"), (" ".join(["the the. a été"] * 3000), "fr")]
    table = spark.createDataFrame(rows, "text string, lang string").withColumns({"n": F.lit(1), "key": F.lit("x")}).repartition(5)
    # Small limits, so that the long text is cut and counts are flushed more than once.
    monkeypatch.setattr(phrases, "CHUNK", 5000)
    for least, most in ((10, 2000), (40, 7)):
        got = sorted(tuple(x) for x in phrases.find_collocations(table, least, most).collect())
        assert got == plain_collocations(rows, least, most)


def test_no_frequent_phrase_gives_no_rows(spark):
    table = spark.createDataFrame([("a b c", "en")], "text string, lang string")
    assert phrases.find_collocations(table).count() == phrases.find_collocations(table.limit(0)).count() == 0
