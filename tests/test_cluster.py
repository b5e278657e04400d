"""k-means, CLARA, silhouettes and ARI on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest

from countmatrix.operators import evaluate, silhouette


def _frame(spark, points, labels=None, group=1):
    rows = [(group, i, [float(v) for v in p], None if labels is None else str(labels[i]))
            for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "g long, id long, x array<double>, label string").repartition(3)


def _brute_silhouette(x, labels, squared):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    if squared:
        d = d ** 2
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == lab].mean() for lab in set(labels) if lab != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


@pytest.mark.parametrize("squared", [False, True])
def test_silhouettes_match_brute_force(spark, squared):
    x = np.array([[1, 2, 2], [0, 9, 7], [2, 3, 0], [0, 0, 8], [7, 2, 1], [3, 3, 3], [5, 0, 1]], dtype=float)
    labels = np.array(["a", "b", "a", "b", "a", "c", "c"])
    df = _frame(spark, x, labels)
    if squared:
        got = silhouette.squared_silhouette(df, "g", "id", "label", "x")
    else:
        got = silhouette.euclidean_widths(df, "g", "id", "label", "x", block_rows=2)
    widths = {r["id"]: r["width"] for r in got.collect()}
    assert np.allclose([widths[i] for i in range(len(x))], _brute_silhouette(x, labels, squared), atol=1e-12)


def test_pairwise_distances_every_pair_once(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(23, 3))
    pairs = silhouette.pairwise_distances(_frame(spark, x), "g", "id", "x", block_rows=4).collect()
    assert len(pairs) == 23 * 22 // 2
    for r in pairs:
        assert r["id_a"] < r["id_b"]
        assert r["distance"] == pytest.approx(np.linalg.norm(x[r["id_a"]] - x[r["id_b"]]), abs=1e-12)


@pytest.mark.parametrize("first,second,expected", [
    ([0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2], 0.242424242),
    ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
    ([0, 0, 1, 1], [1, 1, 0, 0], 1.0),
])
def test_adjusted_rand_index(spark, first, second, expected):
    df = spark.createDataFrame([(1, str(a), str(b)) for a, b in zip(first, second)], "g long, a string, b string")
    assert evaluate.adjusted_rand_index(df, "g", "a", "b").first()["ari"] == pytest.approx(expected, abs=1e-9)
    swapped = evaluate.adjusted_rand_index(df, "g", "b", "a").first()["ari"]
    assert swapped == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("a,b,summary", [
    ([[2, 0], [4, 5]], [[2.5, 0.1], [3, 5]], (25, 2.5, 25, 15)),
    ([[2, 4]], [[1, 3]], (0, -37.5, 50, 37.5)),
    ([[2, 2]], [[3, 1]], (50, 0, 50, 50)),
    ([[2, 0]], [[3, 0]], (50, 25, 50, 25)),
])
def test_percent_delta_summary(spark, a, b, summary):
    def frame(m):
        rows = [(1, i, j, float(v)) for i, r in enumerate(m) for j, v in enumerate(r) if v != 0]
        return spark.createDataFrame(rows, "g long, i long, j long, value double")
    deltas = evaluate.percent_delta(frame(a), frame(b), ["g", "i", "j"])
    grid = spark.createDataFrame([(1, len(a) * len(a[0]))], "g long, n_entries long")
    row = evaluate.percent_delta_summary(deltas, grid, "g").first()
    assert (row["max_delta"], row["mean_delta"], row["max_abs_delta"], row["mean_abs_delta"]) == pytest.approx(summary)
