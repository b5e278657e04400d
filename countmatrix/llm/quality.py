"""Document quality by attention over passages.

A document is a bag of passages with one label for the whole.  Every passage is
encoded from the shapes of its characters and words, a gated attention network
learns from the document labels how much each passage counts, and the weighted
sum of the passage encodings is scored.  All three parts are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.llm.common import labelled_sample, text_crc32
from countmatrix.sources.tables import read_table

PASSAGE = 800
CLASSES = 8
WIDTH = CLASSES * CLASSES + 5


def character_classes() -> np.ndarray:
    """Class of every code point below 65536: letters by case, digits, spaces, marks."""
    table = np.full(65536, 7, np.uint8)
    for c in range(0x250):
        s = chr(c)
        table[c] = 0 if s.islower() else 1 if s.isupper() else 2 if s.isdigit() else 7
    table[[32, 9, 160]], table[[10, 13]] = 3, 4
    table[[ord(c) for c in ".,;:?'\"()-"]] = 5
    table[33], table[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 6, 6
    return table


def passage_features(text: str | None, classes: np.ndarray) -> np.ndarray:
    """A row per passage of the whole text: shares of neighbouring character classes and word figures.

    Null and empty texts are one passage of zeros.
    """
    text = text or ""
    n = max(1, -(-len(text) // PASSAGE))
    out = np.zeros((n, WIDTH), np.float32)
    if not text:
        return out
    kinds = classes[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 65535)].astype(np.int64)
    pair = kinds[:-1] * CLASSES + kinds[1:]
    place = np.arange(len(pair)) // PASSAGE * CLASSES * CLASSES
    counts = np.bincount(place + pair, minlength=n * CLASSES * CLASSES).reshape(n, -1)
    out[:, :CLASSES * CLASSES] = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
    for i in range(n):
        words = text[i * PASSAGE:(i + 1) * PASSAGE].split()
        if words:
            different = len(set(words))
            out[i, -5:] = (different / len(words), np.log1p(len(words)) / 5, sum(map(len, words)) / len(words) / 10,
                           len(set(map(str.lower, words))) / different, 1)
    return out


@dataclass
class AttentionModel:
    """Passage encoder (w, b), gated attention (v, u, a) and the document's score (c, d)."""

    p: dict[str, np.ndarray]

    @staticmethod
    def start(width: int, hidden: int, gates: int, seed: int = 5) -> AttentionModel:
        r = np.random.default_rng(seed)
        draw = lambda *s: r.standard_normal(s) / np.sqrt(s[0])
        return AttentionModel({"w": draw(width, hidden), "b": np.zeros(hidden), "v": draw(hidden, gates),
                               "u": draw(hidden, gates), "a": draw(gates), "c": draw(hidden), "d": np.zeros(1)})

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags whose passages start at ``first``."""
        p, bag = self.p, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        h = np.tanh(x @ p["w"] + p["b"])
        t, s = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        e = (t * s) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, first)[bag])
        weight = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(weight[:, None] * h, first)
        y = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
        return {"bag": bag, "h": h, "t": t, "s": s, "weight": weight, "z": z, "y": y}

    def gradient(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self.forward(x, first)
        off = (f["y"] - label) / len(label)
        dz = (off[:, None] * p["c"])[f["bag"]]
        pull = (f["h"] * dz).sum(1)
        de = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, first)[f["bag"]])
        gate = de[:, None] * p["a"]
        dt, ds = gate * f["s"] * (1 - f["t"] ** 2), gate * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["weight"][:, None] * dz + dt @ p["v"].T + ds @ p["u"].T) * (1 - f["h"] ** 2)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ ds,
                "a": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ off, "d": off.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.01, decay: float = 1e-4) -> None:
        """Adam over the whole sample."""
        m = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradient(x, first, label).items():
                g = g + decay * self.p[k]
                m[k][0] = 0.9 * m[k][0] + 0.1 * g
                m[k][1] = 0.999 * m[k][1] + 0.001 * g * g
                self.p[k] -= rate * m[k][0] / (1 - 0.9**step) / (np.sqrt(m[k][1] / (1 - 0.999**step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, hidden: int = 24, gates: int = 12) -> AttentionModel | None:
    """Learn from documents (doc_id, text) and labels (doc_id, label); None without labelled documents.

    Uses at most ``sample`` documents, drawn by a hash of doc_id; their whole texts count.
    """
    classes = character_classes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "x": [passage_features(t, classes).tobytes() for t in b["text"]]})

    drawn = labelled_sample(docs, labels, sample, seed=3)
    rows = drawn.select("text", F.col("label").cast("int").alias("label")).mapInPandas(encode, "label int, x binary").collect()
    if not rows:
        return None
    bags = [np.frombuffer(r["x"], np.float32).reshape(-1, WIDTH) for r in rows]
    first = np.cumsum([0, *map(len, bags)])[:-1]
    model = AttentionModel.start(WIDTH, hidden, gates)
    model.fit(np.concatenate(bags).astype(float), first, np.array([r["label"] for r in rows], float))
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, into: str = "score") -> DataFrame:
    """Add the probability that a document is good, from its whole text alone.

    Null and empty texts are scored as one empty passage.  Without a model every
    score is 0.5.  A column that already has the name ``into`` is replaced.
    """
    classes = character_classes()

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = np.full(len(batch), 0.5)
            for at in range(0, len(batch) if model else 0, 500):
                bags = [passage_features(t, classes) for t in batch.iloc[at:at + 500]]
                out[at:at + 500] = model.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1])["y"]
            yield pd.Series(out)

    return docs.withColumn(into, score(F.col("text")))


def held_out(key: Column) -> Column:
    """True for the fifth of the documents that no model learns from; a null key counts as an empty text."""
    return text_crc32(key.cast("string")) % 5 == 0


def learned_quality(spark: SparkSession, folder: str) -> AttentionModel | None:
    """A model of the quality labels of all documents but the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read_table(spark, folder, "documents"), labels)


def score_quality_job(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score and decision."""
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), learned_quality(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
