"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another.  Each classifier sees the words
of the text and the probabilities of all earlier categories.  For training,
those probabilities come from models that did not see the document (out of
fold), so a later link learns how far it can trust the earlier ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.llm.common import free_name, labelled_sample
from countmatrix.sources.tables import read_table

WORDS = re.compile(r"\w+")
STEMS = (4, 5, 7)
CATEGORIES = ("toxic", "severe_toxic")


def terms_of(word: str) -> list[str]:
    """A word and its stems: inflected forms share them."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One category: weights of terms, of earlier categories' probabilities, and a bias."""

    terms: dict[str, float] = field(default_factory=dict)
    earlier: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -4.0


def fit_link(docs: list[set[str]], earlier: np.ndarray, label: np.ndarray, most_terms: int = 3000, least_told: float = 40,
             steps: int = 200, rate: float = 0.1, decay: float = 2e-3) -> Link:
    """Logistic regression on the terms whose presence tells most about the label.

    Terms with a chi-squared statistic below ``least_told`` are taken for chance,
    and so are those of few documents: fewer than 12, or than a quarter of the
    positive ones if that is less.
    """
    yes, no = Counter(), Counter()
    for d, y in zip(docs, label, strict=True):
        (yes if y else no).update(d)
    n_yes, n_no = label.sum(), len(label) - label.sum()
    if not n_yes or not n_no:
        return Link({}, np.zeros(earlier.shape[1]), 8.0 if n_yes else -8.0)
    told = {}
    for t in yes.keys() | no.keys():
        if yes[t] + no[t] >= max(2, min(12, n_yes / 4)):
            p, q, both = yes[t] / n_yes, no[t] / n_no, (yes[t] + no[t]) / len(docs)
            told[t] = (p - q) ** 2 * n_yes * n_no / len(docs) / (both * (1 - both) + 1e-9)
    clear = sorted((t for t, x in told.items() if x >= least_told), key=lambda t: (-told[t], t))
    chosen = {t: i for i, t in enumerate(clear[:most_terms])}
    hits = [[chosen[t] for t in d if t in chosen] for d in docs]
    column, row = np.array([i for h in hits for i in h], np.int64), np.repeat(np.arange(len(docs)), [len(h) for h in hits])
    w, g, bias = np.zeros(len(chosen)), np.zeros(earlier.shape[1]), np.array([np.log(n_yes / n_no)])
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (w, g, bias)]
    for step in range(1, steps + 1):
        off = (logistic(np.bincount(row, w[column], len(docs)) + earlier @ g + bias) - label) / len(docs)
        slopes = (np.bincount(column, off[row], len(w)) + decay * w / 10, earlier.T @ off + decay * g / 10, off.sum(keepdims=True))
        for v, s, m in zip((w, g, bias), slopes, moments, strict=True):
            m[0], m[1] = 0.9 * m[0] + 0.1 * s, 0.999 * m[1] + 0.001 * s * s
            v -= rate * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return Link({t: float(w[i]) for t, i in chosen.items() if abs(w[i]) > 0.02}, g, float(bias[0]))


def predict_link(link: Link, docs: list[set[str]], earlier: np.ndarray) -> np.ndarray:
    found = np.array([sum(link.terms[t] for t in d if t in link.terms) for d in docs])
    return logistic(found + earlier @ link.earlier + link.bias)


def fit_chain(docs: list[set[str]], labels: np.ndarray, folds: int = 4) -> list[Link]:
    """A link per column of ``labels``, each trained with the earlier links' out-of-fold probabilities."""
    chain, earlier = [], np.zeros((len(docs), 0))
    fold = np.arange(len(docs)) % folds
    for label in labels.T:
        chain.append(fit_link(docs, earlier, label))
        unseen = np.zeros(len(docs))
        for k in range(folds):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit_link([docs[i] for i in rest], earlier[rest], label[rest]) if len(rest) else Link()
            unseen[own] = predict_link(model, [docs[i] for i in own], earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> list[Link]:
    """Train the chain of CATEGORIES on documents (doc_id, text) and labels (doc_id, toxic 0/1).

    Uses at most ``sample`` labelled documents, drawn by a hash of doc_id.
    """
    drawn = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")), sample, seed=9)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["label"], "words": [" ".join(sorted(set(WORDS.findall((t or "").lower())))) for t in b["text"]]})

    rows = drawn.select("text", "label").mapInPandas(split, "toxic int, words string").collect()
    # Copies of one text would make its chance words look telling: one of each is enough.
    rows = list({(r["toxic"], *sorted(r["words"].split(" "), key=lambda w: crc32(w.encode()))[:3]): r for r in rows}.values())
    if not rows:
        return [Link(earlier=np.zeros(i)) for i in range(len(CATEGORIES))]
    docs = [{t for w in r["words"].split(" ") for t in terms_of(w)} for r in rows]
    toxic = np.array([r["toxic"] for r in rows], float)
    return fit_chain(docs, np.column_stack([toxic, severe(docs, toxic)]))


def score_toxicity(docs: DataFrame, chain: list[Link], categories: tuple[str, ...]) -> DataFrame:
    """Add a probability p_<category> for each category, from the whole text.

    Every different word counts once.  Null and empty texts have no words and get
    the low probability of the biases.  Columns of ``docs`` with those names are
    replaced.
    """
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[float, ...] | None] = {}

        def weigh(word: str) -> tuple[float, ...] | None:
            sums = tuple(sum(link.terms.get(t, 0.0) for t in terms_of(word)) for link in chain)
            if len(known) > 500_000:
                known.clear()
            known[word] = sums if any(sums) else None
            return known[word]

        for batch in batches:
            found = np.zeros((len(batch), len(chain)))
            for i, text in enumerate(batch):
                hits = [known[w] if w in known else weigh(w) for w in set(WORDS.findall((text or "").lower()))]
                hits = [h for h in hits if h]
                if hits:
                    found[i] = np.sum(hits, 0)
            out = np.zeros((len(batch), 0))
            for j, link in enumerate(chain):
                out = np.column_stack([out, logistic(found[:, j] + out @ link.earlier + link.bias)])
            yield pd.DataFrame(out, columns=[f"p_{c}" for c in categories])

    kind = ", ".join(f"p_{c} double" for c in categories)
    udf = F.pandas_udf(probabilities, kind)
    into = free_name("toxicity_scores", docs.columns)
    kept = [c for c in docs.columns if c not in {f"p_{c}" for c in categories}]
    return docs.withColumn(into, udf(F.col("text"))).select(*kept, f"{into}.*")


def severe(docs: list[set[str]], toxic: np.ndarray, share: float = 0.5) -> np.ndarray:
    """Toxic texts with many different words that only toxic texts use.

    Labels often name toxic texts only.  This derives a finer category from them:
    the toxic documents at or above the given quantile of such words.
    """
    yes, no = Counter(), Counter()
    for d, y in zip(docs, toxic, strict=True):
        (yes if y else no).update(d)
    own = {t for t, n in yes.items() if n >= 5 and not no[t]}
    held = np.array([len(d & own) for d in docs])
    if not toxic.any():
        return np.zeros(len(docs))
    return ((toxic > 0) & (held >= max(1, np.quantile(held[toxic > 0], share)))).astype(float)


def score_toxicity_job(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Every document's toxicity: a probability per category, and whether any category reaches the threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, learn_toxicity(docs, labels), CATEGORIES)
    return scored.select("doc_id", *[f"p_{c}" for c in CATEGORIES], (F.greatest(*[F.col(f"p_{c}") for c in CATEGORIES]) >= threshold).alias("toxic"))
