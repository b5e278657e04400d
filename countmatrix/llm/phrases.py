"""Phrase collocations from a weighted graph of word sequences.

Texts are cut into pieces at punctuation and line ends.  Every place in a piece
adds one to the longest phrase that starts there: an edge from its first words to
its last ones.  A phrase's count is the flow through its node, the sum of all edges that
start with it; edges that a piece's end keeps short end there, which corrects the
flow of phrases at the end of pieces.

Phrases below the least count would make up nearly all edges.  One pass counts
words and pairs of words, and edges are cut at the first rare pair: every phrase
with a rare pair is rare itself, so no count of a frequent phrase changes.  Tasks
know the frequent pairs from a bitmap of fixed size; a false hit only makes an edge
longer than it need be.

A phrase that always goes on, or is always led up to, by the same word lies on an
unbranched path.  Such paths are compacted: only their longest phrase is reported.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.llm.common import cut_lineage
from countmatrix.llm.overlap import LOWER, STEP, letter_hashes, mix
from countmatrix.operators.silhouette import allow_group_limit
from countmatrix.sources.tables import read_table

LONGEST = 5
WORDS = [f"w{i + 1}" for i in range(LONGEST)]
BITS = 1 << 27
CHUNK, FLUSH, BATCH = 1_000_000, 2_000_000, 100_000
BLANK, PIECE_END = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[32, 9]] = BLANK
KINDS[[*b".,;:!?", 10, 11, 12, 13]] = PIECE_END


def longer(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word."""
    return mix(key * STEP + word)


def language_key(name: str) -> np.uint64:
    """The key of a language's empty phrase."""
    return np.uint64(int.from_bytes(blake2b(name.encode("utf-8", "replace"), digest_size=8).digest(), "little"))


@dataclass
class Words:
    """The words of some texts in order."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray
    piece: np.ndarray
    language: np.ndarray

    def goes_on(self) -> np.ndarray:
        """Whether the next word is in the same piece."""
        return np.append(self.piece[1:] == self.piece[:-1], False)


def read_words(texts: list[bytes], languages: np.ndarray) -> Words:
    """Hashed words with their piece and their text's language; A-Z count as lower case."""
    raw = np.frombuffer(b"\n".join([*texts, b""]).translate(LOWER), np.uint8)
    kind = KINDS[raw]
    inside = np.concatenate(([False], kind == 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Words(raw, starts, ends, none, starts, none)
    size = ends - starts
    letters = raw[kind == 0]
    first = np.cumsum(size) - size
    place = np.arange(len(letters)) - np.repeat(first, size)
    word = mix(np.add.reduceat(letter_hashes(letters, place), first))
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    return Words(raw, starts, ends, word, np.cumsum(kind == PIECE_END)[starts], languages[owner])


def in_chunks(batches: Iterator[pd.DataFrame], names: dict[np.uint64, str] | None = None) -> Iterator[Words]:
    """The words of all rows (text, lang), about CHUNK bytes at a time; long texts are cut between pieces.

    ``names`` gathers the languages by key.
    """
    names = {} if names is None else names
    texts, languages, held = [], [], 0
    for b in batches:
        for text, lang in zip(b["text"], b["lang"], strict=True):
            key = language_key(lang)
            names[key] = lang
            rest = (text or "").encode("utf-8", "replace")
            while len(rest) > CHUNK:
                cut = max(rest.rfind(mark, 0, CHUNK) for mark in (b".", b",", b"\n")) + 1 or len(rest)
                yield read_words([rest[:cut]], np.array([key], np.uint64))
                rest = rest[cut:]
            texts.append(rest)
            languages.append(key)
            held += len(rest)
            if held > CHUNK:
                yield read_words(texts, np.array(languages, np.uint64))
                texts, languages, held = [], [], 0
    if texts:
        yield read_words(texts, np.array(languages, np.uint64))


def in_batches(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (rows.iloc[at:at + BATCH] for at in range(0, len(rows), BATCH))


def count_pairs(texts: DataFrame) -> DataFrame:
    """(key, lang, n): occurrences of every word and pair of words, by phrase key.

    Rows with a language name count all its words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names: dict[np.uint64, str] = {}
        keys, held, totals = [], 0, {}

        def counted() -> pd.DataFrame:
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
            return pd.DataFrame({"key": key.view(np.int64), "lang": None, "n": n})

        for w in in_chunks(batches, names):
            for key, n in zip(*np.unique(w.language, return_counts=True), strict=True):
                totals[key] = totals.get(key, 0) + int(n)
            one = longer(w.language, w.word)
            on = np.flatnonzero(w.goes_on())
            keys += [one, longer(one[on], w.word[on + 1])]
            held += len(one) + len(on)
            if held > FLUSH:
                yield from in_batches(counted())
                keys, held = [], 0
        yield from in_batches(counted())
        yield pd.DataFrame({"key": np.array(list(totals), np.uint64).view(np.int64), "lang": pd.Series([names[k] for k in totals], dtype=object),
                            "n": list(totals.values())})

    return texts.mapInPandas(count, "key long, lang string, n long").groupBy("key", "lang").agg(F.sum("n").alias("n"))


def bitmap(keys: DataFrame, column: str = "key") -> np.ndarray:
    """One bit for each value of BITS that some key has; its size doesn't depend on the number of keys."""
    bit = F.pmod(F.col(column), F.lit(BITS))
    slots = keys.select(F.floor(bit / 64).cast("int").alias("slot"), F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bit"))
    slots = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(BITS // 64, np.uint64)
    out[slots["slot"].to_numpy(int)] = slots["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(BITS)
    return bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) > 0


def phrase_edges(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(language, w1 .. w5, n): how often each longest phrase without rare pairs starts; shorter ones end in nulls."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            rows = np.concatenate([np.zeros((0, LONGEST + 3), np.uint64), *parts])
            _, first, n = np.unique(rows[:, -1], return_index=True, return_counts=True)
            rows = rows[first]
            out = {"language": rows[:, 0].view(np.int64)}
            for i, name in enumerate(WORDS):
                out[name] = pd.arrays.IntegerArray(rows[:, i + 1].copy().view(np.int64), i >= rows[:, -2].astype(int))
            return pd.DataFrame(out | {"n": n})

        for w in in_chunks(batches):
            key = longer(w.language, w.word)
            on = w.goes_on()
            on[:-1] &= marked(frequent, longer(key[:-1], w.word[1:]))
            at = np.flatnonzero(on)
            rows = np.zeros((len(at), LONGEST + 3), np.uint64)
            rows[:, 0], rows[:, 1], size, key = w.language[at], w.word[at], np.ones(len(at), np.uint64), key[at]
            alive = np.arange(len(at))
            for i in range(1, LONGEST):
                alive = alive[on[at[alive] + i - 1]]
                rows[alive, i + 1] = w.word[at[alive] + i]
                key[alive] = longer(key[alive], rows[alive, i + 1])
                size[alive] += np.uint64(1)
            rows[:, -2], rows[:, -1] = size, key
            parts.append(rows)
            if sum(map(len, parts)) > FLUSH // 4:
                yield from in_batches(counted())
                parts.clear()
        yield from in_batches(counted())

    return texts.mapInPandas(walk, f"language long, {', '.join(f'{w} long' for w in WORDS)}, n long")


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """(language, words, n): the flow through every phrase of two words or more that reaches ``least``."""
    size = sum(F.col(w).isNotNull().cast("int") for w in WORDS)
    through = edges.repartition("language", "w1", "w2").withColumn("size", F.explode(F.sequence(F.lit(2), size)))
    begun = [F.when(F.col("size") > i, F.col(w)).alias(w) for i, w in enumerate(WORDS)]
    flow = through.select("language", *begun, "n").groupBy("language", *WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return flow.select("language", F.array_compact(F.array(*WORDS)).alias("words"), "n")


def with_keys(phrases: DataFrame) -> DataFrame:
    """Add each phrase's ``key`` and those of both parts of every cut, after 1, 2, ... words."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            lefts, rights = [], []
            language = b["language"].to_numpy(np.int64).view(np.uint64)
            words = np.zeros((len(b), LONGEST), np.uint64)
            size = b["words"].map(len).to_numpy(int)
            for i, row in enumerate(b["words"]):
                words[i, :len(row)] = np.asarray(row, np.int64).view(np.uint64)
            # chain[i][j]: the key of j words from word i on.
            chain = []
            for i in range(LONGEST):
                steps = [language]
                for j in range(i, LONGEST):
                    steps.append(longer(steps[-1], words[:, j]))
                chain.append([s.view(np.int64) for s in steps])
            for i, n in enumerate(size):
                lefts.append([chain[0][k][i] for k in range(1, n + 1)])
                rights.append([chain[k][n - k][i] for k in range(1, n)])
            yield b.assign(key=[x[-1] for x in lefts], first=[x[:-1] for x in lefts], rest=rights)

    return phrases.mapInPandas(keys, "language long, words array<long>, n long, key long, first array<long>, rest array<long>")


def without_unbranched(phrases: DataFrame) -> DataFrame:
    """Phrases that no phrase of one more word contains as often."""
    inside = phrases.where(F.size("words") > 2).select(
        F.explode(F.array(F.element_at("first", -1), F.element_at("rest", 1))).alias("key"), F.col("n").alias("within"))
    most = inside.groupBy("key").agg(F.max("within").alias("within"))
    return phrases.join(most, "key", "left").where("within is null or within < n").drop("within")


def word_texts(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(word, text): the wanted words as they are written, and maybe some more."""
    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, np.uint64)
        for w in in_chunks(batches):
            at = np.flatnonzero(marked(wanted, w.word))
            word, first = np.unique(w.word[at], return_index=True)
            new = ~np.isin(word, seen)
            seen = np.union1d(seen, word)
            spelled = [w.raw[w.starts[i]:w.ends[i]].tobytes().decode("utf-8", "replace") for i in at[first[new]]]
            yield pd.DataFrame({"word": word[new].view(np.int64), "text": pd.Series(spelled, dtype=object)})

    return texts.mapInPandas(spell, "word long, text string").groupBy("word").agg(F.first("text").alias("text"))


def find_collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of 2 to 5 words that stick together most.

    ``docs`` has (text, lang); texts without a language count as ``und``, and null texts as
    empty.  ``a`` is the phrase's count, ``n`` that of all words, ``l`` and ``r`` those
    of the two parts at its weakest cut, and the score is floor(1000 a n / (l r)).
    Repeated rows count each time.  Tables without frequent phrases give no rows.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    known = cut_lineage(count_pairs(texts).where((F.col("n") >= least) | F.col("lang").isNotNull()))
    pairs = known.where("lang is null")
    phrases = cut_lineage(with_keys(phrase_counts(phrase_edges(texts, bitmap(pairs)), least)))
    counts = pairs.select("key", "n").union(phrases.where(F.size("words") > 2).select("key", "n"))
    cuts = without_unbranched(phrases).withColumn("cut", F.explode(F.arrays_zip("first", "rest", F.sequence(F.lit(1), F.size("first")).alias("k"))))
    cuts = cuts.select("language", "words", "key", F.col("n").alias("a"), "cut.*")
    cuts = cuts.join(counts.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(counts.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    totals = known.where("lang is not null").select(F.col("key").alias("language"), "lang", "n")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.join(totals, "language").withColumn("top", exact("a") * exact("n") * 1000).withColumn("below", exact("l") * exact("r"))
    scored = scored.withColumn("score", F.expr("top div below")).groupBy("lang", "key", "words", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("weakest")).select("lang", "words", "a", "n", "weakest.*")
    # Words are spelled only where a phrase can still be among the first, all ties included.
    allow_group_limit(docs.sparkSession, most)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = cut_lineage(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= most))
    spelled = word_texts(texts, bitmap(leading.select(F.explode("words").alias("word")), "word"))
    placed = leading.select("lang", "words", F.posexplode("words").alias("at", "word")).join(spelled, "word")
    phrase = placed.groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("spelled"))
    named = leading.join(phrase.select("lang", "words", F.array_join("spelled.text", " ").alias("phrase")), ["lang", "words"])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases over all documents."""
    return find_collocations(read_table(spark, folder, "documents"))
