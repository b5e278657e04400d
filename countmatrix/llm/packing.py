"""Packing documents into fixed training windows beside their lexical neighbours.

A document longer than a window fills windows of its own first.  What is left of
it, and every shorter document, goes into a BM25 inverted index.  A seed then
opens a window and the unused documents that match it best fill the window, the
last of them cut to fit; its rest opens the next window.

The index is sharded by blocks of documents with a bounded number of tokens, so
no task holds more than one block.  One shuffle first sorts the corpus by the
documents' weightiest terms, so that a block holds related documents from
everywhere.  Term weights come from the whole corpus: one number per vocabulary
entry.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countmatrix.llm.common import key_text, stored
from countmatrix.sources.tables import read_table

PIECES = ("key string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
CACHED_WORDS = 900_000
# ASCII punctuation: after letters, a run of it is a part of its own.
MARKS = string.punctuation


class KnownWords(dict):
    """Ids of words.  A word asked for the first time gets a place that is filled later."""

    def __init__(self) -> None:
        super().__init__({"": b""})
        self.new: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        place = self[word] = self.new[word] = bytearray()
        return place


class WordEncoder:
    """Encodes texts word by word, remembering words.

    The tokenizer lowers case, drops white space and never joins letters with
    the marks after them, so the ids of a text are those of its words in lower
    case.  ``memory`` holds the tokenizer's definition and keeps what is learned.
    """

    def __init__(self, memory: dict, kind: type = np.uint32) -> None:
        if "tokenizer" not in memory:
            tokenizer = Tokenizer.from_str(memory["definition"])
            vocabulary = tokenizer.get_vocab(with_added_tokens=False)
            last = np.zeros(max(vocabulary.values()) + 1, bool)
            last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
            memory |= {"tokenizer": tokenizer, "last": last, "words": KnownWords()}
        self.tokenizer, self.last, self.memory = memory["tokenizer"], memory["last"], memory
        self.kind = np.dtype(kind)

    @property
    def words(self) -> KnownWords:
        return self.memory["words"]

    def learn(self) -> None:
        """Fill the places of new words; letters with marks after them are put together from both."""
        words, new = self.words, self.words.new
        letters, others, marked = [], [], []
        for w in new:
            if w.isalpha():
                letters.append(w)
            elif (stem := w.rstrip(MARKS)).isalpha():
                marked.append((w, stem, w[len(stem):]))
            else:
                others.append(w)
        # Parts that are no words of their own yet.
        self.learn_letters(letters + list({stem for _, stem, _ in marked if stem not in words}))
        self.learn_singly(others + list({marks for _, _, marks in marked if marks not in words}))
        for w, stem, marks in marked:
            words[w] = words[stem] + words[marks]
        for w, place in new.items():
            place += words[w]
        new.clear()

    def learn_letters(self, letters: list[str]) -> None:
        """Words of letters only are one part each: many are encoded at once and told apart by their last ids."""
        groups = [letters[at:at + 200] for at in range(0, len(letters), 200)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for some, e in zip(groups, encoded, strict=True):
            ids = np.array(e.ids, self.kind)
            ends = ((np.flatnonzero(self.last[ids]) + 1) * self.kind.itemsize).tolist()
            if len(ends) != len(some):
                self.learn_singly(some)
                continue
            raw, start = ids.tobytes(), 0
            for w, end in zip(some, ends, strict=True):
                self.words[w] = raw[start:end]
                start = end

    def learn_singly(self, words: list[str]) -> None:
        for w, e in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.words[w] = np.array(e.ids, self.kind).tobytes()

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.memory["words"] = KnownWords()
        ids_of = self.words.__getitem__
        found = [list(map(ids_of, in_lower_case(t).replace("\n", " ").split(" "))) for t in texts]
        if self.words.new:
            self.learn()
        end = np.array([end_id], self.kind).tobytes()
        return [b"".join(ids) + end for ids in found]


def in_lower_case(text: str) -> str:
    """The text in lower case where that is the same for each word by itself, else as it is.

    Lower case differs by context only beyond Latin-1; special tokens are told by their case.
    """
    if "<|" in text:
        return text
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


def encode_documents(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id") -> tuple[DataFrame, np.ndarray, int, int]:
    """Token ids of every document as 16- or 32-bit binary, and the corpus's statistics.

    Returns (key, ids), the number of documents holding each token, the number
    of documents and the number of tokens.
    """
    vocabulary = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    kind = np.uint16 if vocabulary <= 65536 else np.uint32
    # A broadcast value lives as long as its Python worker, so tasks share what it remembers.
    memory = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, docs, tokens = WordEncoder(memory.value, kind), 0, 0
        holding, last = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.iloc[at:at + 256]
                ids = [np.frombuffer(x, kind) for x in encoder.encode(part["text"].tolist(), end_id)]
                for x in ids:
                    place = np.arange(len(x))
                    last[x] = place
                    # Each different token counts once, at its last place.
                    holding[x[last[x] == place]] += 1
                docs, tokens = docs + len(ids), tokens + sum(map(len, ids))
                yield pd.DataFrame({"key": part["key"].astype(object), "ids": [x.tobytes() for x in ids], "statistics": False})
        yield pd.DataFrame({"key": [None], "ids": [np.append(holding, [docs, tokens]).tobytes()], "statistics": True})

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vocabulary + 2, np.int64)
        for b in batches:
            for x in b["ids"]:
                total += np.frombuffer(x, np.int64)
        full = np.flatnonzero(total)
        yield pd.DataFrame({"token": full, "n": total[full]})

    rows = docs.select(key_text(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    table = stored(rows.mapInPandas(encode, "key string, ids binary, statistics boolean"), "token-ids")
    found = np.zeros(vocabulary + 2, np.int64)
    for r in table.where("statistics").select("ids").mapInPandas(totals, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        found[r["token"]] = r["n"]
    return table.where("not statistics").select("key", "ids"), found[:-2], int(found[-2]), int(found[-1])


def with_topics(table: DataFrame, idf: np.ndarray, holding: np.ndarray, mean_length: float, kind: type, terms: int = 4) -> DataFrame:
    """Add ``topic``: the weightiest BM25 terms of each document, the most common first.

    Terms are numbered by how many documents hold them, in four bytes each, so
    documents that share common terms are neighbours in the order of topics.
    """
    place = np.empty(len(holding), ">u4")
    place[np.argsort(-holding, kind="stable")] = np.arange(len(holding))
    shared = table.sparkSession.sparkContext.broadcast((idf, place))

    def topic(ids: bytes) -> bytes:
        idf, place = shared.value
        found, tf = np.unique(np.frombuffer(ids, kind), return_counts=True)
        length = 0.25 + 0.75 * tf.sum() / mean_length
        weight = idf[found] * tf / (tf + 1.2 * length)
        return np.sort(place[found[np.argsort(-weight, kind="stable")[:terms]]]).tobytes()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(key=b["key"].astype(object), topic=[topic(x) for x in b["ids"]])

    return table.mapInPandas(add, "key string, ids binary, topic binary")


class LexicalIndex:
    """BM25 postings of one block of documents."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float, k1: float = 1.2, b: float = 0.75) -> None:
        lengths = np.array([len(x) for x in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        pairs, tf = np.unique(owner * len(idf) + np.concatenate(docs), return_counts=True)
        self.doc, self.term = np.divmod(pairs, len(idf))
        self.weight = idf[self.term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[self.doc] / mean_length))
        self.first = np.searchsorted(self.doc, np.arange(len(docs) + 1))
        by_term = np.argsort(self.term, kind="stable")
        self.posting_doc, self.posting_weight = self.doc[by_term], self.weight[by_term]
        self.posting = np.searchsorted(self.term[by_term], np.arange(len(idf) + 1))

    def neighbours(self, seed: int, used: np.ndarray, query_terms: int = 16) -> np.ndarray:
        """Unused documents that share the seed's weightiest terms, best first."""
        own = slice(self.first[seed], self.first[seed + 1])
        terms = self.term[own][np.argsort(-self.weight[own], kind="stable")[:query_terms]]
        score = np.zeros(len(used))
        for t in terms:
            at = slice(self.posting[t], self.posting[t + 1])
            score[self.posting_doc[at]] += self.posting_weight[at]
        score[used] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def pack_block(docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window number, offset) that hold every token once."""
    pieces, number = [], 0
    start = np.zeros(len(docs), np.int64)
    size = np.array([len(x) for x in docs])
    for d in np.flatnonzero(size >= window):
        for at in range(0, size[d] - window + 1, window):
            pieces.append((d, at, window, number, 0))
            number += 1
        start[d] = size[d] // window * window
    used = start == size
    if used.all():
        return pieces
    index = LexicalIndex([x[s:] for x, s in zip(docs, start, strict=True)], idf, mean_length)
    seed, following, offset = -1, 0, 0
    while True:
        if seed < 0:
            while following < len(docs) and used[following]:
                following += 1
            if following == len(docs):
                return pieces
            seed = following
        cut = -1
        queue, at = np.append(seed, index.neighbours(seed, used)), 0
        while at < len(queue) and cut < 0:
            d = queue[at]
            at += 1
            if used[d]:
                continue
            take = min(size[d] - start[d], window - offset)
            pieces.append((d, start[d], take, number, offset))
            start[d] += take
            offset += take
            used[d] = start[d] == size[d]
            if offset == window:
                number, offset = number + 1, 0
                cut = d
        # A full window ends the seed's turn; the rest of a cut document opens the next one.
        seed = cut if cut >= 0 and not used[cut] else -1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
                   key: str = "doc_id", block_tokens: int = 3_000_000) -> DataFrame:
    """Pack every document's token ids into windows of at most ``window`` ids.

    ``tokenizer`` is the path of a definition for the tokenizers library whose
    pre-tokenizer drops white space.  Each document ends in ``end_id``, so null
    and empty texts are one id long.  Returns a row per piece: key, start (the
    document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset within the sequence.  Only the last window
    of a block can be part full.  Repeated rows are packed each.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    table, holding, n_docs, n_tokens = encode_documents(docs, definition, end_id, key)
    idf = np.log1p((n_docs - holding + 0.5) / (holding + 0.5))
    mean_length = max(1.0, n_tokens / max(1, n_docs))
    kind = np.uint16 if len(holding) <= 65536 else np.uint32
    # The hash splits large groups of documents with one topic.
    order = ["topic", F.xxhash64("key"), "key"]
    # The range sort reads its keys twice: once for the boundaries, once to move the rows.
    topics = stored(with_topics(table, idf, holding, mean_length, kind), "topics")
    related = topics.repartitionByRange(
        max(1, -(-n_tokens // block_tokens)), *order).sortWithinPartitions(*order).select("key", "ids")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
        keys, ids, held = [], [], 0
        for b in batches:
            for k, x in zip(b["key"].astype(object), b["ids"], strict=True):
                keys.append(k)
                ids.append(np.frombuffer(x, kind))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield keys, ids
                    keys, ids, held = [], [], 0
        if keys:
            yield keys, ids

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 36
        for keys, ids in blocks(batches):
            pieces = pack_block(ids, idf, mean_length, window)
            for at in range(0, len(pieces), 2000):
                d, start, length, number, offset = map(np.array, zip(*pieces[at:at + 2000], strict=True))
                yield pd.DataFrame({
                    "key": pd.Series([keys[i] for i in d], dtype=object), "start": start, "length": length,
                    "ids": [ids[i][s:s + n].astype("<u4").tobytes() for i, s, n in zip(d, start, length, strict=True)],
                    "doc_tokens": [len(ids[i]) for i in d], "sequence_id": sequence + number, "offset": offset})
            sequence += max(p[3] for p in pieces) + 1

    return related.mapInPandas(pack, PIECES).withColumn("key", F.col("key").cast("long")).withColumnRenamed("key", key)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 4096 tokens."""
    return packed_places(read_table(spark, folder, "documents"))


def packed_places(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with a checksum in place of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
