"""Near copies: an exact similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their 5-word shingle sets
reaches a threshold.  Sets that similar differ in few shingles.  The universe of
shingles is cut into segments by hash, more segments the larger the sets, so
most segments of two linked sets are equal and some of them must show up in a
short list of each set's segments:

* Sets of a size band share one segmentation; larger sets near a band's lower
  edge also use that of the band below.
* Short sets index few long segments, each whole and with every one of its
  shingles left out (one-deletion neighbourhoods).
* Long sets index whole segments only, as many as two linked sets can differ in,
  plus one.  They take the cheapest: those with rare shingles first, then those
  with many.  Shingle counts over all documents set that order, so passages that
  many documents share are left to the end.

Documents that meet in a segment are compared exactly.  Equal sets count as one
throughout.  A segment's documents are first compared with one of them; pairs
that these links leave in different groups are compared themselves.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.llm.common import cut_lineage, key_text, stored
from countmatrix.sources.tables import read_table

SHINGLE = 5
# Linked sets have at least PART / WHOLE of their union in common.
PART, WHOLE = 75, 100
DELETION_BANDS = 5
COUNTERS = 1 << 21
MOST_COMMON = 1 << 17

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_R = np.random.default_rng(20)
LETTER = _R.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACES = _R.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_hashes(letters: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A number for each letter at its place in a word; the word's hash is made of their sum.

    Each is mixed by itself: sums of plain products are equal for some long words
    that differ in a regular pattern.
    """
    return mix(LETTER[letters] + place.astype(np.uint64) * STEP)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each whole text, the sorted hashes of its different shingles, A-Z in lower case.

    A text of fewer words than a shingle is one shingle; null texts and those
    without words have none.
    """
    out, part, held = [], [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "replace").translate(LOWER))
        held += len(part[-1])
        if held > 500_000:
            out += _shingle_sets(part)
            part, held = [], 0
    return out + _shingle_sets(part)


def _shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = ~SPACE[raw]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(raw) and inside[0]:
        starts = np.append(0, starts)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    place = np.arange(len(raw))
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(raw))))
    letters = letter_hashes(raw, place)
    letters[~inside] = 0
    words = mix(np.add.reduceat(letters, starts))
    last = max(0, len(words) - SHINGLE + 1)
    shingles = np.full(last, SHINGLE, np.uint64)
    for i in range(SHINGLE):
        shingles += words[i:i + last] * PLACES[i]
    shingles = mix(shingles)
    out, first = [], 0
    for end in np.searchsorted(starts, ends):
        n = end - first
        if n >= SHINGLE:
            out.append(np.unique(shingles[first:end - SHINGLE + 1]))
        elif n:
            out.append(mix(np.array([(words[first:end] * PLACES[:n]).sum() + np.uint64(n)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        first = end
    return out


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(np.array([mix(shingles + np.uint64(77)).sum()], np.uint64)).astype(np.int64)[0])


def most_different(n: int, partner: int) -> int:
    """Shingles that two linked sets of these sizes can differ in."""
    return (WHOLE - PART) * (n + partner) // (WHOLE + PART)


def segment_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The index entries of a set; any two linked, unequal sets share one."""
    n = len(shingles)
    largest = n * WHOLE // PART
    if most_different(n, largest) < 1:
        return np.zeros(0, np.uint64)
    band = n.bit_length() - 1
    out = [_band_keys(shingles, common, band, most_different(n, largest))]
    below = (1 << band) - 1
    if below * WHOLE >= n * PART:
        out.append(_band_keys(shingles, common, band - 1, most_different(n, below)))
    return np.concatenate(out)


def _band_keys(shingles: np.ndarray, common: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Entries under the segmentation of one band for sets that differ in at most ``differ`` shingles."""
    top = (2 << band) - 1
    deletions = band < DELETION_BANDS
    # A difference of one is forgiven in each long segment, so half as many suffice.
    segments = most_different(top, top * WHOLE // PART) // 2 + 1 if deletions else 1 << band
    at = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    spread = mix(shingles + np.uint64(band + 1))
    content = np.add.reduceat(spread, first)
    held = np.diff(np.append(first, len(at)))
    name = lambda where, value: mix(value * np.uint64(3) + mix(where.astype(np.uint64) * np.uint64(64) + np.uint64(band)))
    empty = np.setdiff1d(np.arange(segments), at[first]) if deletions or len(first) <= differ else at[:0]
    whole = np.concatenate((name(at[first], content), name(empty, np.zeros(len(empty), np.uint64))))
    if deletions:
        left_out = np.repeat(content, held) - spread
        return np.unique(np.concatenate((whole, name(at, left_out))))
    rarest = np.concatenate((np.minimum.reduceat(common[(shingles % np.uint64(COUNTERS)).astype(np.int64)], first), np.full(len(empty), 255, np.uint8)))
    many = np.concatenate((held, np.zeros(len(empty), np.int64)))
    return whole[np.lexsort((whole, -many, rarest))[:differ + 1]]


def common_counts(table: DataFrame) -> np.ndarray:
    """How common shingles are: logarithms of summed counts in a table of fixed size."""
    top = table.where("node is null and id is not null").groupBy("id").agg(F.sum("n").alias("n"))
    out = np.zeros(COUNTERS, np.uint8)
    for r in top.orderBy(F.desc("n"), "id").limit(MOST_COMMON).collect():
        out[r["id"]] = min(254, int(4 * np.log2(r["n"])))
    return out


def measured_sets(docs: DataFrame) -> DataFrame:
    """(id, n, node): each document's set size and set key, and counts of common shingles.

    Rows with a null node and n > 0 are counts: id is a counter.  All documents
    are counted; counters near the average of their task hold rare shingles and
    are left out.  The counts only order segments by cost, results don't depend
    on them.  Documents without words have node 0.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.iloc[at:at + 1000]
                sets = shingle_sets(part["text"].tolist())
                counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                yield pd.DataFrame({"id": part["id"].astype(object), "n": [len(s) for s in sets], "node": [set_key(s) if len(s) else 0 for s in sets]})
        high = np.flatnonzero(counts >= 8 + 4 * counts.mean())
        yield pd.DataFrame({"id": high.astype(str).astype(object), "n": counts[high], "node": pd.array([None] * len(high), "Int64")})

    sets = docs.select(key_text("id").alias("id"), "text").mapInPandas(measure, "id string, n long, node long")
    return stored(sets.withColumn("id", F.col("id").cast("long")), "shingle-sets")


def meeting_sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(hub, node): different sets that share an index entry with a smaller set key, the entry's smallest."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for b in batches:
            for at in range(0, len(b), 1000):
                keys, nodes = [np.zeros(0, np.uint64)], []
                for s in shingle_sets(b["text"].iloc[at:at + 1000].tolist()):
                    if len(s) and (node := set_key(s)) not in done:
                        done.add(node)
                        keys.append(segment_keys(s, common))
                        nodes.append(np.full(len(keys[-1]), node))
                yield pd.DataFrame({"entry": np.concatenate(keys).astype(np.int64), "node": np.concatenate([np.zeros(0, np.int64), *nodes])})

    smallest = F.first("node").over(Window.partitionBy("entry").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    met = docs.select("text").mapInPandas(index, "entry long, node long").withColumn("hub", smallest)
    return cut_lineage(met.where("hub <> node").select("hub", "node").distinct())


def links_among(sets: list[np.ndarray], keys: np.ndarray, side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all linked sets of one block, or of two blocks (``side`` 0 and 1).

    Each set carries the parities of its shingle counts in a row of bits.  Two
    sets differ in at least as many shingles as their rows in bits, which rules
    most pairs out; the others are compared exactly unless already connected.
    """
    if len(sets) < 3:
        return [(int(keys[0]), int(keys[1]))] if len(sets) == 2 and linked(*sets) else []
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, keys, side = [sets[i] for i in order], keys[order], side[order]
    size = np.array([len(s) for s in sets])
    bits = 64 * min(64, max(4, int(size.max()) // 32 + 1))
    rows = np.zeros((len(sets), bits), bool)
    for i, s in enumerate(sets):
        rows[i] = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    packed = np.packbits(rows, axis=1).view(np.uint64)
    group, found, two = np.arange(len(sets)), [], side.min() != side.max()
    for i in range(1, len(sets)):
        low = np.searchsorted(size, -(-size[i] * PART // WHOLE))
        if low >= i:
            continue
        apart = np.bitwise_count(packed[low:i] ^ packed[i]).sum(1, dtype=np.int64)
        near = low + np.flatnonzero(apart <= (WHOLE - PART) * (size[low:i] + size[i]) // (WHOLE + PART))
        if two:
            near = near[side[near] != side[i]]
        for j in near[np.argsort(apart[near - low], kind="stable")]:
            if group[j] != group[i] and linked(sets[i], sets[j]):
                found.append((int(keys[i]), int(keys[j])))
                group[group == group[i]] = group[j]
    return found


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    if PART * max(len(a), len(b)) > WHOLE * min(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return WHOLE * both >= PART * (len(a) + len(b) - both) > 0


def connected(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    Each round points nodes at the smallest neighbour of their neighbours, so
    long chains shorten by about half; it ends when nothing changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = both.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while True:
        seen = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("seen"))
        lower = cut_lineage(roots.join(seen, F.col("node") == F.col("a")).select("node", "root", F.least("root", "seen").alias("lower")))
        if not lower.where("lower < root").limit(1).count():
            return lower.select("node", "root")
        # Whole groups move to their members' lowest finding, then on to where that group moved.
        moves = lower.groupBy("root").agg(F.min("lower").alias("to"))
        onward = moves.select(F.col("root").alias("to"), F.col("to").alias("next"))
        moves = moves.join(onward, "to").select("root", "next")
        roots = lower.join(moves, "root").select("node", F.col("next").alias("root"))


def similar_sets(met: DataFrame, sets: DataFrame, docs: DataFrame, block: int = 1000) -> DataFrame:
    """(a, b): links that connect all linked sets among those that met at the same hub.

    ``sets`` names a document (node, id) for each set and ``docs`` has the texts
    (id, text).  The sets of a hub are dealt into blocks; one comparison holds one
    or two blocks, whatever the hub's size.
    """
    counts = met.groupBy("hub").agg(F.ceil(F.count("*") / block).alias("blocks"))
    members = met.select("hub", "node").union(met.select("hub", F.col("hub").alias("node")).distinct()).join(counts, "hub")
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: F.struct(
        F.least(o, F.col("own")).alias("low"), F.greatest(o, F.col("own")).alias("high")))
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("cell", F.explode(others))
    dealt = dealt.join(sets, "node").select("id", "hub", "node", "own", "cell.low", "cell.high").join(docs, "id").drop("id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive in order of their cells; the last cell of a batch may go on in the next."""
        cell, sets, keys, side = None, [], [], []
        for b in batches:
            found = []
            columns = (b["hub"], b["low"], b["high"], b["node"], b["own"], shingle_sets(b["text"].tolist()))
            for hub, low, high, node, own, shingles in zip(*columns, strict=True):
                if (hub, low, high) != cell:
                    found += links_among(sets, np.array(keys), np.array(side))
                    cell, sets, keys, side = (hub, low, high), [], [], []
                # Rows that share an id may have other texts.
                if len(shingles) and set_key(shingles) == node:
                    sets.append(shingles)
                    keys.append(node)
                    side.append(own)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(links_among(sets, np.array(keys), np.array(side)), columns=["a", "b"], dtype="int64")

    ordered = dealt.repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
    return ordered.mapInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id): each document's group of near copies, named by its smallest key.

    A document belongs to a group if a chain of links leads there.  Documents
    without words link with nothing.  Rows with a null key keep their set size
    and have a null group; repeated rows share one.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), "text")
    table = measured_sets(rows)
    sets = table.where("node is not null")
    met = meeting_sets(rows, common_counts(table))
    involved = met.select("node").union(met.select("hub")).distinct()
    named = sets.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(involved, "node")
    roots = connected(similar_sets(met, named, rows))
    placed = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(names, "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def group_near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and group of near copies."""
    return group_near_copies(read_table(spark, folder, "documents"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near copies; documents without words all stay.

    Rows are told apart by their key and text, so rows that share a key but not
    a text are judged by themselves, and fully repeated rows leave one.  The row
    that stays is the same on every run.
    """
    marked = docs.withColumn("row_mark", F.xxhash64(key, "text"))
    groups = group_near_copies(marked.select("row_mark", "text"), "row_mark")
    kept = groups.where(F.col("row_mark") == F.col("component_id")).select("row_mark").distinct()
    return marked.join(kept, "row_mark").dropDuplicates(["row_mark"]).select(*docs.columns)
