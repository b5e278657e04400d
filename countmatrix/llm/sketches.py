"""Near copies by bottom-k sketches.

A document's sketch is the smallest hashes of its shingle set, so one hash function
serves for all.  The smallest values of two sketches together are a random sample of
the union of both sets, and the share of them in both sketches estimates
the similarity.

1. Inverted lists from retained values to documents show which sketches overlap.
   Linked sketches have so many values in common that each document need only be
   listed under a few, its rarest.  Passages that many documents share fall away.
2. Sketches that meet are compared.  Estimates that a linked pair practically never
   falls short of join documents into candidate groups.  No text is moved for this.
3. Within a group, links are confirmed on full shingle sets.  A large group is dealt
   into blocks first, and only documents that are then still outside its largest
   component meet all the others.

Equal sets count as one throughout, and a pair that other links already connect is
not compared, so copies of one text cost little whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.llm.common import cut_lineage, key_text, stored
from countmatrix.llm.overlap import COUNTERS, common_counts, connected, set_key, shingle_sets
from countmatrix.sources.tables import read_table

# Linked sets have at least PART / WHOLE of their union in common.
PART, WHOLE = 85, 100
KEPT = 64
# Of the KEPT smallest values of a union, a linked pair shares fewer than this once in 400 million cases.
LEAST_SHARED = 34
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000


def least_overlap(n: np.ndarray) -> np.ndarray:
    """Values that the sketch of a set of ``n`` shingles has in common with any linked one."""
    return np.where(n > KEPT, LEAST_SHARED, n - (WHOLE - PART) * n // PART)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(id, n, node, sketch): each document's set size, set key and sketch, stored.

    Copies may come without a sketch.  Rows with a null node count common retained
    values: id is a counter.  The counts only choose the values that documents are
    listed under.  Documents without words have node 0.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, done = np.zeros(COUNTERS, np.int64), {0}
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.iloc[at:at + 1000]
                sets = shingle_sets(part["text"].tolist())
                counts += np.bincount((np.concatenate([s[:KEPT] for s in sets]) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                nodes = [set_key(s) if len(s) else 0 for s in sets]
                new = [not (k in done or done.add(k)) for k in nodes]
                yield pd.DataFrame({"id": part["id"].astype(object), "n": [len(s) for s in sets], "node": nodes,
                                    "sketch": [s[:KEPT].tobytes() if x else None for s, x in zip(sets, new, strict=True)]})
        high = np.flatnonzero(counts >= 8 + 4 * counts.mean())
        yield pd.DataFrame({"id": high.astype(str).astype(object), "n": counts[high], "node": pd.array([None] * len(high), "Int64"), "sketch": None})

    rows = docs.select(key_text("id").alias("id"), "text").mapInPandas(measure, "id string, n long, node long, sketch binary")
    return stored(rows.withColumn("id", F.col("id").cast("long")), "sketches")


def overlapping_sketches(sketches: DataFrame, common: np.ndarray) -> DataFrame:
    """(hub, node): documents listed under a value together with the smallest document there."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for node, n, sketch in zip(b["node"], b["n"], b["sketch"], strict=True):
                v = np.frombuffer(sketch, np.uint64)
                # Sets so small that only equal ones are similar enough need no list.
                if n > KEPT or (WHOLE - PART) * n >= PART:
                    rarest = np.lexsort((v, common[(v % np.uint64(COUNTERS)).astype(np.int64)]))
                    values.append(v[rarest[:len(v) - int(least_overlap(n)) + 1]])
                    nodes.append(np.full(len(values[-1]), node))
            yield pd.DataFrame({"value": np.concatenate(values).view(np.int64), "node": np.concatenate(nodes)})

    lists = sketches.mapInPandas(listed, "value long, node long")
    hubs = lists.groupBy("value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    return cut_lineage(lists.join(hubs, "value").where("hub <> node").select("hub", "node").distinct())


def links_by_sketch(sketches: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, group: np.ndarray,
                    confirm: Callable[[int, int], bool] = lambda i, j: True) -> list[tuple[int, int]]:
    """Pairs that connect all rows whose sketches look linked and that ``confirm`` accepts.

    Rows in one ``group`` are connected already.  With two sides, only pairs across count.
    """
    flat, two, found = np.concatenate(sketches), side.min() != side.max(), []
    owner = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    _, code, held = np.unique(flat, return_inverse=True, return_counts=True)
    # Rows with common values come first: they connect most of the others at once.
    rank = np.empty(len(sketches), np.int64)
    rank[np.argsort(-np.bincount(owner, held[code], len(sketches)), kind="stable")] = np.arange(len(sketches))
    order = np.lexsort((rank[owner], code))
    lists = np.split(owner[order], np.cumsum(held)[:-1])
    least, starts, group = least_overlap(sizes), np.append(0, np.cumsum([len(s) for s in sketches])), group.copy()
    for i in np.argsort(rank):
        near = [lists[c] for c in code[starts[i]:starts[i + 1]] if held[c] > 1]
        if not near:
            continue
        shared = np.bincount(np.concatenate(near), minlength=len(sketches))
        near = np.flatnonzero((shared >= np.maximum(least, least[i])) & (rank < rank[i]) & (group != group[i]))
        if two:
            near = near[side[near] != side[i]]
        for j in near[np.argsort(-shared[near], kind="stable")]:
            if group[j] != group[i] and look_linked(sketches[i], sketches[j], sizes[i], sizes[j]) and confirm(i, j):
                found.append((i, j))
                group[group == group[i]] = group[j]
    return found


def look_linked(a: np.ndarray, b: np.ndarray, n: int, m: int) -> bool:
    """Judge by the sketch of the union; exact if both sketches are whole sets."""
    if PART * max(n, m) > WHOLE * min(n, m):
        return False
    both, union = np.intersect1d(a, b, assume_unique=True), np.union1d(a, b)
    if max(n, m) <= KEPT:
        return WHOLE * len(both) >= PART * len(union)
    return np.searchsorted(both, union[KEPT - 1], "right") >= LEAST_SHARED


def in_cells(batches: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of one cell at a time; a cell may go on in the next batch."""
    parts: list[pd.DataFrame] = []
    for b in batches:
        cells = b[names].to_numpy()
        for rows in np.split(np.arange(len(b)), np.flatnonzero((cells[1:] != cells[:-1]).any(1)) + 1):
            if parts and len(rows) and (parts[-1][names].iloc[-1].to_numpy() != cells[rows[0]]).any():
                yield pd.concat(parts)
                parts = []
            if len(rows):
                parts.append(b.iloc[rows])
    if parts:
        yield pd.concat(parts)


def candidate_groups(met: DataFrame, sketches: DataFrame) -> DataFrame:
    """(node, root): groups of documents that chains of similar sketches connect."""
    counts = met.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = met.union(met.select("hub", "hub").distinct()).join(counts, "hub").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    cell = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: F.struct(
        F.least(o, "own").alias("low"), F.greatest(o, "own").alias("high"))))
    dealt = members.withColumn("cell", cell).select("hub", "cell.*", "own", "node").join(sketches.select("node", "n", "sketch"), "node")
    names = ["hub", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for c in in_cells(batches, names):
            c = c.drop_duplicates("node")
            nodes, rows = c["node"].to_numpy(), [np.frombuffer(s, np.uint64) for s in c["sketch"]]
            found = links_by_sketch(rows, c["n"].to_numpy(), c["own"].to_numpy(), np.arange(len(c)))
            yield pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return connected(dealt.repartition(*names).sortWithinPartitions(*names).mapInPandas(compare, "a long, b long"))


def confirmed_links(dealt: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): links between documents of one cell, confirmed on their full shingle sets.

    ``dealt`` has (root, row, col) to name the cell, (node, id) for the document, the
    ``side`` it is on and the ``part`` it is already connected to.
    """
    names = ["root", "row", "col"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for c in in_cells(batches, names):
            sets = shingle_sets(c["text"].tolist())
            # Rows that share an id may have other texts.
            right = [i for i, (s, node) in enumerate(zip(sets, c["node"], strict=True)) if len(s) and set_key(s) == node]
            if len(right) < 2:
                continue
            c, sets = c.iloc[right], [sets[i] for i in right]
            nodes, sizes = c["node"].to_numpy(), np.array([len(s) for s in sets])

            def linked(i: int, j: int, sets: list[np.ndarray] = sets) -> bool:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                return WHOLE * both >= PART * (len(sets[i]) + len(sets[j]) - both)

            group = np.unique(c["part"], return_inverse=True)[1]
            found = links_by_sketch([s[:KEPT] for s in sets], sizes, c["side"].to_numpy(), group, linked)
            yield pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    texts = dealt.join(docs, "id").drop("id")
    return cut_lineage(texts.repartition(*names).sortWithinPartitions(*names).mapInPandas(compare, "a long, b long"))


def links_within(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): links that connect all linked documents of each group (root, node, id, n)."""
    size = groups.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    blocks = cut_lineage(groups.join(size, "root").withColumn("row", F.pmod(F.xxhash64("node"), "blocks")))
    columns = ["root", "row", "col", "node", "id", "side", "part"]
    whole = lambda n: F.lit(n).cast("long")
    links = confirmed_links(blocks.withColumns({"col": whole(0), "side": whole(0), "part": F.col("node")}).select(*columns), docs)
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return links
    placed = large.join(connected(links).select("node", F.col("root").alias("part")), "node", "left").withColumn("part", F.coalesce("part", "node"))
    main = placed.groupBy("root", "part").count().groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    placed = cut_lineage(placed.join(main, "root"))
    apart = placed.where("part <> main")
    rows = apart.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("rows"))
    # Each document that is still apart meets every document of its group, in cells of two blocks.
    near = apart.join(rows, "root").select("root", F.pmod(F.xxhash64("node"), "rows").alias("row"), F.explode(
        F.sequence(whole(0), F.col("blocks") - 1)).alias("col"), "node", "id", whole(0).alias("side"), "part")
    far = placed.join(rows, "root").select("root", F.explode(F.sequence(whole(0), F.col("rows") - 1)).alias("to"), F.col("row").alias("col"),
                                           "node", "id", whole(1).alias("side"), "part").withColumnRenamed("to", "row")
    return links.union(confirmed_links(near.unionByName(far), docs))


def group_similar_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id, kept): groups of near copies, named by their smallest key.

    A document belongs to a group if a chain of links leads there, and the one
    that names the group is kept.  Null texts and those without words link with
    nothing.  Rows with a null key keep their set size; their group is null unless it has a
    row with a key, and they are not kept.  Repeated rows share a group.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), "text")
    table = sketch_documents(rows)
    sets, sketches = table.where("node is not null"), table.where("sketch is not null")
    candidates = candidate_groups(overlapping_sketches(sketches, common_counts(table)), sketches)
    named = sets.where("n > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id"), F.min("n").alias("n"))
    roots = connected(links_within(candidates.join(named, "node"), rows))
    placed = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    group = F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id"))
    return placed.join(least, "root", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), group.alias("component_id"),
                                                     F.coalesce(group == F.col("id"), F.lit(False)).alias("kept"))


def group_similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count, group of near copies, and whether it is the one to keep."""
    return group_similar_documents(read_table(spark, folder, "documents"))
