"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node stands for the first turns of one or more conversations.  Conversations are
sorted by their turns and cut into ranges, so nearly all nodes lie within one range
and a single task finishes them in one walk over its sorted rows.  Only nodes on
the paths where two ranges part belong to several tasks.  They form the skeleton: a
trie with at most one path per range, known to all tasks.  Tasks add up what they
hold of each skeleton node; the sums are reduced, and the few remaining nodes are
completed from them.

Turns are compared by 128-bit digests of role and text, so texts don't move beyond
the first step.  One conversation's digests must fit in a task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.llm.common import cut_lineage, stored

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
WALKED = f"branch int, {NODE}, n_chars long, shared boolean, shard int, ends array<long>"


@dataclass
class Node:
    """An open node: the skeleton paths ``low`` to ``high`` go through it, none if they are equal."""

    depth: int
    n_chars: int
    low: int
    high: int
    least: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[dict] = field(default_factory=list)

    def row(self, shard: int) -> dict:
        return {"branch": None, "conv_id": self.least, "depth": self.depth, "parent_conv_id": None, "n_convs": self.n,
                "n_children": self.children, "n_leaves": self.leaves, "saved_tokens": self.saved, "n_chars": self.n_chars,
                "shared": False, "shard": shard, "ends": self.ends}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn digests in order, and its texts' code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    # Ties in turn are ordered by role, then digest.
    turn = F.struct(F.col("turn").isNotNull().alias("given"), "turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("size"))
    paths = turns.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        paths = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths, "conv_id", "left")
    part = lambda name, kind: F.coalesce(F.col(f"turns.{name}"), F.array().cast(f"array<{kind}>"))
    return paths.select(F.col("conv_id").cast("long").alias("conv_id"), part("digest", "binary").alias("path"), part("size", "int").alias("sizes"))


def common(a: list[bytes], b: list[bytes]) -> int:
    """Length of the common start of two paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def skeleton_paths(ranges: DataFrame) -> list[list[bytes]]:
    """The different paths that neighbouring ranges share, sorted; the root's path is one.

    There is at most one path per range, each no longer than a conversation.
    """
    edges = ranges.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard")
    out, before = {()}, []
    for r in edges.toLocalIterator():
        first = list(map(bytes, r["first"]))
        out.add(tuple(first[:common(before, first)]))
        before = list(map(bytes, r["last"]))
    return [list(p) for p in sorted(out)]


def walk_ranges(ranges: DataFrame, skeleton: list[list[bytes]]) -> DataFrame:
    """Nodes that lie within one range, whole, and each range's part of the skeleton nodes.

    Columns as in WALKED.  A shared row is a part of the skeleton node of its
    branch and depth.  Another row with a branch is the child of a skeleton node
    of that branch, one level up.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[dict] = []
        open_nodes: list[Node] = []
        before: list[bytes] = []
        shard = 0

        def close() -> None:
            node = open_nodes.pop()
            above = open_nodes[-1] if open_nodes else None
            if node.low < node.high:
                done.append(node.row(shard) | {"branch": node.low, "shared": True})
            else:
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * node.n_chars
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                done.extend(child | {"parent_conv_id": node.least} for child in node.waiting)
                if above.low < above.high:
                    done.append(node.row(shard) | {"branch": above.low})
                else:
                    above.waiting.append(node.row(shard))
            if above:
                above.n += node.n
                above.least = node.least if above.least is None else min(above.least, node.least)

        def rows() -> pd.DataFrame:
            out = pd.DataFrame(done, columns=[c.split()[0] for c in WALKED.split(", ")])
            done.clear()
            return out.astype({"branch": "Int32", "parent_conv_id": "Int64"})

        for b in batches:
            for conv_id, path, sizes, shard in zip(b["conv_id"], b["path"], b["sizes"], b["shard"], strict=True):
                if not open_nodes:
                    open_nodes.append(Node(0, 0, 0, len(skeleton)))
                path = list(path)
                same = common(before, path)
                while len(open_nodes) > same + 1:
                    close()
                for d in range(same, len(path)):
                    above, turn, here = open_nodes[-1], path[d:d + 1], lambda p, d=d: p[d:d + 1]
                    open_nodes.append(Node(d + 1, int(sizes[d]), bisect_left(skeleton, turn, above.low, above.high, key=here),
                                           bisect_right(skeleton, turn, above.low, above.high, key=here)))
                top, before = open_nodes[-1], path
                top.n += 1
                top.ends.append(conv_id)
                top.least = conv_id if top.least is None else min(top.least, conv_id)
            yield rows()
        while open_nodes:
            close()
        yield rows()

    return ranges.mapInPandas(walk, WALKED)


def complete_skeleton(parts: DataFrame) -> list[tuple]:
    """(branch, NODE columns) of every skeleton node, from the sums of its parts.

    There are at most as many nodes as the skeleton paths have turns.
    """
    sums = parts.groupBy("branch", "depth").agg(
        F.min("conv_id").alias("least"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("n_chars").alias("n_chars")).collect()
    # By branch, then depth: every node comes before the nodes below it.
    nodes = sorted((r.asDict() for r in sums), key=lambda r: (r["branch"], r["depth"]))
    latest: dict[int, dict] = {}
    for node in nodes:
        node["above"] = latest.get(node["depth"] - 1)
        latest[node["depth"]] = node
    for node in reversed(nodes):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_chars"]
        if above := node["above"]:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return [(r["branch"], r["least"], r["depth"], r["above"] and r["above"]["least"], r["n_convs"], r["n_children"], r["n_leaves"],
             r["saved_tokens"]) for r in nodes]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each of them.

    ``turns`` has (conv_id, turn, role, text).  A conversation's turns are ordered by
    turn, null first; null roles and texts count as empty, repeated rows as
    repeated turns, and rows with a null conv_id take no part.  ``conversations``
    (conv_id), if given, names all conversations, so that those without turns count too.

    Nodes have the columns of NODE: the smallest conversation that goes through
    the node and its depth name it.  ``saved_tokens`` adds up, over the node and all below
    it, the code points of the node's last text for every conversation but one.
    Without conversations there is no node.

    Ends are (conv_id, depth, part, ends): the conversations that stop at the node, in
    ascending order within a part and from part to part.
    """
    paths = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranges = cut_lineage(paths.withColumn("shard", F.spark_partition_id()))
    walked = stored(walk_ranges(ranges, skeleton_paths(ranges)), "trie-nodes")
    spark = turns.sparkSession
    top = spark.createDataFrame(complete_skeleton(walked.where("shared")), f"branch int, {NODE}")
    names = [c.split()[0] for c in NODE.split(", ")]
    above = top.select("branch", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    inner = walked.where("not shared").join(above, ["branch", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    named = top.select("branch", "depth", F.col("conv_id").alias("named"))
    stops = walked.where(F.size("ends") > 0).withColumn("own", F.when(F.col("shared"), F.col("branch")))
    stops = stops.drop("branch").join(named.withColumnRenamed("branch", "own"), ["own", "depth"], "left")
    return (inner.select(*names).union(top.select(*names)),
            stops.select(F.coalesce("named", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of each node's ending conversations, comma-joined.

    A node's parts are read in order, one batch at a time.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, sha256()
        for b in batches:
            out = []
            for conv_id, depth, ids in zip(b["conv_id"], b["depth"], b["ends"], strict=True):
                if (conv_id, depth) != node:
                    if node:
                        out.append((*node, running.hexdigest()))
                    node, running = (conv_id, depth), sha256()
                else:
                    running.update(b",")
                running.update(",".join(map(str, np.asarray(ids).tolist())).encode())
            yield pd.DataFrame(out, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")


def digested_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there; that of no bytes for none."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(end_digests(ends), ["conv_id", "depth"], "left").fillna({"ends_sha256": sha256().hexdigest()})
