"""Vector searches over a grid of query tiles and data shards.

``exact_top_k`` multiplies each tile of queries with each shard of vectors,
keeps the best k of every query per shard and merges these lists level by
level.  ``forest_neighbours`` looks each query up in a forest of sorted
hash-prefix arrays built per shard, measures only the candidates found there
and merges the same way.

Vectors that are null or hold null or non-finite components take no part.
Vectors of different lengths are never compared.  Rows that repeat an id count
as separate candidates, and a query never finds a row with its own id.  A query id
is asked once: of its different vectors, the shortest counts, and of those with
equal length the first in the order of their components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.sources.tables import read_table

FOUND = "query_id long, vec_id long, score double, shard long"


def usable_vectors(table: DataFrame, vector: str = "embedding", drop_zero: bool = False) -> DataFrame:
    """(vec_id, v as array<double>, dims) of the vectors that take part."""
    v = F.col(vector).cast("array<double>")
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    keep = v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, wrong)
    if drop_zero:
        keep = keep & F.exists(v, lambda x: x != 0)
    return table.where(F.col("vec_id").isNotNull() & keep).select(
        F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"), F.size(v).alias("dims"))


def _matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors."""
    ids = t.column("vec_id").to_numpy()
    flat = t.column("v").combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order]


def _search_grid(vectors: DataFrame, is_query: Column, search: Callable, k: int, shard_rows: int,
                 tile_rows: int, ascending: bool, fan_in: int = 16) -> DataFrame:
    """Run ``search`` on every (tile of queries, shard of vectors) and merge each query's lists."""
    n, q = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, tiles = max(1, -(-n // shard_rows)), max(1, -(-q // tile_rows))
    side = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count))
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    data = vectors.withColumn("shard", side(shards, 1)).withColumn("tile", all_of(tiles))
    once = vectors.where(is_query).groupBy("vec_id").agg(F.min(F.struct("dims", "v")).alias("least")).select("vec_id", "least.*")
    asked = once.withColumn("tile", side(tiles, 2)).withColumn("shard", all_of(shards))
    # Both sides come from one table; new column identities keep them apart in the cogroup.
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
    cell = ("dims", "shard", "tile")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            found = search(*_matrix(left), *_matrix(right))
        shard = right.column("shard")[0].as_py() if right.num_rows else 0
        return pa.table({"query_id": found[0].astype(np.int64), "vec_id": found[1].astype(np.int64),
                         "score": found[2].astype(np.float64), "shard": np.full(len(found[0]), shard, np.int64)})

    lists = asked.groupBy(*cell).cogroup(data.groupBy(*cell)).applyInArrow(run, FOUND)
    best = F.col("score").asc() if ascending else F.col("score").desc()
    while True:
        shards = -(-shards // fan_in)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / fan_in))
        by = ["query_id", "shard"] if shards > 1 else ["query_id"]
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(best, "vec_id"))
        lists = lists.withColumn("rank", rank).where(F.col("rank") <= k)
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k smallest scores, ties to the earlier place; ids ascend."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        near = np.arange(len(scores))
    near = near[np.isfinite(scores[near])]
    return near[np.argsort(scores[near], kind="stable")[:k]]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, shard_rows: int = 16384,
                tile_rows: int = 16384) -> DataFrame:
    """Each query's k largest inner products over all other rows: query_id, rank, vec_id, score.

    Fewer rows than k give shorter lists; ties go to the smaller id.
    """
    def products(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
        out = []
        for at in range(0, len(q_ids), 256):
            tile = -(q[at:at + 256] @ x.T)
            tile[q_ids[at:at + 256, None] == ids[None, :]] = np.inf
            for i, row in enumerate(tile):
                best = _best(row, ids, k)
                out.append((np.full(len(best), q_ids[at + i]), ids[best], -row[best]))
        return [np.concatenate(c) for c in zip(*out, strict=True)]

    return _search_grid(vectors, is_query, products, k, shard_rows, tile_rows, ascending=False)


class PrefixForest:
    """Sorted arrays of 32-bit random-hyperplane hashes, one per tree."""

    BITS = 32

    def __init__(self, x: np.ndarray, trees: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.x, self.trees, self.centre = x, trees, x.mean(0)
        self.planes = rng.standard_normal((trees, x.shape[1], self.BITS))
        hashes = [self.hashes(x, t) for t in range(trees)]
        order = [np.argsort(h, kind="stable").astype(np.int32) for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, order, strict=True)]
        self.order = np.concatenate(order)

    def hashes(self, x: np.ndarray, tree: int) -> np.ndarray:
        bits = (x - self.centre) @ self.planes[tree] > 0
        return np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint64)

    def spans(self, q: np.ndarray) -> np.ndarray:
        """Where the rows that share a prefix with each query lie: [length, tree, query, (start, end)]."""
        out = np.empty((self.BITS + 1, self.trees, len(q), 2), np.int64)
        for t in range(self.trees):
            code = self.hashes(q, t)
            for length in range(self.BITS + 1):
                low_bits = np.uint64((1 << (self.BITS - length)) - 1)
                out[length, t, :, 0] = np.searchsorted(self.sorted[t], code & ~low_bits, side="left")
                out[length, t, :, 1] = np.searchsorted(self.sorted[t], code | low_bits, side="right")
            out[:, t] += t * len(self.x)
        return out

    def missed(self, q: np.ndarray, near: np.ndarray, length: int) -> np.ndarray:
        """The chance that no tree shares ``length`` bits between ``q`` and a row as close as each of ``near``."""
        a, b = self.x[near] - self.centre, q - self.centre
        cosine = a @ b / np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b), np.finfo(float).tiny)
        same_bit = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return (1 - same_bit ** length) ** self.trees

    def nearest(self, q: np.ndarray, k: int, miss: float) -> list[np.ndarray]:
        """For each query, the rows found to be no farther than its k-th nearest.

        Every tree descends to the query's longest match.  All trees then ascend
        together, one bit at a time, and the rows that they reach are measured.
        The ascent ends when rows as close as the best k would have been missed
        with a mean chance of at most ``miss``; at the root every row is measured.
        """
        rows, spans, out = len(self.x), self.spans(q), []
        k = min(k, rows)
        held = (spans[..., 1] - spans[..., 0]).sum(1)
        for i, one in enumerate(q):
            distance = np.full(rows, np.inf)
            for length in range(int(np.flatnonzero(held[:, i] >= k)[-1]), -1, -1):
                start, end = spans[length, :, i].T
                size = end - start
                places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                reached = np.zeros(rows, bool)
                reached[self.order[places]] = True
                new = np.flatnonzero(reached & np.isinf(distance))
                distance[new] = np.sqrt(((self.x[new] - one) ** 2).sum(1))
                best = np.argpartition(distance, k - 1)[:k]
                if np.isfinite(distance[best]).all() and self.missed(one, best, length).mean() <= miss:
                    break
            out.append(np.flatnonzero(distance <= distance[best].max()))
        return out


def forest_neighbours(vectors: DataFrame, is_query: Column, k: int, trees: int = 256, miss: float = 0.01,
                      shard_rows: int = 16384, tile_rows: int = 32768) -> DataFrame:
    """Each query's k nearest rows found by Euclidean distance: query_id, rank, vec_id, score.

    Every row is indexed.  ``miss`` is the accepted mean chance of missing one of
    a query's nearest rows in a shard.  How many rows are measured for it follows
    from the data: few where neighbours are close, many where all rows are about
    equally far.  Equal vectors are indexed once and found together, so a vector
    that fills a large part of the table can't crowd out others.
    """
    def look_up(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
        own = np.ascontiguousarray(x + 0.0).view(f"V{x.shape[1] * 8}").ravel()
        _, first, group = np.unique(own, return_index=True, return_inverse=True)
        members = np.argsort(group, kind="stable")  # ids ascend within a group
        ends = np.cumsum(np.bincount(group))
        forest = PrefixForest(x[first], trees)
        out = []
        for at in range(0, len(q), 256):
            # One more than k, because the query's own row is among them.
            for i, picked in enumerate(forest.nearest(q[at:at + 256], k + 1, miss), at):
                rows = np.sort(np.concatenate([members[(ends[g - 1] if g else 0):ends[g]][:k + 1] for g in picked]))
                rows = rows[ids[rows] != q_ids[i]]
                d = np.sqrt(((x[rows] - q[i]) ** 2).sum(1))
                best = _best(d, ids[rows], k)
                out.append((np.full(len(best), q_ids[i]), ids[rows[best]], d[best]))
        return [np.concatenate(c) for c in zip(*out, strict=True)]

    return _search_grid(vectors, is_query, look_up, k, shard_rows, tile_rows, ascending=True)


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows found for every hundredth vector."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), drop_zero=True)
    return forest_neighbours(vectors, F.col("vec_id") % 100 == 0, 10)


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth vector, in steps of 1/256."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    whole = F.transform("v", lambda x: F.floor(x * 256).cast("double"))
    return exact_top_k(vectors.withColumn("v", whole), F.col("vec_id") % 50 == 0, 5).withColumn(
        "score", F.col("score").cast("long"))
