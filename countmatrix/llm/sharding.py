"""Sharding a corpus into parts of nearly equal bytes by histogram sort.

Documents are ordered by a 16-byte key: a hash of the text, then one of the
document's id (different ids have different hashes).  Equal texts are
neighbours, and a group of copies larger than a shard can still be cut between
two ids.  The boundaries are found by counting: each round counts exactly, over
all partitions, the bytes and rows below a fixed number of probes, dealt to the
intervals that are still open.  It narrows each boundary's interval until every
boundary is within a tolerance of its target.  Only then do the documents move,
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.llm.common import cut_lineage, text_crc32
from countmatrix.sources.tables import read_table

KEY_BITS = 128
OVERHEAD = 16


def _as_key(value: int) -> bytes:
    return min(max(value, 0), 2**KEY_BITS - 1).to_bytes(16, "big")


def _counts_below(keyed: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted probes."""
    edges = np.array([_as_key(p) for p in probes], dtype="S16")

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for b in batches:
            cell = np.searchsorted(edges, np.array(b["shard_key"].tolist(), dtype="S16"), side="right")
            size += np.bincount(cell, b["shard_size"].to_numpy(), len(edges) + 1).astype(np.int64)
            rows += np.bincount(cell, minlength=len(edges) + 1)
        full = np.flatnonzero(rows)
        yield pd.DataFrame({"cell": full, "size": size[full], "rows": rows[full]})

    found = keyed.select("shard_key", "shard_size").mapInPandas(histogram, "cell long, size long, rows long")
    size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for r in found.groupBy("cell").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        size[r["cell"]], rows[r["cell"]] = r["size"], r["rows"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_boundaries(keyed: DataFrame, parts: int, tolerance: float = 0.002,
                    probes: int = 20_000) -> tuple[list[int], list[int]]:
    """Keys that cut the rows into ``parts`` ranges of nearly equal bytes, and the rows below each.

    A boundary is done when the bytes below it are within ``tolerance`` of a
    part's share, or when its interval holds a single key and can't be cut.
    """
    total = keyed.agg(F.sum("shard_size")).first()[0] or 0
    goals = [total * (i + 1) / parts for i in range(parts - 1)]
    low, high = [0] * len(goals), [2**KEY_BITS] * len(goals)
    best: list[tuple[float, int, int]] = [(float("inf"), 0, 0)] * len(goals)
    todo = set(range(len(goals)))
    while todo:
        # Boundaries inside one group of copies share an interval, so that it gets many probes.
        intervals = {(low[i], high[i]) for i in todo}
        each = max(32, probes // len(intervals))
        asked = sorted({a + (b - a) * j // (each + 1) for a, b in intervals for j in range(1, each + 2)})
        size, rows = _counts_below(keyed, asked)
        for i in list(todo):
            above = int(np.searchsorted(size, goals[i], side="right"))
            for at in {max(above - 1, 0), min(above, len(asked) - 1)}:
                best[i] = min(best[i], (abs(int(size[at]) - goals[i]), asked[at], int(rows[at])))
            if above > 0:
                low[i] = max(low[i], asked[above - 1])
            if above < len(asked):
                high[i] = min(high[i], asked[above])
            if best[i][0] <= tolerance * total / parts or high[i] - low[i] <= 1:
                todo.discard(i)
    found = sorted((p, r) for _, p, r in best)
    return [p for p, _ in found], [r for _, r in found]


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", pieces: int = 16,
                    tolerance: float = 0.002) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every document.

    A document's size is its UTF-8 bytes plus a fixed overhead; null texts count
    as empty.  Shards are near equal in bytes.  Each is numbered in ``pieces``
    ranges of near equal bytes, so no task sorts a whole shard; the exact row
    counts below the boundaries say where each range starts.  Rows with equal
    text and key share one place in the order and stay together; a null key
    counts as the smallest id.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD
    number = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    as_hex = lambda c: F.lpad(F.hex(c), 16, "0")
    ordered = F.unhex(F.concat(as_hex(F.xxhash64(F.coalesce("text", F.lit("")))), as_hex(F.xxhash64(number))))
    keyed = docs.withColumn("shard_key", ordered).withColumn("shard_size", size)
    cuts, rows = find_boundaries(cut_lineage(keyed.select("shard_key", "shard_size")), shards * pieces, tolerance)
    edges = np.array([_as_key(p) for p in cuts], dtype="S16")
    starts = np.array([0, *rows], dtype=np.int64)

    @F.pandas_udf("int")
    def piece_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, np.array(keys.tolist(), dtype="S16"), side="right").astype("int32"))

    first = starts - starts[np.arange(len(starts)) // pieces * pieces]
    place = F.row_number().over(Window.partitionBy("shard_piece").orderBy("shard_key")) - 1
    out = keyed.withColumn("shard_piece", piece_of("shard_key"))
    out = out.withColumn("slot", place + F.element_at(F.lit([int(x) for x in first]), F.col("shard_piece") + 1))
    return out.withColumn("shard", F.floor(F.col("shard_piece") / pieces).cast("int")).withColumn(
        "slot", F.col("slot").cast("long")).drop("shard_key", "shard_size", "shard_piece")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 40 shards of near equal bytes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        text_crc32(F.col("text")).alias("text_crc32"))
    return shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
