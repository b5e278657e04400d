"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countmatrix.session import ensure_checkpoint_dir, scratch_path

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet in the shared folder and reread it."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, seed: int, key: str = "doc_id") -> DataFrame:
    """(key, text, label) of at most ``most`` documents with a label, drawn by a hash of the key.

    Keys are drawn before any text is read, so the draw moves no texts.  Of rows
    that share a key, the smallest text and the smallest label count.
    """
    known = labels.where("label is not null").groupBy(key).agg(F.min("label").alias("label"))
    drawn = known.join(docs.select(key), key, "left_semi").orderBy(F.xxhash64(F.lit(seed), key), key).limit(most)
    return docs.select(key, "text").join(F.broadcast(drawn), key).groupBy(key).agg(
        F.min("text").alias("text"), F.min("label").alias("label"))


def key_text(key: str) -> Column:
    """A whole-number key as text: beside a null, pandas would round large numbers."""
    return F.col(key).cast("long").cast("string")


def free_name(name: str, taken: list[str]) -> str:
    """``name``, lengthened until no column in ``taken`` has it."""
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_crc32(text: Column) -> Column:
    """CRC-32 of a text's UTF-8 bytes; that of no bytes for null."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
