"""Secret scan: candidate strings, and a random forest that removes false alarms.

Long strings with digits or mixed case are candidates, and so is whatever is assigned to a name
like "password".  The forest judges each by its length, the
transitions between kinds of characters, how much of it is made of dictionary
words, path and address marks, and the words beside it.  It learns from labelled
findings.  Where none are given, findings with a well-known format are labelled
by it, and the forest decides on all the others too.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.llm.common import cut_lineage, free_name, stored
from countmatrix.sources.tables import read_table

PART = r"A-Za-z0-9+/_.@\-"
# How published secret formats start.
PREFIX = "AKIA|ASIA|gh[pousr]_|glpat-|xox[abprs]-|AIza|[sr]k_live_|eyJ"
# A run of these characters, and base64 padding.  It holds a digit, goes from lower to upper case three times, is a long
# run of upper case or starts like a published format; most short ones are passed over at once.
CANDIDATE = (rf"(?<![{PART}])(?=[{PART}=]{{12}})(?:[A-Za-z+/_.@\-]*+[0-9]|(?:[A-Z+/_.@\-]*+[a-z+/_.@\-]++(?=[A-Z])){{3}}"
             rf"|[A-Z]{{16}}|{PREFIX})[{PART}]*+={{0,2}}")
SHORTEST, BESIDE = 12, 32
CREDENTIAL_WORD = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|auth|credential|bearer)"
ASSIGNED = CREDENTIAL_WORD + r"[\w-]*+[\"']?\s*+[:=]{1,2}>?\s*+[\"']?$"
# What comes before an assigned value, with its opening quote.  Words such as "passenger" and "author" don't count.
NAMED = (r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api.?key|access.?key|private.?key|auth(?:orization)?|credential|bearer)s?"
         r"(?![a-z])[\w-]*+[\"']?\s*+[:=]{1,2}>?\s*+[\"']?+")
# Up to the closing quote, past escaped ones; without quotes, up to white space.
INSIDE = r"(?<={0})[^{0}\r\n]++(?:(?<=\\){0}[^{0}\r\n]*+)*+(?={0})"
GIVEN = NAMED + "(?:" + INSIDE.format('"') + "|" + INSIDE.format("'") + r"|[^\s\"'`]*[^\s\"'`.,;:)\]}>])"
# Words of a sentence, and code that fetches the value.
SAID = r"^[A-Za-z'\-]+$|[$(){}<>\[\]]"
# Published formats: cloud access keys, code-host, chat and payment tokens, web tokens.
KNOWN_SECRET = (r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|glpat-[0-9A-Za-z_\-]{20,}|xox[abprs]-[0-9A-Za-z\-]{10,}"
                r"|AIza[0-9A-Za-z_\-]{35}|[sr]k_live_[0-9A-Za-z]{16,}|eyJ[0-9A-Za-z_\-]+\.eyJ[0-9A-Za-z_\-.]+)$")
# Numbers, dates and addresses; mail and web addresses; file names.
KNOWN_HARMLESS = r"^([0-9.+/_\-]+|[^@]+@[A-Za-z0-9\-]+(\.[A-Za-z0-9\-]+)+\.?|/{0,2}(www\.)?[A-Za-z0-9\-]+(\.[a-z]{2,})+(/.*)?|[\w/.\-]+\.(html?|txt|pdf|png|jpe?g|py|js|csv|json))$"
FEATURES = ("length", "different", "digits", "uppers", "symbols", "into_digit", "from_digit", "into_upper", "from_upper",
            "hex", "words", "slashes", "dots", "at", "assigned", "credential", "quoted")


def common_words(docs: DataFrame, most: int = 4000) -> list[str]:
    """The dictionary: the most frequent words of 4 to 10 letters in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b([a-z]{4,10})\b"), F.lit(1))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [r["word"] for r in top.collect()]


def places(pattern: str) -> Column:
    """(start, value) of every match of ``pattern`` in the text, in order."""
    found = F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1))
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    total = lambda sizes: F.aggregate(sizes, F.lit(1), lambda a, n: a + n)
    place = lambda s: F.transform(s["found"], lambda v, n: F.struct(
        (total(F.slice(s["gaps"], 1, n + 1)) + total(F.transform(F.slice(s["found"], 1, n), F.length)) - 1).alias("start"), v.alias("value")))
    # An array of one row: its lambda variable keeps the text from being searched again for each match.
    return F.transform(F.array(F.struct(found.alias("found"), gaps.alias("gaps"))), place)[0]


def find_candidates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, value, start, before, after): every occurrence of every candidate.

    ``before`` and ``after`` are the neighbouring characters; ``before`` reaches
    back to the name that a value is assigned to, however long.
    """
    reach = lambda x, n: F.struct(x["start"].alias("start"), x["value"].alias("value"), n.alias("reach"))
    long = F.transform(F.filter(places(CANDIDATE), lambda x: F.length(x["value"]) >= SHORTEST), lambda x: reach(x, F.lit(BESIDE)))
    name = lambda x: F.length(F.regexp_extract(x["value"], f"^{NAMED}", 0))
    given = F.transform(places(GIVEN), lambda x: F.struct(
        (x["start"] + name(x)).alias("start"), F.substring(x["value"], name(x) + 1, F.length(x["value"])).alias("value"),
        F.greatest(name(x), F.lit(BESIDE)).alias("reach")))
    both = F.transform(F.array(F.struct(given.alias("given"), long.alias("long"))), lambda s: F.concat(
        s["given"], F.filter(s["long"], lambda x: ~F.exists(s["given"], lambda y: (x["start"] == y["start"]) & (x["value"] == y["value"])))))[0]
    rows = docs.select(F.col(key), "text", F.explode(both).alias("place")).select(key, "text", "place.value", "place.start", "place.reach")
    first = F.greatest(F.col("start") - F.col("reach"), F.lit(1))
    return rows.select(key, "value", "start", F.substring("text", first, F.col("start") - first).alias("before"),
                       F.substring("text", F.col("start") + F.length("value"), F.lit(BESIDE)).alias("after"))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    v, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(v, F.lit(pattern)) / size
    known = F.lit(dictionary) if dictionary else F.array().cast("array<string>")
    runs = F.filter(F.regexp_extract_all(F.lower(v), F.lit("([a-z]{4,})"), F.lit(1)), lambda r: F.array_contains(known, r))
    flag = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    columns = {
        "length": size, "different": F.size(F.array_distinct(F.split(v, ""))) / size, "digits": share("[0-9]"),
        "uppers": share("[A-Z]"), "symbols": share("[^A-Za-z0-9]"), "into_digit": share("[A-Za-z](?=[0-9])"),
        "from_digit": share("[0-9](?=[A-Za-z])"), "into_upper": share("[a-z](?=[A-Z])"), "from_upper": share("[A-Z](?=[a-z])"),
        "hex": flag(v.rlike("^[0-9a-f]+$")), "words": F.aggregate(runs, F.lit(0), lambda a, r: a + F.length(r)) / size,
        "slashes": share("/"), "dots": share(r"\."), "at": flag(v.contains("@")),
        "assigned": flag(F.col("before").rlike(ASSIGNED)), "credential": flag(F.col("before").rlike(CREDENTIAL_WORD)),
        "quoted": flag(F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")),
    }
    return found.withColumns({name: c.cast("double") for name, c in columns.items()})


def label_by_format() -> Column:
    """1 for published secret formats and assigned credentials, 0 for known harmless forms, else null.

    Of the assigned values, words without quotes are harmless, and numbers in
    quotes, phrases and code are left to the forest.
    """
    v, assigned, quoted = F.col("value"), F.col("before").rlike(ASSIGNED), F.col("before").rlike("[\"']$")
    unclear = assigned & ((quoted & v.rlike(r"^[0-9]+$|\s")) | (~quoted & v.rlike(SAID)))
    return F.when(v.rlike(KNOWN_SECRET), 1).when(assigned & ~quoted & v.rlike(r"^[A-Za-z'\-]+$"), 0).when(unclear, None).when(
        v.rlike(KNOWN_HARMLESS), 0).when(assigned, 1).cast("double")


def draw_findings(known: DataFrame, most: int) -> DataFrame:
    """Label and features of at most ``most`` labelled findings, each with the same chance.

    The hash takes in all columns, so findings that only look alike are drawn apart.
    """
    drawn = known.where("real is not null").orderBy(F.xxhash64(*known.columns)).limit(most)
    return drawn.select(F.col("real").cast("double").alias("real"), *FEATURES)


def judge_findings(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", sample: int = 20_000,
                   trees: int = 20, depth: int = 6) -> DataFrame:
    """Every candidate with the forest's ``probability`` of being a secret.

    ``labelled`` has findings (value, before, after, real 0/1); without it,
    findings of well-known formats serve.  At most ``sample`` labelled rows, drawn
    by hash, train the forest.  With labels of one kind only, every finding gets
    that kind's probability; without any, 0.  Null and empty texts have no candidates.
    """
    dictionary = common_words(docs)
    found = with_features(stored(find_candidates(docs, key), "secret-candidates"), dictionary)
    known = found.withColumn("real", label_by_format()) if labelled is None else with_features(labelled, dictionary)
    drawn = cut_lineage(draw_findings(known, sample))
    kinds = [r["real"] for r in drawn.groupBy("real").count().collect()]
    if len(kinds) < 2:
        return found.withColumn("probability", F.lit(max(kinds, default=0.0))).drop(*FEATURES)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="real", numTrees=trees, maxDepth=depth, seed=4).fit(vectors.transform(drawn))
    forest.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("judged")
    return forest.transform(vectors.transform(found)).withColumn("probability", vector_to_array("judged")[1]).drop("features", "judged", *FEATURES)


def remove_secrets(docs: DataFrame, threshold: float = 0.5, mark: str = "[secret removed]", key: str = "doc_id",
                   **options) -> DataFrame:
    """``docs`` with every secret in the texts replaced by a mark; all rows and columns stay.

    A value that is judged a secret at one place is replaced at all places of its text.
    """
    found = judge_findings(docs, key=key, **options).where(F.col("probability") >= threshold)
    owner, values = free_name("secret_key", docs.columns), free_name("secret_values", docs.columns)
    found = found.groupBy(F.col(key).alias(owner)).agg(F.collect_set("value").alias(values))
    # Longer values first, so that none is cut by a shorter one inside it.
    ordered = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    # Short values are replaced only where they stand alone, not inside other words.
    alone = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), F.regexp_replace(value, r"([^\p{L}\p{N}\s])", r"\\$1"), F.lit(r"(?![\p{L}\p{N}])"))
    clean = F.aggregate(ordered, F.col("text"), lambda text, value: F.when(
        F.length(value) >= SHORTEST, F.replace(text, value, F.lit(mark))).otherwise(
        F.regexp_replace(text, alone(value), F.lit(re.sub(r"([\\$])", r"\\\1", mark)))))
    out = docs.join(found, F.col(key).eqNullSafe(F.col(owner)), "left")
    out = out.withColumn("text", F.when(F.col(values).isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(values).isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def scan_secrets_job(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Every candidate of every document: its place and length, the forest's probability and verdict."""
    judged = judge_findings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", F.col("start").cast("long").alias("start"), F.length("value").alias("length"),
                         "probability", (F.col("probability") >= threshold).alias("secret"))
