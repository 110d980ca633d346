"""Quality rules from the divergence between a document and the writing of its language.

Two histograms describe a text: its characters by class, and its most common
words. Each is compared with the same histogram over all documents of the
language by Jensen-Shannon distance (0 for equal shares, 1 for disjoint ones).
Texts shorter than a guard are not judged by distance, since few words say
little. Plain counts of words, symbols, repeated lines and repeated word windows
come with the verdict.

Everything is built from DataFrame functions. A null or empty text has zero
counts and fails the base rule on length. A document without a language is
compared with the histogram of all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.llm.storage import store

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Character classes in the order in which they are taken out of a text; the rest is punctuation.
CLASSES = {
    "lower": "[a-z]+",
    "space": SPACE,
    "upper": "[A-Z]+",
    "letter": r"\p{L}+",
    "symbol": f"[{SYMBOLS}]+",
    "digit": r"\p{N}+",
}
COMMON_WORDS = 8
# References of up to this many languages are broadcast; more are joined by shuffle.
BROADCAST_LANGUAGES = 10_000
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
GUARD_CHARS = 200
GUARD_WORDS = 60
MAX_CLASS_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.29


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def class_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` column copies step by step: each class is counted by what its removal takes away."""
    rest = F.col("text")
    df = df.withColumn("rest", rest).withColumn("n_chars", F.length("text"))
    for name, pattern in CLASSES.items():
        df = df.withColumn("less", F.regexp_replace("rest", pattern, ""))
        df = df.withColumn(f"n_{name}", F.length("rest") - F.length("less")).withColumn("rest", F.col("less")).drop("less")
    return df.withColumn("n_other", F.length("rest")).drop("rest")


CLASS_COLUMNS = [*(f"n_{name}" for name in CLASSES), "n_other"]


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: the root of the divergence in bits."""
    part: Callable[[Column, Column], Column] = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def language_references(documents: DataFrame) -> DataFrame:
    """One row a language (and one for all documents, named by null): shares of character classes,
    the most common words and their shares of all words."""
    texts = documents.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    classes = store(
        class_counts(texts).groupBy("lang").agg(*(F.sum(c).cast("double").alias(c) for c in CLASS_COLUMNS)),
        "reference-classes",
    )
    words = store(
        texts.select("lang", F.explode(words_of(F.lower("text"))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n")),
        "reference-words",
    )
    all_classes = classes.groupBy().agg(*(F.sum(c).alias(c) for c in CLASS_COLUMNS))
    all_words = words.groupBy("word").agg(F.sum("n").alias("n"))
    known = classes.where("lang is not null")
    none = F.lit(None).cast("string").alias("lang")
    classes = known.unionByName(all_classes.select(none, "*"))
    words = words.where("lang is not null").unionByName(all_words.select(none, "*"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n_words"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = (
        words.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    )
    return (
        classes.alias("c")
        .join(top.alias("w"), F.col("c.lang").eqNullSafe(F.col("w.lang")), "left")
        .join(totals.alias("t"), F.col("c.lang").eqNullSafe(F.col("t.lang")), "left")
        .select(
            "c.lang",
            _shares(F.array(*(F.col(c) for c in CLASS_COLUMNS))).alias("class_shares"),
            F.coalesce(F.col("top")["word"], F.array().cast("array<string>")).alias("common"),
            F.coalesce(F.transform("top", lambda x: x["n"] / F.col("n_words")), F.array().cast("array<double>")).alias("common_shares"),
        )
    )


def _with_rest(shares: Column) -> Column:
    """Shares of the common words and, last, of all other words."""
    return F.concat(shares, F.array(F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of WINDOW words that occurs twice or more in ``words``."""
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # A window's hash: the hashes of its words, each shifted by its place.
    window = lambda x, i: reduce(
        lambda h, k: h.bitwiseXOR(F.shiftleft(F.get("hashes", i + k), 3 * k)), range(1, WINDOW), x
    )
    windows = F.filter(F.transform("hashes", window), lambda h: h.isNotNull())
    df = df.withColumn("windows", windows)
    # Windows by hash, with their places, only where a window occurs again.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("sorted", F.when(again, places).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    same = lambda x, k: F.coalesce(F.get("sorted", k)["h"] == x["h"], F.lit(False))
    starts = F.filter("sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    df = df.withColumn("starts", F.array_sort(F.transform(starts, lambda x: x["i"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return df.withColumn("n_repeat_words", covered).drop("hashes", "windows", "sorted", "starts")


def judge(documents: DataFrame, references: DataFrame) -> DataFrame:
    """Counts, distances and verdict of each (doc_id, text, lang). Languages without a reference are compared with all documents."""
    parts = ["class_shares", "common", "common_shares"]
    refs = references.where("lang is not null").select("lang", F.struct(*parts).alias("own"))
    refs = F.broadcast(refs) if refs.count() <= BROADCAST_LANGUAGES else refs
    overall = references.where("lang is null").select(F.struct(*parts).alias("overall"))
    df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").join(refs, "lang", "left")
    df = df.join(F.broadcast(overall), F.lit(True), "left").select("doc_id", "text", F.coalesce("own", "overall").alias("ref")).select("doc_id", "text", "ref.*")
    df = class_counts(df).withColumn("words", words_of(F.col("text"))).withColumn("n_words", F.size("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("lines", lines).withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines")))
    df = _repeated_words(df)
    # Words stand apart by two spaces, so that neighbours do not share one.
    df = df.withColumn("spaced", F.concat(F.lit(" "), F.lower(F.array_join("words", "  ")), F.lit(" ")))
    df = df.withColumn("spaced_length", F.length("spaced"))
    uses = F.transform(
        "common",
        lambda w: (F.col("spaced_length") - F.length(F.replace(F.col("spaced"), F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
        / (F.length(w) + 2) / F.greatest("n_words", F.lit(1)),
    )
    df = df.withColumn("uses", uses)
    df = df.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("n_space")).cast("long").alias("word_chars"),
        F.col("n_symbol").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        js_distance(_shares(F.array(*(F.col(c).cast("double") for c in CLASS_COLUMNS))), F.col("class_shares")).alias("class_distance"),
        js_distance(_with_rest(F.col("uses")), _with_rest(F.col("common_shares"))).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    odd_classes = (F.col("word_chars") >= GUARD_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
    odd_words = (F.col("n_words") >= GUARD_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    return df.withColumn("base_failed", failed).withColumn("kept", ~(failed | odd_classes | odd_words))
