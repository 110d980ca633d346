"""The corpus operators over whole tables: functions of (spark, tables_dir), where
``tables_dir`` holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm import byte_bpe, language_id, license_notices, main_text, multiset_fingerprint
from trackerlake.llm import near_duplicates, quality_divergence, ranked_search, repeated_passages, secret_spans
from trackerlake.llm import site_quality, source_mix
from trackerlake.llm.storage import hold_few_texts, store
from trackerlake.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: exact phrases, near matches and their places."""
    return license_notices.notice_report(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Documents are held out by a checksum of their id; those without an id are held out too.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language_id.learn(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_id.identify(spark, model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def site_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, from its text and its source's record by language."""
    documents = read_table(spark, tables_dir, "documents")
    site = (F.col("source"), F.col("lang"))
    model = site_quality.learn(documents, read_table(spark, tables_dir, "labels"), *site)
    return site_quality.judge(documents, model, *site).select("row.doc_id", "site_share", "score", "kept")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts of every document and its distance from the writing of its language."""
    documents = read_table(spark, tables_dir, "documents")
    references = store(quality_divergence.language_references(documents), "references")
    verdicts = quality_divergence.judge(documents, references)
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance",
    )


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and their likeness."""
    return multiset_fingerprint.edit_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return source_mix.mix(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of secrets in every document."""
    return secret_spans.secret_report(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to.

    The vocabulary's folder defaults to the one named by TOKENIZER_DIR.
    """
    hold_few_texts(spark)
    documents = read_table(spark, tables_dir, "documents")
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = documents.select("doc_id", byte_bpe.encode(spark, vocabulary, F.col("text")).alias("ids"))
    return ids.select("doc_id", "ids", byte_bpe.decode(spark, vocabulary, F.col("ids")).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    kept = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for the text of every benchmark item."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
