"""From raw documents to training tokens, in five stages.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's documents. All stages but the last
return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm import byte_bpe, near_duplicates, secret_spans, site_quality, source_mix
from trackerlake.llm.jobs import VOCABULARY
from trackerlake.llm.storage import hold_few_texts, store
from trackerlake.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that their text and the record of their source mark as bad."""
    hold_few_texts(spark)
    site = (F.col("source"), F.col("lang"))
    model = site_quality.learn(documents, read_table(spark, tables_dir, "labels"), *site)
    return site_quality.judge(documents, model, *site).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    hold_few_texts(spark)
    return near_duplicates.without_near_duplicates(documents)


def redact(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    hold_few_texts(spark)
    text = secret_spans.redact_secrets(F.col("text"))
    changed = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    hold_few_texts(spark)
    return source_mix.mixed_documents(documents)


def tokenize(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    hold_few_texts(spark)
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = documents.select("doc_id", "source", byte_bpe.encode(spark, vocabulary, F.col("text")).alias("ids"))
    return ids.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("secrets", redact),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = store(stage(spark, documents, tables_dir), f"stage-{name.replace(' ', '-')}")
    return documents
