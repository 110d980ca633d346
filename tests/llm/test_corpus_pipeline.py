"""The stages that lead from documents to tokens, each alone and all in a row. Texts and secrets are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trackerlake.llm.storage import TEXTS_AT_ONCE, hold_few_texts

WORDS = "river stone lamp garden winter cloud bridge copper valley engine paper signal harbor meadow".split()
# Columns that a stage might use for itself are among those that documents may bring along.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, kept boolean, slot int, node string"
SECRET = "AKIA" + "QWERTYUIOPASDFGH"  # made up


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(
        [(i, text, lang, source, len(text or ""), 1, None, 2, "x") for i, text, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents of two sources, with copies, a secret, nulls and repeated rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(i), "en", "ab"[i % 2]) for i in range(40)]
    rows += [(i, "!!## $$ 99 %% && || " * 5 + str(i), "en", "ab"[i % 2]) for i in range(40, 60)]
    rows += [(60, prose(3), "en", "a"), (61, prose(4) + " end", "en", "b"), (5, prose(5), "en", "b")]
    rows += [(62, f"{prose(62)} {SECRET} {prose(63)}", "en", "a"), (63, None, None, None), (64, "", "en", "a"), (None, prose(64), None, "b")]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(0, 60, 2)] + [(1, None), (None, 1), (0, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_bad_documents_go_and_good_ones_stay_as_they_are(spark, folder, documents):
    kept = corpus_pipeline.keep_good(spark, documents, folder)
    assert kept.schema == documents.schema
    ids = [r.doc_id for r in kept.collect()]
    assert set(range(40)) | {60, 61, 62, None} <= set(ids) and not set(range(40, 60)) & set(ids) and ids.count(5) == 2
    assert kept.exceptAll(documents).isEmpty()


def test_one_document_of_each_group_stays(spark, folder, documents):
    kept = corpus_pipeline.keep_distinct(spark, documents, folder)
    assert kept.schema == documents.schema and kept.exceptAll(documents).isEmpty()
    ids = [r.doc_id for r in kept.collect()]
    assert not {60, 61} & set(ids) and ids.count(5) == 1 and {3, 4, 62, 63, 64, None} <= set(ids)


def test_secrets_are_replaced_and_nothing_else(spark, folder, documents):
    out = corpus_pipeline.redact(spark, documents, folder)
    assert out.columns == documents.columns
    (changed,) = out.exceptAll(documents).where("text is not null and text != ''").collect()
    assert changed.doc_id == 62 and SECRET not in changed.text and changed.n_chars == len(changed.text)
    assert changed.text.startswith(prose(62)) and changed.text.endswith(prose(63))
    assert out.count() == documents.count()


def test_mix_takes_whole_documents(spark, folder, documents):
    out = corpus_pipeline.mix_sources(spark, documents, folder)
    assert out.schema == documents.schema and out.join(documents, "text", "left_anti").isEmpty()
    words = {r.source: r.n for r in out.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert 1.7 < words["b"] / words["a"] < 2.3


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_of_an_empty_table(spark, folder, documents, stage):
    out = stage(spark, documents.limit(0), folder)
    assert out.columns == documents.columns and out.isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files of TOKENIZER_DIR")
def test_tokens_of_what_all_stages_keep(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in rows)
    assert len(ids) > 20 and ids <= {None, *range(40), 62}


def test_texts_are_read_in_batches_that_fit_them(spark):
    records, columns = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"
    before = {name: spark.conf.get(name) for name in (records, columns)}
    try:
        for set_to, held in (("10000", TEXTS_AT_ONCE[records]), ("0", TEXTS_AT_ONCE[records]), ("7", 7)):
            spark.conf.set(records, set_to)
            hold_few_texts(spark)
            assert int(spark.conf.get(records)) == held
        assert int(spark.conf.get(columns)) <= TEXTS_AT_ONCE[columns]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
