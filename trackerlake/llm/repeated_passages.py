"""Removal of passages that stand earlier in the corpus, found by difference-cover anchors.

A window is WINDOW words in a row. A word goes if it lies in a window that also
starts in a document with a smaller id, or earlier in the same document.

Not every window is compared. COVER holds places modulo PERIOD such that any two
equal windows, wherever they start, have an equal run of words at the same
distance from their starts, both at cover places. So:

1. Runs of ANCHOR words are hashed at cover places only (4 of 13). Sorted by hash,
   equal ones are neighbours, and those that stand under several ids are kept: the
   shared anchors.
2. A shared anchor extends to the windows that hold it at a cover distance.
   Only these are hashed as a whole, and the smallest id of each hash is found.
3. A document's windows whose smallest id is another one's are marked in its text.

Hashes have 64 bits. Rows that share an id are not compared with each other.
Documents without an id come after all others and are not compared with each
other either. A null text, or one without words, keeps nothing and loses nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.llm.storage import store

WINDOW = 20
PERIOD = 13
COVER = np.array([0, 1, 3, 9])
ANCHOR = WINDOW - PERIOD + 1
KNOWN_WORDS = 500_000
LAST_ID = 2**63 - 1

_FACTORS = np.random.default_rng(11).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


class WordNumbers(dict):
    """A 64-bit number for each word; those met lately are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        number = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def run_hashes(numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for k in range(size):
        total += numbers[starts + k] * _FACTORS[k]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (total ^ (total >> np.uint64(29))).view(np.int64)


def cover_places(n_words: int) -> np.ndarray:
    """The places at which anchors of a text start, in order."""
    places = (np.arange(0, n_words, PERIOD)[:, None] + COVER).ravel()
    return places[places <= n_words - ANCHOR]


def windows_at(anchors: np.ndarray, n_words: int) -> np.ndarray:
    """The starts of all windows that hold one of these anchors."""
    starts = np.unique((anchors[:, None] - np.arange(PERIOD)).ravel())
    return starts[(starts >= 0) & (starts <= n_words - WINDOW)]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(offsets, values.astype(np.int64, copy=False))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    numbers = WordNumbers()
    for texts in batches:
        found = []
        for text in texts:
            words = numbers.of(text.as_py().split())
            # Texts without a whole window can repeat nothing.
            places = cover_places(len(words)) if len(words) >= WINDOW else np.empty(0, dtype=np.int64)
            found.append(run_hashes(words, places, ANCHOR))
        yield _lists(found)


def shared_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of places sorted by ``anchor``, those whose anchor stands under more than one id.

    The first and the last anchor of a batch may go on in another one. They always
    stay: an anchor too many only costs a comparison of its windows.
    """
    for batch in batches:
        ids = batch["id"].to_numpy()
        _, starts, sizes = np.unique(batch["anchor"].to_numpy(), return_index=True, return_counts=True)
        shared = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        shared[:1] = shared[-1:] = True
        yield batch.select(["id", "text_no", "at"]).filter(pa.array(np.repeat(shared, sizes)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _windows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    numbers = WordNumbers()
    for texts, anchors in batches:
        found = []
        for text, at in zip(texts, anchors, strict=True):
            words = numbers.of(text.as_py().split())
            places, at = cover_places(len(words)), at.values.to_numpy()
            places = places[at[at < len(places)]]  # texts that share an id share their anchors
            found.append(np.unique(run_hashes(words, windows_at(places, len(words)), WINDOW)))
        yield _lists(found)


def repeated_words(numbers: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which words lie in a window that occurs earlier in the text, or whose hash is in ``elsewhere``."""
    covered = np.zeros(len(numbers) + 1, dtype=np.int64)
    if len(numbers) >= WINDOW:
        hashes = run_hashes(numbers, np.arange(len(numbers) - WINDOW + 1), WINDOW)
        again = np.ones(len(hashes), dtype=bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        starts = np.flatnonzero(again | np.isin(hashes, elsewhere))
        np.add.at(covered, starts, 1)
        np.subtract.at(covered, starts + WINDOW, 1)
    return np.cumsum(covered[:-1]) > 0


@F.arrow_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def _kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    numbers = WordNumbers()
    for texts, elsewhere in batches:
        rows = []
        for text, hashes in zip(texts, elsewhere, strict=True):
            words = text.as_py().split()
            known = hashes.values.to_numpy() if hashes.is_valid else np.empty(0, dtype=np.int64)
            gone = repeated_words(numbers.of(words), known)
            rows.append((len(words), int(gone.sum()), b" ".join(compress(words, ~gone))))
        n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept"],
        )


def _document() -> tuple[Column, Column, Column]:
    """``id``, ``text_no`` and ``text``. Documents without an id are told apart by ``text_no``, which is 0 for others."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    text_no = F.when(F.col("doc_id").isNull(), F.xxhash64("text").bitwiseAND(LAST_ID)).otherwise(0)
    return F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), text_no.alias("text_no"), text.alias("text")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(id, text_no, hashes): the windows of a document that stand in one with a smaller id too."""
    key = ["id", "text_no"]
    texts = documents.select(*_document())
    anchors = store(texts.select(*key, _anchors("text").alias("anchors")), "anchors")
    places = anchors.select(*key, F.posexplode("anchors").alias("at", "anchor")).select("anchor", "at", *key)
    # Ranges of places, not of anchors alone, so that many tasks share an anchor that stands everywhere.
    places = places.repartitionByRange("anchor", "id", "at").sortWithinPartitions("anchor")
    places = places.mapInArrow(shared_places, "id bigint, text_no bigint, at int")
    places = store(places.groupBy(key).agg(F.collect_set("at").alias("at")), "shared-places")

    windows = texts.join(places, key).select(*key, F.explode(_windows("text", "at")).alias("window"))
    windows = store(windows, "windows")
    firsts = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    firsts = store(firsts.select("window", "first"), "first-windows")
    later = windows.join(firsts, "window").where("id > first")
    return store(later.groupBy(key).agg(F.collect_set("window").alias("hashes")), "repeated-windows")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one space) of each document."""
    texts = documents.select("doc_id", *_document()).join(repeated_windows(documents), ["id", "text_no"], "left")
    return texts.select("doc_id", _kept("text", "hashes").alias("r")).select("doc_id", "r.*")
