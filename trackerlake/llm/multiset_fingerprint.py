"""Fingerprints of documents that do not depend on the order of their paragraphs.

Every paragraph is hashed to a wide vector, and the vectors are added lane by lane
modulo a power of two. The sum is the fingerprint. Most lanes hold plus and minus
ones that are hashed one sentence at a time. A paragraph is inserted by adding its vector and deleted by
subtracting it, so an edited document is fingerprinted from what changed alone.
Two documents with the same paragraphs in any order have equal fingerprints. The
squared distance of these lanes estimates how many sentences only one of
them has, which gives their likeness: 1 for equal documents, near 0 for unrelated.

Empty lines do not count. A null or empty text has the zero vector.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.llm.storage import share

LANES = 256
WIDE_LANES = 16  # of the whole paragraph, 32 bits each
ROWS_PER_RANGE = 50_000
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


def paragraph_sum(text: str) -> np.ndarray:
    """The sum of the vectors of all paragraphs, modulo 2**32 in each lane; the first WIDE_LANES are of whole paragraphs."""
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    wide = np.frombuffer(b"".join(hashlib.blake2b(line.encode()).digest() for line in lines), dtype="<u4")
    wide = wide.reshape(-1, WIDE_LANES).sum(axis=0, dtype=np.uint32)
    # Without white space around it, a sentence counts alike in the whole text and in a part that begins at its line.
    sentences = [s for s in map(str.strip, _SENTENCE_END.split(text)) if s]
    digests = b"".join(hashlib.blake2b(s.encode(), digest_size=LANES // 8).digest() for s in sentences)
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, LANES)
    return np.concatenate([wide, (2 * bits.sum(axis=0, dtype=np.int64) - len(sentences)).astype(np.uint32)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share, from 0 to 1, of sentences that two documents have in common."""
    squares = lambda v: float((v[WIDE_LANES:].view(np.int32).astype(np.float64) ** 2).sum())
    size = squares(a) + squares(b)
    return max(0.0, 1 - squares(a - b) / size) if size else 1.0


def packed(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text) where the next document has the next lower id; the last is followed by the first.

    Ids are dealt into ranges, and each range also gets the first document of
    the one after it, so no task sorts more than its own range. The driver
    holds one id for each range.
    """
    spark = documents.sparkSession
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    ids = documents.select(key.alias("id"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ids.count() // ROWS_PER_RANGE)
    dealt = ids.repartitionByRange(ranges, F.desc("id")).groupBy(F.spark_partition_id()).agg(F.max("id").alias("first"))
    firsts = share(spark, np.sort(np.array([row["first"] for row in dealt.collect()], dtype=np.int64)))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """The range of an id, and for the first id of a range also the range before, marked by its complement."""
        heads = firsts()
        at = np.searchsorted(heads, ids.to_numpy())
        before = (at + 1) % len(heads)
        return pd.Series([[a, ~b] if heads[a] == i else [a] for a, b, i in zip(at, before, ids, strict=True)])

    rows = documents.select("doc_id", key.alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.explode(places("id"))).withColumn("guest", F.col("place") < 0)
    rows = rows.withColumn("range", F.when(F.col("guest"), F.bitwise_not("place")).otherwise(F.col("place")))
    order = Window.partitionBy("range").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


RESULT = (
    T.StructType()
    .add("n_chars", "long")
    .add("edited_sha256", "string")
    .add("fingerprint", "string")
    .add("edited_fingerprint", "string")
    .add("near_edited", "double")
    .add("near_next", "double")
)


@F.pandas_udf(RESULT)
def _compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    known = ("", paragraph_sum(""))
    for batch in batches:
        rows = []
        for text, following in zip(*batch, strict=True):
            own = known[1] if known[0] == text else paragraph_sum(text)
            known = (following, paragraph_sum(following))  # the next row's own text, as a rule
            size = len(text)
            edited = text[: size - size // 2] + following[: size // 2]
            # Paragraphs before the edit stay; the others are taken out and their new form put in.
            start = text.rfind("\n", 0, size - size // 2) + 1
            changed = own - paragraph_sum(text[start:]) + paragraph_sum(edited[start:])
            digest = hashlib.sha256(edited.encode()).hexdigest()
            rows.append((size, digest, packed(own), packed(changed), likeness(own, changed), likeness(own, known[1])))
        yield pd.DataFrame(rows, columns=RESULT.names)


def edit_report(documents: DataFrame) -> DataFrame:
    """Fingerprint each (doc_id, text) before and after its second half is replaced by the start of the next document."""
    return with_next_text(documents).select("doc_id", _compare("text", "next_text").alias("r")).select("doc_id", "r.*")
