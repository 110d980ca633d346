"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language. A word
not seen is looked up by its character n-grams, longest first; the first length
at which any n-gram is known scores the word by their mean log frequency. The
word scores of a text add up, and its language is the one with the highest sum.

Training uses at most ``per_language`` documents of each language, and the model keeps
an equal share of ``table_rows`` words and n-grams for each, the most frequent ones,
so that it fits every task at any corpus size and rare languages keep their words. Prediction reads whole texts. A null text or one without a letter
is ``und`` with score 0; so is every text when there was nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackerlake.llm.storage import share, store

UNKNOWN = "und"
LONGEST_GRAM = 5
SMOOTHING = 0.5
MEMO_WORDS = 300_000
LEAST_ROWS, MOST_CELLS = 50, 40_000_000
_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies by language of words and of n-grams."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages, self.words, self.grams = languages, words, grams

    def word(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            grams = (padded[i : i + size] for i in range(len(padded) - size + 1))
            if known := [g for g in map(self.grams.get, grams) if g is not None]:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)


class WordScores(dict):
    """Row of each word in a matrix of scores, filled as words are met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.matrix = np.zeros((1024, len(model.languages)), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        self.matrix[row] = self.model.word(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        found = _WORD.findall((text or "").lower())
        words = [w for w in found if w.isalpha()]
        if len(words) < len(found):  # signs such as a raised two stand in words too
            letters = ("".join(c if c.isalpha() else " " for c in w) for w in found if not w.isalpha())
            words += " ".join(letters).split()
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self) > MEMO_WORDS:
            self.clear()
        rows = [self[w] for w in words]
        total = self.matrix[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], table_rows: int) -> dict[str, np.ndarray]:
    # The table has a column for each language too, so a share falls with the square of their number.
    share_of_one = max(LEAST_ROWS, min(table_rows // len(languages), MOST_CELLS // len(languages) ** 2))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= share_of_one).select("lang", key, "n").toPandas()
    if top.empty:
        return {}
    codes, keys = pd.factorize(top[key])
    table = np.full((len(keys), len(languages)), SMOOTHING)
    np.add.at(table, (codes, top["lang"].map({x: i for i, x in enumerate(languages)})), top["n"].to_numpy(float))
    logs = np.log(table / table.sum(axis=0)).astype(np.float32)
    return dict(zip(keys, logs, strict=True))


def learn(
    labelled: DataFrame, per_language: int = 2000, table_rows: int = 200_000, seed: int = 1
) -> LanguageModel:
    """Learn from rows of (text, lang); rows without either are left out."""
    labelled = labelled.select("text", "lang").dropna()
    sizes = labelled.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in sizes)
    if not languages:
        return LanguageModel([], {}, {})
    shares = {row["lang"]: min(1.0, per_language / row["count"]) for row in sizes}
    words = store(
        labelled.sampleBy("lang", shares, seed)
        .select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n")),
        "language-words",
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(padded))),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.length(padded) - size + 1), lambda at: F.substring(padded, at, size)
            ),
        )
    )
    gram_counts = (
        words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    return LanguageModel(
        languages,
        _log_frequencies(words, "word", languages, table_rows),
        _log_frequencies(gram_counts, "gram", languages, table_rows),
    )


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The language of a text and the model's probability for it: ``lang`` and ``score``."""
    shared = share(spark, model)

    @F.pandas_udf("lang string, score double")
    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared())
        for texts in batches:
            yield pd.DataFrame(map(scores.predict, texts), columns=["lang", "score"])

    return predictions(text)
