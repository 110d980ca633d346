"""Fuzzy search for short licence notices in whole texts.

Words are runs of ASCII letters (in either case), ASCII digits and non-ASCII
characters. A notice of which ``errors`` characters may be missing, added or
changed is cut into ``errors + 1`` parts: one of them must then stand unchanged
in any match. The parts are searched as exact seeds, and only the text around a
seed goes to the ``regex`` library, which finds the best match within the
allowed errors. Seeds also locate the exact places of the base phrases.

A null or empty text has no words, no matches and score 0.
"""

from __future__ import annotations

from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base phrases and their labels; every exact place of them counts.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Wording of common notices and their labels, searched with errors.
NOTICES = {
    **BASE_PHRASES,
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "free software foundation either version": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc",
    "licensed under cc by": "cc",
    "all rights reserved": "reserved",
}
CHARS_PER_ERROR = 10
EXACT_BELOW = 5

# Bytes of words: ASCII letters in lower case, digits and non-ASCII; all others become spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCHES = "array<struct<label string, base boolean, word bigint, start bigint, end bigint, likeness double>>"


class Notice(NamedTuple):
    phrase: bytes
    label: str
    seeds: list[tuple[int, bytes]]
    fuzzy: regex.Pattern


def _notice(phrase: str, label: str) -> Notice:
    errors = max(1, len(phrase) // CHARS_PER_ERROR)
    cuts = [round(i * len(phrase) / (errors + 1)) for i in range(errors + 2)]
    seeds = [(a, phrase[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]
    # A short first word is another word with an error in it, so it must stand as it is.
    first = phrase.split()[0] if len(phrase.split()[0]) < EXACT_BELOW else ""
    pattern = rf"(?be)(?<= ){first}(?:{phrase[len(first):]}){{e<={errors}}}(?= )".encode()
    return Notice(phrase.encode(), label, seeds, regex.compile(pattern))


_NOTICES = [_notice(phrase, label) for phrase, label in NOTICES.items()]


def _places(words: bytes, notice: Notice) -> dict[tuple[int, int], int]:
    """Errors of each match by its (start, end) in the words joined by single spaces."""
    size, reach = len(notice.phrase), len(notice.seeds)
    starts = set()
    for offset, seed in notice.seeds:
        at = words.find(seed)
        while at >= 0:
            starts.add(at - offset)
            at = words.find(seed, at + 1)
    places = {}
    for start in starts:
        if start > 0 and words[start - 1 : start + size + 1] == b" %b " % notice.phrase:
            places[start, start + size] = 0
        elif match := notice.fuzzy.search(words, max(0, start - reach), start + size + reach):
            places[match.span()] = sum(match.fuzzy_counts)
    return places


def _scan(text: str | None) -> tuple[int, list[tuple]]:
    found = (text or "").encode().translate(_WORD_BYTES).split()
    words = b" %b " % b" ".join(found)
    places = [
        (notice, words.count(b" ", 0, start) - 1, words.count(b" ", 0, end), errors)
        for notice in _NOTICES
        for (start, end), errors in _places(words, notice).items()
    ]
    spans = [m.span() for m in _WORD.finditer(text)] if places else []
    return len(found), sorted(
        (
            notice.label,
            errors == 0 and notice.phrase.decode() in BASE_PHRASES,
            first,
            spans[first][0],
            spans[after - 1][1],
            1 - errors / len(notice.phrase),
        )
        for notice, first, after, errors in places
    )


def find_notices(text: Column) -> Column:
    """``n_words`` of a text and its ``matches``: label, whether it is an exact base phrase, first
    word (from 0), start and end in code points (end exclusive), and likeness (1 for an exact match)."""
    return F.udf(_scan, f"n_words bigint, matches {MATCHES}")(text)


def notice_report(texts: DataFrame) -> DataFrame:
    """One row for each (doc_id, text): word count, base places and labels, all labels, best likeness."""
    base = F.filter("matches", lambda m: m["base"])
    words = F.transform(base, lambda m: m["word"])
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return (
        texts.select("doc_id", find_notices(F.col("text")).alias("found"))
        .select("doc_id", "found.n_words", "found.matches")
        .select(
            "doc_id",
            "n_words",
            F.size(base).cast("long").alias("n_base"),
            F.array_min(words).alias("first_word"),
            F.array_max(words).alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.col("matches")).alias("labels"),
            F.coalesce(F.array_max(F.transform("matches", lambda m: m["likeness"])), F.lit(0.0)).alias("score"),
            "matches",
        )
    )
