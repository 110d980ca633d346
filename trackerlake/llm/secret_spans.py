"""Secrets in whole texts: known forms, and strings whose entropy is too high for writing.

Three forms are found by pattern: a value assigned to a name such as
``password``, a cloud access key, and a long run of hex digits. Any other long
string without white space is a candidate. A window slides over it, and the
Shannon entropy of the window's characters is kept up to date from their counts
as one character enters and one leaves. Each character class has its own window
and limit, since hex digits carry at most 4 bits, letters of one case with
digits about 5, and base64 characters 6.
Candidates that match the allow list (links, file paths, mail addresses) and
those that touch a span found by pattern are left out.

A null or empty text has no spans.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Forms found by pattern: group, shortest length of that group. Case counts except where stated.
FORMS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
ENTROPY = "entropy"
KINDS = [*FORMS, ENTROPY]


class CharacterClass(NamedTuple):
    """Runs of a class, what each must contain, the window's length and the entropy (bits a character) a secret exceeds."""

    runs: re.Pattern
    contains: tuple[re.Pattern, ...]
    window: int
    limit: float


_UPPER, _LOWER, _DIGIT, _LETTER = (re.compile(x) for x in ("[A-Z]", "[a-z]", "[0-9]", "[A-Za-z]"))
CLASSES = [
    CharacterClass(re.compile(r"[0-9A-Fa-f]{24,}"), (_DIGIT, _LETTER), 24, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"), (_DIGIT, _UPPER, _LOWER), 20, 3.7),
    CharacterClass(re.compile(r"(?<![a-z0-9])[a-z0-9]{20,}|(?<![A-Z0-9])[A-Z0-9]{20,}"), (_DIGIT, _LETTER), 20, 3.4),
]
ALLOWED = re.compile(r"www\.|@|^[.~]|example|(.)\1{7}", re.IGNORECASE | re.ASCII)
# Base64 has slashes too, so a path is known by its parts: all are words, short numbers or single letters. Repeats
# never give back what they took, and a part's kind is settled by its first characters, so a path is read once.
PATH = re.compile(
    r"(?=[^/]*/)(?:[/._-]|(?:[A-Z][a-z]++|[a-z]{2,}+)[0-9]{0,4}+(?![0-9])|[A-Z]{2,}+[0-9]{0,4}+(?![A-Za-z0-9])"
    r"|(?<![A-Za-z0-9])(?:[A-Za-z]?[0-9]{1,4}+|[A-Za-z])(?![A-Za-z0-9]))++"
)
_CANDIDATE = re.compile(r"[^\s\"'`,;:()<>\[\]{}|]{20,}")


def peak_entropy(string: str, window: int) -> float:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row."""
    term = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total = peak = 0.0
    for i, char in enumerate(string):
        n = counts[char] = counts.get(char, 0) + 1
        total += term[n] - term[n - 1]
        if i >= window:
            left = string[i - window]
            n = counts[left] = counts[left] - 1
            total -= term[n + 1] - term[n]
        if i >= window - 1:
            peak = max(peak, math.log2(window) - total / window)
    return peak


def _spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = bytearray(len(text))
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    for candidate in _CANDIDATE.finditer(text):
        link = text.startswith("://", candidate.start() - 1) if candidate.start() else False
        if link or ALLOWED.search(candidate[0]) or PATH.fullmatch(candidate[0]):
            continue
        for runs, contains, window, limit in CLASSES:
            for m in runs.finditer(text, *candidate.span()):
                start, end = m.span()
                if 1 in taken[start:end] or not all(x.search(m[0]) for x in contains):
                    continue
                if peak_entropy(m[0], window) > limit:
                    spans.append((ENTROPY, start, end))
                    taken[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column) -> Column:
    """The secrets of a text by start: kind, start and end in code points (end exclusive)."""
    return F.udf(_spans, "array<struct<kind string, start bigint, end bigint>>")(text)


def redact_secrets(text: Column, mark: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mark``; texts without secrets stay as they are."""

    def redact(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, end in _spans(text):
            if end > at:
                out += [text[at:start], mark if start >= at else ""]
                at = end
        return "".join(out) + text[at:] if out else text

    return F.udf(redact, "string")(text)


def secret_report(texts: DataFrame) -> DataFrame:
    """One row for each (doc_id, text): secrets of each form, a digest of their spans, and all spans."""
    of = lambda kinds: F.filter("found", lambda s: s["kind"].isin(kinds))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return texts.select("doc_id", find_secrets(F.col("text")).alias("found")).select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(joined(of(list(FORMS))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
