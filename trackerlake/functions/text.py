"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(title: Column | str) -> Column:
    """Trim, fold every run of space, tab, CR or LF into one space, lower-case.

    Used to find candidate duplicate reports; no other folding is applied.
    """
    col = F.col(title) if isinstance(title, str) else title
    collapsed = F.regexp_replace(col, "[ \\t\\r\\n]+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | \z", ""))


def label_category(label: Column | str, sep: str = ":") -> Column:
    """The text before the first ``sep`` of a label, or ``other`` without one."""
    col = F.col(label) if isinstance(label, str) else label
    return F.when(F.instr(col, sep) > 0, F.substring_index(col, sep, 1)).otherwise(F.lit("other"))
