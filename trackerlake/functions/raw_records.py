"""Flattening of raw issue records held as VARIANT values.

A landed page is parsed once into a VARIANT array; each element is cast to a
struct of VARIANT fields in one pass. VARIANT keeps what plain ``from_json``
loses: an absent key is a SQL NULL, a JSON ``null`` is a VARIANT null, and the
JSON type of every value can be tested, so a number is never mistaken for a
string and ``{}`` is told apart from a missing object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackerlake.schemas import ISSUE_COLUMNS

# The raw keys the flattening reads; every other key is ignored.
RAW_KEYS = [
    "id", "number", "title", "state", "created_at", "closed_at", "updated_at",
    "user", "assignees", "labels", "comments", "milestone", "pull_request", "body",
]
RAW_RECORD_TYPE = "struct<" + ",".join(f"`{k}`:variant" for k in RAW_KEYS) + ">"

# ISO-8601 instants with a zone: 'Z' or +hh:mm / -hh:mm, optional fraction.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a raw element is set apart, in the order they are tested.
REJECT_REASONS = ("not_object", "bad_labels", "bad_assignees", "bad_comments", "bad_timestamp")


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def parse_page(payload: Column | str) -> Column:
    """The elements of a page as ``array<variant>``; NULL when the page is not a JSON array.

    The parser stops at the end of the first value, so text after a page's array
    would pass. The page is therefore parsed as the first of two elements, and the
    second, a hash of the page that its text cannot contain, must follow at once.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    mark = F.xxhash64(col)
    both = F.try_parse_json(F.concat(F.lit("["), col, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(both, "$[1]", "bigint") == mark
    return F.when(whole, F.try_variant_get(both, "$[0]", "array<variant>"))


def as_record(element: Column | str) -> Column:
    """The element as a struct of raw fields; NULL unless it is a JSON object."""
    col = F.col(element) if isinstance(element, str) else element
    return F.try_variant_get(col, "$", RAW_RECORD_TYPE)


def is_set(v: Column) -> Column:
    """The key is present and its value is not JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def json_type(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' for a VARIANT value."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _timestamp(v: Column) -> Column:
    text = _get(v, "$", "string")
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def _bad_timestamp(v: Column) -> Column:
    return is_set(v) & _timestamp(v).isNull()


def _entries(v: Column) -> Column:
    return _get(v, "$", "array<variant>")


def _entry_is_null(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def _bad_entries(v: Column) -> Column:
    """A list that is not an array, or holds an entry that is neither null nor an object."""
    arr = _entries(v)
    return is_set(v) & (
        arr.isNull() | F.exists(arr, lambda x: ~_entry_is_null(x) & ~is_object(x))
    )


def _names(v: Column, field: str) -> Column:
    """Each object entry's ``field`` in order, repeats kept, null or empty names dropped."""
    arr = _entries(v)
    names = F.transform(
        F.filter(arr, lambda x: ~_entry_is_null(x)),
        lambda x: F.try_variant_get(x, f"$.{field}", "string"),
    )
    return F.coalesce(F.filter(names, lambda n: n.isNotNull() & (n != "")), F.array().cast("array<string>"))


def _bad_comments(v: Column) -> Column:
    integral = F.schema_of_variant(v).isin(*INTEGER_VARIANT_TYPES) & _get(v, "$", "int").isNotNull()
    return is_set(v) & ~integral


def reject_reason(rec: Column) -> Column:
    """The first reason that rejects a raw element, NULL when it is accepted."""
    return (
        F.when(rec.isNull(), F.lit("not_object"))
        .when(_bad_entries(rec["labels"]), F.lit("bad_labels"))
        .when(_bad_entries(rec["assignees"]), F.lit("bad_assignees"))
        .when(_bad_comments(rec["comments"]), F.lit("bad_comments"))
        .when(
            _bad_timestamp(rec["created_at"]) | _bad_timestamp(rec["updated_at"]) | _bad_timestamp(rec["closed_at"]),
            F.lit("bad_timestamp"),
        )
    )


def _pull_request(v: Column) -> Column:
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    empty_object = as_map.isNotNull() & (F.size(as_map) == 0)
    return F.when(
        is_set(v) & ~empty_object,
        F.struct(*[_get(v, f"$.{k}", "string").alias(k) for k in ("url", "html_url", "diff_url", "patch_url")]),
    )


def updated_at(rec: Column) -> Column:
    """When an accepted raw record was last updated."""
    return _timestamp(rec["updated_at"])


def flatten(rec: Column) -> list[Column]:
    """The fourteen issue columns of an accepted raw record, in table order."""
    comments = rec["comments"]
    cols = {
        "id": _get(rec["id"], "$", "bigint"),
        "number": _get(rec["number"], "$", "int"),
        "title": _get(rec["title"], "$", "string"),
        "state": _get(rec["state"], "$", "string"),
        "created_at": _timestamp(rec["created_at"]),
        "closed_at": _timestamp(rec["closed_at"]),
        "updated_at": _timestamp(rec["updated_at"]),
        "user_login": _get(rec["user"], "$.login", "string"),
        "assignees": _names(rec["assignees"], "login"),
        "labels": _names(rec["labels"], "name"),
        "comments": F.when(comments.isNull(), F.lit(0)).otherwise(_get(comments, "$", "int")),
        "milestone_title": _get(rec["milestone"], "$.title", "string"),
        "pull_request": _pull_request(rec["pull_request"]),
        "body": _get(rec["body"], "$", "string"),
    }
    return [cols[name].alias(name) for name in ISSUE_COLUMNS]
