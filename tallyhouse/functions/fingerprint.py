"""Row fingerprints: the MD5 hash of a row's values serialized as a JSON array.

Fingerprints are persisted with staged rows, so the serialization format must never change. It
matches the output of Python's ``json.dumps``: ``["S\\u00e3o Paulo", 4, null]``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    encode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

from tallyhouse.schema import TableSpec

_PRINTABLE_PATTERN = r"^[ -~]*+\z"
# Control characters with single-letter JSON escapes, and the corresponding letters.
_SHORT_ESCAPED = "\b\f\n\r\t"
_SHORT_LETTERS = "bfnrt"


def fingerprint(items: Sequence[tuple[Column, bool]]) -> Column:
    """Hash values given as ``(value, is_string)`` pairs, with the flag false for numbers and null.

    Most rows need no escaping, so a single check over all string values selects a fast path.
    """
    quote = lit('"')
    backslash = lit("\\")
    null = lit("null")

    def serialize(escape_fn: Callable[[Column], Column]) -> Column:
        parts = (
            (
                concat(quote, escape_fn(value), quote)
                if is_string
                else value.cast("string")
            )
            for value, is_string in items
        )
        joined = concat_ws(", ", *(coalesce(part, null) for part in parts))
        return concat(lit("["), joined, lit("]"))

    all_text = concat_ws("", *(value for value, is_string in items if is_string))
    has_quote_or_backslash = all_text.contains(quote) | all_text.contains(backslash)
    is_json_safe = ~has_quote_or_backslash & all_text.rlike(_PRINTABLE_PATTERN)
    escaped = _escape_unprintable(
        serialize(lambda col: regexp_replace(col, r'["\\]', r"\\$0"))
    )
    return md5(when(is_json_safe, serialize(lambda col: col)).otherwise(escaped))


def row_fingerprint(spec: TableSpec) -> Column:
    """Compute the fingerprint of a table's typed data columns."""
    return fingerprint(
        [(F.col(field.name), field.type == "string") for field in spec.data_fields]
    )


def _escape_unprintable(json_text: Column) -> Column:
    def escape(segment: Column) -> Column:
        short_escape = concat(
            lit("\\"), translate(segment, _SHORT_ESCAPED, _SHORT_LETTERS)
        )
        utf16_units = lower(F.hex(encode(segment, "UTF-16BE")))
        return (
            when(F.ascii(segment).between(ord(" "), ord("~")), segment)
            .when(segment.isin(*_SHORT_ESCAPED), short_escape)
            .otherwise(regexp_replace(utf16_units, "....", r"\\u$0"))
        )

    segments = regexp_extract_all(json_text, lit("[ -~]++|[^ -~]"), 0)
    return array_join(transform(segments, escape), "")


def name_based_uuid(*parts: Column | str) -> Column:
    """Build a deterministic version 3 UUID from the values, so it is stable across task retries."""
    digest = md5(concat_ws("|", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
