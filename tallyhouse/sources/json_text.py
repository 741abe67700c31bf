"""Parse API payloads: JSON arrays of flat objects whose values are read as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures everything before the next number outside a string; group 2 captures the number.
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"0123456789-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def _parse(body: Column) -> Column:
    """Parse the body into its array of objects, followed by a sentinel if it was fully consumed.

    ``from_json`` normalizes numbers (``1.50`` becomes ``1.5``) and ignores text after the first
    value. Numbers are therefore quoted first, and the body is wrapped in an outer array that ends
    with a sentinel. The sentinel holds the body's checksum, so the body cannot spoof it.
    """
    wrapped = concat(
        lit("["),
        regexp_replace(body, _NEXT_NUMBER, '$1"$2"'),
        lit(',[{"end":"'),
        _checksum(body),
        lit('"}]]'),
    )
    return from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS)


def _checksum(body: Column) -> Column:
    return xxhash64(body).cast("string")


def with_parsed_objects(payloads: DataFrame) -> DataFrame:
    """Add ``objects`` (each ``body`` parsed as an array of maps) and an ``unreadable`` flag.

    A body that is not strictly an array of objects yields no records. It is flagged as unreadable
    unless it is null or empty, which is how the API signals that it has no data.
    """
    body, objects = col("body"), get("_parsed", 0)
    is_fully_parsed = get(get("_parsed", 1), 0)["end"] == _checksum(body)
    is_valid = is_fully_parsed & forall(objects, lambda record: record.isNotNull())
    return (
        payloads.withColumn("_parsed", _parse(body))
        .withColumn("objects", when(is_valid, objects))
        .withColumn(
            "unreadable", col("objects").isNull() & body.isNotNull() & (body != "")
        )
        .drop("_parsed")
    )


def parse_json_records(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per JSON object.

    Each row has the payload's columns except ``body``, a zero-based ``record_no`` and a ``record``
    map. A malformed payload yields one row with both null and its raw text in ``unreadable_body``.
    """
    passthrough_cols = [name for name in payloads.columns if name != "body"] + [
        "unreadable_body"
    ]
    return (
        with_parsed_objects(payloads)
        .withColumn("unreadable_body", when(col("unreadable"), col("body")))
        .select(
            *passthrough_cols, posexplode_outer("objects").alias("record_no", "record")
        )
        .filter(col("record_no").isNotNull() | col("unreadable_body").isNotNull())
    )
