"""Convert raw feed records into typed, fingerprinted rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    substring,
    to_json,
    when,
)

from tallyhouse.functions.fingerprint import fingerprint, row_fingerprint
from tallyhouse.functions.numbers import parse_decimal, finite_double, is_null_marker
from tallyhouse.functions.text import matching_column_names
from tallyhouse.ingest.feeds import POSITION_COLUMNS, Feed, LoadRules
from tallyhouse.schema import Field, TableSpec


def clean_value(raw_value: Column, field: Field, rules: LoadRules) -> Column:
    """Convert a raw value to the field's type. Unparseable numbers become null."""
    if field.type == "string":
        return substring(raw_value, 1, field.width) if rules.cut_text else raw_value
    if field.type == "int":
        return rules.read_integer(raw_value)
    if field.type == "double":
        return finite_double(raw_value)
    if field.type.startswith("decimal"):
        return parse_decimal(raw_value, field.type)
    raise ValueError(f"feeds cannot deliver {field.name} as {field.type}")


def is_cast_failure(
    raw_value: Column, parsed_value: Column, rules: LoadRules
) -> Column:
    """Check whether a non-null numeric input parsed to null, excluding allowed null markers."""
    parsed_to_null = parsed_value.isNull() & raw_value.isNotNull()
    return (
        parsed_to_null & ~is_null_marker(raw_value)
        if rules.blank_is_null
        else parsed_to_null
    )


def clean_records(raw_df: DataFrame, feed: Feed, channel: str) -> DataFrame:
    """Clean and validate one channel's raw records, row by row and without a shuffle.

    The result contains the position columns, the typed data columns and their ``md5_hash``, plus:

    * ``failed_columns``: the columns that failed validation, marking the record as ``rejected``;
    * ``cut_columns``: the columns whose values were truncated;
    * ``raw_key``: the unparsed key values;
    * ``original``: the raw text, if the record was rejected or truncated.
    """
    spec, rules = feed.staging, feed.rules[channel]
    metadata_columns = [*POSITION_COLUMNS, "channel", "dv_load_timestamp"]
    typed_df = raw_df.select(
        *metadata_columns,
        "sent_text",
        "sent_object",
        struct(*spec.data_columns).alias("raw"),
        *(
            clean_value(col(field.name), field, rules).alias(field.name)
            for field in spec.data_fields
        ),
    )

    is_record = col("record_no").isNotNull()
    failed = {
        field.name: is_record & _fails_validation(field, spec, rules)
        for field in spec.data_fields
    }
    truncatable_fields = [
        field for field in spec.data_fields if field.width and rules.cut_text
    ]
    truncated = {field.name: _exceeds_width(field) for field in truncatable_fields}
    validated_df = typed_df.withColumns(
        {
            "failed_columns": matching_column_names(failed),
            "cut_columns": matching_column_names(truncated),
        }
    )

    is_rejected = (size("failed_columns") > 0) | ~is_record
    raw_key_columns = [] if feed.keyless else [_raw_column(name) for name in spec.key]
    raw_text = coalesce("sent_text", to_json("sent_object"))
    return validated_df.select(
        *metadata_columns,
        *spec.data_columns,
        _record_hash(feed).alias("md5_hash"),
        "failed_columns",
        "cut_columns",
        is_rejected.alias("rejected"),
        array(*raw_key_columns).cast("array<string>").alias("raw_key"),
        when(is_rejected | (size("cut_columns") > 0), raw_text).alias("original"),
    )


def _raw_column(col_name: str) -> Column:
    return col(f"raw.{col_name}")


def _exceeds_width(field: Field) -> Column:
    return length(_raw_column(field.name)) > field.width


def _fails_validation(field: Field, spec: TableSpec, rules: LoadRules) -> Column:
    value = col(field.name)
    if field.type == "string":
        is_invalid = lit(False) if rules.cut_text else _exceeds_width(field)
    else:
        is_invalid = is_cast_failure(_raw_column(field.name), value, rules)
    return is_invalid | value.isNull() if field.name in spec.key else is_invalid


def _record_hash(feed: Feed) -> Column:
    if not feed.keyless:
        return row_fingerprint(feed.staging)
    # Hash session events on their raw values, with a leading null for the id assigned later.
    raw_values = [(_raw_column(name), True) for name in feed.staging.data_columns]
    return fingerprint([(lit(None), False), *raw_values])
