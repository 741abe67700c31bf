"""Definitions of the eight feeds and their per-channel load rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tallyhouse import schema
from tallyhouse.functions.numbers import (
    rounded_integer,
    truncated_integer,
    whole_integer,
)
from tallyhouse.schema import Field, TableSpec, make_fields, text
from tallyhouse.sources.inbox import CSV, JSON

# Columns that uniquely identify a record and define its order across pending loads.
POSITION_COLUMNS = ("load_id", "source_id", "record_no")


@dataclass(frozen=True)
class LoadRules:
    """Rules for cleaning records and handling duplicate keys and changed rows.

    Attributes:
        read_integer: parser for integer values; an unparseable value rejects the record.
        blank_is_null: treat a blank or ``NULL`` in a numeric column as null instead of an error.
        cut_text: truncate strings that exceed the column width instead of rejecting the record.
        archive_changes: archive a changed version of a staged row instead of failing the load.
        keep_first: keep the first record for a duplicate key within a load instead of failing it.
    """

    read_integer: Callable[[Column], Column] = whole_integer
    blank_is_null: bool = False
    cut_text: bool = False
    archive_changes: bool = False
    keep_first: bool = True


STRICT_FILE_RULES = LoadRules()
LENIENT_FILE_RULES = LoadRules(
    truncated_integer, blank_is_null=True, archive_changes=True
)
TRUNCATING_FILE_RULES = LoadRules(
    truncated_integer, blank_is_null=True, cut_text=True, archive_changes=True
)
API_RESPONSE_RULES = LoadRules(rounded_integer, keep_first=False)


@dataclass(frozen=True)
class Feed:
    """A feed's staging table and the load rules for each of its input channels."""

    name: str
    staging: TableSpec
    rules: Mapping[str, LoadRules]

    @property
    def keyless(self) -> bool:
        """Whether records have no natural key and are assigned a surrogate key at load time."""
        return schema.EVENT_ID in self.staging.fields

    @property
    def archive(self) -> TableSpec:
        return schema.get_archive_spec(self.staging)

    @property
    def record_log(self) -> TableSpec:
        """Audit log of every ingested record, with its route and validation results.

        The first record per key in a load also stores ``held_hash``, the key's hash in staging at
        load time.
        """
        fields = (
            *_POSITION_FIELDS,
            text("route"),
            *self.staging.fields,
            *_VALIDATION_FIELDS,
        )
        return TableSpec(
            f"{self.staging.name}_record_log",
            (*fields, text("held_hash")),
            POSITION_COLUMNS,
        )

    @property
    def retry_log(self) -> TableSpec:
        """Audit log of records retried from failed loads, with the route assigned on retry."""
        return replace(self.record_log, name=f"{self.staging.name}_retry_log")

    @property
    def quarantine(self) -> TableSpec:
        """Rejected records, unparseable payloads and records excluded on retry, with their text."""
        fields = (*_POSITION_FIELDS, text("route"), *_VALIDATION_FIELDS)
        return TableSpec(f"{self.staging.name}_quarantine", fields, POSITION_COLUMNS)


_POSITION_FIELDS = (
    *make_fields("bigint", "load_id", "source_id"),
    Field("record_no", "int"),
    text("channel"),
)
_VALIDATION_FIELDS = (
    *make_fields("array<string>", "failed_columns", "cut_columns"),
    text("original"),
)

USERS = Feed(
    "users", schema.STAGE_USERS, {CSV: STRICT_FILE_RULES, JSON: API_RESPONSE_RULES}
)
SELLERS = Feed(
    "sellers", schema.STAGE_SELLERS, {CSV: STRICT_FILE_RULES, JSON: API_RESPONSE_RULES}
)
PRODUCTS = Feed(
    "products",
    schema.STAGE_PRODUCTS,
    {CSV: LENIENT_FILE_RULES, JSON: API_RESPONSE_RULES},
)
ORDERS = Feed(
    "orders",
    schema.STAGE_ORDERS,
    {CSV: TRUNCATING_FILE_RULES, JSON: API_RESPONSE_RULES},
)
ORDER_ITEMS = Feed(
    "order_items",
    schema.STAGE_ORDER_ITEMS,
    {CSV: TRUNCATING_FILE_RULES, JSON: API_RESPONSE_RULES},
)
PAYMENTS = Feed(
    "payments",
    schema.STAGE_PAYMENTS,
    {CSV: LENIENT_FILE_RULES, JSON: API_RESPONSE_RULES},
)
FEEDBACK = Feed(
    "feedback",
    schema.STAGE_FEEDBACK,
    {CSV: STRICT_FILE_RULES, JSON: API_RESPONSE_RULES},
)
SESSIONS = Feed("sessions", schema.STAGE_SESSIONS, {CSV: STRICT_FILE_RULES})

KEYED_FEEDS = (USERS, SELLERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
FEEDS = {feed.name: feed for feed in (*KEYED_FEEDS, SESSIONS)}
