"""Deduplicate WARC payloads by replacing duplicate responses with revisit records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.frames import Workspace, unwrap_rows, wrap_rows
from tallyhouse.llm.warc_files import (
    HTTP_RESPONSE,
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    WARCINFO,
    read_archives,
    write_archives,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

# WARC 1.1 revisit profile for a payload that is identical to one already stored.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32hex alphabet produced by conv(), and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_KEY = ["record_type", "record_id", "payload_digest"]


def build_response_records(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one response record per row, with the full UTF-8 encoded HTML as its payload.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null ID
    stays null. Other columns are ignored. Records are dated ``fetched_at``, which defaults to now.
    """
    fetched_at_utc = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    url = nullif(make_valid_utf8(url_column), lit(""))
    records = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        coalesce(url, lit("about:blank")).alias("url"),
        coalesce(html_column, lit("")).cast("binary").alias("payload"),
        lit(f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
    ).withColumn("payload_digest", _labelled_digest(col("payload")))
    derived_columns = {
        "record_type": lit(RESPONSE),
        "record_id": _record_id("page_id", "url", "date", "payload_digest"),
        "content_type": lit(HTTP_RESPONSE),
        "http_head": format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast(
            "binary"
        ),
    }
    missing_columns = set(RECORD_SCHEMA.names) - {*records.columns, *derived_columns}
    derived_columns |= {
        name: lit(None).cast(from_arrow_type(RECORD_SCHEMA.field(name).type))
        for name in missing_columns
    }
    return records.withColumns(derived_columns).select(*RECORD_SCHEMA.names)


def deduplicate_records(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep the first response for each payload and convert its duplicates to revisit records.

    Responses are ordered by date and page ID (nulls last), then by record ID. A revisit keeps its
    page ID, URL, date, HTTP header, other fields and record ID, which request and metadata records
    reference. Exact duplicate rows also yield a single response, and all but one get new IDs.
    Existing revisits are redirected to the first response, so none references a record whose
    payload was removed. Payloads smaller than ``min_payload_bytes`` and other record types pass
    through unchanged. Extra columns are dropped, and empty input produces empty output.

    Only headers are shuffled by digest, and map-side aggregation limits skew from hot payloads.
    """
    records = records.select(*RECORD_SCHEMA.names)
    duplicates = _find_duplicate_captures(records, min_payload_bytes)
    duplicate_keys = duplicates.groupBy(*_RECORD_KEY).agg(F.min("serial").alias("heir"))
    current_id = col("record_id")
    new_id = _record_id("record_id", "serial")
    shares_original_id = current_id == col("first.record_id")
    keeps_id = (col("serial") == col("heir")) & ~shares_original_id
    revisits = join_lookup(duplicates, duplicate_keys, _RECORD_KEY).withColumns(
        {
            "record_type": lit(REVISIT),
            "record_id": when(keeps_id, current_id).otherwise(new_id),
            "profile": coalesce("profile", lit(IDENTICAL_PAYLOAD_PROFILE)),
            "refers_to_id": col("first.record_id"),
            "refers_to_url": col("first.url"),
            "refers_to_date": col("first.date"),
            "payload": lit(b""),
        }
    )
    unchanged_records = join_lookup(records, duplicate_keys, _RECORD_KEY, "left_anti")
    # The anti join also drops an original that shares its key with a duplicate; restore one copy.
    keys_to_restore = duplicates.where(shares_original_id).select(*_RECORD_KEY)
    if not keys_to_restore.isEmpty():
        restored_records = join_lookup(
            records, keys_to_restore.distinct(), _RECORD_KEY, "left_semi"
        )
        unchanged_records = unchanged_records.unionByName(
            restored_records.dropDuplicates(_RECORD_KEY)
        )
    return unchanged_records.select(*RECORD_SCHEMA.names).union(
        revisits.select(*RECORD_SCHEMA.names)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add or replace the ``original`` column with the response that each revisit duplicates.

    The column is a struct of all input columns, so omit ``payload`` unless you need it restored.
    Revisits are joined on payload digest to the first matching response, using the same ordering as
    :func:`deduplicate_records`. The column is null for unmatched revisits and other record types.
    """
    is_response, is_revisit = (
        col("record_type") == record_type for record_type in (RESPONSE, REVISIT)
    )
    digest = col("payload_digest")
    responses = wrap_rows(
        records.where(is_response), digest=digest, precedence=_capture_sort_key()
    )
    originals = responses.groupBy("digest").agg(
        min_by("row", "precedence").alias("original")
    )
    revisits = join_lookup(
        wrap_rows(records.where(is_revisit), digest=digest), originals, "digest"
    )
    non_revisits = wrap_rows(records.where(~is_revisit.eqNullSafe(True)))
    resolved = revisits.unionByName(non_revisits, allowMissingColumns=True)
    return unwrap_rows(resolved, {"original": col("original")})


def deduplicate_archives(
    spark: SparkSession, input_path: str, output_dir: str, min_payload_bytes: int = 0
) -> None:
    """Rewrite the archives under ``input_path`` to a new directory, deduplicating their payloads.

    All header fields are preserved except those that describe the source files.
    """
    records = read_archives(spark, input_path).where(
        ~col("record_type").eqNullSafe(WARCINFO)
    )
    write_archives(deduplicate_records(records, min_payload_bytes), output_dir)


def _find_duplicate_captures(records: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the headers of duplicate captures, each with its original response in ``first``."""
    payload_size = coalesce(length("payload"), lit(0))
    is_eligible = (col("record_type") == RESPONSE) & (payload_size >= min_payload_bytes)
    headers = records.select("*", is_eligible.alias("may_revisit")).drop("payload")
    headers = headers.withColumn("serial", monotonically_increasing_id())
    with Workspace(records.sparkSession) as workspace:
        headers = workspace.materialize(headers).dropna(subset=_RECORD_KEY)
        responses = headers.where("may_revisit")
        captures = headers.where(col("may_revisit") | (col("record_type") == REVISIT))
        first_response = min_by(
            struct("serial", "record_id", "url", "date"), _capture_sort_key("serial")
        )
        originals = responses.groupBy("payload_digest").agg(
            first_response.alias("first"), count("*").alias("stored")
        )
        duplicates = join_lookup(
            captures, originals.where(col("stored") > 1), "payload_digest", "inner"
        )
        return materialize(duplicates.where(col("serial") != col("first.serial")))


def _capture_sort_key(*tie_breakers: str) -> Column:
    nulls_last = (
        key for name in ("date", "page_id") for key in (isnull(name), col(name))
    )
    return struct(*nulls_last, "record_id", *tie_breakers)


def _labelled_digest(payload: Column) -> Column:
    """Return ``sha1:<base32 digest>``, converting every 10 hex digits to 8 base32 digits."""
    hex_chunks = (substring(sha1(payload), start, 10) for start in range(1, 41, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return concat(lit("sha1:"), translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS))


def _record_id(*columns: str) -> Column:
    """Derive a name-based UUID from the columns, so that IDs are stable across task retries."""
    hex_digest = md5(to_json(struct(*columns)))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
