"""Loads pending staging, and their records as raw strings."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, get, lit, when

from tallyhouse.schema import CSV_LINES, FEED_LOADS, JSON_PAYLOADS
from tallyhouse.sources.csv_text import parse_csv_records
from tallyhouse.sources.json_text import parse_json_records
from tallyhouse.sources.tables import Tables

CSV, JSON = "csv", "json"
CHANNELS = (CSV, JSON)
_LOAD_COLUMNS = ("load_id", "feed", "channel", "dv_load_timestamp")


def generate_load_timestamps(now: datetime | None = None) -> Iterator[str]:
    """Generate timestamps one microsecond apart, starting at ``now`` (default: current UTC time).

    Timestamps must be unique because the archive is keyed by load timestamp.
    """
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    return (
        (now + timedelta(microseconds=n)).isoformat(timespec="microseconds")
        for n in count()
    )


@dataclass(frozen=True)
class Inbox:
    """Pending loads and their content, sourced from tables, files or a stream.

    Attributes:
        loads: ``load_id``, ``feed``, ``channel`` and ``dv_load_timestamp``.
        headers: the same columns plus ``header_line``. One row per CSV load, or per ``file`` if
            each file has its own header.
        lines: ``load_id``, ``line_id`` and ``line_text``, plus ``file`` if the headers have it.
            Lines read from files also have ``is_broken``, which flags malformed quoting.
        payloads: ``load_id``, ``payload_id`` and ``body``.
        is_listed: whether the loads were filtered by a list of IDs, which bounds their count.
    """

    loads: DataFrame
    headers: DataFrame | None = None
    lines: DataFrame | None = None
    payloads: DataFrame | None = None
    is_listed: bool = False

    @classmethod
    def from_tables(cls, tables: Tables, channels: Sequence[str] = CHANNELS) -> "Inbox":
        """Read the pending loads for the given channels from a data directory."""
        loads = tables.read(FEED_LOADS).filter(col("channel").isin(*channels))
        return cls(
            loads=loads.drop("header_line"),
            headers=loads.filter(col("channel") == CSV),
            lines=tables.read(CSV_LINES) if CSV in channels else None,
            payloads=tables.read(JSON_PAYLOADS) if JSON in channels else None,
        )

    def of_feeds(self, *feeds: str) -> "Inbox":
        return self._where(col("feed").isin(*feeds), "loads", "headers")

    def of_loads(self, load_ids: Sequence[int]) -> "Inbox":
        """Filter to the given loads, with a predicate that is pushed down to the content scans."""
        predicate = col("load_id").isin(*load_ids)
        return replace(
            self._where(predicate, "loads", "headers", "lines", "payloads"),
            is_listed=True,
        )

    def _where(self, condition: Column, *attr_names: str) -> "Inbox":
        named_dfs = ((name, getattr(self, name)) for name in attr_names)
        filtered_dfs = {
            name: df.filter(condition) for name, df in named_dfs if df is not None
        }
        return replace(self, **filtered_dfs)

    def _to_join(self, metadata_df: DataFrame) -> DataFrame:
        """Broadcast per-load metadata if the loads were filtered by a list of IDs.

        Otherwise, and for per-file metadata, Spark chooses the join strategy by size.
        """
        is_bounded = self.is_listed and "file" not in metadata_df.columns
        return broadcast(metadata_df) if is_bounded else metadata_df

    def json_payloads(self) -> DataFrame:
        """Return the JSON payloads joined with their load metadata."""
        loads = self.loads.filter(col("channel") == JSON)
        return self.payloads.join(self._to_join(loads), "load_id")

    def arrivals(
        self, channel: str, columns: Sequence[str], wanted: Column | None = None
    ) -> DataFrame:
        """Return a channel's records and malformed payloads, with ``columns`` as raw strings.

        Each row also has its load metadata and source position: ``source_id`` is the line or
        payload ID, and ``record_no`` is the index within it (null for a malformed line or payload).
        The raw input is preserved in ``sent_text`` for CSV lines and malformed payloads, and in
        ``sent_object`` otherwise. ``wanted`` is an optional array of source column names per load.
        """
        if channel == CSV:
            parsed_df = parse_csv_records(
                self.lines, self._to_join(self.headers), columns, wanted
            )
            value_cols = list(columns)
            is_malformed = (
                col("is_broken") if "is_broken" in parsed_df.columns else lit(False)
            )
            record_no = when(~is_malformed, 0)
            source_cols = [
                "line_id",
                record_no,
                "line_text",
                lit(None).cast("map<string,string>"),
            ]
        else:
            parsed_df = parse_json_records(self.json_payloads())
            field_names = lit(list(columns)) if wanted is None else wanted
            value_cols = [
                col("record")[get(field_names, i)] for i in range(len(columns))
            ]
            source_cols = ["payload_id", "record_no", "unreadable_body", "record"]
        return parsed_df.select(*_LOAD_COLUMNS, *source_cols, *value_cols).toDF(
            *_LOAD_COLUMNS,
            "source_id",
            "record_no",
            "sent_text",
            "sent_object",
            *columns
        )

    def records(
        self, channel: str, columns: Sequence[str], wanted: Column | None = None
    ) -> DataFrame:
        """Return :meth:`arrivals` without malformed JSON payloads. All CSV lines are kept."""
        raw_df = self.arrivals(channel, columns, wanted)
        return raw_df if channel == CSV else raw_df.filter(col("record_no").isNotNull())
