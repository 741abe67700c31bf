"""The landing zone for raw data from file transfers and API calls::

    <landing>/<feed>/csv/load_id=<n>/<files in name order, each with its own header>
    <landing>/<feed>/json/load_id=<n>/payload_id=<m>.json
    <landing>/<feed>/json/load_id=<n>/payload_id=<m>/<one file>

Load IDs determine ingestion order. A load's directory must be moved into place only once complete.
Payloads may use either JSON layout. Files with any other name use a hash of their path as their ID.
"""

import posixpath
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)

from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.ordering import RangePartitioner
from tallyhouse.sources.csv_files import assemble_csv
from tallyhouse.sources.files import Location
from tallyhouse.sources.inbox import (
    CHANNELS,
    CSV,
    JSON,
    Inbox,
    generate_load_timestamps,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.small_files import read_whole_files, write_named_files

# A load as declared by its sender: (load ID, channel, load timestamp).
LoadManifestEntry = tuple[int, str, str]


class LandingZone:
    """Reads and writes one feed's files in the landing zone."""

    def __init__(self, spark: SparkSession, landing_dir: str, feed: str):
        self.spark = spark
        self.feed = feed
        self.root = posixpath.join(landing_dir, feed)

    def write_csv(self, inbox: Inbox, min_lines_per_task: int = 200) -> None:
        """Write the feed's CSV loads as files of consecutive lines, each with its load's header."""
        headers = inbox.of_feeds(self.feed).headers.select("load_id", "header_line")
        lines = inbox.lines.join(headers, "load_id", "left_semi")
        partitioner = RangePartitioner(
            lines, struct("load_id", "line_id"), min_lines_per_task
        )
        lines = partitioner.assign(lines, "part")
        header_lines = (
            headers.join(lines.select("load_id", "part").distinct(), "load_id", "left")
            .withColumnRenamed("header_line", "line_text")
            .fillna({"part": 0, "line_text": ""})
        )
        # Files are named by partition ID, and headers sort first because their line_id is null.
        (
            union_all([header_lines, lines])
            .repartitionById(partitioner.count, "part")
            .sortWithinPartitions("load_id", "line_id")
            .select("load_id", "line_text")
            .write.partitionBy("load_id")
            .text(self._folder(CSV), lineSep="\r\n")
        )

    def write_json(self, inbox: Inbox) -> None:
        """Write each non-null payload of the feed's JSON loads to its own file.

        If the file system is not mounted, each payload gets its own directory, which is far slower.
        """
        payloads = (
            inbox.of_feeds(self.feed).json_payloads().filter(col("body").isNotNull())
        )
        if Location(self.spark, self._folder(JSON)).mounted_path():
            file_name = format_string(
                "load_id=%s/payload_id=%s.json", "load_id", "payload_id"
            )
            files_df = payloads.select(
                file_name.alias("name"), col("body").alias("text")
            )
            write_named_files(files_df, self._folder(JSON))
            return
        (
            payloads.select("load_id", "payload_id", "body")
            .repartition(self.spark.sparkContext.defaultParallelism, "payload_id")
            .write.partitionBy("load_id", "payload_id")
            .text(self._folder(JSON))
        )

    def load_ids(self, channel: str) -> list[int]:
        names = Location(self.spark, self._folder(channel)).names()
        return [
            int(name.removeprefix("load_id="))
            for name in names
            if name.startswith("load_id=")
        ]

    def inbox(
        self, skip_ids: Collection[int] = (), manifest: Iterable[LoadManifestEntry] = ()
    ) -> Inbox:
        """Return the landed loads not in ``skip_ids``, reading their content only from the files.

        Loads in ``manifest`` keep their declared timestamp and are included even if they have no
        directory. All other loads are assigned the current UTC time.
        """
        landed_ids = {
            channel: [
                load_id for load_id in self.load_ids(channel) if load_id not in skip_ids
            ]
            for channel in CHANNELS
        }
        if duplicate_ids := set(landed_ids[CSV]) & set(landed_ids[JSON]):
            raise ValueError(
                f"{self.feed} has loads on both channels: {sorted(duplicate_ids)}"
            )
        load_keys = sorted(
            (load_id, channel)
            for channel in landed_ids
            for load_id in landed_ids[channel]
        )
        timestamps = dict(zip(load_keys, generate_load_timestamps(), strict=False))
        for load_id, channel, ts in manifest:
            if load_id not in skip_ids:
                timestamps[load_id, channel] = ts
        loads = create_literal_df(
            self.spark,
            [
                (load_id, self.feed, channel, ts)
                for (load_id, channel), ts in timestamps.items()
            ],
            "load_id bigint, feed string, channel string, dv_load_timestamp string",
        )
        channels = {channel for _, channel in timestamps}
        headers = lines = payloads = None
        if CSV in channels:
            headers, lines = assemble_csv(
                self._physical_lines(landed_ids[CSV]), _extract_load_id
            )
            headers = materialize(headers.join(loads, "load_id"))
        if JSON in channels:
            payloads = self._payloads(landed_ids[JSON])
        return Inbox(loads, headers, lines, payloads)

    def _physical_lines(self, load_ids: list[int]) -> DataFrame:
        folders = self._load_folders(CSV, load_ids)
        lines = self.spark.read.text(folders, lineSep="\n", recursiveFileLookup=True)
        return lines.select(
            "value", "_metadata.file_path", "_metadata.file_block_start"
        )

    def _payloads(self, load_ids: list[int]) -> DataFrame:
        folders = self._load_folders(JSON, load_ids)
        path = col("file_path")
        id_from_path = _extract_id(path, r"/payload_id=(-?\d+)(?:\.json|/[^/]*)\z")
        return read_whole_files(self.spark, folders).select(
            _extract_load_id(path).alias("load_id"),
            coalesce(id_from_path, xxhash64(path)).alias("payload_id"),
            regexp_replace("text", r"\n\z", "").alias("body"),
        )

    def _load_folders(self, channel: str, load_ids: list[int]) -> list[str]:
        return [f"{self._folder(channel)}/load_id={load_id}" for load_id in load_ids]

    def _folder(self, channel: str) -> str:
        return posixpath.join(self.root, channel)


def _extract_id(path: Column, pattern: str) -> Column:
    return regexp_extract(path, pattern, 1).try_cast("bigint")


def _extract_load_id(path: Column) -> Column:
    return _extract_id(path, r".*/load_id=(-?\d+)/")
