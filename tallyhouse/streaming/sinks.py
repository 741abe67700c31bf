"""Streaming sinks that write to stored tables with exactly-once semantics."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.schema import TableSpec
from tallyhouse.session import ROCKSDB_STATE_SETTINGS
from tallyhouse.sources.store import TableFolders, TableStore

# A merged table is compacted into one folder once its folder count exceeds this limit.
MAX_CHANGE_FOLDERS = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per table in a micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"1 minute"``. By default, the job
            processes all available data and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_foreach_batch(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch, checkpointing under ``root``.

    After a restart, an unfinished batch is replayed with the same rows and batch ID.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", posixpath.join(root, "_progress"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream_to_store(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame], TableFolders],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Commit the output of ``write_batch`` with each batch ID, so that replays are idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_noted("batch_id", -1):
            store.commit(replace=write_batch(batch_df), note={"batch_id": batch_id})
        else:
            # The batch is already committed, but it must still run to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()

    run_foreach_batch(stream_df, store.root, process_batch, trigger_config, output_mode)


def merge_stream(
    updates: DataFrame,
    store: TableStore,
    spec: TableSpec,
    merge: Callable[[DataFrame], DataFrame],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return the table.

    ``merge`` must reduce any set of the table's rows to one row per key. The table is
    merge-on-read: each batch writes only its own rows, and compaction runs only when the folder
    count exceeds ``MAX_CHANGE_FOLDERS``.
    """

    def write_batch(batch_df: DataFrame) -> TableFolders:
        folders = [*store.folders(spec), store.write(spec, merge(batch_df))]
        if len(folders) > MAX_CHANGE_FOLDERS:
            folders = [store.write(spec, merge(store.read(spec, folders)))]
        return {spec: folders}

    # State grows by one key per order or buyer, so use RocksDB unless the session overrides it.
    for name, value in ROCKSDB_STATE_SETTINGS.items():
        store.spark.conf.set(name, store.spark.conf.get(name, value))
    write_stream_to_store(updates, store, write_batch, trigger_config, "update")
    stored_df = store.read(spec)
    return merge(stored_df) if len(store.folders(spec)) > 1 else stored_df
