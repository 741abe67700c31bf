"""Test that stored tables are updated atomically."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallyhouse.schema import TableSpec, make_fields
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import Scratch, materialize, get_shared_dir
from tallyhouse.sources.store import TableStore
from tests.support.tables import collect_sorted_tuples

PAIRS_SPEC = TableSpec("pairs", make_fields("bigint", "id", "twice"), key=("id",))


def make_pairs_df(spark, row_count):
    return spark.range(row_count, numPartitions=1).select(
        (col("id") * 2).alias("twice"), "id"
    )


def test_written_rows_are_not_visible_until_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(PAIRS_SPEC, make_pairs_df(spark, 2))
    folder = store.write(PAIRS_SPEC, make_pairs_df(spark, 3))

    assert collect_sorted_tuples(TableStore(spark, str(tmp_path)).read(PAIRS_SPEC)) == [
        (0, 0),
        (1, 2),
    ]
    assert store.unused_folders() == [store.path(folder)]
    store.commit(append={PAIRS_SPEC: [folder]})
    assert TableStore(spark, str(tmp_path)).read(PAIRS_SPEC).count() == 5
    assert store.unused_folders() == []


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old_df = store.replace(PAIRS_SPEC, make_pairs_df(spark, 2), run="first")
    new_df = store.replace(PAIRS_SPEC, old_df.filter("id > 0"), run="second")

    assert (old_df.count(), new_df.count()) == (2, 1)
    assert list(store.notes()) == [{"run": "second"}, {"run": "first"}]


def test_compaction_preserves_rows_and_commit_metadata_and_releases_old_folders(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    partitions = store.write_split(
        PAIRS_SPEC, make_pairs_df(spark, 3).withColumn("part", col("id")), "part"
    )
    store.commit(
        append={PAIRS_SPEC: [partitions["0"], partitions["1"]]}, note={"batch_id": 7}
    )
    assert store.unused_folders() == [store.path(partitions["2"])]

    store.compact(PAIRS_SPEC)

    assert collect_sorted_tuples(store.read(PAIRS_SPEC)) == [(0, 0), (1, 2)]
    assert len(store.folders(PAIRS_SPEC)) == len(store.unused_folders()) == 1
    assert store.last_noted("batch_id") == 7


def test_old_manifests_can_be_expired(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for run in (1, 2):
        store.commit(note={"run": run})
    min(tmp_path.glob("_commits/*.json")).unlink()

    TableStore(spark, str(tmp_path)).commit(note={"run": 3})

    assert list(TableStore(spark, str(tmp_path)).notes()) == [{"run": 3}, {"run": 2}]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit(note={"by": "first"})

    with pytest.raises(FileExistsError):
        second_writer.commit(note={"by": "second"})
    assert TableStore(spark, str(tmp_path)).note == {"by": "first"}


def test_materialize_writes_to_shared_dir(spark):
    shared_dir_name = get_shared_dir(spark).rpartition("/")[2]
    assert all(
        shared_dir_name in path
        for path in materialize(make_pairs_df(spark, 2)).inputFiles()
    )


def test_scratch_cleans_up_only_its_own_files(spark):
    retained_df = materialize(make_pairs_df(spark, 2))
    with Scratch(spark) as scratch:
        (scratch_file,) = scratch.materialize(retained_df).inputFiles()

    assert not Location(spark, scratch_file).exists()
    assert retained_df.count() == 2


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
