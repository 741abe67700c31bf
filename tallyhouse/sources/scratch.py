"""Scratch space in the cluster's shared checkpoint directory."""

import logging
import posixpath
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting: there a temporary folder is seen by all tasks.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return posixpath.join(checkpoint_dir, f"tallyhouse-{sc.applicationId}")
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return posixpath.join(get_shared_dir(spark), f"{prefix}-{uuid4().hex}")


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output root: ``output_dir`` if given, or a unique path for a one-off run."""
    root = output_dir or make_unique_path(spark, "output")
    logger.info("writing under %s", root)
    return root


class Scratch(Location):
    """A unique subdirectory of the shared directory for a job's intermediate results.

    When used as a context manager, it deletes the subdirectory on exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, make_unique_path(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._hadoop_path, True)

    def keep_until_exit(self) -> None:
        """Mark the directory for deletion at application exit, when no DataFrame can need it."""
        self._system.deleteOnExit(self._hadoop_path)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet in this directory and read it back.

        This truncates the lineage in a way that survives executor loss. Downstream steps benefit
        from column pruning, and their joins are planned using the table's actual size.
        """
        path = posixpath.join(self.path, uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a :class:`Scratch` table kept until the application exits."""
    scratch = Scratch(df.sparkSession)
    materialized_df = scratch.materialize(df)
    scratch.keep_until_exit()
    return materialized_df
