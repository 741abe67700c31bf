"""Read and write large numbers of small files, where per-file overhead dominates."""

import os
import posixpath
from collections.abc import Iterator, Sequence
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.numbers import total
from tallyhouse.sources.files import Location

# Target input size per task, regardless of the number of files.
BYTES_PER_TASK = 8 << 20
_UNCOMPRESSED_FILE_PATTERN = r"\.(?:json|txt)\z"


def write_named_files(lines: DataFrame, output_dir: str) -> None:
    """Write the ``text`` of each row as a line of the file ``name`` under ``output_dir``.

    The directory must not exist and must be on a mounted file system. It is created atomically.

    Spark's writer cannot set file names, so it needs one directory per file and moves them one at a
    time on commit. Without Hadoop's native library, it also spawns three processes per file.
    """
    spark = lines.sparkSession
    if Location(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    temp_dir = Location(spark, posixpath.dirname(output_dir), f"_draft-{uuid4().hex}")
    root = temp_dir.mounted_path()
    os.makedirs(root)

    # Nested functions are serialized by value, so executors do not need this package installed.
    def write_partition(rows: Iterator[Row]) -> None:
        # Each task attempt uses its own hidden temp file, so a failure leaves no truncated output.
        temp_name = f".draft-{uuid4().hex}"
        for name, file_rows in groupby(rows, lambda row: row[0]):
            path = os.path.join(root, name)
            temp_path = os.path.join(os.path.dirname(path), temp_name)
            if not os.path.isdir(os.path.dirname(path)):
                os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(temp_path, "wb") as file:
                file.writelines(text + b"\n" for _, text in file_rows)
            os.replace(temp_path, path)

    (
        lines.select("name", col("text").cast("binary"))
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .sortWithinPartitions("name")
        .foreachPartition(write_partition)
    )
    temp_dir.rename(posixpath.basename(output_dir))


def read_whole_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the ``file_path`` and full ``text`` of every file under the given directories.

    Spark estimates a 4 MB open cost per file, so it would launch a task for every 32 tiny files.
    Its text reader initializes all codecs per file, so it is used only if files may be compressed.
    """
    parallelism = spark.sparkContext.defaultParallelism
    path = col("_metadata.file_path")
    files_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    listing_df = files_df.select(
        "length", path.rlike(_UNCOMPRESSED_FILE_PATTERN).alias("is_plain")
    ).coalesce(parallelism)
    total_bytes, maybe_compressed_count = listing_df.agg(
        total("length"), count_if(~col("is_plain"))
    ).first()
    text = col("content").cast("string")
    if maybe_compressed_count:
        files_df = spark.read.text(
            list(folders), wholetext=True, recursiveFileLookup=True
        )
        text = col("value")
    return files_df.select(path, text.alias("text")).coalesce(
        max(parallelism, total_bytes // BYTES_PER_TASK)
    )
