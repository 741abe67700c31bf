"""File and directory operations on any file system that Spark supports."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, *parts: str):
        self._spark = spark
        self.path = posixpath.join(*parts)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, self.path, name)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def rename(self, name: str) -> None:
        """Rename this file within its directory. The target must not already exist."""
        target = Location(self._spark, posixpath.dirname(self.path), name)
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_file = Location(
            self._spark, posixpath.dirname(self.path), f"_draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        temp_file.rename(posixpath.basename(self.path))
