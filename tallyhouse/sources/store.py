"""Parquet table storage with atomic multi-table commits.

Spark's ``overwrite`` and ``append`` leave partial output if a job fails, and cannot update two
tables atomically. Jobs instead write to new directories and commit them with one small manifest::

    <root>/_commits/0000000007.json    each table's directories, and commit metadata (``note``)
    <root>/data/<prefix>-<id>/         plain, immutable Parquet files

Readers use the latest manifest. A store supports only one writer at a time.
"""

import json
import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import TableSpec
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import resolve_output_root

TableFolders = Mapping[TableSpec, Sequence[str]]


class TableStore:
    """The tables under a root directory, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, *root: str):
        self.spark = spark
        self.root = posixpath.join(*root)
        self._commits = Location(spark, self.root, "_commits")
        names = self._commits.names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._oldest = min(versions, default=1)
        self.version = max(versions, default=0)
        self._manifest = (
            self._load(self.version) if self.version else {"tables": {}, "note": {}}
        )

    def __contains__(self, spec: TableSpec) -> bool:
        return spec.name in self._manifest["tables"]

    @property
    def note(self) -> dict[str, Any]:
        """The job metadata recorded by the latest commit."""
        return self._manifest["note"]

    def notes(self) -> Iterator[dict[str, Any]]:
        """Yield the commit metadata from each retained manifest, newest first."""
        for version in range(self.version, self._oldest - 1, -1):
            yield self.note if version == self.version else self._load(version)["note"]

    def last_noted(self, key: str, default: Any = None) -> Any:
        """Return the most recent value of a metadata key across all retained commits."""
        return next((note[key] for note in self.notes() if key in note), default)

    def definition(self, spec: TableSpec) -> dict[str, Any]:
        """Return the table's stored definition: its columns, widths and keys."""
        return self._manifest["tables"][spec.name]["definition"]

    def folders(self, spec: TableSpec) -> list[str]:
        return (
            list(self._manifest["tables"][spec.name]["folders"]) if spec in self else []
        )

    def read(self, spec: TableSpec, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table's committed rows, or those in ``folders``. An empty list returns no rows."""
        source_folders = self.folders(spec) if folders is None else folders
        return self.spark.read.schema(spec.ddl).parquet(*map(self.path, source_folders))

    def path(self, folder: str) -> str:
        """Resolve a managed directory against the root. External paths are returned unchanged."""
        return (
            posixpath.join(self.root, folder) if folder.startswith("data/") else folder
        )

    def new_folder(self, prefix: str) -> str:
        return f"data/{prefix}-{uuid4().hex}"

    def write(self, spec: TableSpec, rows: DataFrame) -> str:
        """Write rows to a new, uncommitted directory, resolving columns by name."""
        folder = self.new_folder(spec.name)
        rows.select(*spec.columns).write.parquet(self.path(folder))
        return folder

    def write_split(
        self, spec: TableSpec, rows: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Like :meth:`write`, but partition the output by the extra column ``partition_col``."""
        folder = self.new_folder(spec.name)
        rows.select(*spec.columns, partition_col).write.partitionBy(
            partition_col
        ).parquet(self.path(folder))
        return {
            name.removeprefix(f"{partition_col}="): f"{folder}/{name}"
            for name in Location(self.spark, self.path(folder)).names()
            if name.startswith(f"{partition_col}=")
        }

    def commit(
        self,
        replace: TableFolders | None = None,
        append: TableFolders | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit written directories, creating any missing tables.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        changes = dict(replace or {})
        for spec, folders in (append or {}).items():
            changes[spec] = [*changes.get(spec, self.folders(spec)), *folders]
        tables = dict(self._manifest["tables"])
        for spec, folders in changes.items():
            tables[spec.name] = {"definition": asdict(spec), "folders": list(folders)}
        manifest_json = json.dumps({"tables": tables, "note": note or {}}, indent=1)
        self._manifest_file(self.version + 1).create_text(manifest_json)
        self.version, self._manifest = self.version + 1, json.loads(manifest_json)

    def create_missing(
        self,
        specs: Sequence[TableSpec],
        seed_fn: Callable[[TableSpec], Sequence[str]] = lambda _: (),
    ) -> None:
        """Create any missing tables, seeding each from the directories that ``seed_fn`` returns."""
        missing_tables = {spec: seed_fn(spec) for spec in specs if spec not in self}
        if missing_tables:
            self.commit(replace=missing_tables)

    def replace(self, spec: TableSpec, rows: DataFrame, **note: Any) -> DataFrame:
        """Overwrite a table and read it back."""
        self.commit(replace={spec: [self.write(spec, rows)]}, note=note)
        return self.read(spec)

    def compact(self, spec: TableSpec) -> None:
        """Compact a table fragmented by appends into a single directory of well-sized files."""
        self.replace(spec, self.read(spec).hint("rebalance"))

    def split_by_age(self, folders: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split ``folders`` (oldest first) into older ones to retain and newer ones to compact.

        A directory is eligible for compaction once all newer ones total at least half its size.
        This keeps both the directory count and write amplification logarithmic in the table size.
        """
        sizes = [Location(self.spark, self.path(folder)).size() for folder in folders]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        split_index = next(eligible_indices, len(folders))
        return list(folders[:split_index]), list(folders[split_index:])

    def unused_folders(self) -> list[str]:
        """List the paths of superseded or uncommitted data for cleanup, without deleting them."""
        referenced = {
            name
            for table in self._manifest["tables"].values()
            for name in table["folders"]
        }
        parents = {"data"} | {
            posixpath.dirname(name) for name in referenced if name.startswith("data/")
        }
        existing = {
            f"{parent}/{name}"
            for parent in parents
            for name in Location(self.spark, self.root, parent).names()
            if not name.startswith("_")
        }
        return sorted(map(self.path, existing - referenced - parents))

    def _manifest_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    def _load(self, version: int) -> dict[str, Any]:
        return json.loads(self._manifest_file(version).read_text())


def publish(
    spec: TableSpec, rows: DataFrame, output_dir: str | None, **note: Any
) -> DataFrame:
    """Overwrite a standalone table at ``<output_dir>/<table>`` and read it back."""
    spark = rows.sparkSession
    return TableStore(spark, resolve_output_root(spark, output_dir), spec.name).replace(
        spec, rows, **note
    )
