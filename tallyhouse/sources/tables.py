"""Read input tables from a data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema
from tallyhouse.schema import TableSpec
from tallyhouse.sources.files import Location
from tallyhouse.sources.store import TableStore

# Overrides for tables whose file name differs from the table name.
_FILE_NAMES = {schema.ORDER_ARCHIVE.name: "order_archive"}


def open_staging_store(
    spark: SparkSession, root: str, staging_spec: TableSpec
) -> TableStore:
    """Open the store that holds a staging table and its archive, quarantine and load history."""
    return TableStore(spark, root, "staging", staging_spec.name)


class Tables:
    """Reads ``<data_dir>/<table>.parquet`` (a file or directory) with the declared schema.

    ``data_dir`` may also be the loaders' output directory. Its staging tables are then read as
    of their latest commit, so every report and build can run on freshly loaded data.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def path(self, spec: TableSpec) -> str:
        return posixpath.join(
            self.data_dir, f"{_FILE_NAMES.get(spec.name, spec.name)}.parquet"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(*self._paths(spec))

    def existing_paths(self, spec: TableSpec) -> list[str]:
        """Return the absolute paths of a table's data, or an empty list if the table is missing."""
        locations = (Location(self.spark, path) for path in self._paths(spec))
        return [location.uri() for location in locations if location.exists()]

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a Parquet file stream."""
        reader = self.spark.readStream.schema(spec.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(spec)
        if self._paths(spec) != [path]:
            # A file stream over a store would also read uncommitted directories.
            raise ValueError(
                f"cannot stream {spec.name} from a store; name a plain data folder"
            )
        if Location(self.spark, path).is_file():
            # File streams require a directory or glob, so match a single file with a glob.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{file_name}}}")
        return reader.parquet(path)

    def _paths(self, spec: TableSpec) -> list[str]:
        staging_spec = schema.STAGING_BY_TABLE.get(spec)
        if staging_spec is not None:
            store = open_staging_store(self.spark, self.data_dir, staging_spec)
            if spec in store:
                return [store.path(folder) for folder in store.folders(spec)]
        return [self.path(spec)]

    @property
    def users(self) -> DataFrame:
        return self.read(schema.STAGE_USERS)

    @property
    def sellers(self) -> DataFrame:
        return self.read(schema.STAGE_SELLERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.STAGE_PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.STAGE_ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(schema.STAGE_ORDER_ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(schema.STAGE_PAYMENTS)

    @property
    def feedback(self) -> DataFrame:
        return self.read(schema.STAGE_FEEDBACK)

    @property
    def sessions(self) -> DataFrame:
        return self.read(schema.STAGE_SESSIONS)

    @property
    def order_archive(self) -> DataFrame:
        return self.read(schema.ORDER_ARCHIVE)
