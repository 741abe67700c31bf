"""Expose the stored warehouse tables as SQL views."""

from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.schema import TableSpec
from tallyhouse.sources.files import Location
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.star import STORED_TABLES, Warehouse

SCHEMA = "dwh"

# View names are shared across the session, so threads must register and resolve them under a lock.
_VIEW_BINDING_LOCK = Lock()


def register_views(warehouse: Warehouse) -> None:
    """Register a ``dwh.<table>`` view over each table's published folders in the session catalog.

    With a shared metastore, any SQL client can then query the tables by name. Views only reference
    fully written folders.
    """
    store = warehouse.store
    schema_uri = Location(store.spark, store.root, SCHEMA).uri().replace("'", r"\'")
    store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA} LOCATION '{schema_uri}'")
    for spec in STORED_TABLES:
        view = f"{SCHEMA}.{spec.name}"
        if spec in store:
            store.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_build_view_sql(store, spec)}"
            )
        else:
            store.spark.sql(f"DROP VIEW IF EXISTS {view}")


def run_sql(warehouse: Warehouse, sql: str) -> DataFrame:
    """Query the ``dwh`` views as of the commit at which the warehouse was opened."""
    with _VIEW_BINDING_LOCK:
        register_views(warehouse)
        return warehouse.store.spark.sql(sql)


def _build_view_sql(store: TableStore, spec: TableSpec) -> str:
    columns = ", ".join(f"`{name}`" for name in spec.columns)
    paths = (
        Location(store.spark, store.path(folder)).uri()
        for folder in store.folders(spec)
    )
    scans = [
        f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`" for path in paths
    ]
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in spec.fields
    )
    return " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"
