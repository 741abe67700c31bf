"""Store the warehouse tables and rebuild them from staging with key validation."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, lit

from tallyhouse import schema
from tallyhouse.functions.numbers import total
from tallyhouse.operators.constraints import (
    deduplicate_and_check_key,
    find_foreign_key_violations,
    key_counts,
)
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.schema import FACT_SALES, Field, TableSpec, text
from tallyhouse.sources.store import TableFolders, TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse import dimensions, facts
from tallyhouse.warehouse.placeholders import (
    PLACEHOLDER_DIMENSIONS,
    PLACEHOLDERS,
    find_missing_members,
    build_placeholder_rows,
)

logger = logging.getLogger(__name__)

PRIMARY_KEY_VIOLATIONS = TableSpec(
    "Primary_Key_Violations",
    (
        text("table_name"),
        Field("key", "array<string>"),
        text("problem"),
        Field("rows", "bigint"),
    ),
    key=("table_name", "key"),
)
FOREIGN_KEY_VIOLATIONS = TableSpec(
    "Foreign_Key_Violations",
    (
        text("constraint_name"),
        *map(FACT_SALES.field, FACT_SALES.key),
        text("missing_value"),
    ),
    key=("constraint_name", "OrderID", "LineItemNumber"),
)
STORED_TABLES = (
    *schema.WAREHOUSE_TABLES,
    PRIMARY_KEY_VIOLATIONS,
    FOREIGN_KEY_VIOLATIONS,
    PLACEHOLDERS,
)

_TABLE_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    schema.DIM_USER.name: lambda staging: dimensions.build_dim_user(staging.users),
    schema.DIM_SELLER.name: lambda staging: dimensions.build_dim_seller(
        staging.sellers
    ),
    schema.DIM_PRODUCT.name: lambda staging: dimensions.build_dim_product(
        staging.products
    ),
    schema.DIM_ORDER.name: lambda staging: dimensions.build_dim_order(staging.orders),
    schema.DIM_TIME.name: lambda staging: dimensions.dim_time(staging.orders),
    schema.DIM_SESSIONS.name: lambda staging: dimensions.build_dim_sessions(
        staging.sessions
    ),
    schema.FACT_PAYMENT.name: lambda staging: facts.build_fact_payment(
        staging.payments
    ),
    schema.FACT_FEEDBACK.name: lambda staging: facts.build_fact_feedback(
        staging.feedback
    ),
    schema.FACT_SALES.name: lambda staging: facts.build_fact_sales(
        staging.items, staging.orders
    ),
}
# These tables are deduplicated, so primary key validation can reuse the same shuffle.
_DEDUPLICATED_TABLES = (schema.DIM_USER, schema.DIM_SELLER)


def derive_table(name: str, staging: Tables) -> DataFrame:
    """Derive the named warehouse table from the current staging data."""
    return _TABLE_BUILDERS[name](staging)


class KeyViolationError(RuntimeError):
    """Raised when a key violation blocks a rebuild. The previous tables remain published."""


@dataclass(frozen=True)
class TableValidationResult:
    """Validation metrics for one rebuilt table."""

    table_name: str
    row_count: int
    bad_primary_keys: int
    over_wide_rows: int
    orphan_rows: int = 0

    @property
    def keys_valid(self) -> bool:
        return not self.bad_primary_keys and not self.orphan_rows


class Warehouse:
    """The star schema stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, "warehouse")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.store.read(spec)

    def rebuild(
        self,
        staging: Tables,
        specs: Sequence[TableSpec] = schema.STAR_TABLES,
        publish_orphans: bool = True,
        placeholders: bool = False,
    ) -> list[TableValidationResult]:
        """Build tables in parallel, validate the written data, and publish them in one commit.

        Any key violation marks the run as failed and is recorded in ``Primary_Key_Violations`` or
        ``Foreign_Key_Violations``. Foreign keys are checked when the sales fact is rebuilt with its
        dimensions.

        A primary key violation also keeps the previous tables and raises
        :class:`KeyViolationError`. Orphan rows do so only if ``publish_orphans`` is false, since
        facts are often staged before the dimension rows they reference. With ``placeholders``,
        placeholder rows are added for the missing dimension members instead.
        """
        build_outputs = run_in_parallel(
            self.store.spark, lambda spec: self._build(spec, staging), specs
        )
        folders = {
            spec: [folder]
            for spec, (folder, _) in zip(specs, build_outputs, strict=True)
        }
        results = {
            spec: result for spec, (_, result) in zip(specs, build_outputs, strict=True)
        }
        if placeholders:
            folders |= self._with_placeholders(folders)
        elif PLACEHOLDERS in self.store and set(PLACEHOLDER_DIMENSIONS) <= set(specs):
            folders[PLACEHOLDERS] = []
        specs_with_bad_keys = [spec for spec in specs if results[spec].bad_primary_keys]
        violation_folders = {
            PRIMARY_KEY_VIOLATIONS: [
                self._list_bad_keys(spec, folders) for spec in specs_with_bad_keys
            ]
        }
        required_tables = {
            FACT_SALES.name,
            *(key.parent for key in FACT_SALES.foreign_keys),
        }
        if required_tables <= {spec.name for spec in specs}:
            violation_folders[FOREIGN_KEY_VIOLATIONS], orphan_count = (
                self._list_orphans(folders)
            )
            results[FACT_SALES] = replace(results[FACT_SALES], orphan_rows=orphan_count)

        failures = [result for result in results.values() if not result.keys_valid]
        is_publish_blocked = any(
            result.bad_primary_keys or not publish_orphans for result in failures
        )
        self.store.commit(
            replace=(
                violation_folders
                if is_publish_blocked
                else {**folders, **violation_folders}
            ),
            note={
                "status": "failed" if failures else "succeeded",
                "published": not is_publish_blocked,
                "tables": [asdict(result) for result in results.values()],
            },
        )
        if is_publish_blocked:
            raise KeyViolationError(f"the previous tables were kept: {failures}")
        for result in results.values():
            if result.orphan_rows or result.over_wide_rows:
                logger.warning("published despite findings: %s", result)
        return list(results.values())

    def _build(
        self, spec: TableSpec, staging: Tables
    ) -> tuple[str, TableValidationResult]:
        df = derive_table(spec.name, staging)
        if spec in _DEDUPLICATED_TABLES:
            observation = Observation()
            folder = self.store.write(
                spec, deduplicate_and_check_key(df, spec, observation)
            )
            result = TableValidationResult(spec.name, **observation.get)
            if result.keys_valid:
                return folder, result
        folder = self.store.write(spec, df)
        counts_by_key = key_counts(self.store.read(spec, [folder]), spec)
        metrics = counts_by_key.agg(
            total("rows"), count("problem"), total("over_wide_rows")
        ).first()
        return folder, TableValidationResult(spec.name, *metrics)

    def _with_placeholders(self, folders: TableFolders) -> TableFolders:
        store = self.store
        tables = {spec: store.read(spec, paths) for spec, paths in folders.items()}
        placeholder_folders = [
            store.write(PLACEHOLDERS, find_missing_members(tables[FACT_SALES], tables))
        ]
        missing_members = store.read(PLACEHOLDERS, placeholder_folders)
        dimension_folders = {
            spec: [
                *folders[spec],
                store.write(spec, build_placeholder_rows(missing_members, spec)),
            ]
            for spec in PLACEHOLDER_DIMENSIONS
        }
        return {PLACEHOLDERS: placeholder_folders, **dimension_folders}

    def _list_bad_keys(self, spec: TableSpec, folders: TableFolders) -> str:
        key = array(*(col(name).cast("string") for name in spec.key))
        bad_keys = key_counts(self.store.read(spec, folders[spec]), spec).dropna(
            subset="problem"
        )
        violations = bad_keys.withColumns({"table_name": lit(spec.name), "key": key})
        return self.store.write(PRIMARY_KEY_VIOLATIONS, violations)

    def _list_orphans(self, folders: TableFolders) -> tuple[list[str], int]:
        tables = {
            spec.name: self.store.read(spec, paths) for spec, paths in folders.items()
        }
        violations = find_foreign_key_violations(
            tables[FACT_SALES.name], FACT_SALES, tables
        )
        violation_folders = [self.store.write(FOREIGN_KEY_VIOLATIONS, violations)]
        orphans = (
            self.store.read(FOREIGN_KEY_VIOLATIONS, violation_folders)
            .select(*FACT_SALES.key)
            .distinct()
        )
        return violation_folders, orphans.count()
