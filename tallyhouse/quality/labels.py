"""Standardise city, state, category, status and payment type labels."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from tallyhouse import schema
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.schema import Field, TableSpec, text
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables

# Maps the label columns of each staging table to their domains.
LABEL_COLUMNS = {
    schema.STAGE_USERS: {"customer_city": "city", "customer_state": "state"},
    schema.STAGE_SELLERS: {"seller_city": "city", "seller_state": "state"},
    schema.STAGE_PRODUCTS: {"product_category": "category"},
    schema.STAGE_ORDERS: {"order_status": "status"},
    schema.STAGE_PAYMENTS: {"payment_type": "payment_type"},
}
LABEL_MAPPING = TableSpec(
    "label_mapping",
    (
        text("domain"),
        text("spelling"),
        Field("row_count", "bigint"),
        text("match_key"),
        text("standard_label"),
    ),
    key=("domain", "spelling"),
)


def get_standardised_spec(staging_spec: TableSpec) -> TableSpec:
    """Return the spec for the standardised copy of a staging table's data columns."""
    name = staging_spec.name.replace("stage_", "unified_")
    return replace(staging_spec, name=name, fields=tuple(staging_spec.data_fields))


def build_label_mapping(spellings: DataFrame) -> DataFrame:
    """Map each ``spelling`` to its most frequent variant within the same ``domain``.

    Variants differ only in case, underscores and whitespace. Ties go to the spelling that sorts
    first. Blank labels and the string NULL map to null.
    """
    match_key = trim(regexp_replace(upper("spelling"), r"[\s_]+", " "))
    spelling_counts = (
        spellings.filter(isnotnull("spelling"))
        .groupBy("domain", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("match_key", match_key)
    )
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling"))
    label = when(~col("match_key").isin("", "NULL"), most_frequent).alias(
        "standard_label"
    )
    group_cols = ["domain", "match_key"]
    return join_lookup(
        spelling_counts, spelling_counts.groupBy(*group_cols).agg(label), group_cols
    )


def standardise_labels(
    df: DataFrame, column: str, mapping: DataFrame, domain: str
) -> DataFrame:
    """Replace a column's values with standard labels, joining only the spellings that change."""
    is_changed = ~col("standard_label").eqNullSafe(col("spelling"))
    replacements = mapping.filter((col("domain") == domain) & is_changed).select(
        col("spelling").alias(column), struct("standard_label").alias("change")
    )
    label = when(isnull("change"), col(column)).otherwise(col("change.standard_label"))
    return (
        join_lookup(df, replacements, column)
        .withColumn(column, label)
        .select(*df.columns)
    )


def unify_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise label variants so that BI slicers group them together, and return the mapping.

    Writes the mapping and a standardised copy of each table to the ``labels`` store. The staging
    tables are not modified.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, resolve_output_root(spark, output_dir), "labels")
    spellings = union_all(
        tables.read(spec).select(
            lit(domain).alias("domain"), col(column).alias("spelling")
        )
        for spec, columns in LABEL_COLUMNS.items()
        for column, domain in columns.items()
    )
    written = {
        LABEL_MAPPING: [store.write(LABEL_MAPPING, build_label_mapping(spellings))]
    }
    mapping = store.read(LABEL_MAPPING, written[LABEL_MAPPING])

    def write_standardised_table(spec: TableSpec) -> tuple[TableSpec, list[str]]:
        df = tables.read(spec)
        for column, domain in LABEL_COLUMNS[spec].items():
            df = standardise_labels(df, column, mapping, domain)
        return get_standardised_spec(spec), [
            store.write(get_standardised_spec(spec), df)
        ]

    store.commit(
        replace=written
        | dict(run_in_parallel(spark, write_standardised_table, list(LABEL_COLUMNS)))
    )
    return mapping
