"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import Workspace, digest, unwrap_rows, wrap_rows
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

MIN_DOCUMENTS = 2
MIN_LENGTH = 10


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the first document.

    Text is split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and are always kept if fewer than ``min_length`` code points remain. The document with the
    smallest id keeps all its occurrences of a line.

    All rows are returned, with the text rebuilt from the remaining lines. ``n_lines`` (before
    dropping) and ``n_dropped`` are added, overwriting columns of the same name. A null or empty
    text counts as one empty line and is left unchanged. Rows with the same id count as one
    document, though each keeps its own lines, and null ids sort last. Empty input returns an empty
    DataFrame. Runtime is linear in the text length.

    Only line hashes and positions are shuffled to find duplicates. Texts are shuffled at most once,
    to join them with the positions to drop.
    """
    key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))
    keyed_docs = wrap_rows(docs, key=key)
    text = col("row")[text_column]
    split_lines = split(coalesce(text, lit("")), "\n")

    with Workspace(docs.sparkSession) as workspace:
        lines = keyed_docs.select(
            "key", posexplode(split_lines).alias("position", "line")
        )
        trimmed = btrim("line", lit(string.whitespace))
        lines = lines.filter(length(trimmed) >= min_length)
        lines = workspace.materialize(
            lines.withColumn("line", digest(_ascii_lower(trimmed)))
        )
        positions_df = materialize(_find_positions_to_drop(lines, min_documents))

    lines, dropped_positions = col("lines"), col("dropped")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    deduplicated_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    result_columns = {
        text_column: when(dropped_positions.isNull(), text).otherwise(
            deduplicated_text
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": coalesce(array_size(dropped_positions), lit(0)).cast("bigint"),
    }
    return unwrap_rows(
        join_lookup(keyed_docs, positions_df, "key").withColumn("lines", split_lines),
        result_columns,
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    line_doc_pairs = lines.select("line", "key.id").distinct()
    repeated_lines = (
        line_doc_pairs.groupBy("line")
        .agg(count("*").alias("documents"), F.min("id").alias("owner"))
        .filter(col("documents") >= min_documents)
    )
    duplicates = join_lookup(lines, repeated_lines, "line", "inner")
    duplicates = duplicates.filter(~col("key.id").eqNullSafe(col("owner")))
    return duplicates.groupBy("key").agg(collect_set("position").alias("dropped"))


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)
