"""Split CSV lines and map their cells to columns by header name.

Spark's CSV reader maps columns by position and reads both empty and missing cells as null. Feeds
can reorder their columns, and empty and missing cells produce different row hashes, so lines are
parsed with column expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

# Matches a quoted cell's contents. Possessive quantifiers prevent stack overflows on long cells.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'((?:"{QUOTED_TEXT}")?+[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a line into cell values, using a plain comma split in the common case of no quotes."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    values = transform(cells, _unquote)
    return when(line.contains('"'), values).otherwise(split(line, ",", -1))


def _unquote(cell: Column) -> Column:
    content = regexp_replace(cell, rf'^"({QUOTED_TEXT})"?', "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_header(header: Column) -> Column:
    """Return a header line's column names, or an empty array if the header is null or empty."""
    return when(header != "", split_cells(header)).otherwise(
        array().cast("array<string>")
    )


def parse_csv_records(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    source_names: Column | None = None,
) -> DataFrame:
    """Parse each non-empty line, adding ``columns`` as raw strings alongside the input columns.

    ``lines`` has ``line_text`` and ``headers`` has ``header_line``. They are joined on their common
    columns, which identify a load or a file. Cells missing from the header or from a short line are
    null. For duplicate header names, the last occurrence is used.

    ``source_names`` is an array expression over ``headers`` giving each column's header name, for
    callers that read several feeds in one scan. It defaults to the names in ``columns``.
    """
    header_names = parse_header(col("header_line"))
    # Resolve names to indices once per header, so each cell only needs an array lookup.
    cell_indices = transform(
        lit(list(columns)) if source_names is None else source_names,
        lambda name: when(
            array_contains(header_names, name),
            (size(header_names) - array_position(reverse(header_names), name)).cast(
                "int"
            ),
        ),
    )
    header_layouts = headers.withColumn("_slots", cell_indices).drop("header_line")
    parsed_lines = (
        lines.filter(col("line_text") != "")
        .join(
            header_layouts, [name for name in headers.columns if name in lines.columns]
        )
        .withColumn("_cells", split_cells(col("line_text")))
    )
    cells = {
        name: get("_cells", get("_slots", index)) for index, name in enumerate(columns)
    }
    return parsed_lines.withColumns(cells).drop("_cells", "_slots")
