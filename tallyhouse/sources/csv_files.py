"""Read CSV files in parallel, preserving record order and supporting multiline quoted cells.

Spark's ``multiLine`` mode reads each file in a single task. This module splits files into blocks as
plain text and then reassembles multiline records. Parsing a line requires only one bit of state:
whether the previous line ends inside a quoted cell ("open") or not ("closed"). Each line's end state
is computed for both start states, and these transitions are composed within each block and then
across a file's blocks.

An unmatched quote would merge all subsequent lines into one cell. This is detected when the file
ends before the cell closes, or the next quote is followed by neither a comma nor a line ending. The
affected lines then become separate records, and only the line with the unmatched quote is flagged
as ``is_broken``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.csv_text import QUOTED_TEXT
from tallyhouse.sources.scratch import materialize

# Matches zero or more complete cells followed by a cell with an unclosed quote.
_ENDS_IN_QUOTES = rf'^(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
# Matches a continuation of a quoted cell, whether or not it closes the cell.
_CONTINUES_CELL = rf'^{QUOTED_TEXT}(?:\z|",|"\r?\z)'

_TRANSITION_COLUMNS = ["open_if_closed", "open_if_open"]
_LINE_COLUMNS = [
    "file",
    "block",
    "place",
    "text",
    "is_broken",
    "continues",
    *_TRANSITION_COLUMNS,
]
_RECORD_KEY = ["file", "record_no"]


def assemble_csv(
    text_scan: DataFrame, extract_load_id: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Assemble text lines into CSV headers and records.

    ``text_scan`` has the ``value``, ``file_path`` and ``file_block_start`` of lines split on ``\\n``.
    ``extract_load_id`` maps a file path to its load ID.

    Returns ``(load_id, file, header_line)`` and ``(load_id, file, line_id, line_text, is_broken)``.
    ``line_id`` numbers each load's records consecutively from 1, across its files in name order.
    """
    assigned_lines = _assign_lines_to_records(
        _physical_lines(text_scan), extract_load_id
    )
    unclosed_records = _find_unclosed_records(assigned_lines)
    if not unclosed_records.isEmpty():
        assigned_lines = _assign_lines_to_records(
            _split_unclosed_records(assigned_lines, unclosed_records), extract_load_id
        )

    record_columns = ["load_id", "records_before_file", *_RECORD_KEY]
    text = col("text")
    is_first_line = (col("block") == 0) & (col("place") == 1)
    single_line_records = assigned_lines.filter(
        ~col("is_piece") & (~_is_empty(text) | is_first_line)
    )
    fragments = sort_array(collect_list(struct("block", "place", "text")))
    multiline_records = (
        assigned_lines.filter("is_piece")
        .groupBy(*record_columns)
        .agg(array_join(fragments["text"], "\n"))
    )
    records = single_line_records.select(*record_columns, text, "is_broken").union(
        multiline_records.select("*", lit(False))
    )

    line = regexp_replace("text", r"\r\z", "")
    line_id = col("records_before_file") + col("record_no")
    is_header = col("record_no") == 0
    return (
        records.filter(is_header).select("load_id", "file", line.alias("header_line")),
        records.filter(~is_header).select(
            "load_id",
            "file",
            line_id.alias("line_id"),
            line.alias("line_text"),
            "is_broken",
        ),
    )


def _physical_lines(text_scan: DataFrame) -> DataFrame:
    """Compute each line's ending quote state for both possible start states.

    A line that cannot continue a quoted cell starts a new record.
    """
    text = col("value")
    has_quote = text.contains('"')
    can_continue_cell = ~has_quote | text.rlike(_CONTINUES_CELL)
    open_if_closed = has_quote & text.rlike(_ENDS_IN_QUOTES)
    open_if_open = ~has_quote | concat(lit('"'), text).rlike(_ENDS_IN_QUOTES)
    return text_scan.select(
        *(
            "file_path",
            "file_block_start",
            monotonically_increasing_id(),
            text,
            lit(False),
        ),
        *(
            can_continue_cell,
            open_if_closed,
            when(can_continue_cell, open_if_open).otherwise(open_if_closed),
        ),
    ).toDF(*_LINE_COLUMNS)


def _assign_lines_to_records(
    lines: DataFrame, extract_load_id: Callable[[Column], Column]
) -> DataFrame:
    """Assign each line a record number, flagging record fragments and lines that end in quotes."""
    lines = materialize(_index_lines_within_blocks(lines))
    # Materializing shows Spark that the block table is small, so the join avoids shuffling lines.
    blocks = materialize(_compute_block_offsets(lines, extract_load_id))
    block_is_open = col("block_is_open")
    starts_in_quotes = _starts_in_quotes(block_is_open) & col("continues")
    return lines.join(blocks, ["file", "block"]).select(
        *(*_LINE_COLUMNS, "load_id", "records_before_file"),
        (
            col("records_before_block")
            + _select_by_quote_state(block_is_open, "records")
        ).alias("record_no"),
        (starts_in_quotes | col("open_if_closed")).alias("is_piece"),
        _select_by_quote_state(starts_in_quotes, "open").alias("ends_open"),
    )


def _find_unclosed_records(assigned_lines: DataFrame) -> DataFrame:
    fragments_by_record = assigned_lines.filter("is_piece").groupBy(*_RECORD_KEY)
    return fragments_by_record.agg(bool_and("ends_open").alias("is_unclosed")).filter(
        "is_unclosed"
    )


def _split_unclosed_records(
    assigned_lines: DataFrame, unclosed_records: DataFrame
) -> DataFrame:
    """Clear the quote transitions of unclosed records so their lines parse as separate records."""
    is_unclosed = isnotnull("is_unclosed")
    updates = {name: col(name) & ~is_unclosed for name in _TRANSITION_COLUMNS}
    updates["is_broken"] = is_unclosed & col("open_if_closed")
    return (
        join_lookup(assigned_lines, unclosed_records, _RECORD_KEY)
        .withColumns(updates)
        .select(*_LINE_COLUMNS)
    )


def _index_lines_within_blocks(lines: DataFrame) -> DataFrame:
    """Add each line's position in its block and running record counts for both start states."""
    block_window = Window.partitionBy("file", "block").orderBy("read_order")
    lines = lines.withColumnRenamed("place", "read_order")
    indexed_lines = _accumulate_quote_state(lines, block_window).withColumn(
        "place", row_number().over(block_window)
    )
    can_start_record = ~_is_empty(col("text")) & (
        (col("block") > 0) | (col("place") > 1)
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_counts = {}
    for start_state, is_open in (("closed", False), ("open", True)):
        is_continuation = _starts_in_quotes(lit(is_open)) & col("continues")
        record_counts[f"records_if_{start_state}"] = count_if(
            can_start_record & ~is_continuation
        ).over(running_window)
    return indexed_lines.withColumns(record_counts).drop("read_order")


def _compute_block_offsets(
    lines: DataFrame, extract_load_id: Callable[[Column], Column]
) -> DataFrame:
    """Compute each block's starting quote state and the number of records preceding it."""
    line_end_state = {
        "open_if_closed": _select_by_quote_state(_starts_in_quotes(lit(False)), "open"),
        "open_if_open": _select_by_quote_state(_starts_in_quotes(lit(True)), "open"),
        "records_if_closed": col("records_if_closed"),
        "records_if_open": col("records_if_open"),
    }
    blocks = lines.groupBy("file", "block").agg(
        extract_load_id(col("file")).alias("load_id"),
        *(max_by(value, "place").alias(name) for name, value in line_end_state.items()),
    )
    # These windows hold one row per block, not per line.
    file_window = Window.partitionBy("load_id", "file").orderBy("block")
    load_window = Window.partitionBy("load_id").orderBy("file", "block")
    block_is_open = _starts_in_quotes(lit(False))
    offset_in_file, offset_in_load = (
        coalesce(
            F.sum(_select_by_quote_state(block_is_open, "records")).over(
                _preceding_rows(window)
            ),
            lit(0),
        )
        for window in (file_window, load_window)
    )
    return _accumulate_quote_state(blocks.repartition("load_id"), file_window).select(
        "load_id",
        "file",
        "block",
        block_is_open.alias("block_is_open"),
        offset_in_file.alias("records_before_block"),
        (offset_in_load - offset_in_file).alias("records_before_file"),
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add columns summarizing each row's preceding transitions for :func:`_starts_in_quotes`.

    A transition preserves the quote state, flips it, or resets it to a fixed value. A row's start
    state is therefore the last reset value (or the initial state), inverted once per later flip.
    """
    open_if_closed = col("open_if_closed")
    open_if_open = col("open_if_open")
    reset_value = when(
        open_if_closed == open_if_open, open_if_closed.cast("int") + col("flips")
    )
    return transitions.withColumn(
        "flips", count_if(open_if_closed & ~open_if_open).over(_preceding_rows(window))
    ).withColumn(
        "last_setting",
        last(reset_value, ignorenulls=True).over(_preceding_rows(window)),
    )


def _starts_in_quotes(initial_state: Column) -> Column:
    return (coalesce("last_setting", initial_state.cast("int")) + col("flips")) % 2 == 1


def _select_by_quote_state(starts_in_quotes: Column, prefix: str) -> Column:
    return when(starts_in_quotes, col(f"{prefix}_if_open")).otherwise(
        col(f"{prefix}_if_closed")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_empty(text: Column) -> Column:
    return text.isin("", "\r")
