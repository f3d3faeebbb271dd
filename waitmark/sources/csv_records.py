"""A parallel, lossless reader for CSV files of any size that have a header row.

In multiline mode, Spark's built-in reader assigns each file to a single task, normalizes line endings inside
quotes, and lets one unclosed quote consume the rest of the file. This module instead reads files as plain text
lines, which are splittable, and then reassembles the multiline records.

Whether a line starts inside quotes depends on everything before it. But there are only two quote states, so each
line is a *state transition*: its end state when entered `from_outside` and when entered `from_inside`. Transitions
compose. Each task reduces its file block to a single transition, a prefix scan over the blocks gives each block's
initial state, and the same scan within a block gives the state of each line. Only one row per block is
materialized, plus the text of the multiline records.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from waitmark.functions.cells import QUOTED_CONTENT_PATTERN, split_cells
from waitmark.operators.skew import broadcast_if_small
from waitmark.sources.storage import materialize

# A quote starts a quoted cell only as the cell's first character. Anything after the closing quote is literal text.
ENDS_IN_QUOTES_PATTERN = (
    rf'(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}\z'
)
OPEN_FROM_UNQUOTED_PATTERN = rf"\A{ENDS_IN_QUOTES_PATTERN}"
OPEN_FROM_QUOTED_PATTERN = (
    rf'\A{QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{ENDS_IN_QUOTES_PATTERN})'
)

# A record is well formed if every closing quote ends its cell.
WELL_FORMED_CELL_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
WELL_FORMED_RECORD_PATTERN = (
    rf"\A{WELL_FORMED_CELL_PATTERN}(?:,{WELL_FORMED_CELL_PATTERN})*+\r?\z"
)

BLOCK_KEY = ["file", "block"]

# Broadcast threshold for the line numbers of multiline records. Above it, a shuffle join is used instead.
BROADCAST_LINES = 1_000_000


def csv_cells(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    """Return the header and records of a CSV file or directory of part files as `line_no`, `is_header` and `cells`.

    The header appears once, with a null line number. An empty file yields no rows.
    """
    header, records = read_csv_records(spark, folder, strict=strict)
    header_df = spark.range(1 if header else 0, numPartitions=1).select(
        lit(None), lit(True), lit(header)
    )
    return records.select("line_no", lit(False).alias("is_header"), "cells").union(
        header_df
    )


def read_csv_records(
    spark: SparkSession, path: str, *, strict: bool = False
) -> tuple[list[str], DataFrame]:
    """Read a CSV file or directory of part files, returning the header and each record's `line_no` and string `cells`.

    Outside quotes, LF or CRLF ends a record and empty lines are skipped. Quoted text is preserved verbatim across any
    number of lines, including in the header. A record's `line_no` is that of its first line, counted across the part
    files in name order. A part file with a mismatched header fails the read.

    A quote that is still open at the end of its file raises `ValueError` with the file name and line number. An
    unclosed quote may also be closed by the next quoted cell, which leaves trailing text after the closing quote.
    With `strict`, a multiline record with such trailing text raises the same error.
    """
    text = col("text")
    line_no = col("line_no")
    cells = _split_record(col("text"))
    lines = _read_lines(spark, path)
    observation = Observation()
    metrics = min_by(cells, "first_line").alias("header"), bool_or("opens").alias(
        "has_long_records"
    )
    blocks = materialize(
        _summarize_blocks(lines).observe(observation, *metrics).drop("text")
    )
    header = observation.get["header"] or []
    numbered_lines = lines.join(broadcast_if_small(blocks), BLOCK_KEY)
    numbered_lines = numbered_lines.withColumn("line_no", col("number") + col("shift"))

    is_header = line_no == col("header_line")
    is_single_line_header = (is_header & ~col("from_outside")).alias("is_header")
    records = numbered_lines.filter(_is_non_empty(text)).select(
        line_no, "file", is_single_line_header, text
    )
    if observation.get["has_long_records"]:
        span_lines, merged_records = _merge_multiline_records(numbered_lines, strict)
        records = records.join(span_lines, "line_no", "left_anti")
        records = records.union(merged_records.select(line_no, "file", is_header, text))
        # A header cell left unclosed on the first line keeps its opening quote, so re-parse the merged header.
        if any(cell.startswith('"') for cell in header):
            is_first_header = line_no == blocks.agg(F.min("header_line")).scalar()
            (header,) = merged_records.filter(is_first_header).select(
                cells
            ).first() or (header,)

    header_error = raise_error(
        concat("file", lit(f" does not start with the header {','.join(header)}"))
    )
    is_record = when(~col("is_header"), True).when(cells == lit(header), False)
    return header, records.filter(is_record.otherwise(header_error)).select(
        line_no, cells.alias("cells")
    )


def _is_non_empty(line: Column) -> Column:
    return ~line.isin("", "\r")


def _split_record(record: Column) -> Column:
    return split_cells(
        when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(record)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `text`, state transition, `file`, `block` and a `number` that is consecutive within a block."""
    scan = spark.read.text(path, lineSep="\n").select(
        col("value").alias("text"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
    )
    # Spark recomputes file splits for each query based on the cores available at the time. Pinning the scan to one RDD
    # gives every pass the same blocks and numbers, even if executors are added or removed in between.
    pinned_scan = DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.javaRDD(), scan._jdf.schema()),
        spark,
    )
    text = col("text")
    has_quote = col("text").contains('"')
    return pinned_scan.withColumns(
        {
            "from_outside": has_quote & text.rlike(OPEN_FROM_UNQUOTED_PATTERN),
            "from_inside": ~has_quote | text.rlike(OPEN_FROM_QUOTED_PATTERN),
        }
    )


def _resets_quote_state() -> Column:
    """Return whether a transition ends in the same state regardless of its initial state."""
    return col("from_outside") == col("from_inside")


def _flips_quote_state() -> Column:
    """Return whether a transition inverts the state. A transition that neither resets nor flips is a no-op."""
    return col("from_outside") & ~col("from_inside")


def _prefix_scan(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the `starts_inside` and `ends_inside` quote states to an ordered sequence of transitions.

    The state is the one set by the last reset, or else the initial state, inverted once for each flip since then.
    """
    odd_flips = col("odd_flips")
    base_state = last(
        when(_resets_quote_state(), col("from_outside") != odd_flips), ignorenulls=True
    ).over(window)
    return (
        transitions.withColumn(
            "odd_flips", count_if(_flips_quote_state()).over(window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(base_state, initial_state) != odd_flips)
        .withColumn(
            "starts_inside", coalesce(lag("ends_inside").over(window), initial_state)
        )
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block with its initial quote state, line number offset and first non-empty line.

    These rows are shuffled to a single partition, but there is only one per file split that Spark planned for the scan.
    """
    number = col("number")
    last_reset = col("last_reset")
    non_empty_number = when(_is_non_empty(col("text")), number)
    reset_number = when(_resets_quote_state(), number)
    summaries = lines.groupBy(*BLOCK_KEY).agg(
        count("*").alias("size"),
        F.min(number).alias("first"),
        F.min(non_empty_number).alias("first_filled"),
        min_by("text", non_empty_number).alias("text"),
        bool_or("from_outside").alias("opens"),
        coalesce(F.max(reset_number), lit(-1)).alias("last_reset"),
        max_by("from_outside", reset_number).alias("reset_to"),
        collect_list(when(_flips_quote_state(), number)).alias("flips"),
    )
    is_flipped = size(F.filter("flips", lambda flip: flip > last_reset)) % 2 == 1
    from_outside, from_inside = (
        coalesce("reset_to", lit(state)) != is_flipped for state in (False, True)
    )
    transitions = summaries.withColumns(
        {"from_outside": from_outside, "from_inside": from_inside}
    )

    offsets = transitions.withColumn(
        "lines_before", F.sum("size").over(Window.orderBy(*BLOCK_KEY)) - col("size")
    )
    file_window = Window.partitionBy("file").orderBy("block")
    return (
        _prefix_scan(offsets, file_window, lit(False))
        .withColumn("shift", col("lines_before") - col("first") + 1)
        .withColumn("first_line", col("first_filled") + col("shift"))
        .select(
            *BLOCK_KEY,
            "shift",
            "first_line",
            "text",
            "opens",
            col("starts_inside").alias("entered_inside"),
            F.min("first_line").over(file_window).alias("header_line"),
            F.min("lines_before").over(file_window).alias("lines_before_file"),
        )
    )


def _merge_multiline_records(
    numbered_lines: DataFrame, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the line numbers that belong to multiline records, and the reassembled records.

    The quote state changes only on the first and last line of such a record, so these boundaries pair up in order.
    Most are paired within their block. At most two per block remain to be paired at the file level.
    """
    text = col("text")
    line_no = col("line_no")
    opens_quote = col("ends_inside")
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy(line_no)
    transitions = numbered_lines.filter(
        (col("opens") | col("entered_inside"))
        & (_resets_quote_state() | _flips_quote_state())
    )
    paired_line = when(opens_quote, lead(line_no).over(block_window)).otherwise(
        lag(line_no).over(block_window)
    )
    observation = Observation()
    spans = materialize(
        _prefix_scan(transitions, block_window, col("entered_inside"))
        .filter(col("starts_inside") != opens_quote)
        .withColumn("paired_in", when(paired_line.isNotNull(), col("block")))
        .withColumn(
            "end",
            lead(line_no).over(
                Window.partitionBy("file", "paired_in").orderBy(line_no)
            ),
        )
        .filter(opens_quote)
        .select("file", "lines_before_file", line_no, "end")
        .observe(
            observation,
            count_if(isnull("end")).alias("unclosed"),
            F.sum(col("end") - line_no + 1).alias("lines"),
        )
    )
    if observation.get["unclosed"]:
        _raise_on_unclosed_quote(spans.filter(isnull("end")))
    span_lines = spans.select(
        line_no.alias("start"), explode(sequence(line_no, "end")).alias("line_no")
    )
    span_lines = (
        broadcast(span_lines)
        if observation.get["lines"] <= BROADCAST_LINES
        else materialize(span_lines)
    )
    merged_records = materialize(
        numbered_lines.join(span_lines, "line_no")
        .groupBy(
            col("start").alias("line_no"), "file", "lines_before_file", "header_line"
        )
        .agg(
            array_join(
                sort_array(collect_list(struct(line_no, text)))["text"], "\n"
            ).alias("text")
        )
    )
    if strict:
        _raise_on_unclosed_quote(
            merged_records.filter(~text.rlike(WELL_FORMED_RECORD_PATTERN))
        )
    return span_lines, merged_records


def _raise_on_unclosed_quote(unclosed_df: DataFrame) -> None:
    if (
        first_row := unclosed_df.select("line_no", "file", "lines_before_file")
        .orderBy("line_no")
        .first()
    ):
        line = first_row.line_no - first_row.lines_before_file
        raise ValueError(
            f"{unquote(first_row.file)} has an unclosed quote in the record that starts in line {line}"
        )
