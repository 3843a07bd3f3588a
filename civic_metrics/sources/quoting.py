"""Quote handling for delimited text: split records into cells and reassemble multiline records.

A quote opens a quoted cell only at the start of the cell, is escaped by doubling inside one, and is literal elsewhere.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    lit,
    max_by,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from civic_metrics.sources.text_files import strip_carriage_return
from civic_metrics.storage import materialize

# Number of lines per block. A single task tracks the quote state within each block.
BLOCK_LINES = 2**16

_QUOTED_TEXT = '(?:[^"]++|"")*+'


def split_cells(text: Column, separator: str, quoted: bool) -> Column:
    """Split the record in `text` into cells. Empty cells are null unless quoted."""
    record = strip_carriage_return(text)
    sep_pattern = re.escape(separator)
    cell_pattern = lit(f'((?:"{_QUOTED_TEXT}")?+[^{sep_pattern}]*+){sep_pattern}')

    def parse_cell(raw: Column) -> Column:
        content, suffix = (
            regexp_extract(raw, f'(?s)^"({_QUOTED_TEXT})"(.*)', group)
            for group in (1, 2)
        )
        unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(raw.startswith('"'), unquoted).when(raw != "", raw)

    plain = transform(split(record, sep_pattern), lambda raw: when(raw != "", raw))
    raw_cells = regexp_extract_all(concat(record, lit(separator)), cell_pattern)
    return (
        when(text.contains('"'), transform(raw_cells, parse_cell)).otherwise(plain)
        if quoted
        else plain
    )


def ends_in_quotes(line: Column, separator: str) -> Column:
    """Whether a line that starts a record ends inside a quoted cell."""
    sep_pattern = re.escape(separator)
    complete_cells_pattern = (
        f'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^{sep_pattern}]*+{sep_pattern})*+'
    )
    return line.contains('"') & line.rlike(
        rf'^{complete_cells_pattern}"{_QUOTED_TEXT}\z'
    )


def split_records(files_df: DataFrame, separator: str) -> DataFrame:
    """Split the whole-file `text` of each `uri` into one row per record, with its 1-based position as `place`."""
    sep_pattern = re.escape(separator)
    text = col("text")
    cell = rf'(?:"{_QUOTED_TEXT}(?:"|\z))?+[^{sep_pattern}\n]*+'
    records = regexp_extract_all(
        text,
        lit(rf"(?!\z)(?:\A\x{{feff}})?+((?:{cell}{sep_pattern})*+{cell})(?:\n|\z)"),
    )
    validated_text = when(
        ends_in_quotes(text, separator), _raise_unclosed_quote("uri")
    ).otherwise(text)
    exploded = files_df.select(
        "uri", "split", posexplode(records).alias("place", "text")
    )
    return exploded.withColumns({"place": col("place") + 1, "text": validated_text})


def join_quoted_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Reassemble numbered `lines` into records, with the `seq` of their last line and the `place` of their first.

    Only blocks that may contain a quoted line break are shuffled.
    """
    text = col("text")
    is_first_line = col("place") == 1
    steps = lines.withColumns(
        {
            "block": floor(col("seq") / BLOCK_LINES),
            "if_closed": ends_in_quotes(text, separator),
            "if_open": ends_in_quotes(
                when(is_first_line, text).otherwise(concat(lit('"'), text)), separator
            ),
        }
    )
    blocks = steps.groupBy("block").agg(
        bool_or("if_closed").alias("opens"), bool_and("if_open").alias("passes")
    )
    # A block can start inside quotes only if no block has closed them since the last block that opened any.
    preceding = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    may_start_open = last(
        when(col("opens") | ~col("passes"), col("opens")), ignorenulls=True
    ).over(preceding)
    candidate_blocks = (
        blocks.withColumn("inherits", may_start_open)
        .where("opens OR inherits")
        .select("block")
    )
    candidate_blocks = materialize(candidate_blocks, "quoted-blocks")
    records = _join_lines(steps.join(candidate_blocks, "block", "left_semi"))
    return records.unionByName(
        steps.join(candidate_blocks, "block", "left_anti").select(records.columns)
    )


def _raise_unclosed_quote(file: str) -> Column:
    return raise_error(concat(file, lit(" ends inside a quoted cell.")))


def _compose_quote_transitions(steps: DataFrame, window: Window) -> DataFrame:
    """Compose per-step quote state transitions into cumulative transitions over `window`.

    `if_closed` and `if_open` indicate whether a step ends inside quotes for each starting state. A step preserves,
    toggles or sets the state, so the result is the last state set, inverted once for each subsequent toggle.
    """
    if_closed = col("if_closed")
    if_open = col("if_open")
    parity_df = steps.withColumn(
        "flipped", count_if(if_closed & ~if_open).over(window) % 2 == 1
    )
    last_set = last(
        when(if_closed == if_open, if_closed != col("flipped")), ignorenulls=True
    ).over(window)
    start_states = {"if_closed": lit(False), "if_open": lit(True)}
    end_states = {
        name: coalesce(last_set, start) != col("flipped")
        for name, start in start_states.items()
    }
    return parity_df.withColumns(end_states)


def _join_lines(steps: DataFrame) -> DataFrame:
    """Concatenate each record's lines by evaluating every block from both quote states, then chaining the blocks."""
    within_block = Window.partitionBy("block").orderBy("seq")
    across_blocks = Window.orderBy("block")
    line_states = _compose_quote_transitions(steps, within_block)
    states = ("if_closed", "if_open")
    blocks = line_states.groupBy("block").agg(
        *[max_by(state, "seq").alias(state) for state in states],
        *[
            F.max(when(~col(state), col("seq"))).alias(f"last_end_{state}")
            for state in states
        ],
    )
    starts_open = lag("if_closed", 1, False).over(across_blocks)
    block_states = _compose_quote_transitions(blocks, across_blocks).withColumn(
        "starts_open", starts_open
    )

    def select_by_state(prefix: str) -> Column:
        return when(col("starts_open"), col(f"{prefix}if_open")).otherwise(
            col(f"{prefix}if_closed")
        )

    def max_preceding(value: Column, window: Window) -> Column:
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    last_end = max_preceding(select_by_state("last_end_"), across_blocks)
    block_starts = block_states.select(
        "block", "starts_open", last_end.alias("last_end")
    )
    end = when(~select_by_state(""), col("seq")).when(
        col("place") == col("places"), _raise_unclosed_quote("file")
    )
    # Each record's grouping key is the `seq` of the line that ends the previous record.
    boundaries_df = line_states.join(block_starts, "block").withColumn("end", end)
    keyed_df = boundaries_df.withColumn(
        "record", coalesce(max_preceding(col("end"), within_block), "last_end")
    )
    record_text = array_join(
        sort_array(collect_list(struct("seq", "text")))["text"], "\n"
    )
    records = keyed_df.groupBy("uri", "taken_lines", "record").agg(
        F.max("end").alias("seq"),
        F.min("place").alias("place"),
        record_text.alias("text"),
    )
    return materialize(records.drop("record"), "delimited-records")
