"""Reassemble multiline CSV records (line breaks inside quotes), in parallel within a file.

Whether a line ends a record depends on all preceding lines, which is why Spark's own reader processes
such a file in a single task. But a line can only start in one of two states: outside or inside quotes.
Each slice of a file is therefore evaluated for both, and the preceding slices determine which applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from feedmill.functions.csv_cells import has_unclosed_quote
from feedmill.workspace import Stage

MAX_LINES_PER_RECORD = 10_000

_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def join_quoted_lines(
    lines: DataFrame, stage: Stage, max_lines: int = MAX_LINES_PER_RECORD
) -> DataFrame:
    """Merge ``lines`` into one row per CSV record. Lines must be split on line feeds only and numbered from 1.

    Each record keeps the columns of its first line, with its full text in ``line``, minus a trailing carriage
    return. ``is_unclosed`` is true if a quote is still open at the end of the file or after ``max_lines``
    lines. Such text is split into bounded fragments, so a stray quote can't pull a whole file into one row.
    """
    line = col("line")
    slice_window = Window.partitionBy("file_name", "slice").orderBy("line_no")
    transitions = lines.withColumns(
        {
            "slice": expr(f"(line_no - 1) DIV {max_lines}"),
            "from_outside": has_unclosed_quote(line),
            "from_inside": ~line.contains('"')
            | has_unclosed_quote(concat(lit('"'), line)),
        }
    )
    # Skip lines that don't change the quote state, but keep each full slice's last line so the slice is represented.
    line_states = _accumulate_quote_state(
        transitions.filter(
            f"from_outside OR NOT from_inside OR line_no % {max_lines} = 0"
        ),
        slice_window,
    )
    slices = line_states.groupBy("file_name", "slice").agg(
        *(max_by(name, "line_no").alias(name) for name in _QUOTE_STATE_COLUMNS)
    )
    unclosed_slices = _accumulate_quote_state(
        slices, Window.partitionBy("file_name").orderBy("slice")
    ).filter("from_outside")
    start_states = stage(
        unclosed_slices.selectExpr(
            "file_name", "slice + 1 AS slice", "true AS begins_inside"
        )
    )

    starts_in_quotes = col("begins_inside").isNotNull()
    state_df = _accumulate_quote_state(
        transitions.join(
            start_states.hint("shuffle_hash"), ["file_name", "slice"], "left"
        ),
        slice_window,
    )
    state_df = state_df.withColumn(
        "is_open",
        when(starts_in_quotes, col("from_inside")).otherwise(col("from_outside")),
    )
    state_df = state_df.withColumn(
        "begins", ~coalesce(lag("is_open").over(slice_window), starts_in_quotes)
    )
    fragments = stage(
        _merge_fragments(
            state_df.withColumn("record", count_if("begins").over(slice_window)),
            "slice",
            "record",
        )
    )

    is_complete = expr("begins AND NOT is_open")
    boundary_key = expr("slice + int(begins) AS slice")
    records = (
        fragments.filter(is_complete)
        .drop("record")
        .unionByName(_merge_fragments(fragments.filter(~is_complete), boundary_key))
    )
    is_too_long = regexp_count("line", lit("\n")) >= max_lines
    return records.withColumn("is_unclosed", ~is_complete | is_too_long).select(
        *(
            regexp_replace(name, r"\r\z", "").alias(name) if name == "line" else name
            for name in lines.columns
        ),
        "is_unclosed",
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``from_outside`` and ``from_inside`` cumulative: whether a quote is open after all transitions so far.

    Each transition either resets the state regardless of its previous value, preserves it, or toggles it.
    """
    toggle_count = count_if(expr("from_outside AND NOT from_inside")).over(window)
    last_reset = last(
        expr("if(from_outside = from_inside, int(from_outside) + turns, NULL)"), True
    ).over(window)
    states = {
        name: expr(f"(coalesce(settled, {start}) + turns) % 2 = 1")
        for start, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    return (
        transitions.withColumn("turns", toggle_count)
        .withColumn("settled", last_reset)
        .withColumns(states)
        .select(transitions.columns)
    )


def _merge_fragments(fragments: DataFrame, *group_keys: str | Column) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return fragments.groupBy("file_name", *group_keys).agg(
        *(
            min_by(name, "line_no").alias(name)
            for name in ("line_id", "line_no", "received_at", "begins")
        ),
        max_by("is_open", "line_no").alias("is_open"),
        array_join(sorted_lines["line"], "\n").alias("line"),
    )
