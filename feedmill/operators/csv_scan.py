"""Read CSV files with differing headers from a DataFrame of their lines.

Spark's CSV reader applies one column order to all files. Here column positions are resolved from each
file's own header. ``lines`` has the columns ``line_id``, ``file_name``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, posexplode, when

from feedmill.functions.csv_cells import split_cells
from feedmill.functions.sql_text import named_struct, quote_name, quote_text
from feedmill.functions.text import (
    NUMBER_TEXT,
    is_missing,
    null_if_missing,
    parse_boolean,
    parse_integer,
)
from feedmill.operators.lookup import lookup_join
from feedmill.schemas import Schema
from feedmill.workspace import cut_lineage


def extract_csv_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, with its cells as ``header``.

    The line numbers alone give an upper bound on the header position, usually line 1. That filter
    is pushed down to the scan, so almost none of the text is read.
    """
    max_header_no = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("first_no"))
        .agg(F.max("first_no"))
    )
    candidates = lines.filter(col("line_no") <= max_header_no.scalar())
    return (
        candidates.groupBy("file_name")
        .agg(expr("min(struct(line_no, line_id, line)) AS first"))
        .select(
            "file_name",
            expr("first.line_id AS header_id"),
            expr("first.line_no AS header_no"),
            expr("first.line AS header_line"),
            split_cells(col("first.line")).alias("header"),
        )
    )


def locate_cells(
    lines: DataFrame, schema: Schema, first_lines: DataFrame | None = None
) -> DataFrame:
    """Extract the cells of the declared columns from every header and record. Empty lines are dropped.

    Adds ``is_header``; ``has_surplus``, true if a record has more cells than its header; and two structs
    keyed by field: ``positions``, null if the column isn't in the header, and ``cells``, also null if
    the record is too short. If a header has duplicate names, the last occurrence is used.

    Pass the files' ``first_lines``, if available, to avoid scanning ``lines`` for headers.
    """
    position_exprs = {
        field.name: f"size(header) - nullif(int(array_position(reverse(header), {quote_text(field.key)})), 0)"
        for field in schema.members
    }
    layouts = extract_csv_headers(
        lines if first_lines is None else first_lines
    ).selectExpr(
        "file_name",
        "header_id",
        "size(header) AS width",
        f"{named_struct(position_exprs)} AS positions",
    )
    joined_df = lookup_join(
        lines, cut_lineage(layouts), ["file_name"], spread_by="line_id"
    )
    cell_exprs = {
        name: f"get(all_cells, positions.{quote_name(name)})" for name in position_exprs
    }
    return (
        joined_df.filter("line != '' OR line_id = header_id")
        .withColumn("all_cells", split_cells(col("line")))
        .selectExpr(
            *map(quote_name, lines.columns),
            "line_id = header_id AS is_header",
            "size(all_cells) > width AS has_surplus",
            "positions",
            f"{named_struct(cell_exprs)} AS cells",
        )
    )


def scan_csv(
    lines: DataFrame,
    schema: Schema,
    null_markers: Sequence[str] = (),
    first_lines: DataFrame | None = None,
) -> DataFrame:
    """Return each record's ``file_name`` and declared columns as strings, replacing ``null_markers`` with null."""
    cells = (
        null_if_missing(col("cells")[field.name], null_markers).alias(field.name)
        for field in schema.members
    )
    return (
        locate_cells(lines, schema, first_lines)
        .filter("NOT is_header")
        .select("file_name", *cells)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its present and missing values."""
    headers = cut_lineage(extract_csv_headers(lines))
    records = lookup_join(
        lines,
        headers.select("file_name", "header_id"),
        ["file_name"],
        spread_by="line_id",
    )
    cells = records.filter("line != '' AND line_id != header_id").select(
        "file_name", posexplode(split_cells(col("line"))).alias("position", "cell")
    )
    cell = col("cell")
    cell_type = (
        when(is_missing(cell), None)
        .when(
            cell.rlike(NUMBER_TEXT),
            when(parse_integer(cell).isNull(), "double").otherwise("long"),
        )
        .when(parse_boolean(cell).isNotNull(), "boolean")
        .otherwise("string")
    )
    column_stats = (
        cells.groupBy("file_name", "position", cell_type.alias("type"))
        .count()
        .groupBy("file_name", "position")
        .agg(
            collect_set("type").alias("types"),
            F.sum("count").alias("cells"),
            expr("sum(if(type IS NULL, 0, count)) AS filled"),
        )
    )
    header_columns = headers.select(
        "file_name", posexplode("header").alias("position", "column_name")
    )
    return header_columns.join(
        column_stats.hint("merge"), ["file_name", "position"], "left"
    ).selectExpr(
        "file_name",
        "position + 1 AS column_no",
        "column_name",
        """CASE WHEN size(types) = 1 THEN types[0] WHEN sort_array(types) = array('double', 'long') THEN 'double'
                WHEN size(types) > 1 THEN 'string' END AS inferred_type""",
        "coalesce(filled, 0) AS value_count",
        # Every record has a first cell, so the maximum cell count across columns is the file's record count.
        "coalesce(max(cells) OVER (PARTITION BY file_name), 0) - coalesce(filled, 0) AS null_count",
    )
