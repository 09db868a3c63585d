"""Parse and validate CSV cells against a declared schema.

Parsing is separate from validation. :func:`parse_cells` parses each cell once and records its error
code, if any; :class:`CsvRules` then defines which errors are fatal and which values are stored.
A single pass over the text can therefore serve outputs with different rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from feedmill.functions.decimals import parse_decimal
from feedmill.functions.json_values import absent_value
from feedmill.functions.sql_text import named_struct, quote_name, quote_text
from feedmill.functions.text import (
    MISSING_MARKERS,
    null_if_missing,
    parse_boolean,
    parse_integer,
    parse_real,
)
from feedmill.functions.times import (
    ISO_DATE,
    parse_date,
    parse_time_of_day,
    parse_wall_clock,
    to_instant,
)
from feedmill.operators.columns import with_columns_evaluated_once
from feedmill.schemas import Field, Schema

_PARSERS = {
    "boolean": parse_boolean,
    "int": lambda text: parse_integer(text, "int"),
    "long": parse_integer,
    "float": lambda text: parse_real(text, "float"),
    "double": parse_real,
    "time": parse_time_of_day,
    "timestamp": parse_wall_clock,
    "local_timestamp": parse_wall_clock,
}


def parse_cells(
    cells_df: DataFrame,
    schema: Schema,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Add the ``parsed`` and ``problems`` structs to the output of ``locate_cells``.

    A cell's error code is the first match among ``no_column`` (on the header line), ``no_cell``
    and, except for plain string columns, ``missing``, ``bad_form``, ``too_large`` and
    ``too_fine``. Dates are parsed with ``date_format``, and timestamps as wall-clock times.
    """
    parse_results = struct(
        *(_parse_cell(field, date_format).alias(field.name) for field in schema.members)
    )
    value_exprs = {
        field.name: f"readings.{quote_name(field.name)}"
        + (".value" if field.kind == "decimal" else "")
        for field in schema.members
    }
    error_exprs = {
        field.name: _cell_error_expr(field, missing_markers) for field in schema.members
    }
    parsed_df = cells_df.withColumn("readings", parse_results)
    typed_df = with_columns_evaluated_once(
        parsed_df,
        parsed=expr(named_struct(value_exprs)),
        problems=expr(named_struct(error_exprs)),
    )
    return typed_df.drop("readings")


@dataclass(frozen=True)
class CsvRules:
    """Rules for validating parsed cells and converting them to output records.

    schema:          the output fields. An absent or missing cell is fatal unless its field is nullable.
    may_lose_digits: whether a decimal with too many digits is rounded half to even instead of rejected.
    allows_surplus:  whether a record may have more cells than its header.
    null_markers:    the values in string columns that are stored as null.
    zone:            the time zone used to interpret the wall-clock times in ``timestamp`` fields.
    """

    schema: Schema
    may_lose_digits: bool = True
    allows_surplus: bool = True
    null_markers: tuple[str, ...] = ()
    zone: str = "UTC"

    def fatal_problems(self, field: Field) -> list[str]:
        error_codes = ["no_column", "bad_form", "too_large"]
        error_codes += [] if self.may_lose_digits else ["too_fine"]
        error_codes += [] if field.may_be_absent else ["no_cell"]
        return error_codes + ([] if field.nullable else ["missing"])

    def cell_fails(self, field: Field) -> str:
        """Return a Spark SQL predicate that is true when the cell for ``field`` has a fatal error."""
        fatal_codes = ", ".join(map(quote_text, self.fatal_problems(field)))
        return f"(problems.{quote_name(field.name)} IN ({fatal_codes})) IS TRUE"

    def line_fails(self) -> Column:
        checks = [self.cell_fails(field) for field in self.schema.members]
        return expr(
            " OR ".join(checks if self.allows_surplus else [*checks, "has_surplus"])
        )

    def stored_columns(self) -> list[Column]:
        return [self._stored(field).alias(field.name) for field in self.schema.members]

    def _stored(self, field: Field) -> Column:
        value = expr(f"parsed.{quote_name(field.name)}")
        if field.kind == "timestamp":
            value = to_instant(value, self.zone)
        elif field.kind == "string":
            value = null_if_missing(value, self.null_markers)
        if field.absent_value() is None:
            return value
        return when(
            col("cells")[field.name].isNull(), expr(absent_value(field))
        ).otherwise(value)


def _parse_cell(field: Field, date_format: str) -> Column:
    cell = expr(f"cells.{quote_name(field.name)}")
    if field.kind == "decimal":
        return parse_decimal(cell, field.precision, field.scale)
    if field.kind == "date":
        return parse_date(cell, date_format)
    if field.kind == "string":
        return when(cell.isin(*field.symbols), cell) if field.symbols else cell
    if field.kind not in _PARSERS:
        raise ValueError(f"A CSV cell can't hold the {field.kind} field {field.key!r}.")
    return _PARSERS[field.kind](cell)


def _cell_error_expr(field: Field, missing_markers: Sequence[str]) -> str:
    name = quote_name(field.name)
    cases = [
        (f"positions.{name} IS NULL", "if(is_header, 'no_column', NULL)"),
        ("is_header", "NULL"),
        (f"cells.{name} IS NULL", "'no_cell'"),
    ]
    if field.kind != "string" or field.symbols:
        is_marker = (
            f"cells.{name} IN ({', '.join(map(quote_text, missing_markers))})"
            if missing_markers
            else "false"
        )
        cases.append(
            (f"readings.{name} IS NULL", f"if({is_marker}, 'missing', 'bad_form')")
        )
    if field.kind == "decimal":
        cases += [
            (f"readings.{name}.value IS NULL", "'too_large'"),
            (f"readings.{name}.rounded", "'too_fine'"),
        ]
    return f"CASE {' '.join(f'WHEN {condition} THEN {error}' for condition, error in cases)} END"
