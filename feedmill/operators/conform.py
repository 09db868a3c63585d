"""Conform already typed rows to a declared schema, or serialise them as JSON that follows it.

Columns are matched to fields by stored name, case-insensitively and at every nesting level.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

from feedmill.functions.json_values import absent_value
from feedmill.functions.sql_text import (
    finite_or_null,
    matching_labels,
    named_struct,
    quote_name,
)
from feedmill.schemas import Field, Schema


def conform_to_schema(
    df: DataFrame, schema: Schema, source_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``record`` struct with the schema's field names, order and types, and a ``missing_fields`` column.

    ``missing_fields`` lists the dotted paths, as named in ``df``, of null required fields and of all
    values that can't be cast to their declared type. A null struct is listed without its nested
    fields. Fields absent from ``df`` take their defaults, and extra columns are excluded from
    ``record``. ``source_columns`` maps top-level fields to input columns that have a different name.
    """
    field_pairs = list(_match_fields(schema, df.schema, source_columns))
    record_expr = named_struct(
        {field.name: _stored(field, column, "") for field, column in field_pairs}
    )
    checks = [
        check
        for field, column in field_pairs
        if column
        for check in _missing_field_conditions(field, column, "", "")
    ]
    return df.selectExpr(
        "*", f"{record_expr} AS record", f"{matching_labels(checks)} AS missing_fields"
    )


def to_json_line(
    df: DataFrame, schema: Schema, source_columns: Mapping[str, str] | None = None
) -> Column:
    """Serialise each row as a JSON object with the schema's source keys and nesting.

    Nulls are written explicitly. NaN and infinities become null, as JSON can't represent them. Numbers
    keep their precision from ``df``. Optional fields absent from ``df`` are omitted.
    """
    return to_json_with_nulls(_json_object(schema, df.schema, "", source_columns))


def to_json_with_nulls(struct_expr: str) -> Column:
    return expr(f"to_json({struct_expr}, map('ignoreNullFields', 'false'))")


def _match_fields(
    parent: Field, input_type: DataType, source_columns: Mapping[str, str] | None = None
) -> Iterator[tuple[Field, StructField | None]]:
    if not isinstance(input_type, StructType):
        raise ValueError(
            f"The record {parent.key!r} needs a struct, not {input_type.simpleString()}."
        )
    columns_by_name = {column.name.lower(): column for column in input_type}
    for field in parent.members:
        name = (source_columns or {}).get(field.name, field.name)
        column = columns_by_name.get(name.lower()) or columns_by_name.get(
            field.key.lower()
        )
        if column is None and not field.may_be_absent:
            raise ValueError(f"No column holds the required field {field.key!r}.")
        yield field, column


def _stored(field: Field, column: StructField | None, sql_prefix: str) -> str:
    if column is None:
        return absent_value(field)
    value = sql_prefix + quote_name(column.name)
    if field.kind != "record":
        return f"try_cast({value} AS {field.spark_type()})"
    child_exprs = {
        child.name: _stored(child, child_col, f"{value}.")
        for child, child_col in _match_fields(field, column.dataType)
    }
    return f"if({value} IS NULL, NULL, {named_struct(child_exprs)})"


def _missing_field_conditions(
    field: Field, column: StructField, sql_prefix: str, path_prefix: str
) -> Iterator[tuple[str, str]]:
    """Yield each path at or under ``field`` that can be missing, with the SQL condition that detects it."""
    value = sql_prefix + quote_name(column.name)
    path = path_prefix + column.name
    is_null = f"{value if field.kind == 'record' else _stored(field, column, sql_prefix)} IS NULL"
    if not field.nullable:
        yield path, (
            f"{sql_prefix[:-1]} IS NOT NULL AND {is_null}" if sql_prefix else is_null
        )
    elif field.kind != "record":
        yield path, f"{value} IS NOT NULL AND {is_null}"
    if field.kind == "record":
        for child, child_col in _match_fields(field, column.dataType):
            yield from (
                _missing_field_conditions(child, child_col, f"{value}.", f"{path}.")
                if child_col
                else ()
            )


def _json_object(
    field: Field,
    input_type: DataType,
    sql_prefix: str,
    source_columns: Mapping[str, str] | None = None,
) -> str:
    child_exprs = {}
    for child, column in _match_fields(field, input_type, source_columns):
        if column is None:
            continue
        value = sql_prefix + quote_name(column.name)
        if child.kind == "record":
            value = f"if({value} IS NULL, NULL, {_json_object(child, column.dataType, f'{value}.')})"
        child_exprs[child.key] = (
            finite_or_null(value) if child.kind in ("float", "double") else value
        )
    return named_struct(child_exprs)
