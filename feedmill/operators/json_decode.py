"""Decode JSON lines against a declared schema, in batch or streaming mode, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, when

from feedmill.functions import json_values
from feedmill.functions.json_regular import build_fast_path_pattern
from feedmill.functions.sql_text import (
    matching_labels,
    let,
    named_struct,
    quote_name,
    quote_text,
)
from feedmill.schemas import Field, Schema

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
SCHEMA_VIOLATION = "schema"


def decode_json(
    lines_df: DataFrame,
    schema: Schema,
    projection: Schema | None = None,
    column: str = "line",
) -> DataFrame:
    """Validate and parse every line against ``schema``, keeping all rows and adding three columns.

    problem:    null for a valid line, otherwise ``malformed``, ``not_object`` or ``schema``.
    bad_fields: for ``schema``, the keys of the invalid top-level fields, in code point order.
    record:     the typed struct for any JSON object, with invalid fields treated as missing.

    The full schema is always validated, but ``record`` contains only the ``projection``: a subset of the
    schema's fields, plus any undeclared ones as ``raw`` fields. An empty projection omits ``record``.
    """
    line = quote_name(column)
    projection = projection or schema
    fast_path = _result_struct(
        projection,
        "NULL",
        parsed=f"from_json({line}, {quote_text(json_values.raw_type(projection))})",
    )
    slow_path = _validate_line(schema, projection, line)
    result = when(
        col(line).rlike(build_fast_path_pattern(schema)), expr(fast_path)
    ).otherwise(expr(slow_path))
    # Use a generator to evaluate once; Catalyst would inline a plain column's expression into every filter on it.
    decoded_df = lines_df.select("*", inline(array(result)))
    return (
        decoded_df.withColumn(
            "record", expr(json_values.to_stored_value(projection, "record"))
        )
        if projection.members
        else decoded_df
    )


def decode_json_strictly(
    lines_df: DataFrame, schema: Schema, column: str = "line"
) -> DataFrame:
    """Parse every line into typed columns, failing the job on the first invalid line."""
    error_message = f"concat_ws(' ', 'Unsound JSON line:', problem, bad_fields, {quote_name(column)})"
    validated_df = decode_json(lines_df, schema, column=column).filter(
        f"assert_true(problem IS NULL, {error_message}) IS NULL"
    )
    return validated_df.select("record.*")


def _result_struct(
    projection: Schema, problem: str, bad_fields: str = "array()", parsed: str = "NULL"
) -> str:
    status_fields = {"problem": problem, "bad_fields": bad_fields}
    return named_struct(
        {**status_fields, "record": parsed} if projection.members else status_fields
    )


def _validate_line(schema: Schema, projection: Schema, line: str) -> str:
    """Build the SQL expression that decodes an arbitrary line by validating each declared field."""

    def is_invalid(field: Field) -> str:
        return f"({json_values.matches_field(field, f'members.{quote_name(field.key)}')}) IS NOT TRUE"

    def parse_field(field: Field) -> str:
        value = json_values.cast_to_raw_type(field, f"members.{quote_name(field.key)}")
        return (
            value
            if field.kind == "raw"
            else f"if(array_contains(faults, {quote_text(field.key)}), NULL, {value})"
        )

    invalid_keys = matching_labels(
        (field.key, is_invalid(field)) for field in schema.members
    )
    record = named_struct(
        {field.key: parse_field(field) for field in projection.members}
    )
    object_result = _result_struct(
        projection,
        f"if(size(faults) > 0, '{SCHEMA_VIOLATION}', NULL)",
        "faults",
        record,
    )
    result = f"""CASE
        WHEN NOT ({json_values.is_fully_parsed("sealed", line)}) THEN {_result_struct(projection, quote_text(MALFORMED))}
        WHEN members IS NULL THEN {_result_struct(projection, quote_text(NOT_OBJECT))}
        ELSE {let("faults", invalid_keys, object_result)}
    END"""
    members = json_values.extract_members(
        schema.with_members(*projection.members), "sealed", "$[0]"
    )
    return let(
        "sealed", json_values.parse_with_sentinel(line), let("members", members, result)
    )
