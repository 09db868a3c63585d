"""Spark SQL expression builders that validate and cast JSON values against a declared schema.

``from_json`` does not distinguish between a missing key, a null and a type mismatch. A VARIANT does:
a missing member is SQL null, an explicit null is a variant null, and ``schema_of_variant`` returns
the source type. Values are therefore validated as VARIANTs by :func:`matches_field`. Valid values
are then cast to their :func:`raw_type`, and :func:`to_stored_value` applies the defaults.
"""

from __future__ import annotations

import json
import re
from dataclasses import replace
from typing import Any

from feedmill.functions.sql_text import let, named_struct, quote_name, quote_text
from feedmill.functions.text import INTEGER_TEXT, NUMBER_TEXT
from feedmill.schemas.model import Field

_FALSY_VALUES = "('null', '{}', '[]', '\"\"', 'false', '0', '0.0', '-0.0')"
_MILLIS_PER_DAY = 86_400_000

# Dates and times in JSON follow the Avro encoding: days, milliseconds or microseconds.
_TEMPORAL_STORAGE_TYPES = {
    "date": "int",
    "timestamp": "bigint",
    "local_timestamp": "bigint",
}


def may_contain_word(line: str, word: str) -> str:
    """Build a cheap pre-filter to skip parsing JSON lines that cannot have ``word`` in a key or a string.

    There are no false negatives: Unicode escapes are the only other encoding of letters, digits and underscores.
    """
    if not re.fullmatch(r"\w+", word, re.ASCII):
        raise ValueError(f"{word!r} is not a plain word.")
    escape_prefix = quote_text("\\u00")
    return f"(contains({line}, '{word}') OR contains({line}, {escape_prefix}))"


def parse_with_sentinel(line: str) -> str:
    """Parse ``line`` as the first element of an array, followed by the line's hash as a sentinel.

    Spark's parser stops after one value and ignores trailing content. The array forces it to read on to
    the sentinel, which :func:`is_fully_parsed` finds at index 1 only if the line was exactly one value.
    """
    return f"try_parse_json(concat('[', {line}, ',', xxhash64({line}), ']'))"


def is_fully_parsed(parsed: str, line: str) -> str:
    return f"try_variant_get({parsed}, '$[1]', 'bigint') <=> xxhash64({line})"


def parse_strict(line: str) -> str:
    """Parse ``line`` as a VARIANT, returning null unless it is exactly one JSON value with no duplicate keys."""
    return let(
        "sealed",
        parse_with_sentinel(line),
        f"if({is_fully_parsed('sealed', line)}, try_variant_get(sealed, '$[0]'), NULL)",
    )


def extract_members(field: Field, variant: str, path: str = "$") -> str:
    """Extract the declared members of the object at ``path`` as a struct of VARIANTs, or null for a non-object."""
    members = ", ".join(
        f"{quote_name(member.key)}: variant" for member in field.members
    )
    return f"try_variant_get({variant}, '{path}', {quote_text(f'struct<{members}>')})"


def matches_field(field: Field, variant: str, depth: int = 0) -> str:
    """Check whether ``variant`` (null for a missing key) is valid for ``field``. A null result means invalid."""
    lambda_var = f"v{depth}"
    if field.kind == "record":
        checks = [
            matches_field(member, f"{lambda_var}.{quote_name(member.key)}", depth + 1)
            for member in field.members
        ]
        conditions = [
            let(
                lambda_var,
                extract_members(field, variant),
                " AND ".join([f"{lambda_var} IS NOT NULL", *checks]),
            )
        ]
    elif field.kind in ("map", "array"):
        map_values = f"map_values(try_cast({variant} AS map<string, variant>))"
        elements = (
            map_values
            if field.kind == "map"
            else f"try_cast({variant} AS array<variant>)"
        )
        conditions = [
            f"forall({elements}, {lambda_var} -> {matches_field(field.element, lambda_var, depth + 1)})"
        ]
    else:
        conditions = [_matches_scalar_field(field, variant)]
    if field.nullable:
        conditions.append(
            f"to_json({variant}) IN {_FALSY_VALUES}"
            if field.blank_is_null
            else f"is_variant_null({variant})"
        )
    if field.may_be_absent:
        conditions.append(f"{variant} IS NULL")
    return f"({' OR '.join(conditions)})" if len(conditions) > 1 else conditions[0]


def raw_type(field: Field) -> str:
    """Return the Spark type used to read a valid value, before its keys are renamed or its values converted."""
    if field.nullable and field.absent_value() is not None:
        # Only a VARIANT can distinguish an explicit null from a missing key.
        return "variant"
    if field.kind == "record":
        return f"struct<{', '.join(f'{quote_name(member.key)}: {raw_type(member)}' for member in field.members)}>"
    if field.kind in ("map", "array"):
        return f"{field.kind}<{'string, ' if field.kind == 'map' else ''}{raw_type(field.element)}>"
    if field.kind == "decimal":
        return f"decimal(38,{38 - field.precision + field.scale})"
    if _accepts_fractional_text(field):
        return "double"
    return _TEMPORAL_STORAGE_TYPES.get(field.kind) or field.spark_type()


def cast_to_raw_type(field: Field, variant: str) -> str:
    """Cast a validated ``variant`` to the field's :func:`raw_type`."""
    value = f"try_cast({variant} AS {raw_type(field)})"
    return (
        f"if(to_json({variant}) IN {_FALSY_VALUES}, NULL, {value})"
        if field.blank_is_null
        else value
    )


def to_stored_value(field: Field, value: str, depth: int = 0) -> str:
    """Convert ``value`` from the field's :func:`raw_type` to its stored form, applying defaults, renames and casts."""
    if field.absent_value() is None:
        return _convert_value(field, value, depth)
    if field.nullable:
        base_field = replace(field, default=None)
        return f"if({value} IS NULL, {absent_value(field)}, {_convert_value(base_field, cast_to_raw_type(base_field, value), depth)})"
    return f"coalesce({_convert_value(field, value, depth)}, {absent_value(field)})"


def typed(field: Field, variant: str) -> str:
    """Convert ``variant`` to the stored form of ``field``, or null if it fails validation."""
    return f"if({matches_field(field, variant)}, {to_stored_value(field, cast_to_raw_type(field, variant))}, NULL)"


def absent_value(field: Field) -> str:
    """Return the constant expression to use when ``field`` is missing."""
    return _typed_literal(field, field.absent_value())


def _typed_literal(field: Field, value: Any) -> str:
    if value is None:
        return f"cast(NULL AS {field.spark_type()})"
    if field.kind == "record":
        return named_struct(
            {
                member.name: _typed_literal(member, value[member.name])
                for member in field.members
            }
        )
    if field.kind == "decimal" and isinstance(value, str):
        # Avro schemas encode a decimal default as the bytes of its unscaled integer.
        unscaled = int.from_bytes(value.encode("latin-1"), "big", signed=True)
        return f"cast('{unscaled}e-{field.scale}' AS {field.spark_type()})"
    base_field = replace(field, default=None)
    return _convert_value(
        base_field,
        cast_to_raw_type(base_field, f"parse_json({quote_text(json.dumps(value))})"),
    )


def _convert_value(field: Field, value: str, depth: int = 0) -> str:
    if field.kind == "record":
        sources = {
            member.key: f"{value}.{quote_name(member.key)}" for member in field.members
        }
        members = {
            member.name: to_stored_value(member, sources[member.key], depth)
            for member in field.members
        }
        return (
            value
            if members == sources
            else f"if({value} IS NULL, NULL, {named_struct(members)})"
        )
    if field.kind in ("map", "array"):
        element = to_stored_value(field.element, f"e{depth}", depth + 1)
        if element == f"e{depth}":
            return value
        if field.kind == "map":
            return f"transform_values({value}, (k{depth}, e{depth}) -> {element})"
        return f"transform({value}, e{depth} -> {element})"
    if field.kind == "decimal":
        return f"try_cast(bround({value}, {field.scale}) AS {field.spark_type()})"
    if _accepts_fractional_text(field):
        return f"try_cast({value} AS int)"
    if field.kind == "date":
        return f"date_from_unix_date({value})"
    micros = f"try_multiply({value}, {1 if field.scale == 6 else 1000})"
    if field.kind == "timestamp":
        return f"timestamp_micros({micros})"
    if field.kind == "local_timestamp":
        return f"(TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {micros})"
    return value


def _matches_scalar_field(field: Field, variant: str) -> str:
    source_type = f"schema_of_variant({variant})"
    text = f"try_cast({variant} AS string)"
    if field.kind == "raw":
        return f"{variant} IS NOT NULL"
    if field.symbols:
        return f"{source_type} = 'STRING' AND {text} IN ({', '.join(map(quote_text, field.symbols))})"
    if field.kind in ("string", "boolean"):
        return f"{source_type} = '{field.kind.upper()}'"

    is_fractional = field.kind in ("float", "double", "decimal")
    type_check = (
        f"{source_type} NOT IN ('STRING', 'BOOLEAN')"
        if is_fractional
        else f"{source_type} = 'BIGINT'"
    )
    if field.lenient or field.from_text:
        pattern = quote_text(
            NUMBER_TEXT
            if is_fractional or _accepts_fractional_text(field)
            else INTEGER_TEXT
        )
        type_check = f"if({source_type} = 'STRING', {text} RLIKE {pattern}, {'true' if field.lenient else type_check})"
    is_valid = f"{type_check} AND {_is_in_range(field, variant)}"
    # A decimal has at most 38 digits and is always within float range, so skip the expensive cast.
    return (
        f"(startswith({source_type}, 'DECIMAL') OR {is_valid})"
        if field.kind in ("float", "double")
        else is_valid
    )


def _accepts_fractional_text(field: Field) -> bool:
    return field.kind == "int" and field.lenient and field.from_text


def _is_in_range(field: Field, variant: str) -> str:
    base_field = replace(field, default=None, blank_is_null=False)
    value = _convert_value(base_field, cast_to_raw_type(base_field, variant))
    if field.kind in ("float", "double"):
        return f"abs({value}) < double('inf')"
    return (
        f"{value} >= 0 AND {value} < {_MILLIS_PER_DAY}"
        if field.kind == "time"
        else f"{value} IS NOT NULL"
    )
