"""Fast-path validation of JSON lines with a single regex.

A line qualifies if its fields are in schema order, each with a simple literal of its declared type, and
each object has at most one trailing unknown scalar field. Producers write nearly all lines this way.
The regex validates them at a tenth of the cost of checking every value. It may miss a valid line,
but it never matches an invalid one.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterator

from feedmill.schemas.model import Field, Schema

JSON_STRING = (
    r'"[^"\\\x00-\x1f]*(?:"|(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)++")'
)

# Limit the digit count so that a matched number can't overflow its type.
_FRACTION = r"(?:[1-9][0-9]{0,17}+|0|-[1-9][0-9]{0,17}+|-0)(?:\.[0-9]{1,18}+|)"
_TOKEN_PATTERNS = {
    "string": JSON_STRING,
    "boolean": "(?:true|false)",
    "int": "(?:[1-9][0-9]{0,8}+|0|-[1-9][0-9]{0,8}+)",
    "long": "(?:[1-9][0-9]{0,17}+|0|-[1-9][0-9]{0,17}+)",
    "float": _FRACTION,
    "double": _FRACTION,
}
_NEVER_MATCH = "(?!)"
_MAX_MAP_ENTRIES = 12
_MEMBERS_PER_GROUP = 32


def build_fast_path_pattern(schema: Schema) -> str:
    """Build the fast-path Java regex for ``schema``, matching both spaced and compact JSON."""
    group_counter = itertools.count(1)
    spaced, compact = (
        _object_pattern(schema, space, group_counter) for space in (" ", "")
    )
    return rf"\A[ \t]*(?:{spaced}|{compact})[ \t\r\n]*\z"


def _object_pattern(field: Field, space: str, group_counter: Iterator[int]) -> str:
    if not field.members:
        return _NEVER_MATCH
    keys = [
        re.escape(json.dumps(member.key, ensure_ascii=False))
        for member in field.members
    ]
    first_pattern, *remaining_patterns = [
        f"{key}:{space}{_value_pattern(m, space, group_counter)}"
        for key, m in zip(keys, field.members)
    ]
    delimited_patterns = [
        f"(?:,{space}{pattern}|)" if member.may_be_absent else f",{space}{pattern}"
        for pattern, member in zip(remaining_patterns, field.members[1:])
    ]
    # Java's regex engine recurses for each member and only unwinds the stack at the end of an atomic group.
    atomic_groups = "".join(
        f"(?>{''.join(group)})"
        for group in itertools.batched(delimited_patterns, _MEMBERS_PER_GROUP)
    )
    unknown_field_pattern = rf'(?!{"|".join(keys)})"[\w ]*":{space}(?:{JSON_STRING}|{_FRACTION}|true|false|null)'
    non_empty_pattern = (
        rf"\{{{first_pattern}{atomic_groups}(?:\}}|,{space}{unknown_field_pattern}\}})"
    )
    may_be_empty = not field.blank_is_null and all(
        member.may_be_absent for member in field.members
    )
    return rf"(?:{non_empty_pattern}|\{{\}})" if may_be_empty else non_empty_pattern


def _map_pattern(field: Field, space: str, group_counter: Iterator[int]) -> str:
    """Build a regex for a small map with numeric values and unescaped keys. A lookahead rejects duplicate keys."""
    key_pattern = rf'("[^"\\}}\x00-\x1f]*+":)(?![^}}]*\{next(group_counter)})'
    entry_pattern = rf'{key_pattern}{space}{_TOKEN_PATTERNS[field.element.kind]}(?:,{space}(?=")|(?=\}}))'
    return rf"\{{(?:{entry_pattern}){{0,{_MAX_MAP_ENTRIES}}}+\}}"


def _value_pattern(field: Field, space: str, group_counter: Iterator[int]) -> str:
    if field.kind == "record":
        pattern = _object_pattern(field, space, group_counter)
    elif field.symbols or field.blank_is_null:
        pattern = _NEVER_MATCH
    elif field.kind == "map" and field.element.kind in (
        "int",
        "long",
        "float",
        "double",
    ):
        pattern = _map_pattern(field, space, group_counter)
    else:
        pattern = _TOKEN_PATTERNS.get(field.kind, _NEVER_MATCH)
    return f"(?:{pattern}|null)" if field.nullable else pattern
