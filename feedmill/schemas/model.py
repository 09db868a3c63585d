"""Schema model used for reading, validation and writing.

A Spark ``StructType`` can't express defaults for missing keys, type coercion rules or source field
names, so schemas are declared as a tree of :class:`Field` objects, from which the Spark and Avro
schemas are derived.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any

from feedmill.functions.sql_text import quote_name


class _NoDefault:
    def __repr__(self) -> str:
        return "NO_DEFAULT"


NO_DEFAULT: Any = _NoDefault()

# Spark type for each simple kind. A time of day is stored as milliseconds since midnight. A raw
# field holds any JSON value, preserved as is so that a later step can cast it.
_SPARK_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "time": "int",
    "timestamp": "timestamp_ltz",
    "local_timestamp": "timestamp_ntz",
    "raw": "variant",
}
NESTED_KINDS = ("record", "map", "array")


@dataclass(frozen=True)
class Span:
    """Nominal range of a sensor reading, from ``low`` to ``high`` inclusive."""

    low: float
    high: float
    decimals: int = 0


@dataclass(frozen=True)
class Field:
    """A field definition. A top-level schema is a field of kind ``record``.

    key:           the source field name (a JSON key or CSV column header).
    kind:          a simple kind, ``decimal``, ``record``, ``map`` or ``array``.
    members:       a record's fields, or the single element field of a map or array.
    default:       the value used when the key is missing. Never replaces an explicit null.
    precision:     the total number of digits in a decimal.
    scale:         the number of fractional digits in a decimal or in a timestamp's seconds.
    lenient:       coerce strings and booleans to numbers, and fractional values to integers.
    from_text:     accept numeric strings if the number itself is valid for the field.
    blank_is_null: treat ``{}``, ``[]``, ``""``, ``false`` and ``0`` as null.
    nominal:       the expected values, as a :class:`Span` or a tuple of choices.
    symbols:       the allowed values of an enum.
    type_name:     the Avro name of a record or enum.
    """

    key: str
    kind: str
    members: tuple[Field, ...] = ()
    nullable: bool = False
    default: Any = NO_DEFAULT
    precision: int = 0
    scale: int = 0
    lenient: bool = False
    from_text: bool = False
    blank_is_null: bool = False
    nominal: Span | tuple | None = None
    symbols: tuple[str, ...] = ()
    type_name: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in (*_SPARK_TYPES, "decimal", *NESTED_KINDS):
            raise ValueError(f"Field {self.key!r} has the unknown kind {self.kind!r}.")
        if len({member.name.lower() for member in self.members}) < len(self.members):
            raise ValueError(
                f"Two members of {self.key!r} would be stored under the same name."
            )

    @property
    def name(self) -> str:
        """The stored name: the source key sanitized to a valid Avro name."""
        return to_avro_name(self.key)

    @property
    def element(self) -> Field:
        """The field describing a map's values or an array's elements."""
        return self.members[0]

    @property
    def may_be_absent(self) -> bool:
        return self.nullable or self.default is not NO_DEFAULT

    def spark_type(self, source_keys: bool = False) -> str:
        """Return the Spark type as a DDL string, using stored names unless ``source_keys`` is set."""
        if self.kind == "record":
            members = (
                f"{quote_name(member.key if source_keys else member.name)}: {member.spark_type(source_keys)}"
                for member in self.members
            )
            return f"struct<{', '.join(members)}>"
        if self.kind == "map":
            return f"map<string, {self.element.spark_type(source_keys)}>"
        if self.kind == "array":
            return f"array<{self.element.spark_type(source_keys)}>"
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        return _SPARK_TYPES[self.kind]

    def spark_columns(self) -> str:
        """Return the record's members as a DDL schema string for Spark readers."""
        return ", ".join(
            f"{quote_name(member.name)} {member.spark_type()}"
            for member in self.members
        )

    def absent_value(self, override: Any = NO_DEFAULT) -> Any:
        """Resolve the default value. Records are keyed by stored name, and omitted members use their own defaults."""
        value = self.default if override is NO_DEFAULT else override
        if value is NO_DEFAULT or value is None:
            return None
        if self.kind == "record":
            return {
                m.name: m.absent_value(value.get(m.key, value.get(m.name, NO_DEFAULT)))
                for m in self.members
            }
        return value

    def member(self, path: str) -> Field:
        """Look up a field by its dotted path of stored names."""
        return dict(self.walk())[tuple(path.split("."))]

    def walk(
        self, source_keys: bool = False
    ) -> Iterator[tuple[tuple[str, ...], Field]]:
        """Yield ``(path, field)`` for all nested fields in pre-order, without descending into maps or arrays."""
        for member in self.members if self.kind == "record" else ():
            segment = member.key if source_keys else member.name
            yield (segment,), member
            for path, descendant in member.walk(source_keys):
                yield (segment, *path), descendant

    def pick(self, *paths: str) -> Field:
        """Return a copy of this record pruned to the fields at the given dotted paths."""
        subpaths: dict[str, list[str]] = {}
        for path in paths:
            head, _, rest = path.partition(".")
            subpaths.setdefault(self.member(head).name, []).append(rest)
        selected = (
            m.pick(*subpaths[m.name]) if all(subpaths[m.name]) else m
            for m in self.members
            if m.name in subpaths
        )
        return replace(self, members=tuple(selected))

    def without(self, *names: str) -> Field:
        return replace(
            self,
            members=tuple(
                member for member in self.members if member.name not in names
            ),
        )

    def with_members(self, *fields: Field) -> Field:
        """Return a copy with ``fields`` merged in, replacing members of the same name and appending the rest."""
        merged = {member.name: member for member in (*self.members, *fields)}
        return replace(self, members=tuple(merged.values()))

    def with_rules_of(self, reference: Field) -> Field:
        """Copy the parsing rules that Avro schemas can't express from ``reference``, matching fields by name."""
        ref_members = {member.name: member for member in reference.members}
        inherits_default = self.default is NO_DEFAULT and self.kind == reference.kind
        return replace(
            self,
            key=reference.key,
            default=reference.default if inherits_default else self.default,
            lenient=reference.lenient,
            blank_is_null=reference.blank_is_null and self.nullable,
            members=tuple(
                m.with_rules_of(ref_members[m.name]) if m.name in ref_members else m
                for m in self.members
            ),
        )

    def everywhere(self, **changes: Any) -> Field:
        """Return a copy with ``changes`` applied recursively to this field and all nested fields."""
        return replace(
            self,
            members=tuple(member.everywhere(**changes) for member in self.members),
            **changes,
        )


Schema = Field


def record(key: str, *members: Field, **attributes: Any) -> Field:
    """Create a record field or a top-level schema."""
    return Field(key, "record", members, **attributes)


def to_avro_name(key: str) -> str:
    """Sanitize a source key into a valid Avro name."""
    name = re.sub(r"[^A-Za-z0-9_]", "_", key)
    return name if re.match(r"[A-Za-z_]", name) else f"_{name}"
