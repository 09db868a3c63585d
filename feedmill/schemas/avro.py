"""Conversion between Avro schemas (``.avsc``) and the field model."""

from __future__ import annotations

import json
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from feedmill.schemas.model import NO_DEFAULT, Field, Schema
from feedmill.storage import Storage

_PRIMITIVES = ("string", "boolean", "int", "long", "float", "double")

# Maps each Avro date/time logical type to (field kind, scale, underlying Avro type).
_TIME_TYPES = {
    "date": ("date", 0, "int"),
    "time-millis": ("time", 0, "int"),
    "timestamp-millis": ("timestamp", 3, "long"),
    "timestamp-micros": ("timestamp", 6, "long"),
    "local-timestamp-millis": ("local_timestamp", 3, "long"),
    "local-timestamp-micros": ("local_timestamp", 6, "long"),
}
_ELEMENT_KEYS = {"map": "values", "array": "items"}


def read_avro_schema(spark: SparkSession, path: str) -> Schema:
    """Load an ``.avsc`` file from any file system that Spark can read."""
    return from_avro(Storage(spark).read_marker(path))


def from_avro(avro_schema: str | dict) -> Schema:
    """Parse an Avro record schema into the field model.

    Only unions of null and one other type are supported. A field's optional ``sourceKey``
    property gives its name in the source data.
    """
    parsed = json.loads(avro_schema) if isinstance(avro_schema, str) else avro_schema
    if not isinstance(parsed, dict) or parsed.get("type") != "record":
        raise ValueError("The schema must be an Avro record.")
    return _parse_type(parsed["name"].rpartition(".")[2], parsed, "", {})


def to_avro(schema: Schema) -> str:
    """Serialize ``schema`` to an Avro schema JSON string."""
    return json.dumps(_serialize_type(schema, schema.name, set()))


def _parse_type(
    key: str, node: Any, namespace: str, named_types: dict[str, Field]
) -> Field:
    if isinstance(node, list):
        branches = [branch for branch in node if branch != "null"]
        if len(branches) != 1:
            raise ValueError(
                f"Field {key!r}: only a union of null and one type is supported."
            )
        return replace(
            _parse_type(key, branches[0], namespace, named_types),
            nullable="null" in node,
        )
    if isinstance(node, str):
        node = {"type": node}
    kind = node["type"]
    logical_type = node.get("logicalType")
    if logical_type == "decimal":
        return Field(
            key, "decimal", precision=node["precision"], scale=node.get("scale", 0)
        )
    if logical_type in _TIME_TYPES:
        time_kind, scale, _ = _TIME_TYPES[logical_type]
        return Field(key, time_kind, scale=scale)
    if kind in _PRIMITIVES:
        return Field(key, kind)
    if kind in _ELEMENT_KEYS:
        return Field(
            key,
            kind,
            (
                _parse_type(
                    "element", node[_ELEMENT_KEYS[kind]], namespace, named_types
                ),
            ),
        )
    if kind in ("record", "enum"):
        return _parse_named_type(key, node, namespace, named_types)
    if _full_name(kind, namespace) in named_types:
        return replace(named_types[_full_name(kind, namespace)], key=key)
    raise ValueError(f"Field {key!r} has the unsupported or undefined type {kind!r}.")


def _parse_named_type(
    key: str, node: dict, namespace: str, named_types: dict[str, Field]
) -> Field:
    name = _full_name(node["name"], node.get("namespace", namespace))
    if node["type"] == "enum":
        named_types[name] = Field(
            key, "string", symbols=tuple(node["symbols"]), type_name=name
        )
        return named_types[name]
    members = (
        replace(
            _parse_type(
                entry.get("sourceKey", entry["name"]),
                entry["type"],
                name.rpartition(".")[0],
                named_types,
            ),
            default=entry.get("default", NO_DEFAULT),
        )
        for entry in node["fields"]
    )
    named_types[name] = Field(key, "record", tuple(members), type_name=name)
    return named_types[name]


def _full_name(name: str, namespace: str) -> str:
    return f"{namespace}.{name}" if namespace and "." not in name else name


def _serialize_type(field: Field, fallback_name: str, seen_names: set[str]) -> Any:
    if field.kind == "record" or field.symbols:
        name = field.type_name or fallback_name
        if name in seen_names:
            return name
        seen_names.add(name)
        if field.symbols:
            return {"type": "enum", "name": name, "symbols": list(field.symbols)}
        return {
            "type": "record",
            "name": name,
            "fields": [_serialize_field(m, name, seen_names) for m in field.members],
        }
    if field.kind in _ELEMENT_KEYS:
        return {
            "type": field.kind,
            _ELEMENT_KEYS[field.kind]: _serialize_union(
                field.element, fallback_name, seen_names
            ),
        }
    if field.kind == "decimal":
        return {
            "type": "bytes",
            "logicalType": "decimal",
            "precision": field.precision,
            "scale": field.scale,
        }
    for logical_type, (kind, scale, underlying_type) in _TIME_TYPES.items():
        if field.kind == kind and field.scale <= scale:
            return {"type": underlying_type, "logicalType": logical_type}
    return field.kind


def _serialize_union(field: Field, fallback_name: str, seen_names: set[str]) -> Any:
    node = _serialize_type(field, fallback_name, seen_names)
    if not field.nullable:
        return node
    # Avro requires the default value to match the first branch of the union.
    return ["null", node] if field.absent_value() is None else [node, "null"]


def _serialize_field(field: Field, parent_name: str, seen_names: set[str]) -> dict:
    entry = {
        "name": field.name,
        "type": _serialize_union(field, f"{parent_name}_{field.name}", seen_names),
    }
    if field.key != field.name:
        entry["sourceKey"] = field.key
    if field.may_be_absent and _is_storable(field, field.absent_value()):
        entry["default"] = field.absent_value()
    return entry


def _is_storable(field: Field, value: Any) -> bool:
    if value is None:
        return field.nullable
    return field.kind != "record" or all(
        _is_storable(member, value[member.name]) for member in field.members
    )
