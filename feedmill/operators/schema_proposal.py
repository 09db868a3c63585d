"""Propose an evolved schema that includes the fields added by upstream producers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    desc,
    expr,
    lit,
    substring_index,
    when,
)

from feedmill.operators.json_profile import (
    ANY_ELEMENT,
    is_declared,
    json_pointer,
    last_key,
    profile_members,
    profile_aggregates,
)
from feedmill.operators.lookup import lookup_join
from feedmill.schemas import Field, Schema
from feedmill.workspace import cut_lineage

_PARENT_PATH_EXPR = r"regexp_replace(json_path, '/[^/]*\\z', '') AS parent"


@dataclass(frozen=True)
class SchemaProposal:
    """An extended schema and a ``report`` explaining the proposed changes.

    The report has one row per undeclared path, with its ``proposed_type``, the number of lines containing
    it, how many of those don't match the type (``unfit_lines``), and the ``decision`` taken.
    """

    schema: Schema
    report: DataFrame


def propose_schema(
    lines_df: DataFrame,
    schema: Schema,
    most_record_fields: int = 100,
    most_new_fields: int = 10_000,
) -> SchemaProposal:
    """Add each undeclared JSON member, however rare, as an optional field of its most common type.

    Declared fields never change and new ones default to null, so the new schema is backward compatible.
    A new object with more than ``most_record_fields`` distinct keys is assumed to have dynamic keys and becomes
    a map. A member is ``left_out`` if it never has a value, its stored name collides with another, or its parent
    can't contain it. With more than ``most_new_fields`` candidates, raises ``ValueError`` naming the widest parent.
    """
    profile_df = cut_lineage(
        profile_members(lines_df, schema, enter_arrays=True).filter(
            ~is_declared(schema)
        )
    )
    candidates_df = cut_lineage(
        _infer_majority_types(_infer_map_types(profile_df, most_record_fields))
    )
    if (count := candidates_df.count()) > most_new_fields:
        widest = (
            candidates_df.groupBy(expr(_PARENT_PATH_EXPR))
            .count()
            .orderBy(desc("count"), "parent")
            .first()
        )
        raise ValueError(
            f"{count} new fields are more than a schema can hold; {widest['count']} lie in {widest.parent or '/'}."
        )
    new_schema = _extend_field(
        schema, "", dict(candidates_df.select("json_path", "proposed_type").collect())
    )
    decision = when(is_declared(new_schema), "added").otherwise("left_out")
    line_share = col("line_count") / max(lines_df.count(), 1)
    return SchemaProposal(
        new_schema,
        candidates_df.withColumns({"line_share": line_share, "decision": decision}),
    )


def _infer_map_types(profile_df: DataFrame, most_record_fields: int) -> DataFrame:
    """Mark objects with too many keys as ``MAP``, outermost first, and merge their child paths under a wildcard."""
    while True:
        key_counts_df = profile_df.groupBy(expr(_PARENT_PATH_EXPR)).agg(
            countDistinct("json_path").alias("keys")
        )
        objects_df = profile_df.filter("written_as = 'OBJECT'").selectExpr(
            "json_path AS parent"
        )
        maps_df = cut_lineage(
            objects_df.join(
                key_counts_df.filter(col("keys") > most_record_fields),
                "parent",
                "left_semi",
            )
        )
        if (
            depth := maps_df.selectExpr("min(size(split(parent, '/')))").first()[0]
        ) is None:
            return profile_df
        with_parent_df = profile_df.withColumn(
            "parent", substring_index("json_path", "/", depth)
        )
        path_suffix = f"substring(json_path, length(substring_index(json_path, '/', {depth + 1})) + 1)"
        grouped = lookup_join(
            with_parent_df,
            maps_df.withColumn("in_map", lit(True)),
            ["parent"],
            "json_path",
            "left",
        ).groupBy(
            expr(
                f"if(in_map AND json_path != parent, parent || '{ANY_ELEMENT}' || {path_suffix}, json_path)"
            ),
            expr(
                "if(in_map AND json_path = parent AND written_as = 'OBJECT', 'MAP', written_as)"
            ),
        )
        profile_df = cut_lineage(
            grouped.agg(*profile_aggregates()).toDF(*profile_df.columns)
        )


def _infer_majority_types(profile_df: DataFrame) -> DataFrame:
    """Infer the most frequent type for each path, counting integers and doubles together and ignoring nulls."""
    type_counts_df = profile_df.groupBy(
        "json_path", expr("replace(written_as, 'BIGINT', 'DOUBLE')")
    ).agg(
        *profile_aggregates(),
        F.max("written_as").alias("widest"),
        expr("sum(if(written_as = 'VOID', 0, line_count)) AS votes"),
    )
    majority_type = "max(struct(votes, widest)).widest"
    proposed_type = f"""CASE {majority_type}
        WHEN 'BIGINT' THEN 'long' WHEN 'OBJECT' THEN 'record' WHEN 'VOID' THEN NULL ELSE lower({majority_type})
    END"""
    return type_counts_df.groupBy("json_path").agg(
        expr(f"{proposed_type} AS proposed_type"),
        *profile_aggregates(),
        expr("sum(votes) - max(votes) AS unfit_lines"),
    )


def _extend_field(
    field: Field, pointer: str, path_types: Mapping[str, str | None]
) -> Field:
    """Recursively extend ``field``, located at ``pointer``, with the new members listed in ``path_types``."""
    if field.kind != "record":
        return field
    members = {
        m.name.lower(): _extend_field(m, pointer + json_pointer([m.key]), path_types)
        for m in field.members
    }
    for path in sorted(path_types):
        if path == pointer + json_pointer([last_key(path)]) and (
            member := _build_optional_field(last_key(path), path, path_types)
        ):
            members.setdefault(member.name.lower(), member)
    return replace(field, members=tuple(members.values()))


def _build_optional_field(
    key: str, pointer: str, path_types: Mapping[str, str | None]
) -> Field | None:
    """Build a nullable field for the values at ``pointer``, or return None if no type can be inferred."""
    kind = path_types.get(pointer)
    if kind in ("array", "map"):
        element = _build_optional_field("element", pointer + ANY_ELEMENT, path_types)
        return element and Field(key, kind, (element,), nullable=True)
    field = kind and _extend_field(Field(key, kind, nullable=True), pointer, path_types)
    return field if kind != "record" or field.members else None
