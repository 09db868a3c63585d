"""Profile the members of a JSON feed at any nesting depth."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_replace

from feedmill.functions.json_regular import JSON_STRING
from feedmill.functions.json_values import parse_strict
from feedmill.functions.sql_text import let, quote_text
from feedmill.schemas import Field, Schema
from feedmill.workspace import cut_lineage

# A quote after a word character can only close a string, and one before a colon closes a key.
_AFTER_KEY = r'":(?<=\w":) ?'
_STRING_VALUE = _AFTER_KEY + JSON_STRING
_NUMBER_VALUE = _AFTER_KEY + r"-?(?:[1-9][0-9]{0,17}|0)(?:(\.)[0-9]+)?(?=[,}])"

# Wildcard path segment for any array or map element. It cannot collide with an escaped key.
ANY_ELEMENT = "/~*"

_LEVELS_PER_PASS = 4
_JSON_TYPE = """CASE written_as
    WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' WHEN 'VOID' THEN 'null' ELSE lower(written_as)
END"""


def json_pointer(keys: Sequence[str]) -> str:
    return "".join("/" + key.replace("~", "~0").replace("/", "~1") for key in keys)


def last_key(pointer: str) -> str:
    return pointer.rpartition("/")[2].replace("~1", "/").replace("~0", "~")


def mask_json_values(line: Column) -> Column:
    """Replace simple string and number member values in ``line`` with ``""``, ``11`` or ``1.1``.

    Only well-formed tokens are replaced, each with a placeholder of the same type, so the masked
    line keeps its members and types and is malformed if and only if the original is.
    """
    return regexp_replace(
        regexp_replace(line, _STRING_VALUE, '":""'), _NUMBER_VALUE, r'":1$1\1'
    )


def is_declared(schema: Schema) -> Column:
    """Return a predicate that is true if a row's ``json_path`` is declared in ``schema``."""

    def iter_pointers(field: Field, pointer: str) -> Iterator[str]:
        yield pointer
        if field.kind in ("array", "map"):
            yield from iter_pointers(field.element, pointer + ANY_ELEMENT)
        for member in field.members if field.kind == "record" else ():
            yield from iter_pointers(member, pointer + json_pointer([member.key]))

    return expr(
        f"json_path IN ({', '.join(map(quote_text, iter_pointers(schema, '')))})"
    )


def profile_aggregates() -> list[Column]:
    """Return the aggregate expressions used to merge profile rows."""
    return [
        F.sum("line_count").alias("line_count"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ]


def detect_schema_drift(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Report each observed path and JSON type, whether ``schema`` declares the path, and when it was seen."""
    profile_df = profile_members(lines_df, schema)
    annotated_df = profile_df.withColumns(
        {"json_type": expr(_JSON_TYPE), "declared": is_declared(schema)}
    )
    return annotated_df.groupBy("json_path", "json_type", "declared").agg(
        *profile_aggregates()
    )


def profile_members(
    lines_df: DataFrame, schema: Schema, enter_arrays: bool = False
) -> DataFrame:
    """Count member occurrences across all lines that are JSON objects.

    Returns one row per ``json_path`` (a JSON Pointer) and ``written_as``, with ``line_count`` and the
    ``first_received`` and ``last_received`` of those lines. ``written_as`` is ``OBJECT``, ``ARRAY``,
    ``STRING``, ``BOOLEAN``, ``BIGINT``, ``DOUBLE`` for other numbers, or ``VOID`` for null. Maps
    declared in ``schema`` are counted but not traversed, since their keys are data. With
    ``enter_arrays``, a line is counted once per array element.

    Lines are first grouped by their masked form, so each distinct shape is parsed only once.
    """
    map_paths = [
        json_pointer(keys)
        for keys, field in schema.walk(source_keys=True)
        if field.kind == "map"
    ]
    shapes_df = lines_df.groupBy(mask_json_values(col("line")).alias("shape")).agg(
        count("*").alias("line_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    pending_df = shapes_df.filter(col("shape").rlike(r"\A\s*\{")).selectExpr(
        "* EXCEPT (shape)",
        "'' AS json_path",
        "string(NULL) AS written_as",
        f"{parse_strict('shape')} AS inside",
    )
    result_dfs = []
    while not result_dfs or not pending_df.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending_df = _expand_one_level(pending_df, map_paths, enter_arrays)
        members_df = cut_lineage(pending_df)
        result_dfs.append(members_df.drop("inside"))
        pending_df = members_df.filter("inside IS NOT NULL").withColumn(
            "written_as", lit(None).cast("string")
        )
    return (
        reduce(DataFrame.unionByName, result_dfs)
        .groupBy("json_path", "written_as")
        .agg(*profile_aggregates())
    )


def _expand_one_level(
    members_df: DataFrame, map_paths: Sequence[str], enter_arrays: bool
) -> DataFrame:
    """Keep the members already profiled and add a row for each child of the unexpanded ``inside`` values."""
    key_segment = "concat('/', replace(replace(entry.key, '~', '~0'), '/', '~1'))"
    entries = f"""transform(
        map_entries(try_cast(inside AS map<string, variant>)),
        entry -> struct(json_path || {key_segment} AS path, entry.value AS value))"""
    elements = f"""transform(
        try_cast(inside AS array<variant>), item -> struct(json_path || '{ANY_ELEMENT}' AS path, item AS value))"""
    children = f"coalesce({entries}, {elements if enter_arrays else 'NULL'}, array())"

    kind = "replace(regexp_extract(schema_of_variant(child.value), '^([A-Z]+)'), 'DECIMAL', 'DOUBLE')"
    is_expandable = " AND ".join(
        [
            "kind IN ('OBJECT', 'ARRAY')",
            *(f"child.path != {quote_text(p)}" for p in map_paths),
        ]
    )
    child_row = f"struct(child.path AS json_path, kind AS written_as, if({is_expandable}, child.value, NULL) AS inside)"
    parent_row = "struct(json_path, written_as, cast(NULL AS variant) AS inside)"
    rows_expr = f"inline(concat(array({parent_row}), transform({children}, child -> {let('kind', kind, child_row)})))"
    return members_df.selectExpr(
        "line_count", "first_received", "last_received", rows_expr
    ).filter("written_as IS NOT NULL")
