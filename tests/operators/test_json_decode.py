"""Test the JSON decoder against a pure-Python reference implementation on synthetic and corrupted lines."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from feedmill.functions.json_regular import build_fast_path_pattern
from feedmill.operators.json_decode import decode_json, decode_json_strictly
from feedmill.operators.json_profile import mask_json_values
from feedmill.plans.telemetry.lines import WEAR_MAP
from feedmill.schemas import NO_DEFAULT, Field, Schema, from_avro, record
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.schemas.telemetry import TELEMETRY_LINE
from tests import samples
from tests.support import evaluate_column, to_sorted_rows

ENGAGEMENT_INPUT_SCHEMA = ENGAGEMENT.without("Timestamp_unix")


class SchemaMismatchError(Exception):
    pass


def parse_json_line(line: str) -> object:
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    return json.loads(line, object_pairs_hook=reject_duplicate_keys, parse_constant=int)


def decode_number(field: Field, value: object) -> float | int:
    is_integer = field.kind in ("int", "long")
    pattern = (
        r" *[+-]?\d+ *" if is_integer else r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    )
    if field.lenient and isinstance(value, str) and re.fullmatch(pattern, value):
        value = float(value)
    if type(value) not in (
        (int, float, bool) if field.lenient else (int,) if is_integer else (int, float)
    ):
        raise SchemaMismatchError
    limit = {"int": 2**31, "long": 2**63, "float": 2**128, "double": math.inf}[
        field.kind
    ]
    if math.isinf(value) or not -limit <= int(value) < limit:
        raise SchemaMismatchError
    return (
        int(value)
        if is_integer
        else float(np.float32(value)) if field.kind == "float" else float(value)
    )


def decode_field(field: Field, parent: dict) -> object:
    value = parent.get(
        field.key, None if field.default is NO_DEFAULT else field.default
    )
    if field.nullable and (value is None or field.blank_is_null and not value):
        return None
    if field.kind in ("int", "long", "float", "double"):
        return decode_number(field, value)
    if type(value) is not {"string": str, "boolean": bool}.get(field.kind, dict):
        raise SchemaMismatchError
    if field.kind == "map":
        return {
            key: decode_number(field.element, entry) for key, entry in value.items()
        }
    return (
        {member.name: decode_field(member, value) for member in field.members}
        if field.kind == "record"
        else value
    )


def decode_line(schema: Schema, line: str) -> tuple:
    try:
        document = parse_json_line(line)
    except ValueError:
        return "malformed", [], None
    if not isinstance(document, dict):
        return "not_object", [], None
    values, bad_fields = {}, []
    for field in schema.members:
        try:
            values[field.name] = decode_field(field, document)
        except SchemaMismatchError:
            values[field.name] = (
                decode_field(field, {}) if field.may_be_absent else None
            )
            bad_fields.append(field.key)
    return "schema" if bad_fields else None, sorted(bad_fields), values


def damaged(line: str, count: int) -> list[str]:
    """Return copies of the line with a character inserted, replaced or deleted, mostly outside its keys."""
    rng = random.Random(5)
    positions = [
        pos for pos, character in enumerate(line) if not character.isalpha()
    ] + [len(line)]
    return [
        line[:pos]
        + rng.choice([*'0019-+.eE,:"\\{}[] \tn', ""])
        + line[pos + rng.randrange(2) :]
        for pos in rng.choices(positions, k=count)
    ]


@pytest.mark.parametrize(
    "schema, sample",
    [
        (TELEMETRY_LINE, samples.TELEMETRY_RECORD),
        (ENGAGEMENT_INPUT_SCHEMA, samples.ENGAGEMENT_RECORD),
        (
            record("Worn", TELEMETRY_LINE.member(WEAR_MAP)),
            {"Component_Wear_Indicators": {"0": 1, "1": 0.5, "01": 2, "": 3}},
        ),
    ],
)
def test_decoder_matches_reference_on_variants_and_corrupted_lines(
    spark, schema, sample
):
    serializations = (json.dumps(sample), json.dumps(sample, separators=(",", ":")))
    lines = [
        *samples.generate_line_variants(sample),
        *(line for text in serializations for line in damaged(text, 2500)),
    ]
    decoded_rows = decode_json(samples.make_lines_df(spark, lines), schema).collect()
    assert len(decoded_rows) == len(lines)
    for row in decoded_rows:
        actual = (
            row.problem,
            row.bad_fields,
            row.record and row.record.asDict(recursive=True),
        )
        assert actual == decode_line(schema, row.line), row.line


def test_typical_lines_match_fast_path_pattern(spark):
    lines = [
        samples.make_telemetry_line(),
        samples.make_telemetry_line(
            Diagnostic_Data=None,
            Implement=None,
            Firmware_Version="2.1",
            Gear_Engaged='"ñ"',
        ),
        samples.replace_json_field(
            samples.TELEMETRY_RECORD, ("Diagnostic_Data", "Vibration"), None
        ),
        json.dumps(samples.TELEMETRY_RECORD, separators=(",", ":")),
    ]
    assert all(
        evaluate_column(
            spark, col("text").rlike(build_fast_path_pattern(TELEMETRY_LINE)), lines
        ).values()
    )


def test_long_string_with_many_escapes_is_not_truncated(spark):
    country = 'a"\\ñ' * 200_000
    lines_df = samples.make_lines_df(
        spark, [samples.make_engagement_line(ViewerLocationCountry=country)]
    )
    assert (
        decode_json(lines_df, ENGAGEMENT_INPUT_SCHEMA)
        .first()
        .record.ViewerLocationCountry
        == country
    )


def test_decodes_record_with_hundreds_of_fields(spark):
    schema = record(
        "Wide", *(Field(f"f{n}", "double", nullable=True) for n in range(800))
    )
    values = {f"f{n}": n + 0.5 for n in range(800)}
    lines_df = samples.make_lines_df(
        spark, [json.dumps(values), json.dumps({**values, "f0": "x"})]
    )
    assert to_sorted_rows(
        decode_json(lines_df, schema).select("bad_fields", "record.f799")
    ) == [(["f0"], 799.5), ([], 799.5)]


def test_masking_preserves_structure_and_parse_errors(spark):
    def infer_structure(line: str) -> object:
        def infer_types(value: object) -> object:
            return (
                {key: infer_types(child) for key, child in value.items()}
                if isinstance(value, dict)
                else type(value)
            )

        try:
            return infer_types(parse_json_line(line))
        except ValueError:
            return "malformed"

    lines = [
        *samples.generate_line_variants(samples.TELEMETRY_RECORD),
        *damaged(samples.make_telemetry_line(), 5000),
    ]
    for line, masked_line in evaluate_column(
        spark, mask_json_values(col("text")), lines
    ).items():
        assert infer_structure(masked_line) == infer_structure(line), line


def test_default_applies_to_missing_key_but_not_explicit_null(spark):
    schema = record(
        "R", Field("id", "int"), Field("note", "string", nullable=True, default="none")
    )
    lines = [
        '{"id": 1}',
        '{"id": 2, "note": null}',
        '{"id": 3, "note": "a"}',
        '{ "id": 4}',
        '{"note": null, "id": 5}',
    ]
    decoded_df = decode_json_strictly(samples.make_lines_df(spark, lines), schema)
    assert to_sorted_rows(decoded_df) == [
        (1, "none"),
        (2, None),
        (3, "a"),
        (4, "none"),
        (5, None),
    ]


def test_decodes_arrays_enums_and_logical_types(spark):
    item_schema = {
        "type": "record",
        "name": "Item",
        "fields": [{"name": "n", "type": "int", "default": 1}],
    }
    schema = from_avro(
        {
            "type": "record",
            "name": "Order",
            "fields": [
                {"name": "items", "type": {"type": "array", "items": item_schema}},
                {
                    "name": "size",
                    "type": {"type": "enum", "name": "Size", "symbols": ["S", "L"]},
                },
                {
                    "name": "day",
                    "type": {"type": "int", "logicalType": "date"},
                    "default": 1,
                },
                {
                    "name": "at",
                    "type": {"type": "long", "logicalType": "timestamp-millis"},
                },
                {
                    "name": "shown",
                    "type": {"type": "long", "logicalType": "local-timestamp-micros"},
                    "default": 5,
                },
                {
                    "name": "price",
                    "type": {
                        "type": "bytes",
                        "logicalType": "decimal",
                        "precision": 3,
                        "scale": 1,
                    },
                },
            ],
        }
    )
    valid_line = '{"items": [{}, {"n": 2}], "size": "S", "at": 1500, "price": 10.25}'
    invalid_line = '{"items": [null], "size": "M", "day": "1", "at": 9223372036854775807, "price": 100}'
    decoded_df = decode_json(
        samples.make_lines_df(spark, [valid_line, invalid_line]), schema
    )
    assert to_sorted_rows(decoded_df.filter("problem IS NULL").select("record.*")) == [
        (
            [{"n": 1}, {"n": 2}],
            "S",
            date(1970, 1, 2),
            datetime(1970, 1, 1, 0, 0, 1, 500_000),
            datetime(1970, 1, 1, microsecond=5),
            Decimal("10.2"),
        )
    ]
    assert decoded_df.filter("problem IS NOT NULL").first().bad_fields == [
        "at",
        "day",
        "items",
        "price",
        "size",
    ]


@pytest.mark.parametrize(
    "bad_line",
    ["", samples.make_engagement_line() + " x", samples.make_engagement_line(FanID=7)],
)
def test_strict_decoding_fails_on_one_bad_line(spark, bad_line):
    lines_df = samples.make_lines_df(spark, [samples.make_engagement_line(), bad_line])
    with pytest.raises(PySparkException, match="Unsound JSON line"):
        decode_json_strictly(lines_df, ENGAGEMENT_INPUT_SCHEMA).count()
