from __future__ import annotations

import json

import pytest

from feedmill.schemas import Field, from_avro, record, to_avro
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.schemas.quakes import QUAKE
from feedmill.schemas.telemetry import TELEMETRY_LINE, VEHICLE


def make_avro_record_schema(*fields: dict) -> dict:
    return {
        "type": "record",
        "name": "Made_up",
        "namespace": "example",
        "fields": list(fields),
    }


@pytest.mark.parametrize("schema", [QUAKE, ENGAGEMENT, VEHICLE, TELEMETRY_LINE])
def test_built_in_schemas_round_trip_through_avro(schema):
    round_tripped = from_avro(to_avro(schema))
    assert round_tripped.spark_type(source_keys=True) == schema.spark_type(
        source_keys=True
    )
    assert to_avro(round_tripped) == to_avro(schema)


def test_space_in_source_key_becomes_underscore_in_field_name():
    temperatures_field = VEHICLE.member("Diagnostic_Data.Component_Temperatures_C")
    assert temperatures_field.key == "Component Temperatures_C"
    assert temperatures_field.absent_value() == {
        "Engine": 0,
        "Transmission": 0,
        "HydraulicSystem": 0,
    }


def test_named_type_is_defined_once_then_referenced_by_name():
    point_schema = {
        "type": "record",
        "name": "Point",
        "fields": [{"name": "x", "type": "double"}],
    }
    schema = from_avro(
        make_avro_record_schema(
            {"name": "a", "type": point_schema},
            {"name": "b", "type": ["null", "Point"]},
        )
    )
    assert (
        schema.spark_type()
        == "struct<`a`: struct<`x`: double>, `b`: struct<`x`: double>>"
    )
    assert json.loads(to_avro(schema))["fields"][1]["type"] == ["null", "example.Point"]


@pytest.mark.parametrize("unsupported", [["int", "string"], "bytes", "Undefined"])
def test_unsupported_type_error_includes_field_name(unsupported):
    with pytest.raises(ValueError, match="'odd'"):
        from_avro(make_avro_record_schema({"name": "odd", "type": unsupported}))


def test_rejects_fields_with_colliding_normalized_names():
    with pytest.raises(ValueError, match="same name"):
        record("R", Field("a b", "int"), Field("A_b", "int"))


def test_pick_preserves_field_order_and_prunes_nested_fields():
    projected_schema = VEHICLE.pick("GPS_Coordinates.Longitude", "Vehicle_ID")
    assert (
        projected_schema.spark_type()
        == "struct<`Vehicle_ID`: string, `GPS_Coordinates`: struct<`Longitude`: double>>"
    )
