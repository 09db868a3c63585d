"""Validate telemetry lines and parse them into typed rows. Supports batch and streaming DataFrames.

A line is valid if it conforms to both output schemas. Unknown keys, values outside their
nominal range and the ``Timestamp`` format never make a line invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmill.functions.json_values import may_contain_word
from feedmill.functions.sql_text import quote_name
from feedmill.operators.json_decode import SCHEMA_VIOLATION, decode_json
from feedmill.schemas import Field, Schema
from feedmill.schemas.telemetry import (
    DIAGNOSTICS,
    FLAT_READINGS,
    IMPLEMENT,
    TELEMETRY_LINE,
    VEHICLE,
)

KEY_FIELDS = ("Vehicle_ID", "Timestamp")
# Selecting a single diagnostic field is the cheapest way to check whether diagnostics are present.
ERROR_CODE = "Diagnostic_Data.Error_Code"
WEAR_MAP = "Diagnostic_Data.Component_Wear_Indicators"

# Maps report column names to the paths of the main telemetry fields.
MAIN_VALUES = {
    "vehicle_id": "Vehicle_ID",
    "timestamp_text": "Timestamp",
    "latitude": "GPS_Coordinates.Latitude",
    "longitude": "GPS_Coordinates.Longitude",
    "engine_rpm": "Engine_RPM",
    "odometer_km": "Odometer_km",
    "error_code": ERROR_CODE,
    "engine_temp_c": "Diagnostic_Data.Component_Temperatures_C.Engine",
    "wear_count": WEAR_MAP,
    "implement_id": "Implement.Implement_ID",
    "flow_rate_l_min": "Implement.Flow_Rate_L_min",
    "nitrogen_ppm": "Implement.Soil_Sensor_Data.Soil_Nutrient_Levels.Nitrogen_ppm",
}

_KEY_COLUMN_EXPRS = ("Vehicle_ID AS vehicle_id", "Timestamp AS timestamp_text")


def judge_lines(
    lines: DataFrame, projection: Schema | None = None, vehicle_schema: Schema = VEHICLE
) -> DataFrame:
    """Validate each line, adding the ``projection`` fields as ``record`` and a rejection ``reason`` (null if valid).

    The reason is the first match among ``malformed``, ``not_object``, ``vehicle``,
    ``diagnostics`` and ``implement``.
    """
    reason = f"""CASE
        WHEN problem IS DISTINCT FROM '{SCHEMA_VIOLATION}' THEN problem
        WHEN size(array_except(bad_fields, array('{DIAGNOSTICS.key}', '{IMPLEMENT.key}'))) > 0 THEN 'vehicle'
        WHEN array_contains(bad_fields, '{DIAGNOSTICS.key}') THEN 'diagnostics'
        ELSE 'implement'
    END"""
    decoded = decode_json(lines, vehicle_schema.with_members(IMPLEMENT), projection)
    return decoded.selectExpr("* EXCEPT (problem)", f"{reason} AS reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with all input columns, the rejection ``reason`` and the top-level ``bad_fields``."""
    return judge_lines(lines, TELEMETRY_LINE.pick()).filter("reason IS NOT NULL")


def parse_valid_records(
    lines: DataFrame, *paths: str, also: tuple[Field, ...] = ()
) -> DataFrame:
    """Parse valid lines, replacing the raw text with the fields at the dotted ``paths`` and those in ``also``."""
    validated = judge_lines(lines, TELEMETRY_LINE.pick(*paths).with_members(*also))
    passthrough_cols = (quote_name(name) for name in lines.columns if name != "line")
    return validated.filter("reason IS NULL").selectExpr(*passthrough_cols, "record.*")


def select_main_values(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the :data:`MAIN_VALUES` of each ``record``, with null for missing values."""
    values = {name: f"record.{path}" for name, path in MAIN_VALUES.items()}
    values["wear_count"] = f"array_size(map_keys({values['wear_count']}))"
    return validated.selectExpr(
        *passthrough_cols, *(f"{value} AS {name}" for name, value in values.items())
    )


def vehicle_rows(lines: DataFrame) -> DataFrame:
    """Flatten the vehicle fields of each valid line into columns, keeping ``line_id`` for traceability."""
    readings = [field.name for field in FLAT_READINGS]
    return parse_valid_records(
        lines, *KEY_FIELDS, "GPS_Coordinates", *readings, ERROR_CODE
    ).selectExpr(
        "line_id",
        *_KEY_COLUMN_EXPRS,
        "GPS_Coordinates.Latitude AS latitude",
        "GPS_Coordinates.Longitude AS longitude",
        *(f"{name} AS {name.lower()}" for name in readings),
        "Diagnostic_Data IS NOT NULL AS has_diagnostics",
    )


def diagnostic_rows(lines: DataFrame) -> DataFrame:
    """Extract diagnostics from the valid lines that have them, applying defaults and numeric coercion."""
    diagnostics = parse_valid_records(lines, "Vehicle_ID", DIAGNOSTICS.name).filter(
        "Diagnostic_Data IS NOT NULL"
    )
    return diagnostics.select("line_id", "Vehicle_ID", "Diagnostic_Data.*").selectExpr(
        "line_id",
        "Vehicle_ID AS vehicle_id",
        "Error_Code AS error_code",
        "Warning_Lights.CheckEngineLight AS check_engine_light",
        "Warning_Lights.LowOilPressure AS low_oil_pressure",
        "Component_Temperatures_C.Engine AS engine_temp_c",
        "Component_Temperatures_C.Transmission AS transmission_temp_c",
        "Component_Temperatures_C.HydraulicSystem AS hydraulic_temp_c",
        "Vibration.Vibration_Index_X AS vibration_x",
        "Vibration.Vibration_Index_Y AS vibration_y",
        "Vibration.Vibration_Index_Z AS vibration_z",
        "size(Component_Wear_Indicators) AS wear_count",
    )


def explode_wear_indicators(lines: DataFrame) -> DataFrame:
    """Explode the wear map of each valid line into one row per entry."""
    candidates = lines.filter(
        may_contain_word("line", TELEMETRY_LINE.member(WEAR_MAP).key)
    )
    entries = parse_valid_records(candidates, *KEY_FIELDS, WEAR_MAP).selectExpr(
        "*", f"explode({WEAR_MAP}) AS (component, wear)"
    )
    return entries.selectExpr("line_id", "component", *_KEY_COLUMN_EXPRS, "wear")


def keyed_implements(lines: DataFrame) -> DataFrame:
    """Return the non-null ``Implement`` structs of valid lines with their line ID, vehicle ID and timestamp."""
    implements = parse_valid_records(lines, *KEY_FIELDS, IMPLEMENT.name).filter(
        "Implement IS NOT NULL"
    )
    return implements.select("line_id", *KEY_FIELDS, IMPLEMENT.name)


def flatten_implements(implements: DataFrame) -> DataFrame:
    """Flatten keyed implements into one column per leaf field, with presence flags for the two nullable structs."""
    flags = {
        "Section_Control_Status": "has_sections",
        "Soil_Nutrient_Levels": "has_nutrients",
    }
    columns = []
    for path, field in IMPLEMENT.walk():
        value = ".".join((IMPLEMENT.name, *path))
        if field.name in flags:
            columns.append(f"{value} IS NOT NULL AS {flags[field.name]}")
        elif field.kind != "record":
            columns.append(f"{value} AS {field.name.lower()}")
    return implements.selectExpr("line_id", *_KEY_COLUMN_EXPRS, *columns)
