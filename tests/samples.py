"""Small test inputs. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import copy
import json
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedmill.sources.tables import TABLE_SCHEMAS

QUAKE_HEADER = "UTC_Date,Profundity,Magnitude,Date,Hour,Location,Latitude,Longitude"
ARRIVAL_TIME = datetime(2024, 4, 19, 12, tzinfo=timezone.utc)

ENGAGEMENT_RECORD = {
    "FanID": "F1",
    "RaceID": "R01",
    "Timestamp": "2024-01-05 03:04:05",
    "ViewerLocationCountry": "Perú",
    "DeviceType": "TV",
    "EngagementMetric_secondswatched": 60,
    "PredictionClicked": False,
    "MerchandisingClicked": True,
}

TELEMETRY_RECORD = {
    "Vehicle_ID": "AGR-001",
    "Timestamp": "2024-04-19T11:59:00+00:00Z",
    "GPS_Coordinates": {"Latitude": -33.4514, "Longitude": -70.67},
    "Engine_RPM": 2000,
    "Engine_Load_Percentage": 50,
    "Fuel_Level_Percentage": 80,
    "Fuel_Consumption_Rate_L_hr": 10.4,
    "Speed_km_h": 15.4,
    "Odometer_km": 12345.6,
    "Operating_Hours": 2000.5,
    "Hydraulic_Pressure_psi": 2500,
    "Hydraulic_Fluid_Temp_C": 80,
    "Engine_Coolant_Temp_C": 90,
    "Battery_Voltage_V": 24.2,
    "Gear_Engaged": "3rd",
    "Accelerator_Pedal_Position_Percentage": 56,
    "Brake_Pedal_Position_Percentage": 0,
    "Diagnostic_Data": {
        "Error_Code": "P0420",
        "Warning_Lights": {"CheckEngineLight": "On", "LowOilPressure": "Off"},
        "Component Temperatures_C": {
            "Engine": 92,
            "Transmission": 86,
            "HydraulicSystem": 90,
        },
        "Vibration": {
            "Vibration_Index_X": 0.42,
            "Vibration_Index_Y": 0.39,
            "Vibration_Index_Z": 0.5,
        },
    },
    "Implement": {
        "Implement_ID": "PLNTR-001",
        "Section_Control_Status": {
            "Section1": "On",
            "Section2": "Off",
            "Section3": "On",
        },
        "Flow_Rate_L_min": 54.2,
        "Seed_Rate_seeds_per_sq_m": 9.4,
        "Yield_Monitor_Data": {
            "Yield_Moisture_Content_Percentage": 11.3,
            "Yield_Mass_Flow_Rate_kg_s": 1.5,
            "Yield_Rate_Per_Hectare_kg_ha": 1403.3,
        },
        "Soil_Sensor_Data": {
            "Soil_Moisture_Percentage": 16.6,
            "Soil_Temperature_C": 23.4,
            "Soil_Nutrient_Levels": {
                "Nitrogen_ppm": 18,
                "Phosphorus_ppm": 11,
                "Potassium_ppm": 21,
            },
        },
    },
}

# Raw JSON to substitute for a field value, covering every JSON type and the numeric type boundaries.
EDGE_CASE_JSON_VALUES = (
    "null",
    "true",
    "false",
    "0",
    "1",
    "-0",
    "0.0",
    "12.0",
    "91.9",
    "-12.7",
    "1e2",
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483648.9",
    "9223372036854775807",
    "9223372036854775808",
    "3.5e38",
    "1e300",
    '""',
    '"x"',
    '"91"',
    '" +91 "',
    '"91.9"',
    '"1e-2"',
    '"NaN"',
    '"\\t7"',
    '"TRUE"',
    '"a\\"b\\u00f1\\n"',
    "[]",
    "[1]",
    "{}",
    '{"other": null}',
)


def make_engagement_line(**overrides: object) -> str:
    return json.dumps({**ENGAGEMENT_RECORD, **overrides}, ensure_ascii=False)


def make_telemetry_line(**overrides: object) -> str:
    return json.dumps({**TELEMETRY_RECORD, **overrides})


def make_quake_line(**overrides: str) -> str:
    defaults = (
        "2024-01-05 03:04:05",
        "35 km",
        "3.1 Ml",
        "2024-01-05",
        "00:04:05",
        "Ñuble",
        "-33.456",
        "-70.1",
    )
    return ",".join(
        {**dict(zip(QUAKE_HEADER.split(","), defaults)), **overrides}.values()
    )


def iter_field_paths(record: Mapping) -> Iterator[tuple[str, ...]]:
    for key, value in record.items():
        yield (key,)
        if isinstance(value, dict):
            yield from ((key, *path) for path in iter_field_paths(value))


def replace_json_field(
    record: Mapping, path: Sequence[str], raw_json: str | None
) -> str:
    """Serialize the record with ``raw_json`` at ``path``, or without that field if ``raw_json`` is None."""
    record_copy = parent = copy.deepcopy(record)
    for key in path[:-1]:
        parent = parent[key]
    parent[path[-1]] = "@@"
    if raw_json is None:
        del parent[path[-1]]
    return json.dumps(record_copy, ensure_ascii=False).replace('"@@"', raw_json or "")


def generate_line_variants(record: Mapping) -> list[str]:
    """Return lines with each field in turn omitted or set to an edge case, plus reformatted and malformed lines."""
    line = json.dumps(record, ensure_ascii=False)
    body = line[:-1]
    first_key = json.dumps(next(iter(record)))
    return [
        *(
            replace_json_field(record, path, raw_json)
            for path in iter_field_paths(record)
            for raw_json in (None, *EDGE_CASE_JSON_VALUES)
        ),
        line,
        f" {line}\t",
        json.dumps(record, separators=(",", ":")),
        json.dumps(record, sort_keys=True),
        f'{body}, "Note": "a"}}',
        f'{body}, "a/b~c": {{"d": {{"e": {{"f": {{"g": [{{"h": 1}}]}}}}}}}}}}',
        f"{body}, {first_key.lower()}: 1}}",
        f'{body}, "Note": 1, "Note": 2}}',
        f'{body}, {first_key}: "again"}}',
        f'{body}, "Note": {{"a": 1, "a": 2}}}}',
        f'{body}, "Note": NaN}}',
        f'{body}, "Note": 01}}',
        f'{body}, "Note": "\\x"}}',
        f'{body}, "Note": "\t"}}',
        f"{body}, }}",
        body,
        f"{line} x",
        line + line,
        f"{line}]",
        f"{line}, 1] x",
        f"{line}, {line}",
        line.replace('"', "'"),
        f"[{line}]",
        "",
        " ",
        "null",
        "42",
        "{}",
    ]


def make_landing_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build landing table rows for the given files, in pseudorandom order."""
    numbered_lines = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows = [
        {
            "line_id": i,
            "file_name": name,
            "line_no": line_no,
            "received_at": ARRIVAL_TIME + timedelta(minutes=i),
            "line": line,
        }
        for i, (name, line_no, line) in enumerate(numbered_lines)
    ]
    random.Random(1).shuffle(rows)
    return rows


def make_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]] | Sequence[str]
) -> DataFrame:
    rows = make_landing_rows(files if isinstance(files, Mapping) else {"input": files})
    return spark.createDataFrame(rows, TABLE_SCHEMAS["engagement_lines"])


def write_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def typed_record(
    record_id: int, seconds: float | None = 0, **overrides: object
) -> dict:
    """Build a ``telemetry_records`` row recorded ``seconds`` after ``ARRIVAL_TIME``."""

    def normalize_keys(value: object) -> object:
        return (
            {k.lower().replace(" ", "_"): normalize_keys(v) for k, v in value.items()}
            if isinstance(value, dict)
            else value
        )

    recorded_at = None if seconds is None else ARRIVAL_TIME + timedelta(seconds=seconds)
    return {
        **normalize_keys(TELEMETRY_RECORD),
        "record_id": record_id,
        "recorded_at": recorded_at,
        **overrides,
    }


def make_telemetry_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(records, TABLE_SCHEMAS["telemetry_records"])
