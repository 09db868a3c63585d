"""Synthetic landing tables for testing boundary values, ties, duplicates and hot keys."""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from feedmill.sources.tables import TABLE_SCHEMAS
from tests import samples
from tests.samples import (
    ARRIVAL_TIME,
    EDGE_CASE_JSON_VALUES,
    QUAKE_HEADER,
    make_engagement_line,
    make_quake_line,
    make_telemetry_line,
)

SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id bigint, event_type string, props string",
}

_EDGE_CASE_TIMESTAMPS = (
    "2024-1-5 3:4:5",
    "2024-01-05 \t 03:04:05",
    "2024-02-30 00:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 03:04:60",
    "2024-01-05T03:04:05",
    " 2024-01-05 03:04:05.25Z ",
    "2024-01-05",
    "1969-12-31 23:59:59",
    "0000-01-01 00:00:00",
    "2024-09-08 00:30:00",
    "2024-04-06 23:30:00",
    "2024-09-29 03:00:00",
    "",
    "NA",
)
_EDGE_CASE_NUMBERS = (
    "-33.4565",
    "-33.4575",
    "-33.45600",
    "-33.45650000000000000001",
    "99.9995",
    "99.9994",
    "100",
    "999.9995",
    "0.0005",
    "-3.3456e1",
    "+.5",
    "5.",
    " -7.25 ",
    "1e-9",
    "1e",
    "33;4",
    "NaN",
    "Infinity",
    "",
)


def write_tables(spark: SparkSession, output_dir: str, empty: bool = False) -> str:
    """Write each table as a directory of up to two Parquet files."""
    rng = random.Random(7)
    generators = {
        "telemetry_lines": _generate_telemetry_lines,
        "engagement_lines": _generate_engagement_lines,
        "quake_lines": _generate_quake_lines,
        "telemetry_records": _generate_telemetry_records,
        "quake_reports": _generate_quake_reports,
        "output_files": _generate_output_files,
        "notifications": _generate_notifications,
        "notification_archive": _generate_notification_archive,
        "events": _generate_events,
    }
    for table_name, generate_rows in generators.items():
        df = spark.createDataFrame(
            [] if empty else generate_rows(rng), SCHEMAS[table_name]
        )
        df.coalesce(2).write.parquet(f"{output_dir}/{table_name}.parquet")
    return output_dir


def _generate_telemetry_lines(draw: random.Random) -> list[dict]:
    wear_path = ("Diagnostic_Data", "Component_Wear_Indicators")
    wear_maps = [
        *EDGE_CASE_JSON_VALUES,
        *(
            f'{{"a.b [0]": {value}, "A.b [0]": 2, "\\u00f1": "1.5"}}'
            for value in EDGE_CASE_JSON_VALUES
        ),
    ]
    timestamps = (
        "2024-04-19T11:00:00Z",
        "2024-04-19T07:00:00-04:00",
        "2024-04-21T00:00:00+05:30",
        "2024-02-30T00:00:00Z",
        "x",
    )
    well_formed_lines = [
        make_telemetry_line(
            Vehicle_ID=draw.choice(["AGR-001", "AGR-001", "agr-001", "AGR-001 ", ""]),
            Timestamp=draw.choice(timestamps),
            GPS_Coordinates={
                "Latitude": draw.choice([-33.46, -33.45, -33.4501, -33.4399]),
                "Longitude": -70.66,
            },
            Diagnostic_Data=draw.choice(
                [None, {}, {"Error_Code": "U0100"}, {"Error_Code": None}]
            ),
            Battery_Voltage_V=draw.choice([23.5, 25, 25.0000001]),
            Firmware_Version=draw.choice(["2.1", "2.1 ", 2.1, None, ["2.1"]]),
        )
        for _ in range(120)
    ]
    rows = samples.make_landing_rows(
        {
            "odd.json": samples.generate_line_variants(samples.TELEMETRY_RECORD),
            "wear.json": [
                samples.replace_json_field(samples.TELEMETRY_RECORD, wear_path, text)
                for text in wear_maps
            ],
            "escaped.json": [
                samples.replace_json_field(
                    samples.TELEMETRY_RECORD, wear_path, '{"a": 1}'
                ).replace("_W", "\\u005fW")
            ],
            "sound 100%+ñ.json": well_formed_lines,
            "_again/sound*.json": well_formed_lines,
            "reversed.json": well_formed_lines[::-1],
        }
    )
    return [
        {
            **row,
            "sender_id": draw.choice(
                ["hot", "hot", None, f"unit {row['line_id'] % 97}"]
            ),
        }
        for row in rows
    ]


def _generate_engagement_lines(draw: random.Random) -> list[dict]:
    start = datetime(2024, 9, 7, 22, tzinfo=timezone.utc)
    engagement_lines = [
        make_engagement_line(
            FanID=draw.choice(["guest", "guest", "", f"F{draw.randrange(25)}"]),
            RaceID=draw.choice(["R24", "R24", "R01", "r01", ""]),
            Timestamp=f"{start + timedelta(seconds=900 * draw.randrange(40) + draw.randrange(2)):%Y-%m-%d %H:%M:%S}",
            ViewerLocationCountry=draw.choice(["Perú", "Perú", ""]),
            EngagementMetric_secondswatched=draw.choice(
                [-5, 0, 1, 900, 901, 5000, 2147483647]
            ),
            PredictionClicked=draw.random() < 0.3,
            MerchandisingClicked=draw.random() < 0.3,
        )
        for _ in range(400)
    ]
    rows = samples.make_landing_rows(
        {
            "odd.json": [
                *samples.generate_line_variants(samples.ENGAGEMENT_RECORD),
                *(make_engagement_line(Timestamp=ts) for ts in _EDGE_CASE_TIMESTAMPS),
            ],
            "b.json": engagement_lines,
            "a.json": engagement_lines,
        }
    )
    return [
        {**row, "received_at": start + timedelta(seconds=900 * draw.randrange(40))}
        for row in rows
    ]


def _generate_quake_lines(draw: random.Random) -> list[dict]:
    locations = ['"a, ""b"""', '""', "NA", '"NA"', " back\\slash ", ""]
    base_lines = [
        QUAKE_HEADER,
        make_quake_line(),
        "",
        make_quake_line(),
        *(make_quake_line(Location=location) for location in locations),
    ]
    return samples.make_landing_rows(
        {
            "plain.csv": base_lines,
            "copy of plain (1).v2.csv": base_lines,
            "header only.csv": [QUAKE_HEADER],
            "odd header only.csv": ["When,Where", ""],
            "blank header.csv": ["", make_quake_line()],
            "reordered.csv": [
                ",".join(line.split(",")[::-1])
                for line in (QUAKE_HEADER, make_quake_line())
            ],
            "repeated name.csv": [
                f"Latitude,N,Felt,{QUAKE_HEADER}",
                f"x, 7 ,TRUE,{make_quake_line()}",
                f"y,-8,,{make_quake_line()}",
            ],
            "huge integer.csv": [
                f"{QUAKE_HEADER},N",
                f"{make_quake_line()},9223372036854775808",
                make_quake_line(),
            ],
            "no hour.csv": [QUAKE_HEADER.replace("Hour", "hour"), make_quake_line()],
            "short.csv": [QUAKE_HEADER, make_quake_line().rsplit(",", 3)[0]],
            "long.csv": [QUAKE_HEADER, f"{make_quake_line()},"],
            "header twice.csv": [QUAKE_HEADER, QUAKE_HEADER, " "],
            "ties.csv": [
                QUAKE_HEADER,
                *(make_quake_line(Latitude=text) for text in _EDGE_CASE_NUMBERS[:4]),
            ],
            "old.csv": [
                QUAKE_HEADER,
                make_quake_line(
                    UTC_Date="1500-1-1 0:0:0", Date="1582-10-10", Hour="23:59:59"
                ),
            ],
            "numbers.csv": [
                QUAKE_HEADER,
                *(
                    make_quake_line(Latitude=text, Longitude=text)
                    for text in _EDGE_CASE_NUMBERS
                ),
            ],
            "times.csv": [
                QUAKE_HEADER,
                *(
                    make_quake_line(UTC_Date=ts, Date=ts[:10], Hour=ts[-8:])
                    for ts in _EDGE_CASE_TIMESTAMPS
                ),
            ],
        }
    )


def _generate_telemetry_records(draw: random.Random) -> list[dict]:
    records = []
    for record_id in draw.sample(range(10_000), 700):
        seconds = (
            42_000
            + 150 * draw.randrange(120)
            + draw.choice([0, 0, 0.5, 1])
            + draw.choice([0, 0, 4 * 86_400])
        )
        record = samples.typed_record(
            record_id,
            seconds,
            vehicle_id=draw.choice(
                [
                    "AGR-001",
                    "AGR-001",
                    "agr-001",
                    'say ":null"',
                    f"AGR-{draw.randrange(5)}",
                ]
            ),
            speed_km_h=draw.choice(
                [12.5, 12.5, 0.1 + 0.2, float("nan"), float("-inf")]
            ),
        )
        record["diagnostic_data"]["error_code"] = draw.choice(
            ["P0420", "P0420", "P0420", "p0420", None]
        )
        record["diagnostic_data"]["warning_lights"]["lowoilpressure"] = draw.choice(
            ["On", "ON", "On ", "Off"]
        )
        for _ in range(draw.choice([0, 0, 1, 3])):
            *parent_keys, field_name = draw.choice(
                [
                    path
                    for path in samples.iter_field_paths(record)
                    if path != ("record_id",)
                ]
            )
            node = record
            for key in parent_keys:
                node = node[key]
            node[field_name] = None
        records += [record] * draw.choice([1, 1, 1, 3])
    draw.shuffle(records)
    return records


def _generate_quake_reports(draw: random.Random) -> list[tuple]:
    start = datetime(1969, 12, 31)
    clustered_quakes = [
        (
            f"{start + timedelta(seconds=5400 * draw.randrange(40) + draw.randrange(2))}",
            f"{(50 * draw.randrange(-8, 8) + draw.randrange(2)) / 1000:.{draw.choice([3, 5])}f}",
            f"{(50 * draw.randrange(-8, 8) + draw.randrange(2)) / 1000}",
        )
        for _ in range(260)
    ]
    edge_cases = [(ts, "1", "2") for ts in (*_EDGE_CASE_TIMESTAMPS, None)] + [
        ("2001-1-1 0:0:0", n, n) for n in (*_EDGE_CASE_NUMBERS, None)
    ]
    return [
        (
            report_id,
            ARRIVAL_TIME + timedelta(hours=draw.randrange(2)),
            ts,
            draw.choice(["35 km", "7.5km", "35  km", "-3 km", None]),
            draw.choice(["3.1 Ml", "3.1 Mww", "6 mb", "3,1 Ml", "3.1", None]),
            draw.choice(["1969-12-31", "1970-1-1", "1970-02-30", None]),
            draw.choice(["0:0:0", "21:00:00", "21:00"]),
            draw.choice(["Ñuble", "NA", " NA", None]),
            latitude,
            longitude,
        )
        for report_id, (ts, latitude, longitude) in zip(
            draw.sample(range(-500, 500), 900),
            clustered_quakes + clustered_quakes[:90] + edge_cases,
        )
    ]


def _sample_file_paths() -> list[str]:
    shards_by_dataset = {
        "a/vehicletelemetry_1": [
            "00000-of-00002.avro",
            "00001-of-00002.avro",
            "00002-of-00002.avro.tmp",
        ],
        "a/sensors_gap": ["00000-of-00004.parquet", "00002-of-00004.parquet"],
        "a/sensors_twice": ["00000-of-00001.parquet", "00000-of-00001.avro"],
        "a/sensors_stale": ["00000-of-00001.parquet", "00001-of-00003.parquet"],
        "a/sensors_beyond": ["00001-of-00001.parquet"],
        "a/sensors_none": ["00000-of-00000.parquet"],
        "a/sensors_empty": ["00000-of-00001.parquet"],
        "a-b/sensors_x-00000-of-00001": ["00000-of-00001.avro"],
        "fan_engagement.avro": ["00000-of-00001.avro"],
        "sensors_a/other": ["00000-of-00001.avro"],
        "a/Sensors_1": ["00000-of-00001.avro"],
    }
    suffixes = (
        "null.avro",
        "snappy.avro",
        "NONE.parquet",
        "GZIP.parquet",
        "SNAPPY.avro",
        "gzip.parquet",
    )
    conversions = itertools.product(
        ("a/q.csv", "b/q.csv", "b/empty.1.csv", "b/q.txt"), suffixes
    )
    shard_paths = [
        f"{dataset}-{shard}"
        for dataset, shards in shards_by_dataset.items()
        for shard in shards
    ]
    return [
        *shard_paths,
        *map(".".join, conversions),
        "c/q.csv.LZ4.parquet",
        "a/_SUCCESS",
    ]


def _generate_output_files(draw: random.Random) -> list[tuple]:
    return [
        (
            path,
            0 if "empty" in path else draw.choice([10, 10, 30]),
            ARRIVAL_TIME + timedelta(milliseconds=draw.randrange(5000)),
        )
        for path in _sample_file_paths()
    ]


def _generate_notifications(draw: random.Random) -> list[tuple]:
    paths = [*_sample_file_paths()[::2], "gone.avro", None, 7]
    file_events = [
        {"event": "file_generated", "file_path": draw.choice(paths)} for _ in range(30)
    ]
    completion_events = [
        {
            "event_type": "data_processing_completed",
            "data_entity": draw.choice(["FanEngagement"] * 4 + ["Sensors", 5]),
            "status": draw.choice(["success"] * 4 + ["Success"]),
            "location": draw.choice(["north", "south", "", None]),
            "processed_at": draw.choice(
                [f"2024-4-{draw.randrange(1, 32)} 0:5:0"] * 5 + ["soon"]
            ),
        }
        for _ in range(60)
    ]
    payloads = [
        *map(json.dumps, file_events + completion_events),
        *samples.generate_line_variants(file_events[0]),
        None,
    ]
    payloads += [payload.replace("_", "\\u005F") for payload in payloads[:90:4]]
    messages = [
        (
            index // 4,
            f"topic {index % 2}",
            index // 2 % 2,
            ARRIVAL_TIME + timedelta(milliseconds=37 * index),
            None,
            payload,
        )
        for index, payload in enumerate(payloads)
    ]
    return messages + messages[::5]


def _generate_notification_archive(draw: random.Random) -> list[tuple]:
    archived_offsets = {
        offset: offset * draw.choice([1, 1, 1, 2**19, 2**40])
        for offset in draw.sample(range(80), 50)
    }
    return [
        (archived_offsets[offset], *rest)
        for offset, *rest in _generate_notifications(draw)
        if offset in archived_offsets
    ]


def _generate_events(draw: random.Random) -> list[tuple]:
    props = [*samples.generate_line_variants({"k": 5, "channel": "web"}), None]
    return [
        (index // 2, draw.choice(["view", None]), text)
        for index, text in enumerate(props)
    ]
