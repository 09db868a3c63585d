from __future__ import annotations

import json
import math
import statistics
import uuid
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feedmill.errors import SchemaViolation
from feedmill.operators.schema_proposal import propose_schema
from feedmill.plans.outputs.announcements import (
    build_dataset_completion_messages,
    build_missing_file_messages,
)
from feedmill.plans.telemetry import compaction, evolution, export, queries, synthetic
from feedmill.plans.telemetry.lines import rejected_lines
from feedmill.plans.telemetry.split import TelemetrySplit, run_stamp
from feedmill.schemas import Field, Span, from_avro, to_avro
from feedmill.schemas.model import NO_DEFAULT
from feedmill.schemas.telemetry import TELEMETRY_LINE, VEHICLE
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.datasets import list_files, read_avro
from feedmill.workspace import cut_lineage
from tests import samples
from tests.samples import (
    TELEMETRY_RECORD,
    make_lines_df,
    make_telemetry_df,
    make_telemetry_line,
    typed_record,
    write_files,
)
from tests.support import (
    assert_same_rows,
    read_avro_header,
    physical_plan,
    to_sorted_rows,
    run_sql,
)

REFERENCE_TIME = datetime(2024, 4, 29)
SPARSE_LINE = make_telemetry_line(
    Vehicle_ID="sparse",
    Diagnostic_Data={
        "Component Temperatures_C": {"Engine": "91"},
        "Component_Wear_Indicators": {"belt a.b": True},
    },
    Implement={},
)


def test_split_writes_two_nested_outputs_and_publishes_file_notifications(
    spark, tmp_path
):
    files = {
        "good.json": [SPARSE_LINE, make_telemetry_line(Implement=None)],
        "bad.json": [make_telemetry_line(), "", "[]"],
    }
    topic_sink = FolderTopicSink(str(tmp_path / "topics"))
    split = TelemetrySplit(str(tmp_path), run_stamp(REFERENCE_TIME))
    started_at = datetime.now(timezone.utc)
    split.run_on_files(spark, write_files(tmp_path / "in", files), topic_sink)

    vehicles_prefix = tmp_path / "streaming/vehicletelemetry_20240429T000000"
    implements_prefix = tmp_path / "batch/sensors_20240429T000000"
    codec, fields = read_avro_header(vehicles_prefix)
    assert (codec, list(fields), fields["Odometer_km"]) == (
        "snappy",
        list(TELEMETRY_RECORD)[:-1],
        "float",
    )
    assert split.vehicles(spark).count() == 2
    assert split.vehicles(spark).filter(
        "Vehicle_ID = 'sparse'"
    ).first().Diagnostic_Data.asDict(True) == {
        "Error_Code": None,
        "Warning_Lights": {"CheckEngineLight": "", "LowOilPressure": ""},
        "Component_Temperatures_C": {
            "Engine": 91,
            "Transmission": 0,
            "HydraulicSystem": 0,
        },
        "Vibration": {
            "Vibration_Index_X": 0.0,
            "Vibration_Index_Y": 0.0,
            "Vibration_Index_Z": 0.0,
        },
        "Component_Wear_Indicators": {"belt a.b": 1.0},
    }

    (implement_row,) = pq.read_table(implements_prefix.parent).to_pylist()
    payload = TELEMETRY_RECORD["Implement"]
    null_filled_structs = {
        name: dict.fromkeys(payload[name])
        for name in ("Yield_Monitor_Data", "Soil_Sensor_Data")
    }
    assert implement_row == {
        "Implement": {**dict.fromkeys(payload), **null_filled_structs}
    }
    metadata = max(
        map(pq.read_metadata, implements_prefix.parent.glob("*.parquet")),
        key=lambda footer: footer.num_rows,
    )
    assert metadata.row_group(0).column(0).compression == "UNCOMPRESSED"

    ((failed_file, bad_line_count, reasons),) = split.failed_files(spark).collect()
    assert (Path(failed_file).name, bad_line_count, reasons) == (
        "bad.json",
        2,
        ["malformed", "not_object"],
    )
    payload = [
        (topic, json.loads(value))
        for topic, value in to_sorted_rows(topic_sink.received(spark).drop("msg_key"))
    ]
    assert all(
        datetime.fromisoformat(message.pop("generated_at")) > started_at
        for _, message in payload
    )
    assert payload == [
        (topic, {"event": "file_generated", "file_path": f"file:{path}"})
        for topic, prefix in (
            ("telemetry_batch", implements_prefix),
            ("telemetry_streaming", vehicles_prefix),
        )
        for path in sorted(prefix.parent.glob(f"{prefix.name}-?????-of-?????.*"))
    ]


def test_failed_file_detection_does_not_rescan_parsed_lines(spark, tmp_path):
    with mock.patch(
        "feedmill.plans.telemetry.split.cut_lineage", wraps=cut_lineage
    ) as cut_lineage_spy:
        TelemetrySplit(str(tmp_path)).write(
            make_lines_df(spark, {"good": [SPARSE_LINE], "bad": [SPARSE_LINE, ""]})
        )
    plan = physical_plan(cut_lineage_spy.call_args.args[0])
    assert (
        "InMemoryTableScan" not in plan
        and "ReadSchema: struct<file_name:string>" in plan
    )


def test_split_excludes_only_named_files_that_failed_in_current_run(spark, tmp_path):
    def run_split(
        *lines: tuple[str | None, str | None], batch: str | None = None
    ) -> list[str]:
        split = TelemetrySplit(str(tmp_path / "day=1 [a]"), "run", batch=batch)
        split.write(
            spark.createDataFrame(
                list(lines), "file_name string, line string"
            ).selectExpr("1 AS line_id", "*")
        )
        vehicle_ids = [
            vehicle_id
            for (vehicle_id,) in to_sorted_rows(
                split.vehicles(spark).select("Vehicle_ID")
            )
        ]
        assert split.implements(spark).count() == len(vehicle_ids)
        return vehicle_ids

    a, b, empty_name, null_name = (
        (name, make_telemetry_line(Vehicle_ID=str(name)))
        for name in ("a", "b", "", None)
    )
    assert run_split(
        a, a, b, ("b", None), empty_name, ("", ""), null_name, (None, None)
    ) == ["None", "a", "a"]
    assert run_split(a, ("a", ""), ("a", ""), b) == ["b"]
    assert run_split(a, b, ("b", ""), batch="batch=1") == ["a"]
    assert run_split() == []


def test_numbered_shards_pass_audits_unless_one_is_missing(spark, tmp_path):
    topic_sink = FolderTopicSink(str(tmp_path / "topics"))
    split = TelemetrySplit(str(tmp_path / "out"))
    split.write(make_lines_df(spark, [SPARSE_LINE] * 30).repartition(3))
    listing_df = list_files(spark, split.folder)
    assert (
        build_missing_file_messages(listing_df, topic_sink.received(spark)).count() == 6
    )
    split.announce(spark, topic_sink)
    assert (
        build_missing_file_messages(listing_df, topic_sink.received(spark)).count() == 0
    )

    def get_complete_datasets(files_df):
        return to_sorted_rows(
            build_dataset_completion_messages(files_df).select(
                "data_entity", "file_count"
            )
        )

    assert get_complete_datasets(listing_df) == [
        ("Sensors", 3),
        ("VehicleTelemetry", 3),
    ]
    assert get_complete_datasets(
        listing_df.filter("file_path NOT LIKE '%-00001-of-00003.avro'")
    ) == [("Sensors", 3)]


def test_custom_vehicle_schema_inherits_feed_defaults_and_can_add_fields(
    spark, tmp_path
):
    custom_schema = VEHICLE.everywhere(default=NO_DEFAULT).with_members(
        Field("Firmware_Version", "string", nullable=True)
    )
    schema_json = to_avro(custom_schema.without("Gear_Engaged")).replace(
        ', "sourceKey": "Component Temperatures_C"', ""
    )
    split = TelemetrySplit(str(tmp_path), "run", from_avro(schema_json))
    split.write(
        make_lines_df(
            spark,
            [
                SPARSE_LINE,
                make_telemetry_line(
                    Firmware_Version="2.1", Gear_Engaged=7, Diagnostic_Data={}
                ),
            ],
        )
    )
    vehicles_df = split.vehicles(spark).select(
        "Firmware_Version", "Diagnostic_Data.Component_Temperatures_C.Engine"
    )
    assert to_sorted_rows(vehicles_df) == [(None, 91), ("2.1", None)]


def to_feed_format(field: Field, value: object) -> object:
    """Convert a value from a typed record to its representation in the JSON feed."""
    if isinstance(value, dict):
        value = {**value, "timestamp": value.get("recorded_at")}
        return {
            m.key: to_feed_format(m, value[m.name.lower()])
            for m in field.members
            if m.kind != "map"
        }
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%dT%H:%M:%SZ}"
    return None if isinstance(value, float) and not math.isfinite(value) else value


def null_members(value: object) -> int:
    return (
        sum(map(null_members, value.values()))
        if isinstance(value, dict)
        else value is None
    )


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables"])
def test_exported_and_published_records_round_trip(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    records = run_sql(tables_dir, "FROM telemetry_records").to_pylist()
    expected = sorted(
        json.dumps(to_feed_format(TELEMETRY_LINE, record)) for record in records
    )

    exported = queries.telemetry_export_jsonl(spark, tables_dir).collect()
    assert sorted(json.dumps(json.loads(row.line)) for row in exported) == expected
    for line, *column_values in exported:
        payload = json.loads(line)
        temperature = (
            (payload["Diagnostic_Data"] or {}).get("Component Temperatures_C") or {}
        ).get("Engine")
        implement_id = (payload["Implement"] or {}).get("Implement_ID")
        assert column_values == [
            payload["Vehicle_ID"],
            payload["Timestamp"],
            payload["Speed_km_h"],
            temperature,
            implement_id,
            null_members(payload),
        ]

    published = queries.telemetry_publish_messages(spark, tables_dir).collect()
    assert (
        sorted(json.dumps(json.loads(row.msg_value)) for row in published) == expected
    )
    assert len({uuid.UUID(row.msg_key) for row in published}) == len(records)
    for topic, _, value, *column_values in published:
        payload = json.loads(value)
        presence_flags = [
            payload[name] is not None for name in ("Diagnostic_Data", "Implement")
        ]
        assert [topic, *column_values] == [
            "systemd_logs",
            payload["Vehicle_ID"],
            payload["Timestamp"],
            payload["Engine_RPM"],
            *presence_flags,
        ]


def test_export_overwrites_existing_output(spark, tmp_path):
    for count in (3, 1):
        export.export_json_lines(
            make_telemetry_df(spark, [typed_record(n) for n in range(count)]),
            str(tmp_path / "out"),
        )
    assert spark.read.text(str(tmp_path / "out")).count() == 1


def test_write_conforming_stores_valid_records_and_quarantines_or_raises_on_invalid(
    spark, tmp_path
):
    output_dir = str(tmp_path / "vehicles")
    quarantine_dir = str(tmp_path / "quarantine")
    records_df = make_telemetry_df(
        spark,
        [typed_record(1), typed_record(1), typed_record(2, None, gps_coordinates=None)],
    )
    with pytest.raises(SchemaViolation, match="gps_coordinates, recorded_at"):
        export.write_conforming(
            records_df, output_dir, quarantine_dir, fail_on_violation=True
        )
    assert not list(tmp_path.iterdir())

    export.write_conforming(records_df, output_dir, quarantine_dir)
    (row,) = read_avro(spark, output_dir, VEHICLE).collect()
    assert list(read_avro_header(output_dir)[1]) == list(TELEMETRY_RECORD)[:-1]
    assert (row.Timestamp, row.Odometer_km) == ("2024-04-19T12:00:00Z", 12345.599609375)
    assert row.Diagnostic_Data.Component_Wear_Indicators == {}
    assert to_sorted_rows(spark.read.parquet(quarantine_dir).select("record_id")) == [
        (2,)
    ]


def test_conform_records_uses_supplied_schema(spark):
    relaxed_schema = VEHICLE.with_members(
        replace(VEHICLE.member("Engine_RPM"), nullable=True),
        Field("Gear_Engaged", "int"),
    )
    records_df = make_telemetry_df(spark, [typed_record(1, engine_rpm=None)])
    assert export.conform_records(
        records_df, relaxed_schema
    ).first().missing_fields == ["gear_engaged"]
    with pytest.raises(ValueError, match="Tyre_Pressure"):
        export.conform_records(
            records_df, VEHICLE.with_members(Field("Tyre_Pressure", "int"))
        )


@pytest.fixture
def small_files(spark, tmp_path):
    lines = [SPARSE_LINE] * 600 + [
        make_telemetry_line(Timestamp=timestamp)
        for timestamp in ("no fix", "2024-04-19T22:00:00-04:00")
    ]
    split = TelemetrySplit(str(tmp_path), "run")
    split.write(make_lines_df(spark, lines).repartition(12), whole_files=False)
    return split


def test_compaction_preserves_data_and_splits_large_partitions(
    spark, tmp_path, small_files
):
    output_dir = str(tmp_path / "by_day")
    compaction.compact_vehicle_files(spark, f"{tmp_path}/streaming", output_dir)
    compacted_df = compaction.read_compacted(spark, output_dir)
    assert_same_rows(compacted_df.drop("event_day"), small_files.vehicles(spark))
    assert to_sorted_rows(compaction.summarise_days(compacted_df)) == [
        ("2024-04-19", 600, 1, 1_200_000, 600, 600, 1),
        ("2024-04-20", 1, 1, 2000, 1, 0, 1),
        ("unknown", 1, 1, 2000, 1, 0, 1),
    ]

    compaction.compact_vehicle_files(
        spark,
        small_files.vehicle_dataset(spark).files(),
        output_dir,
        target_file_bytes=8000,
    )
    largest_partition = (
        compaction.summarise_days(compaction.read_compacted(spark, output_dir))
        .filter("row_count > 1")
        .first()
    )
    assert largest_partition.row_count == 600 and largest_partition.file_count > 3


def test_compaction_aborts_without_output_on_row_loss(spark, tmp_path, small_files):
    original_read = compaction.read_compacted
    with mock.patch.object(
        compaction,
        "read_compacted",
        lambda *args: original_read(*args).filter("event_day != 'unknown'"),
    ):
        with pytest.raises(RuntimeError, match="unknown"):
            compaction.compact_vehicle_files(
                spark, f"{tmp_path}/streaming", str(tmp_path / "by_day")
            )
    assert not (tmp_path / "by_day").exists()
    assert small_files.vehicles(spark).count() == 602


def test_output_is_partitioned_by_schema_version(spark, tmp_path):
    lines_df = make_lines_df(spark, [make_telemetry_line(Firmware_Version="2.1")] * 2)
    evolution.write_both_versions(
        lines_df, str(tmp_path), samples.ARRIVAL_TIME.replace(minute=1)
    )
    assert [
        read_avro_header(tmp_path / f"schema_version={n}")[1]["Engine_RPM"]
        for n in (1, 2)
    ] == ["int", "long"]
    merged_df = evolution.read_all_versions(spark, str(tmp_path)).select(
        "schema_version", "Firmware_Version", "Engine_RPM"
    )
    assert (to_sorted_rows(merged_df), merged_df.dtypes[2][1]) == (
        [(1, None, 2000), (2, "2.1", 2000)],
        "bigint",
    )


def test_proposed_schema_is_backward_compatible_and_stores_new_fields(
    spark, tmp_path, small_files
):
    lines = [
        *[
            make_telemetry_line(
                Firmware="2.1",
                Cabin={"Temp C": 20, "Door": {"Open": True}},
                Codes=[1, 2],
                engine_rpm=1,
            )
        ]
        * 30,
        *[
            make_telemetry_line(
                Cabin={"Temp C": 20.5},
                Codes=[],
                History=[{"a": 1, "b": None}],
                Implement={"Width_m": 4},
            )
        ]
        * 20,
        make_telemetry_line(Firmware=2.1, Oddity=1),
    ]
    proposal = propose_schema(make_lines_df(spark, lines), TELEMETRY_LINE)
    assert to_sorted_rows(
        proposal.report.select("json_path", "proposed_type", "unfit_lines", "decision")
    ) == [
        ("/Cabin", "record", 0, "added"),
        ("/Cabin/Door", "record", 0, "added"),
        ("/Cabin/Door/Open", "boolean", 0, "added"),
        ("/Cabin/Temp C", "double", 0, "added"),
        ("/Codes", "array", 0, "added"),
        ("/Codes/~*", "long", 0, "added"),
        ("/Firmware", "string", 1, "added"),
        ("/History", "array", 0, "added"),
        ("/History/~*", "record", 0, "added"),
        ("/History/~*/a", "long", 0, "added"),
        ("/History/~*/b", None, 0, "left_out"),
        ("/Implement/Width_m", "long", 0, "added"),
        ("/Oddity", "long", 0, "added"),
        ("/engine_rpm", "long", 0, "left_out"),
    ]
    assert proposal.schema.member("Implement.Width_m").nullable

    proposed_schema = from_avro(to_avro(proposal.schema.without("Implement")))
    existing_df = read_avro(spark, f"{tmp_path}/streaming", proposed_schema)
    assert_same_rows(
        existing_df.filter("Cabin IS NULL").drop(
            "Cabin", "Codes", "Firmware", "History", "Oddity"
        ),
        small_files.vehicles(spark),
    )
    split = TelemetrySplit(str(tmp_path), "next", proposed_schema)
    split.write(make_lines_df(spark, lines), whole_files=False)
    assert to_sorted_rows(
        split.vehicles(spark).select("Codes", "Cabin.Temp_C").distinct()
    ) == [([1, 2], 20.0), ([], 20.5)]


def test_dynamic_keys_are_inferred_as_map_or_rejected(spark):
    lines_df = make_lines_df(
        spark,
        [
            make_telemetry_line(Trips={f"T{n}": {"km": n / 2}}, Cabin={"Temp": 1})
            for n in range(9)
        ],
    )
    proposal = propose_schema(lines_df, TELEMETRY_LINE, most_record_fields=8)
    assert to_sorted_rows(
        proposal.report.select("json_path", "proposed_type", "line_count", "decision")
    ) == [
        ("/Cabin", "record", 9, "added"),
        ("/Cabin/Temp", "long", 9, "added"),
        ("/Trips", "map", 9, "added"),
        ("/Trips/~*", "record", 9, "added"),
        ("/Trips/~*/km", "double", 9, "added"),
    ]
    assert (
        from_avro(to_avro(proposal.schema)).member("Trips").spark_type()
        == "map<string, struct<`km`: double>>"
    )
    with pytest.raises(ValueError, match="21 new fields .* 9 lie in /Trips"):
        propose_schema(lines_df, TELEMETRY_LINE, most_new_fields=20)


def test_generated_records_are_valid_and_uniform_over_nominal_values(spark):
    lines_df = synthetic.generate_lines(spark, 20_000, clock=REFERENCE_TIME)
    assert rejected_lines(lines_df).count() == 0
    records = [json.loads(row.line) for row in lines_df.collect()]
    assert [record["Vehicle_ID"] for record in records] == [
        f"AGR-{n:03d}" for n in range(1, 20_001)
    ]
    assert {record["Timestamp"] for record in records} == {"2024-04-29T00:00:00Z"}

    def assert_mean(values, expected_mean, stddev):
        assert abs(statistics.fmean(values) - expected_mean) <= 5 * stddev / math.sqrt(
            len(values)
        )

    for name, probability in (("Diagnostic_Data", 0.8), ("Implement", 0.7)):
        assert_mean(
            [record[name] is not None for record in records],
            probability,
            math.sqrt(probability * (1 - probability)),
        )
    braking_records = [
        record
        for record in records
        if record["Accelerator_Pedal_Position_Percentage"] < 10
    ]
    assert sum(r["Brake_Pedal_Position_Percentage"] for r in records) == sum(
        r["Brake_Pedal_Position_Percentage"] for r in braking_records
    )
    for path, field in TELEMETRY_LINE.walk(source_keys=True):
        if field.nominal is None:
            continue
        values = braking_records if field.key.startswith("Brake") else records
        for key in path:
            values = [parent[key] for parent in values if parent is not None]
        choices = field.nominal
        if isinstance(choices, Span):
            scale = 10**choices.decimals
            choices = [
                step / scale
                for step in range(
                    round(choices.low * scale), round(choices.high * scale) + 1
                )
            ]
        choice_indices = {choice: index for index, choice in enumerate(choices)}
        assert_mean(
            [choice_indices[value] for value in values],
            (len(choice_indices) - 1) / 2,
            statistics.pstdev(choice_indices.values()),
        )
        assert len(choice_indices) > 110 or set(values) == set(choice_indices)


def test_generated_record_depends_only_on_seed_and_record_number(spark):
    expected_df = synthetic.generate_lines(spark, 5000, clock=REFERENCE_TIME).filter(
        "record_no > 4900"
    )
    assert_same_rows(
        synthetic.generate_lines(spark, 100, clock=REFERENCE_TIME, first_no=4901),
        expected_df,
    )
    assert (
        synthetic.generate_lines(
            spark, 100, seed=43, clock=REFERENCE_TIME, first_no=4901
        )
        .intersect(expected_df)
        .count()
        == 0
    )


def test_load_test_record_count_matches_source_table(spark, small_tables):
    generated_rows = sorted(queries.load_test_telemetry(spark, small_tables).collect())
    assert [row.record_no for row in generated_rows] == list(
        range(1, run_sql(small_tables, "FROM telemetry_records").num_rows + 1)
    )
    for row in generated_rows:
        payload = json.loads(row.line)
        assert row.implement_id == (
            payload["Implement"] and f"PLNTR-{row.record_no:03d}"
        )
        assert (row.has_diagnostics, row.engine_rpm) == (
            payload["Diagnostic_Data"] is not None,
            payload["Engine_RPM"],
        )


def test_generate_feed_publishes_to_topic_and_rejects_negative_count_or_empty_path(
    spark, tmp_path
):
    topic_sink = FolderTopicSink(str(tmp_path))
    synthetic.generate_feed(spark, 3, synthetic.TopicDestination(topic_sink, "trial"))
    assert (
        to_sorted_rows(
            topic_sink.received(spark).selectExpr("topic", "length(msg_key)")
        )
        == [("trial", 36)] * 3
    )
    with pytest.raises(ValueError, match="negative"):
        synthetic.generate_feed(spark, -1, synthetic.TopicDestination(topic_sink))
    with pytest.raises(ValueError, match="empty"):
        synthetic.FileDestination("")
