"""Test each report on small synthetic boundary cases against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from feedmill.cli import get_table_queries
from feedmill.sources.tables import TABLE_SCHEMAS
from tests.samples import (
    ARRIVAL_TIME,
    QUAKE_HEADER,
    make_engagement_line,
    make_landing_rows,
    make_quake_line,
    make_telemetry_line,
    typed_record,
)
from tests.support import to_sorted_rows

NOON = ARRIVAL_TIME.replace(tzinfo=None)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns its sorted rows."""

    def run_query(query_name: str, **tables: list) -> list[tuple]:
        for table, rows in tables.items():
            df = spark.createDataFrame(rows, TABLE_SCHEMAS[table])
            df.coalesce(2).write.parquet(f"{tmp_path}/{query_name}/{table}.parquet")
        return to_sorted_rows(
            get_table_queries()[query_name](spark, f"{tmp_path}/{query_name}")
        )

    return run_query


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_viewing_line(
    fan_id: str, start_offset: int, seconds: int = 10, **overrides: object
) -> str:
    fields = {
        "MerchandisingClicked": False,
        "EngagementMetric_secondswatched": seconds,
        **overrides,
    }
    return make_engagement_line(FanID=fan_id, Timestamp=str(at(start_offset)), **fields)


def make_single_file_rows(*lines: str) -> list[dict]:
    return make_landing_rows({"input": lines})


def make_quake_report(report_id: int, utc_date: str, **overrides: str | None) -> dict:
    return {
        "report_id": report_id,
        "issued_at": ARRIVAL_TIME,
        "utc_date": utc_date,
        "latitude": "0",
        "longitude": "0",
        **overrides,
    }


def message(offset: int, seconds: float, **members: object) -> tuple:
    return (
        offset,
        "any",
        0,
        ARRIVAL_TIME + timedelta(seconds=seconds),
        None,
        json.dumps(members),
    )


def test_session_splits_only_when_gap_exceeds_1800_seconds(report):
    lines = make_single_file_rows(
        make_viewing_line("a", 0, PredictionClicked=True),
        make_viewing_line("a", 1800, -3, MerchandisingClicked=True),
        make_viewing_line("a", 3601, PredictionClicked=True),
        make_viewing_line("a", 3601, MerchandisingClicked=True),
        make_viewing_line("a", 1, RaceID="R02"),
    )
    assert report("fan_sessions", engagement_lines=lines) == [
        ("a", "R01", at(0), at(1800), 2, 7, True),
        ("a", "R01", at(3601), at(3601), 2, 20, False),
        ("a", "R02", at(1), at(1), 1, 10, False),
    ]


def test_peak_audience_deduplicates_fans_across_hours_and_excludes_interval_end(report):
    lines = make_single_file_rows(
        *(
            make_viewing_line("a", 0, 10_000),
            make_viewing_line("a", 4000, 10),
            make_viewing_line("a", 9000, 1500),
        ),
        *(
            make_viewing_line("b", 3995, 10),
            make_viewing_line("c", 4005, 5),
            make_viewing_line("d", 4000, 0),
        ),
    )
    assert report("race_peak_audience", engagement_lines=lines) == [
        ("R01", 2, at(3995), 10_515)
    ]


def test_rollup_subtotals_count_distinct_fans(report):
    lines = make_single_file_rows(
        *[make_viewing_line("a", 0, PredictionClicked=True)] * 2,
        make_viewing_line("a", 0, -5, DeviceType="tv"),
        make_viewing_line("b", 0, RaceID="R02"),
    )
    assert report("race_engagement_rollup", engagement_lines=lines) == [
        (0, None, None, None, 4, 2, 25, 0.5, 0.0),
        (1, "R01", None, None, 3, 1, 15, 2 / 3, 0.0),
        (1, "R02", None, None, 1, 1, 10, 0.0, 0.0),
        (2, "R01", "Perú", None, 3, 1, 15, 2 / 3, 0.0),
        (2, "R02", "Perú", None, 1, 1, 10, 0.0, 0.0),
        (3, "R01", "Perú", "TV", 2, 1, 20, 1.0, 0.0),
        (3, "R01", "Perú", "tv", 1, 1, -5, 0.0, 0.0),
        (3, "R02", "Perú", "TV", 1, 1, 10, 0.0, 0.0),
    ]


def test_daily_usage_ignores_gaps_over_300_seconds_and_groups_by_record_date(report):
    midnight = 12 * 3600
    readings = {"speed_km_h": 12.0, "fuel_consumption_rate_l_hr": 6.0}
    records = [
        *[typed_record(1, midnight - 100, **readings)] * 2,
        typed_record(2, midnight + 200, **readings),
        typed_record(
            3,
            midnight + 501,
            implement=None,
            speed_km_h=float("nan"),
            fuel_consumption_rate_l_hr=60.0,
        ),
        typed_record(4, midnight + 561, **readings),
        typed_record(5, None),
    ]
    assert report("vehicle_daily_usage", telemetry_records=records) == [
        (
            "AGR-001",
            date(2024, 4, 19),
            1,
            300.0,
            300.0,
            pytest.approx(1.0),
            pytest.approx(0.5),
        ),
        ("AGR-001", date(2024, 4, 20), 3, 60.0, 0.0, 0.0, pytest.approx(1.0)),
    ]


def test_state_upsert_keeps_latest_record_and_latest_diagnostics(report):
    lines = make_single_file_rows(
        make_telemetry_line(Timestamp="2024-04-19T12:00:00Z"),
        make_telemetry_line(
            Timestamp="2024-04-19T08:00:00-04:00", Diagnostic_Data={}, Odometer_km=2
        ),
        make_telemetry_line(
            Timestamp="2024-04-19T11:00:00Z", Diagnostic_Data={"Error_Code": "late"}
        ),
        make_telemetry_line(Timestamp="no time"),
        make_telemetry_line(Vehicle_ID="b", Timestamp="2024-04-19T11:00:00Z"),
        make_telemetry_line(
            Vehicle_ID="b",
            Timestamp="2024-04-19T12:00:00Z",
            Diagnostic_Data={"x": 1},
            Odometer_km=3,
        ),
    )
    assert report("vehicle_state_upsert", telemetry_lines=lines) == [
        ("AGR-001", 1, NOON, -33.4514, -70.67, 80, 2.0, NOON, "P0420"),
        ("b", 5, NOON, -33.4514, -70.67, 80, 3.0, NOON, None),
    ]


def test_yield_grid_floors_coordinates_and_excludes_missing_values_from_means(report):
    def make_line_at_latitude(latitude: float, **overrides: object) -> str:
        return make_telemetry_line(
            GPS_Coordinates={"Latitude": latitude, "Longitude": -70.66}, **overrides
        )

    lines = make_single_file_rows(
        *(
            make_line_at_latitude(-33.4514),
            make_line_at_latitude(-33.452, Implement={}),
            make_line_at_latitude(-33.451, Implement={}),
        ),
        *(
            make_line_at_latitude(-33.4399),
            make_line_at_latitude(-33.4514, Implement=None),
        ),
    )
    assert report("field_yield_grid", telemetry_lines=lines) == [
        (-33452, -70660, 2, 1, 1403.3, 16.6, 18.0),
        (-33451, -70660, 1, 0, None, None, None),
    ]


def test_p95_lag_uses_nearest_rank(report):
    valid_line = make_telemetry_line(Timestamp="2024-04-19T12:00:00Z")
    lags_by_sender = {
        "twenty": range(1, 21),
        "twenty-one": range(1, 22),
        None: [3_600_000, 3_600_001],
        "early": [-0.5],
    }
    rows = [
        (sender, lag, valid_line)
        for sender, lags in lags_by_sender.items()
        for lag in lags
    ] + [("broken", 0, "{")]
    lines = [
        (
            line_no,
            "input",
            line_no,
            ARRIVAL_TIME + timedelta(milliseconds=lag),
            sender,
            line,
        )
        for line_no, (sender, lag, line) in enumerate(rows)
    ]
    assert report("telemetry_sender_health", telemetry_lines=lines) == [
        (None, 2, 0, 2, 1, 3_600_001, 3_600_001),
        ("broken", 1, 1, 0, 0, None, None),
        ("early", 1, 0, 1, 0, -1, -1),
        ("twenty", 20, 0, 20, 0, 19, 20),
        ("twenty-one", 21, 0, 21, 0, 20, 21),
    ]


def test_nominal_range_bounds_are_inclusive(report):
    lines = make_single_file_rows(
        make_telemetry_line(Engine_RPM=2500, Battery_Voltage_V=23.5),
        make_telemetry_line(Engine_RPM=1499, Battery_Voltage_V=25.0000001),
        make_telemetry_line(Engine_RPM=0, Speed_km_h=None),
    )
    assert report("telemetry_range_check", telemetry_lines=lines) == [
        (1, "Battery_Voltage_V", "AGR-001", 25.0000001, "high"),
        (1, "Engine_RPM", "AGR-001", 1499.0, "low"),
    ]


def test_explicit_zero_is_not_counted_as_default(report):
    temperatures = (
        {"Engine": "90", "Transmission": 0},
        {"Engine": True},
        {"Engine": 29.9},
        {},
    )
    diagnostics = [
        *({"Component Temperatures_C": values} for values in temperatures),
        {},
    ]
    lines = make_single_file_rows(
        *(make_telemetry_line(Diagnostic_Data=value) for value in diagnostics)
    )
    assert report("telemetry_default_fill_report", telemetry_lines=lines) == [
        ("Engine", 4, 1, 2, 30.0, 40.0),
        ("HydraulicSystem", 4, 4, 0, 0.0, None),
        ("Transmission", 4, 3, 0, 0.0, 0.0),
        *((f"Vibration_Index_{axis}", 4, 4, 0, 0.0, None) for axis in "XYZ"),
    ]


def test_single_mismatched_value_widens_inferred_column_type(report):
    lines = make_single_file_rows(
        "a,b,c,d,e",
        '9223372036854775807,1,TRUE,1,"NA"',
        "",
        " -1 ,9223372036854775808,false,true",
        "NA",
    )
    assert report("quake_csv_column_types", quake_lines=lines) == [
        ("input", 1, "a", "long", 2, 1),
        ("input", 2, "b", "double", 2, 1),
        ("input", 3, "c", "boolean", 2, 1),
        ("input", 4, "d", "string", 2, 1),
        ("input", 5, "e", None, 0, 3),
    ]


def test_magnitude_grid_uses_latest_revision_and_breaks_ties_by_earliest_quake(report):
    reports = [
        make_quake_report(1, "2020-03-01 00:00:00", magnitude="9 Mw"),
        make_quake_report(
            2, "2020-03-01 00:00:00", magnitude="5 Ml", profundity="10 km"
        ),
        make_quake_report(
            3,
            "2020-02-01 00:00:00",
            magnitude="5.0 mb",
            profundity="20km",
            latitude="0.999",
        ),
        make_quake_report(4, "2020-12-31 23:59:59", latitude="-0.001"),
    ]
    assert report("quake_magnitude_grid", quake_reports=reports) == [
        (2020, -1, 0, 1, None, None, None),
        (2020, 0, 0, 2, 5.0, 3, 15.0),
    ]


def test_local_offset_audit_groups_by_utc_year(report):
    local_hours = {
        7: "22:00:00",
        3: "22:0:0",
        5: "22:00:00",
        4: "21:00:00",
        1: "24:00:00",
        2: None,
    }
    reports = [
        make_quake_report(n, "2021-1-1 1:0:0", local_date="2020-12-31", local_hour=hour)
        for n, hour in local_hours.items()
    ]
    assert report("quake_local_offset_audit", quake_reports=reports) == [
        (2021, -14_400, 1, 0.25, 4),
        (2021, -10_800, 3, 0.75, 3),
    ]


def test_announcement_audit_deduplicates_rows_and_floors_delays(report):
    notified_once, notified_twice, never_notified = (
        f"sensors_1-0000{index}-of-00003.parquet" for index in range(3)
    )
    files = [
        (path, 1, ARRIVAL_TIME)
        for path in (
            notified_once,
            notified_twice,
            never_notified,
            "fan_engagement-00000-of-00001.avro",
        )
    ]
    events = [
        (1, -0.5, notified_once),
        (1, -0.5, notified_once),
        (2, 9, notified_twice),
        (3, 2.9, notified_twice),
        (4, 0, "gone"),
    ]
    messages = [
        message(offset, seconds, event="file_generated", file_path=path)
        for offset, seconds, path in events
    ]
    assert report("announcement_audit", output_files=files, notifications=messages) == [
        ("gone", "no_file", 1, None),
        (notified_once, "ok", 1, -1),
        (notified_twice, "repeated", 2, 2),
        (never_notified, "unannounced", 0, None),
    ]


def test_daily_runs_are_expected_from_first_site_success_to_latest_overall_success(
    report,
):
    runs = [
        ("a", 1, "success"),
        ("a", 1, "success"),
        ("a", 4, "success"),
        ("a", 5, "failed"),
        ("b", 5, "success"),
    ]
    common_fields = {
        "event_type": "data_processing_completed",
        "data_entity": "FanEngagement",
    }
    messages = [
        message(
            offset,
            0,
            **common_fields,
            status=status,
            location=site,
            processed_at=f"2024-4-{day} 23:59:59",
        )
        for offset, (site, day, status) in enumerate(runs)
    ]
    assert report("missed_daily_runs", notifications=messages) == [
        ("a", date(2024, 4, 2), date(2024, 4, 3), 2),
        ("a", date(2024, 4, 5), date(2024, 4, 5), 1),
    ]


def test_codec_size_report_requires_baseline_for_ratios_and_counts_ties_for_smallest(
    report,
):
    sizes = {
        "a.csv.null.avro": 100,
        "a.csv.snappy.avro": 40,
        "a.csv.GZIP.parquet": 40,
        "b.csv.snappy.avro": 7,
    }
    files = [
        (path, size, ARRIVAL_TIME)
        for path, size in {**sizes, "a.csv.gzip.parquet": 1}.items()
    ]
    assert report("codec_size_report", output_files=files) == [
        ("avro", "null", 1, 100, 1.0, 0),
        ("avro", "snappy", 2, 47, 0.4, 2),
        ("parquet", "GZIP", 1, 40, None, 1),
    ]


def test_file_ledger_and_fault_summary_apply_per_feed_validation_rules(report):
    quake_files = {
        "fine": [QUAKE_HEADER, "", make_quake_line(Latitude="1.2345")],
        "bad": [QUAKE_HEADER, make_quake_line(Hour="")],
    }
    feeds = {
        "quake_lines": make_landing_rows(quake_files),
        "engagement_lines": make_single_file_rows(
            make_engagement_line(), make_engagement_line(FanID=1, RaceID=None), "{", "{"
        ),
        "telemetry_lines": make_landing_rows(
            {"fine": [make_telemetry_line()], "bad": [make_telemetry_line(), "[]"]}
        ),
    }
    assert report("feed_file_ledger", **feeds) == [
        ("engagement", "input", 4, 3, 2, 1),
        ("quake", "bad", 1, 1, 2, 0),
        ("quake", "fine", 1, 0, None, 1),
        ("telemetry", "bad", 2, 1, 2, 0),
        ("telemetry", "fine", 1, 0, None, 1),
    ]
    assert report("feed_fault_summary", **feeds) == [
        ("engagement", "malformed", None, 2, 1, 2),
        ("engagement", "schema", "FanID", 1, 1, 1),
        ("engagement", "schema", "RaceID", 1, 1, 1),
        ("quake", "missing", "Hour", 1, 1, 4),
        ("quake", "too_fine", "Latitude", 1, 1, 2),
        ("telemetry", "not_object", None, 1, 1, 2),
    ]


def test_detects_offset_gaps_of_any_size_within_each_partition(report):
    seconds_by_offset = {4: 0, 5: 7, 9: 3, 2**20 - 1: 4, 2**20: 5, 2**40: 6}
    messages = [
        message(offset, seconds) for offset, seconds in seconds_by_offset.items()
    ]
    messages += [
        messages[1],
        (7, "any", 1, ARRIVAL_TIME, None, None),
        (8, "Any", 0, ARRIVAL_TIME, None, None),
    ]
    assert report("notification_offset_gaps", notification_archive=messages) == [
        ("any", 0, 6, 8, 3, at(7), at(3)),
        ("any", 0, 10, 2**20 - 2, 2**20 - 11, at(3), at(4)),
        ("any", 0, 2**20 + 1, 2**40 - 1, 2**40 - 2**20 - 1, at(5), at(6)),
    ]


def test_retention_plan_selects_only_superseded_or_abandoned_files_before_cutoff(
    report,
):
    cutoff = ARRIVAL_TIME.replace(day=22, hour=0)
    days_from_cutoff = {
        "a/sensors_old-00001-of-00002.parquet": -5,
        "a/sensors_at_cutoff-00000-of-00001.parquet": 0,
        "a/sensors_new-00000-of-00001.parquet": 1,
        "a/sensors_new-00001-of-00003.parquet": -1,
        "a/vehicletelemetry_only-00000-of-00001.avro": -9,
        "b/sensors_complete-00000-of-00001.parquet": -9,
        "b/sensors_lacking-00000-of-00002.parquet": -2,
        "b/sensors_x-00000-of-00001.parquet.tmp": -1,
        "b/sensors_y-00000-of-00001.parquet.tmp": 0,
        "b/other-00000-of-00001.parquet.tmp": -1,
    }
    files = [
        (path, 5, cutoff + timedelta(days=days))
        for path, days in days_from_cutoff.items()
    ]
    assert report("output_retention_plan", output_files=files) == [
        ("a/sensors_new-00001-of-00003.parquet", "a/sensors_new", "expired", 5),
        ("a/sensors_old-00001-of-00002.parquet", "a/sensors_old", "expired", 5),
        ("b/sensors_x-00000-of-00001.parquet.tmp", "b/sensors_x", "abandoned", 5),
    ]
