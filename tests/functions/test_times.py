from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, struct, unix_millis, unix_seconds

from feedmill.functions import times
from tests.support import evaluate_column


def test_parses_local_timestamps(spark):
    expected = {
        "2024-01-05 03:04:05": 1704423845000,
        "2024-1-5 3:4:5": 1704423845000,
        "2024-01-05 \t 03:04:05": 1704423845000,
        "1969-12-31 23:59:59": -1000,
        "2024-02-29 00:00:00": 1709164800000,
        "2023-02-29 00:00:00": None,
        "2024-01-05 24:00:00": None,
        "2024-01-05 23:59:60": None,
        "2024-01-05T03:04:05": None,
        "2024-01-05 03:04:05.0": None,
        " 2024-01-05 03:04:05": None,
        "2024-01-05 03:04:05\n": None,
        "24-01-05 03:04:05": None,
        "２０２４-01-05 03:04:05": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_column(
            spark, unix_millis(times.parse_local_timestamp(col("text"))), expected
        )
        == expected
    )


def test_parses_dates_and_times_of_day(spark):
    dates = {
        "1969-12-31": date(1969, 12, 31),
        "2024-1-5": date(2024, 1, 5),
        "2024-13-01": None,
        "2024-01": None,
    }
    assert evaluate_column(spark, times.parse_date(col("text")), dates) == dates
    times_of_day = {
        "23:59:59": 86_399_000,
        "0:0:0": 0,
        "3:4:5": 11_045_000,
        "24:00:00": None,
        "12:30": None,
        "1:2:3 ": None,
    }
    assert (
        evaluate_column(spark, times.parse_time_of_day(col("text")), times_of_day)
        == times_of_day
    )


def test_feed_timestamps_are_parsed_with_offset_and_formatted_in_utc(spark):
    expected = {
        "2024-04-01T06:00:00+00:00Z": "2024-04-01T06:00:00Z",
        "2024-04-01T06:00:00Z": "2024-04-01T06:00:00Z",
        "2024-03-31T23:30:00-04:00": "2024-04-01T03:30:00Z",
        "2024-04-01T06:00:00-04:00Z": None,
        "2024-04-01T06:00:00": None,
        "2024-04-31T06:00:00Z": None,
    }
    assert (
        evaluate_column(
            spark,
            times.format_feed_timestamp(times.parse_feed_timestamp(col("text"))),
            expected,
        )
        == expected
    )


def test_period_start_floors_pre_epoch_timestamps(spark):
    timestamp_col = times.parse_local_timestamp(col("text"))
    expected = {
        "1969-12-31 23:59:59": "1969-12-31 23:55:00",
        "1970-01-01 00:05:00": "1970-01-01 00:05:00",
    }
    assert (
        evaluate_column(
            spark,
            times.format_utc_timestamp(times.period_start(timestamp_col, 300)),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    "zone", ["America/Santiago", "Australia/Lord_Howe", "Europe/Berlin"]
)
def test_local_time_conversion_matches_zoneinfo_for_full_year(spark, zone):
    expected = {}
    for step in range(365 * 72):
        wall_clock = datetime(2022, 1, 1) + timedelta(minutes=20 * step)
        fold0_ts, fold1_ts = (
            wall_clock.replace(tzinfo=ZoneInfo(zone), fold=fold).timestamp()
            for fold in (0, 1)
        )
        state = (
            "normal"
            if fold0_ts == fold1_ts
            else "repeated" if fold0_ts < fold1_ts else "skipped"
        )
        expected[str(wall_clock)] = (int(fold0_ts), state)

    parsed_col = times.parse_wall_clock(col("text"))
    result_col = struct(
        unix_seconds(times.to_instant(parsed_col, zone)),
        times.clock_state(parsed_col, zone),
    )
    assert {state for _, state in expected.values()} == {
        "normal",
        "repeated",
        "skipped",
    }
    assert evaluate_column(spark, result_col, expected) == expected


def test_as_utc_treats_naive_datetime_as_utc():
    assert times.as_utc(datetime(2024, 5, 6)).isoformat() == "2024-05-06T00:00:00+00:00"
    assert (
        times.as_utc(datetime(2024, 5, 6, tzinfo=timezone(timedelta(hours=-4)))).hour
        == 4
    )


@pytest.mark.parametrize(
    "date_format, fitting, unfitting",
    [
        (
            "%Y/%m/%d",
            ["2024/01/05", "2024/1/5"],
            ["2024-01-05", "2024/02/30", "2024/001/05", "2024/1/5 "],
        ),
        ("%d.%m.%Y", ["5.1.2024"], ["5-1-2024", "5.1.24", "5.1.0000"]),
        ("%Y%m%d", ["20240105"], ["20241305"]),
    ],
)
def test_parse_date_with_custom_format(spark, date_format, fitting, unfitting):
    expected = {**dict.fromkeys(fitting, date(2024, 1, 5)), **dict.fromkeys(unfitting)}
    assert (
        evaluate_column(spark, times.parse_date(col("text"), date_format), expected)
        == expected
    )


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="once each"):
        times.parse_date(col("text"), "%Y/%m/%H")
