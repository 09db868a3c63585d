"""Check the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import re

import pytest

from feedmill.plans.engagement import audience
from feedmill.plans.engagement.records import kept_records
from feedmill.plans.outputs.announcements import build_dataset_completion_messages
from feedmill.plans.quakes.convert import find_rejected_cells
from feedmill.plans.telemetry import export, fleet, lines, quality, synthetic
from feedmill.sources.tables import read_table
from tests.support import physical_plan


@pytest.mark.parametrize(
    "table, transform",
    [
        ("engagement_lines", kept_records),
        ("telemetry_lines", lines.vehicle_rows),
        ("telemetry_lines", lines.diagnostic_rows),
        ("telemetry_lines", lines.keyed_implements),
        ("telemetry_lines", quality.out_of_range_readings),
    ],
)
def test_lines_are_parsed_once_without_shuffle_or_python_udfs(
    spark, small_tables, table, transform
):
    plan = physical_plan(transform(read_table(spark, small_tables, table)))
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_exports_and_generated_feeds_do_not_shuffle(spark, small_tables):
    exported_df = export.to_feed_lines(
        read_table(spark, small_tables, "telemetry_records")
    )
    assert "Exchange" not in physical_plan(exported_df) + physical_plan(
        synthetic.generate_lines(spark, 10**9)
    )


def test_csv_headers_are_broadcast_joined_without_shuffle(spark, small_tables):
    plan = physical_plan(
        find_rejected_cells(read_table(spark, small_tables, "quake_lines"))
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_complete_datasets_join_on_location_without_extra_shuffle(spark, small_tables):
    complete_df = build_dataset_completion_messages(
        read_table(spark, small_tables, "output_files")
    )
    announced_df = spark.range(3).selectExpr("string(id) AS announced").hint("merge")
    plan = physical_plan(
        complete_df.join(
            announced_df, complete_df.location == announced_df.announced, "left"
        )
    )
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(location" not in plan


def test_unused_nested_columns_are_pruned(spark, small_tables):
    plan = physical_plan(
        fleet.estimate_daily_sensor_quantiles(
            read_table(spark, small_tables, "telemetry_records"), ("engine_rpm",)
        )
    )
    assert (
        "ReadSchema: struct<record_id:bigint,recorded_at:timestamp,engine_rpm:int>"
        in plan
    )


@pytest.mark.parametrize(
    "report",
    [audience.viewing_sessions, audience.peak_audience, audience.engagement_rollup],
)
def test_audience_reports_use_partial_aggregation_before_first_shuffle(
    spark, small_tables, report
):
    plan = physical_plan(
        report(kept_records(read_table(spark, small_tables, "engagement_lines")))
    )
    assert "partial_" in plan.rpartition("Exchange")[2]
