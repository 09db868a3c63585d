from __future__ import annotations

import json
import uuid
from datetime import datetime

import pytest

from feedmill.expected import expected_sql
from feedmill.plans.deliveries.resent import find_duplicate_files
from feedmill.plans.outputs.announcements import build_missing_file_messages
from feedmill.plans.outputs.listing import check_dataset_completeness
from feedmill.plans.outputs.queries import file_events
from feedmill.sources.tables import TABLE_SCHEMAS, read_table
from tests.samples import make_lines_df
from tests.support import assert_same_rows, to_sorted_rows, run_sql


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_missing_shard_notifications_are_sent_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sent_df = file_events(spark, tables)
    assert_same_rows(
        sent_df.select("file_path", "topic"),
        run_sql(tables, expected_sql("unannounced_shards")),
    )

    rows = sent_df.collect()
    assert len({uuid.UUID(row.msg_key) for row in rows}) == len(rows) > 0
    for row in rows:
        expected = {
            "event": "file_generated",
            "file_path": row.file_path,
            "generated_at": "2024-05-06T00:00:00+00:00",
        }
        assert (
            json.loads(row.msg_value)
            == expected
            == {name: row[name] for name in expected}
        )

    all_messages_df = (
        read_table(spark, tables, "notifications")
        .select("msg_value")
        .union(sent_df.select("msg_value"))
    )
    assert (
        build_missing_file_messages(
            read_table(spark, tables, "output_files"), all_messages_df
        ).count()
        == 0
    )


def test_irregular_listing_yields_one_status_and_correct_entity_per_dataset(spark):
    def get_statuses(*files: tuple[str | None, int | None]) -> list[tuple]:
        rows = [(path, size, datetime(2024, 4, 29)) for path, size in files]
        result_df = check_dataset_completeness(
            spark.createDataFrame(rows, TABLE_SCHEMAS["output_files"])
        )
        return to_sorted_rows(
            result_df.select(
                "dataset", "data_entity", "shard_count", "problem", "missing_numbers"
            )
        )

    assert get_statuses() == []
    assert get_statuses(
        (None, 1),
        ("", 1),
        ("sensors_a/other-00000-of-00001.avro", 1),
        ("fan_engagement-00000-of-00001.avro", None),
        *[("sensors_a-00000-of-00002.parquet", 1)] * 2,
        ("sensors_a/vehicletelemetry_-00000-of-00001.avro", 1),
        ("sensors_a/vehicletelemetry_-00001-of-00002.parquet", 0),
    ) == [
        ("fan_engagement", "FanEngagement", 1, None, []),
        ("sensors_a", "Sensors", 2, "wrong_shards", [1]),
        ("sensors_a/vehicletelemetry_", "VehicleTelemetry", 2, "mixed_totals", [0]),
    ]


def test_finds_duplicate_files_regardless_of_line_numbering(spark):
    content = [f"line {n % 7}" for n in range(50)]
    swapped = [content[1], content[0], *content[2:]]
    lines_df = make_lines_df(
        spark,
        {
            "a": content,
            "B": content,
            "gaps": content,
            "swapped": swapped,
            "longer": [*content, ""],
        },
    )
    renumbered_df = lines_df.selectExpr(
        "* EXCEPT (line_no)",
        "if(file_name = 'gaps', 3 * line_no - 40, line_no) AS line_no",
    )
    feeds = {"one": renumbered_df, "other": lines_df.filter("file_name = 'a'")}
    assert to_sorted_rows(find_duplicate_files(feeds, lines_per_block=8)) == [
        ("one", "a", "B", 50),
        ("one", "gaps", "B", 50),
    ]
