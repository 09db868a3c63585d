from __future__ import annotations

import pytest

from feedmill.cli import SOME_FILES_FAILED, main
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.schemas import to_avro
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.schemas.quakes import QUAKE
from feedmill.sinks.topics import FolderTopicSink
from tests.samples import (
    QUAKE_HEADER,
    make_engagement_line,
    make_quake_line,
    make_telemetry_df,
    typed_record,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_csv_commands(spark, tmp_path, run, capsys):
    write_files(
        tmp_path / "in",
        {
            "good.csv": [QUAKE_HEADER, make_quake_line()],
            "bad.csv": [QUAKE_HEADER, "short"],
        },
    )
    assert (
        run("convert-quakes @in --output @out --target avro:deflate")
        == SOME_FILES_FAILED
    )
    assert capsys.readouterr().out == "failed: bad.csv avro\n"
    assert (tmp_path / "out/good.csv.deflate.avro").is_dir()

    assert run("sample-csv @in/good.csv --output @samples --percent 100") == 0
    assert (
        run(
            "convert-quakes @samples/good_100pct.csv --output @out --target parquet:GZIP"
        )
        == 0
    )
    assert (tmp_path / "out/good_100pct.csv.GZIP.parquet").is_dir()

    (tmp_path / "own.avsc").write_text(to_avro(QUAKE.pick("Latitude")))
    assert (
        run(
            "convert-csv @in --schema @own.avsc --target parquet:NONE --output @own --quarantine @bad"
        )
        == 0
    )
    assert run("import-csv @in --schema @own.avsc --output @own --quarantine @bad") == 0
    assert run("land @in --output @tables/quake_lines.parquet") == 0
    assert run("query quake_csv_scan --tables @tables --output @scan") == 0
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("own", "bad", "scan")
    ] == [1, 1, 2]


def test_engagement_commands(spark, tmp_path, run):
    write_files(
        tmp_path / "in",
        {
            "day.json": [
                make_engagement_line(),
                make_engagement_line(PredictionClicked="True"),
            ]
        },
    )
    (tmp_path / "own.avsc").write_text(to_avro(ENGAGEMENT.pick("FanID")))
    for command in (
        "load-engagement @in --output @out --quarantine @bad",
        "daily-engagement @in --output @out --quarantine @bad --topics @topics",
        "replay-engagement --output @out --quarantine @bad",
        "add-engagement @in --output @by_day",
        "watch-engagement @in --output @live --topics @topics",
        "load-json @in --schema @own.avsc --output @own --quarantine @unfit",
    ):
        assert run(command) == 0
    assert (
        EngagementLoad(str(tmp_path / "out"), str(tmp_path / "bad"))
        .records(spark)
        .count()
        == 2
    )
    assert FolderTopicSink(str(tmp_path / "topics")).received(spark).count() == 2


def test_telemetry_commands(spark, tmp_path, run):
    make_telemetry_df(spark, [typed_record(1)]).write.parquet(str(tmp_path / "typed"))
    for command in (
        "generate 40 --store @store --bucket trial --output feed",
        "export-telemetry @typed --output @exported",
        "publish-telemetry @typed --topics @topics",
        "upload @exported --store @store --bucket copies",
        "watch-telemetry @exported --output @live --topics @topics",
        "split-telemetry @store/trial/feed @exported --output @out --topics @topics",
        "scan-telemetry @exported --output @strict",
        "recover @out --topics @topics",
        "follow-files @out --output @downstream --topics @topics",
        "list-removable @out --before 2024-04-22",
        "compact-vehicles @out/streaming --output @by_day",
    ):
        assert run(command) == 0
    assert spark.read.parquet(str(tmp_path / "by_day")).count() == 41


def test_invalid_argument_prints_single_line_error(run, capsys):
    assert run("generate -5 --output @out") == 1
    assert (
        capsys.readouterr().err
        == "feedmill: The record count must not be negative, but is -5.\n"
    )


def test_query_command_lists_queries_with_descriptions(run, capsys):
    assert (run("query"), run("query no_such_thing")) == (0, 2)
    assert "fan_sessions: Each fan's viewing sessions" in capsys.readouterr().out
