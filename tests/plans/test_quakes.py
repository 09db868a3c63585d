from __future__ import annotations

import gzip
import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from feedmill.expected import expected_sql
from feedmill.formats import ALL_OUTPUT_FORMATS, Target
from feedmill.plans.quakes import benchmark, queries
from feedmill.plans.quakes.benchmark import benchmark_codecs
from feedmill.plans.quakes.catalog import QuakeCatalog
from feedmill.plans.quakes.convert import (
    convert_files,
    convert_lines,
    csv_to_avro,
    csv_to_parquet,
)
from feedmill.plans.quakes.reports import load_reports, read_loaded_reports
from feedmill.plans.quakes.samples import write_samples
from feedmill.sources.tables import TABLE_SCHEMAS
from tests.samples import (
    ARRIVAL_TIME,
    QUAKE_HEADER,
    make_lines_df,
    make_quake_line,
    write_files,
)
from tests.support import (
    assert_same_rows,
    read_avro_header,
    measured_work,
    to_sorted_rows,
    run_sql,
    session_settings,
)

FILES = {
    "both.csv": [QUAKE_HEADER, make_quake_line(), make_quake_line(Location="NA")],
    "avro only.csv": [QUAKE_HEADER, make_quake_line(Latitude="-33.4565")],
    "parquet only.csv": [QUAKE_HEADER, make_quake_line(Latitude="")],
    "neither.csv": [
        QUAKE_HEADER,
        make_quake_line(),
        make_quake_line(Date="2024-02-30"),
    ],
    "empty.csv": [QUAKE_HEADER],
}


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("conversion")
    return (
        convert_files(
            spark, write_files(base_dir / "in", FILES), str(base_dir / "out")
        ),
        base_dir / "out",
    )


def make_reports_df(spark, *rows):
    report_rows = [
        (
            report_id,
            ARRIVAL_TIME + timedelta(hours=hours),
            time,
            "35 km",
            magnitude,
            None,
            None,
            "Ñuble",
            latitude,
            "-70",
        )
        for report_id, hours, time, magnitude, latitude in rows
    ]
    return spark.createDataFrame(report_rows, TABLE_SCHEMAS["quake_reports"])


def test_publishes_only_valid_files_and_reports_failures(converted):
    conversion, output_dir = converted
    valid_files = {
        "avro": ("both", "avro only", "empty"),
        "parquet": ("both", "parquet only", "empty"),
    }
    assert {path.name for path in output_dir.iterdir()} == {
        f"{name}.csv.{target.codec}.{target.file_format}"
        for target in ALL_OUTPUT_FORMATS
        for name in valid_files[target.file_format]
    }
    assert to_sorted_rows(conversion.failed()) == [
        ("avro only.csv", "parquet"),
        ("neither.csv", "avro"),
        ("neither.csv", "parquet"),
        ("parquet only.csv", "avro"),
    ]


@pytest.mark.parametrize("name", ["both.csv", "empty.csv"])
@pytest.mark.parametrize("codec", ["null", "deflate", "snappy"])
def test_avro_files_have_expected_codec_and_required_logical_types(
    converted, name, codec
):
    assert read_avro_header(converted[1] / f"{name}.{codec}.avro") == (
        codec,
        {
            "UTC_Date": {"type": "long", "logicalType": "timestamp-millis"},
            "Profundity": "string",
            "Magnitude": "string",
            "Date": {"type": "int", "logicalType": "date"},
            "Hour": {"type": "int", "logicalType": "time-millis"},
            "Location": "string",
            "Latitude": {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": 5,
                "scale": 3,
            },
            "Longitude": {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": 6,
                "scale": 3,
            },
        },
    )


@pytest.mark.parametrize(
    "codec, stored",
    [
        ("NONE", "UNCOMPRESSED"),
        ("SNAPPY", "SNAPPY"),
        ("GZIP", "GZIP"),
        ("LZ4", "LZ4_RAW"),
    ],
)
def test_parquet_files_have_expected_codec_and_are_readable_outside_spark(
    converted, codec, stored
):
    (part_file,) = (converted[1] / f"both.csv.{codec}.parquet").glob("part-*")
    assert duckdb.sql(
        f"SELECT DISTINCT compression FROM parquet_metadata('{part_file}')"
    ).fetchall() == [(stored,)]
    table = pq.read_table(part_file)
    assert [(field.name, field.nullable) for field in table.schema] == [
        (name, True) for name in QUAKE_HEADER.split(",")
    ]
    assert table.schema.field("UTC_Date").type.tz is None
    row_prefix = (
        datetime(2024, 1, 5, 3, 4, 5),
        "35 km",
        "3.1 Ml",
        date(2024, 1, 5),
        245_000,
    )
    assert to_sorted_rows(table) == [
        (*row_prefix, location, Decimal("-33.456"), Decimal("-70.1"))
        for location in (None, "Ñuble")
    ]


def test_rerun_replaces_or_removes_outputs_only_for_reprocessed_files(
    spark, tmp_path, file_worker
):
    def convert(run_name, files, time_zone="UTC"):
        return csv_to_avro(
            spark,
            write_files(tmp_path / run_name, files),
            str(tmp_path / "out"),
            "null",
            time_zone,
        )

    convert(
        "first",
        dict.fromkeys(["changed.csv", "broken.csv", "other.csv"], FILES["both.csv"]),
    )
    rerun = convert(
        "second",
        {"changed.csv": FILES["avro only.csv"], "broken.csv": FILES["neither.csv"]},
        "America/Santiago",
    )
    assert to_sorted_rows(
        rerun.read("avro").selectExpr("file_name", "unix_millis(UTC_Date)")
    ) == [("changed.csv", 1704434645000)]
    assert sorted(path.name for path in (tmp_path / "out").glob("[!_]*")) == [
        "changed.csv.null.avro",
        "other.csv.null.avro",
    ]
    assert len(list((tmp_path / "out").glob("_superseded/*/*"))) == 2


def test_validates_every_input_file_and_removes_stale_outputs(spark, tmp_path):
    input_dir = tmp_path / "in"
    targets = [Target("avro", "snappy"), Target("parquet", "SNAPPY")]
    convert_files(
        spark,
        write_files(input_dir, {"emptied.csv": FILES["both.csv"]}),
        str(tmp_path / "out"),
        targets,
    )

    valid_lines = FILES["both.csv"]
    write_files(
        input_dir,
        {
            "emptied.csv": [],
            "_hidden.csv": valid_lines,
            "marked.csv": ["\ufeff" + valid_lines[0], valid_lines[1]],
        },
    )
    write_files(
        input_dir / "site",
        {
            "nested.csv": valid_lines[:2],
            "unclosed.csv": [valid_lines[0], make_quake_line(Location='"a')],
        },
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(valid_lines[:2]).encode())
    )
    rerun = convert_files(spark, str(input_dir), str(tmp_path / "out"), targets)
    assert to_sorted_rows(rerun.failed()) == [
        *(
            ("_hidden.csv", "avro"),
            ("_hidden.csv", "parquet"),
            ("emptied.csv", "parquet"),
        ),
        *(("unclosed.csv", "avro"), ("unclosed.csv", "parquet")),
    ]
    for file_format in ("avro", "parquet"):
        converted_files = to_sorted_rows(rerun.read(file_format).select("file_name"))
        assert converted_files == [("marked.csv",), ("nested.csv",), ("packed.csv.gz",)]
    assert [path.name for path in (tmp_path / "out").glob("emptied*")] == [
        "emptied.csv.snappy.avro"
    ]


def test_converts_file_splits_in_parallel_without_shuffling_records(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            name: [QUAKE_HEADER, *[make_quake_line()] * 2000]
            for name in ("a.csv", "b.csv")
        },
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "50000"}
    ), measured_work(spark) as metrics:
        conversion = csv_to_avro(spark, input_dir, str(tmp_path / "out"))
    assert conversion.read("avro").count() == 4000 <= metrics["read"]
    assert metrics["shuffled"] < 100


def test_repartitions_landing_table_to_avoid_small_files(spark, tmp_path):
    lines_df = make_lines_df(
        spark, {f"{n}.csv": [QUAKE_HEADER, *[make_quake_line()] * 30] for n in range(5)}
    ).repartition(6)
    convert_lines(lines_df, str(tmp_path), [Target("avro", "null")])
    assert len(list(tmp_path.glob("*/part-*"))) == 5


def test_supports_custom_date_format_and_multiline_fields(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": [
                QUAKE_HEADER,
                make_quake_line(Date="2024/01/05", Location='"a\nb"'),
            ]
        },
    )
    targets = [Target("parquet", "NONE")]
    conversion = convert_files(
        spark,
        input_dir,
        str(tmp_path / "out"),
        targets,
        date_format="%Y/%m/%d",
        multi_line=True,
    )
    assert to_sorted_rows(conversion.read("parquet").select("Date", "Location")) == [
        (date(2024, 1, 5), "a\nb")
    ]


def test_output_is_empty_when_all_files_fail(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"bad.csv": FILES["neither.csv"]})
    assert (
        csv_to_parquet(spark, input_dir, str(tmp_path / "out")).read("parquet").count()
        == 0
    )
    assert not list((tmp_path / "out").iterdir())


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables"])
def test_format_codec_matrix_matches_conversion_totals(spark, request, folder):
    tables = request.getfixturevalue(folder)
    matrix_df = queries.quake_format_codec_matrix(spark, tables)
    assert_same_rows(
        matrix_df.drop("size_bytes"), run_sql(tables, expected_sql("conversion_totals"))
    )
    assert to_sorted_rows(
        matrix_df.selectExpr("converted", "size_bytes > 0").distinct()
    ) == [(False, None), (True, True)]


def test_samples_have_expected_fraction_and_header_regardless_of_partitioning(
    spark, tmp_path
):
    files = {
        "big.csv": ["a,b", "", *["same,line"] * 4000],
        "no suffix": ["x", *map(str, range(300))],
        "bare.csv": ["h"],
    }
    sampled_df = write_samples(make_lines_df(spark, files), str(tmp_path / "a"))
    assert_same_rows(
        write_samples(make_lines_df(spark, files).repartition(5), str(tmp_path / "b")),
        sampled_df,
    )

    rows = sampled_df.collect()
    for stem, header, record_count in (
        ("big", "a,b", 4000),
        ("no suffix", "x", 300),
        ("bare", "h", 0),
    ):
        for percent in (1, 10, 25, 50):
            name, fraction = f"{stem}_{percent}pct.csv", percent / 100
            lines = [row.line for row in rows if row.sample_name == name]
            assert (
                abs(len(lines) - record_count * fraction)
                <= 5 * math.sqrt(record_count * fraction * (1 - fraction)) + 2
            )
            written_header, *written_lines = (
                (tmp_path / "a" / name).read_text().splitlines()
            )
            assert (written_header, Counter(written_lines)) == (header, Counter(lines))


def test_each_part_file_of_large_sample_starts_with_header(spark, tmp_path):
    lines_df = make_lines_df(spark, {"long.csv": ["h", *map(str, range(200))]})
    write_samples(
        lines_df.withColumn("line_no", lines_df.line_no * 1_000_000),
        str(tmp_path),
        percents=[100],
    )
    parts = [
        part.read_text().splitlines()
        for part in (tmp_path / "long_100pct.csv").glob("part-*")
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {"h"}
    assert sorted(int(line) for part in parts for line in part[1:]) == list(range(200))


def test_benchmark_measures_every_target_on_same_rows(spark, tmp_path):
    lines = [
        QUAKE_HEADER,
        make_quake_line(Hour="late"),
        *(make_quake_line(Profundity=f"{n} km") for n in range(2000)),
    ]
    with mock.patch.object(
        benchmark, "dataset_writer", wraps=benchmark.dataset_writer
    ) as writer_spy:
        results = benchmark_codecs(
            make_lines_df(spark, lines), str(tmp_path), percents=(25, 100)
        ).toPandas()
    timestamp_types = {
        (target.file_format, df.dtypes[0][1])
        for (df, target, _), _ in writer_spy.call_args_list
    }
    assert timestamp_types == {("avro", "timestamp"), ("parquet", "timestamp_ntz")}
    full_sample = results[results.sample_percent == 100].set_index("codec")
    assert len(results) == 14 and set(full_sample.row_count) == {2000}
    assert (results.write_seconds > 0).all() and (results.read_seconds > 0).all()
    assert full_sample.size_bytes["deflate"] < full_sample.size_bytes["null"]
    assert full_sample.size_bytes["GZIP"] < full_sample.size_bytes["NONE"]
    assert full_sample.size_rank.idxmin() == full_sample.size_bytes.idxmin()
    assert not list(tmp_path.iterdir())


def test_load_partitions_by_year_and_quarantines_reports_with_bad_columns(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    load_reports(
        make_reports_df(spark, (9, 0, "1999-01-01 00:00:00", "3 Ml", "1")),
        table_path,
        quarantine_path,
    )
    rows = [
        (1, 0, "2020-12-31 23:59:59", "3,1 Ml", "1"),
        (2, 0, "2021-1-1 0:0:0", "3 Ml", "1"),
        (3, 0, "NA", "3 Ml", "100"),
    ]
    load_reports(make_reports_df(spark, *rows), table_path, quarantine_path)
    assert sorted(path.name for path in (tmp_path / "table").glob("utc_year=*")) == [
        "utc_year=2020",
        "utc_year=2021",
    ]
    assert to_sorted_rows(
        read_loaded_reports(spark, table_path).select("report_id", "magnitude_value")
    ) == [(1, None), (2, 3.0)]
    assert to_sorted_rows(
        spark.read.parquet(quarantine_path).select("report_id", "bad_columns")
    ) == [(3, ["latitude", "utc_date"])]


def test_late_arriving_report_does_not_overwrite_newer_report(spark, tmp_path):
    newer_df = make_reports_df(spark, (1, 5, "2020-01-01 00:00:00", "4 Ml", "1.0"))
    older_df = make_reports_df(
        spark,
        (2, 0, "2020-1-1 0:0:0", "3 Ml", "1.0004"),
        (3, 0, "2021-1-1 0:0:0", "2 Ml", "1"),
    )
    for batch_id, batch_df in (("a", newer_df), ("b", older_df), ("b", older_df)):
        QuakeCatalog(spark, str(tmp_path)).merge(batch_id, batch_df)
    quakes_df = QuakeCatalog(spark, str(tmp_path)).read()
    assert to_sorted_rows(
        quakes_df.select("report_id", "magnitude_value", "report_count")
    ) == [(1, 4.0, 2), (3, 2.0, 1)]
