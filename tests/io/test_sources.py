from __future__ import annotations

import gzip

import pytest

from feedmill.functions.text import MISSING_MARKERS
from feedmill.schemas import Field, record
from feedmill.sources.files import (
    read_csv_cells,
    read_json_strictly,
    read_json_tolerantly,
)
from feedmill.sources.lines import create_landing_table, read_lines, stream_lines
from feedmill.sources.listing import list_inputs
from tests.samples import write_files
from tests.support import to_sorted_rows, session_settings

PAIR_SCHEMA = record("Pair", Field("a", "int"), Field("b", "string"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no} ñ" for line_no in range(1, 3001)]
    input_dir = write_files(
        tmp_path, {"big 100%+.txt": lines, "small.txt": ["x", "", "y"]}
    )
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        landing_df = create_landing_table(spark, input_dir, short_names=True)
    assert to_sorted_rows(landing_df.select("file_name", "line_no", "line")) == [
        *(("big 100%+.txt", line_no, line) for line_no, line in enumerate(lines, 1)),
        *(("packed.txt.gz", 1, "one"), ("packed.txt.gz", 2, "two")),
        *(("small.txt", 1, "x"), ("small.txt", 2, ""), ("small.txt", 3, "y")),
    ]
    assert landing_df.select("line_id").distinct().count() == 3005


def test_rejects_duplicate_file_names_only_with_short_names(spark, tmp_path):
    input_dirs = [
        write_files(tmp_path / site, {"same.csv": ["a"]}) for site in ("north", "south")
    ]
    with pytest.raises(ValueError, match="same.csv"):
        create_landing_table(spark, input_dirs, short_names=True)
    assert (
        create_landing_table(spark, input_dirs)
        .select("file_name", "line_id")
        .distinct()
        .count()
        == 2
    )


def test_list_inputs_includes_hidden_and_empty_files_but_excludes_markers(
    spark, tmp_path, file_worker
):
    write_files(
        tmp_path, {"empty": [], "_late": ["a"], "_SUCCESS": [], ".empty.crc": []}
    )
    write_files(tmp_path / "a/b", {"deep": ["ab"]})
    write_files(tmp_path / "_superseded/old", {"gone": ["x"]})
    assert to_sorted_rows(
        list_inputs(spark, str(tmp_path)).select(
            "relative_path", "size_bytes", "is_hidden"
        )
    ) == [("_late", 2, True), ("a/b/deep", 3, False), ("empty", 0, False)]
    with pytest.raises(FileNotFoundError, match="no input"):
        list_inputs(spark, f"{tmp_path}/*.csv")


def test_streaming_and_batch_reads_both_recurse_into_subdirectories(spark, tmp_path):
    write_files(tmp_path / "site/day", {"b": ["2", "3"]})
    input_dir = write_files(tmp_path, {"a": ["1"]})
    query = (
        stream_lines(spark, input_dir)
        .writeStream.trigger(availableNow=True)
        .start(format="noop")
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == read_lines(spark, input_dir).count() == 3


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"1.csv": ["\ufeffa,b", "1,NA", "2"], "2.csv": ["b,extra,a", '"x,y",z,']},
    )
    first_uri = f"file:{input_dir}/1.csv"
    second_uri = f"file:{input_dir}/2.csv"
    assert to_sorted_rows(read_csv_cells(spark, input_dir, PAIR_SCHEMA)) == [
        (first_uri, "1", "NA"),
        (first_uri, "2", None),
        (second_uri, "", "x,y"),
    ]
    assert to_sorted_rows(
        read_csv_cells(spark, input_dir, PAIR_SCHEMA, MISSING_MARKERS)
    ) == [
        (first_uri, "1", None),
        (first_uri, "2", None),
        (second_uri, None, "x,y"),
    ]


def test_csv_quoted_newline_requires_multi_line_option(spark, tmp_path):
    input_dir = write_files(tmp_path, {"1.csv": ['a,"x\ny",b', '1,,"first\r\nsecond"']})
    assert to_sorted_rows(
        read_csv_cells(spark, input_dir, PAIR_SCHEMA, multi_line=True).drop("file_name")
    ) == [("1", "first\r\nsecond")]
    with pytest.raises(Exception, match="Unclosed quote in line"):
        read_csv_cells(spark, input_dir, PAIR_SCHEMA)


def test_reads_json_in_strict_and_permissive_modes(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"good.json": ['{"a": 1, "b": "x"}'], "bad.json": ["{", "[]"]}
    )
    assert to_sorted_rows(
        read_json_strictly(spark, f"{input_dir}/good.json", PAIR_SCHEMA)
    ) == [(1, "x")]
    assert to_sorted_rows(
        read_json_tolerantly(spark, input_dir, PAIR_SCHEMA).select("problem")
    ) == [(None,), ("malformed",), ("not_object",)]
