from __future__ import annotations

import csv
import json
from datetime import date, datetime, time
from decimal import Decimal

import pyarrow.parquet as pq

from feedmill.formats import Target
from feedmill.plans.custom.csv_convert import (
    UNCLOSED_QUOTE,
    convert_csv_files,
    import_spreadsheets,
    read_imported,
)
from feedmill.plans.custom.json_load import load_json_files
from feedmill.schemas import Field, record
from feedmill.sources.datasets import read_avro, read_dataset
from tests.samples import write_files
from tests.support import read_avro_header, to_sorted_rows


def write_schema_file(directory, *fields):
    path = directory / "schema.avsc"
    path.write_text(
        json.dumps(
            {"type": "record", "name": "Sale", "namespace": "example", "fields": fields}
        )
    )
    return str(path)


def test_csv_is_cast_to_custom_schema_identically_for_avro_and_parquet(spark, tmp_path):
    schema_path = write_schema_file(
        tmp_path,
        {"name": "id", "type": "long"},
        {
            "name": "unit price",
            "type": {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": 4,
                "scale": 1,
            },
        },
        {
            "name": "at",
            "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}],
        },
        {"name": "paid", "type": ["null", "boolean"]},
        {
            "name": "size",
            "type": {"type": "enum", "name": "Size", "symbols": ["S", "L"]},
            "default": "S",
        },
        {"name": "note", "type": ["null", "string"]},
    )
    files = {
        "a.csv": [
            "note,id,unit price,at,paid,size,x",
            "NA,1,10.25,2024-1-5 0:0:0,TRUE,L,x",
            ",2,1.035e1,,,S,",
            ",,1000,,maybe,M,",
        ],
        "b.csv": ["id,unit price", "3,7"],
        "c.csv": ["id", "4"],
    }
    outputs = {
        Target("avro", "deflate"): str(tmp_path / "avro"),
        Target("parquet", "LZ4"): str(tmp_path / "parquet"),
    }
    input_dir = write_files(tmp_path / "in", files)
    schema = convert_csv_files(
        spark,
        input_dir,
        schema_path,
        outputs,
        str(tmp_path / "bad"),
        zone="America/Santiago",
    )

    for output_format, path in outputs.items():
        assert to_sorted_rows(
            read_dataset(spark, path, schema, output_format.file_format)
        ) == [
            (1, Decimal("10.2"), datetime(2024, 1, 5, 3), True, "L", "NA"),
            (2, Decimal("10.4"), None, None, "S", None),
            (3, Decimal("7.0"), None, None, "S", None),
        ]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        (
            f"file:{input_dir}/a.csv",
            4,
            ",,1000,,maybe,M,",
            ["id", "paid", "size", "unit price"],
        ),
        (f"file:{input_dir}/c.csv", 2, "4", ["unit price"]),
    ]


def test_multiline_text_round_trips_or_is_quarantined_but_never_truncated(
    spark, tmp_path
):
    schema_path = write_schema_file(
        tmp_path, {"name": "id", "type": "long"}, {"name": "note", "type": "string"}
    )
    notes = list(
        enumerate(
            ["plain", "first\nsecond", "cr\rin", "\r\n", '"\n",\\', "ends in cr\r"]
        )
    )
    for site, site_notes in (("north", notes[:3]), ("south", notes[3:])):
        (tmp_path / "in" / site).mkdir(parents=True)
        with open(tmp_path / "in" / site / "data.csv", "w", newline="") as file:
            csv.writer(file).writerows([("id", "note"), *site_notes])

    def convert(multi_line: bool) -> list[tuple]:
        outputs = {Target("parquet", "NONE"): str(tmp_path / "out")}
        convert_csv_files(
            spark,
            str(tmp_path / "in"),
            schema_path,
            outputs,
            str(tmp_path / "bad"),
            multi_line=multi_line,
        )
        return to_sorted_rows(spark.read.parquet(str(tmp_path / "out")))

    assert convert(multi_line=True) == notes
    assert convert(multi_line=False) == notes[:1]
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "line", "bad_fields"
    )
    assert ('1,"first', [UNCLOSED_QUOTE]) in to_sorted_rows(quarantined_df)


def test_spreadsheet_import_writes_parquet_time_type(spark, tmp_path):
    field_types = {"day": "date", "hour": "time", "place": "string"}
    schema = record(
        "Row",
        *(
            Field(name, field_type, nullable=True)
            for name, field_type in field_types.items()
        ),
    )
    lines = [
        "place,hour,day",
        '" a\r\nb ",3:4:5,2024/1/5',
        "NA,,N/A",
        "x,0:0:0,2024/02/30",
        'y,0:0:0,2024/1/5,"open',
    ]
    output_dir = str(tmp_path / "out")
    quarantine_dir = str(tmp_path / "bad")
    import_spreadsheets(
        spark,
        write_files(tmp_path / "in", {"a.csv": lines}),
        schema,
        "%Y/%m/%d",
        output_dir,
        quarantine_dir,
    )
    assert to_sorted_rows(pq.read_table(output_dir)) == [
        (None, None, None),
        (date(2024, 1, 5), time(3, 4, 5), " a\r\nb "),
    ]
    assert to_sorted_rows(read_imported(spark, output_dir, schema).select("hour")) == [
        (None,),
        (11_045_000,),
    ]
    quarantined_df = spark.read.parquet(quarantine_dir).select("line_no", "bad_fields")
    assert to_sorted_rows(quarantined_df) == [(5, ["day"]), (6, [UNCLOSED_QUOTE])]


def test_json_load_applies_custom_schema_defaults_and_type_coercion(spark, tmp_path):
    place_schema = {
        "type": "record",
        "name": "Place",
        "fields": [{"name": "floor", "type": "int", "default": 0}],
    }
    schema_path = write_schema_file(
        tmp_path,
        {"name": "record", "type": "int"},
        {"name": "problem", "type": "string", "default": "it's none"},
        {"name": "place", "type": place_schema, "default": {"floor": 9}},
        {"name": "scores", "type": {"type": "array", "items": "double"}, "default": []},
    )
    lines = [
        '{"record": " 7"}',
        '{"scores": ["1e1", true], "record": -2.9, "place": {}}',
        '{"record": 1, "problem": null}',
        "{",
    ]
    input_dir = write_files(tmp_path / "in", {"a.json": lines})
    output_dir = str(tmp_path / "out")
    schema = load_json_files(
        spark, input_dir, schema_path, output_dir, str(tmp_path / "bad"), codec="snappy"
    )

    assert read_avro_header(output_dir)[0] == "snappy"
    assert to_sorted_rows(read_avro(spark, output_dir, schema)) == [
        (-2, "it's none", {"floor": 0}, [10.0, 1.0]),
        (7, "it's none", {"floor": 9}, []),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "problem", "bad_fields", "line"
    )
    assert to_sorted_rows(quarantined_df) == [
        ("malformed", [], "{"),
        ("schema", ["problem"], lines[2]),
    ]
