from __future__ import annotations

import csv
import io
import random

import pytest

from feedmill.operators.csv_records import join_quoted_lines
from feedmill.workspace import cut_lineage
from tests.samples import make_lines_df
from tests.support import to_sorted_rows


def joined(spark, files: dict[str, str], most_lines: int) -> list[tuple]:
    lines_df = make_lines_df(
        spark,
        {name: text.removesuffix("\n").split("\n") for name, text in files.items()},
    )
    records_df = join_quoted_lines(lines_df, cut_lineage, most_lines)
    return to_sorted_rows(
        records_df.select("file_name", "line_no", "line", "is_unclosed")
    )


@pytest.mark.parametrize("most_lines", [9, 10_000])
def test_records_match_sequential_csv_reader(spark, many_partitions, most_lines):
    rng = random.Random(2)
    fields = (
        '"a\nb"',
        '"\r\n"',
        '""""',
        '"\n"",\n"',
        '",\n,"',
        '5" disk',
        '"x,y"',
        "plain",
        "",
        '"\r"',
    )
    records = [",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(400)]
    text = "".join(record + rng.choice(["\n", "\r\n"]) for record in records)
    actual = joined(spark, {"a": text}, most_lines)
    assert [row[2:] for row in actual] == [(record, False) for record in records]
    assert len(actual) == len(list(csv.reader(io.StringIO(text, newline=""))))


def test_unclosed_quote_joins_bounded_number_of_lines_without_data_loss(spark):
    files = {
        "cut": 'a\n"b\nc',
        "long": '"\n' + "x\n" * 7 + '"\nafter',
        "just over": 'a\n"\n\n\n"\n"\n\n"',
    }
    assert joined(spark, files, most_lines=3) == [
        ("cut", 1, "a", False),
        ("cut", 2, '"b\nc', True),
        ("just over", 1, "a", False),
        ("just over", 2, '"\n\n\n"', True),
        ("just over", 6, '"\n\n"', False),
        ("long", 1, '"\nx\nx\nx\nx\nx', True),
        ("long", 7, 'x\nx\n"', True),
        ("long", 10, "after", False),
    ]
