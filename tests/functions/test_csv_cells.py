from __future__ import annotations

import csv
import io
import random

from pyspark.sql.functions import col, expr

from feedmill.functions.csv_cells import split_cells
from feedmill.functions.sql_text import quote_text
from tests.support import evaluate_column


def test_split_cells_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(3), {}
    for _ in range(2000):
        cells = [
            "".join(rng.choices('ab ,"\\ñ🌋', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(cells)
        expected[buffer.getvalue()] = cells
    assert evaluate_column(spark, split_cells(col("text")), expected) == expected


def test_split_cells_preserves_long_cell_with_many_escaped_quotes(spark):
    expected = {'a,"' + 'x"",' * 50_000 + '",': ["a", 'x",' * 50_000, ""]}
    assert evaluate_column(spark, split_cells(col("text")), expected) == expected


def test_split_cells_treats_non_enclosing_quotes_as_literals(spark):
    expected = {
        '5" pipe,b': ['5" pipe', "b"],
        ' "a",b': [' "a"', "b"],
        '"open,b': ['"open', "b"],
    }
    assert evaluate_column(spark, split_cells(col("text")), expected) == expected


def test_quote_text_round_trips_special_characters(spark):
    special_text = 'it\'s \\ `${spark.app.name}` \\d "ñ"\n%_\\%'
    assert evaluate_column(spark, expr(quote_text(special_text)), [""]) == {
        "": special_text
    }
