from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from pyspark.sql.functions import col

from feedmill.functions import text
from feedmill.functions.decimals import decimal_exact, decimal_half_even, parse_decimal
from tests.support import evaluate_column


def test_decimal_half_even_rounds_ties_to_even(spark):
    expected = {
        "-33.4565": Decimal("-33.456"),
        "-33.4575": Decimal("-33.458"),
        "-33.4565" + "0" * 60 + "1": Decimal("-33.457"),
        "0.0005": Decimal(0),
        "99.9995": None,
        "0e999999999999": Decimal(0),
        "1e-999999999999": Decimal(0),
        "1e999999999999": None,
        "-33,456": None,
        "NaN": None,
        "1_0": None,
    }
    assert (
        evaluate_column(spark, decimal_half_even(col("text"), 5, 3), expected)
        == expected
    )


def test_decimal_exact_returns_null_on_precision_loss_or_overflow(spark):
    expected = {
        "-33.45600": Decimal("-33.456"),
        "-3.3456e1": Decimal("-33.456"),
        "-33.4565": None,
        "100": None,
    }
    assert (
        evaluate_column(spark, decimal_exact(col("text"), 5, 3), expected) == expected
    )


@pytest.mark.parametrize("precision, scale", [(5, 3), (12, 1), (3, 0), (2, 2), (38, 4)])
def test_parse_decimal_matches_decimal_module_on_random_input(spark, precision, scale):
    rng = random.Random(precision)

    def generate_digits(max_length: int) -> str:
        return "".join(rng.choices("00455599123", k=rng.randrange(max_length + 1)))

    expected = {}
    while len(expected) < 4000:
        mantissa = (
            generate_digits(4)
            + rng.choice(["", ".", "."])
            + generate_digits(rng.choice([scale + 1, 6, 45]))
        )
        if mantissa.strip("."):
            number_text = (
                rng.choice(["", "-", "+", " "])
                + mantissa
                + rng.choice(["", "", " ", "e-2", "E+1", "e-5", "e36"])
            )
            rounded = Decimal(number_text).quantize(
                Decimal(1).scaleb(-scale), ROUND_HALF_EVEN, Context(prec=200)
            )
            expected[number_text] = (
                rounded if rounded.copy_abs() < 10 ** (precision - scale) else None,
                rounded != Decimal(number_text),
            )
    assert (
        evaluate_column(spark, parse_decimal(col("text"), precision, scale), expected)
        == expected
    )


def test_parses_integers_reals_and_booleans(spark):
    integers = {" +7 ": 7, "-0": 0, "7.0": None, "\t7": None, "2147483648": None}
    assert (
        evaluate_column(spark, text.parse_integer(col("text"), "int"), integers)
        == integers
    )
    reals = {
        ".5": 0.5,
        "5.": 5.0,
        "1e3 ": 1000.0,
        "1e999": None,
        "inf": None,
        "1d": None,
        "0x10": None,
    }
    assert evaluate_column(spark, text.parse_real(col("text")), reals) == reals
    booleans = {"TRUE": True, "false": False, "1": None, "yes": None, " true": None}
    assert evaluate_column(spark, text.parse_boolean(col("text")), booleans) == booleans


def test_null_if_missing_requires_exact_marker_match(spark):
    expected = {"NA": None, "": None, "#N/A N/A": None, "na": "na", " NA": " NA"}
    assert (
        evaluate_column(spark, text.null_if_missing(col("text")), expected) == expected
    )
