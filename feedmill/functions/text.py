"""Helpers for parsing numbers, booleans and missing values from string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, expr, when

from feedmill.functions.sql_text import quote_text

INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
NUMBER_TEXT = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Strings that spreadsheets and data tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether ``text`` exactly matches one of ``markers``. Null input returns null."""
    return array_contains(
        expr(f"cast(array({', '.join(map(quote_text, markers))}) AS array<string>)"),
        text,
    )


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return when(~is_missing(text, markers), text) if markers else text


def parse_integer(text: Column, spark_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer, returning null if it is malformed or overflows ``spark_type``."""
    return when(text.rlike(INTEGER_TEXT), text.try_cast(spark_type))


def parse_real(text: Column, spark_type: str = "double") -> Column:
    """Parse ``text`` to the nearest ``spark_type`` value, returning null if it is malformed or not finite."""
    number = text.try_cast(spark_type)
    return when(text.rlike(NUMBER_TEXT) & (F.abs(number) < float("inf")), number)


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, returning null for anything else."""
    return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))
