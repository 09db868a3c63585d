"""Exact decimal parsing with half-even rounding.

Spark's cast rounds ties away from zero, so short numbers are cast losslessly to a wider type and
then rounded with ``bround``. That would misround a very long number close to a tie, so the fallback
detects ties in the string itself: a tie's trailing 5 is dropped if it follows an even digit, and
the cast handles all other cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    transform,
    when,
)

from feedmill.functions.text import NUMBER_TEXT

_MAX_PRECISION = 38
_EXTRA_SCALE = 12


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Read number text as ``decimal(precision, scale)``.

    The result is null unless the text spells a number. Otherwise it is a struct of ``value``,
    rounded half to even and null if that is too large for the type, and ``rounded``, whether
    digits were lost.
    """
    extra_scale = min(_EXTRA_SCALE, _MAX_PRECISION - precision)
    integer_pattern = rf"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
    fits_wider_type = text.rlike(
        rf"\A-?{integer_pattern}(?:\.[0-9]{{0,{scale + extra_scale}}})?\z"
    )
    exact_value = text.try_cast(
        f"decimal({precision + extra_scale},{scale + extra_scale})"
    )
    rounded_value = bround(exact_value, scale)
    fast_path_result = _result_struct(
        rounded_value.try_cast(f"decimal({precision},{scale})"),
        rounded_value != exact_value,
    )
    return when(fits_wider_type, fast_path_result).when(
        text.rlike(NUMBER_TEXT), _parse_arbitrary_number(text, precision, scale)
    )


def decimal_half_even(text: Column, precision: int, scale: int) -> Column:
    """Parse ``text`` as a decimal rounded half to even, returning null on invalid input or overflow."""
    return parse_decimal(text, precision, scale)["value"]


def decimal_exact(text: Column, precision: int, scale: int) -> Column:
    """Parse ``text`` as a decimal, returning null unless the conversion is lossless."""
    parsed = parse_decimal(text, precision, scale)
    return when(~parsed["rounded"], parsed["value"])


def _result_struct(value: Column, rounded: Column) -> Column:
    return struct(value.alias("value"), rounded.alias("rounded"))


def _parse_arbitrary_number(text: Column, precision: int, scale: int) -> Column:
    def round_half_even(parts: Column) -> Column:
        """Round the number with magnitude ``digits / 10 ** places`` to the target scale."""
        digits, places = parts["digits"], parts["places"]
        is_zero = digits == ""
        integer_digit_count = length(digits) - places
        sign = regexp_extract(text, "^ *(-?)", 1)
        truncated_text = concat(
            sign, lit("0"), regexp_replace(digits, "5$", f"e-{scale}")
        )
        normalized_text = (
            when(is_zero | (integer_digit_count < -scale), "0")
            .when(integer_digit_count > precision - scale, None)
            .when((places == scale + 1) & digits.rlike("(^|[02468])5$"), truncated_text)
            .otherwise(text)
        )
        return _result_struct(
            normalized_text.try_cast(f"decimal({precision},{scale})"),
            ~is_zero & (places > scale),
        )

    integer_part = regexp_extract(text, "^[ +-]*([0-9]*)", 1)
    fractional_part = regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = coalesce(regexp_extract(text, "[eE](.*)", 1).try_cast("double"), lit(0))
    significand = rtrim(concat(integer_part, fractional_part), lit("0"))
    places = length(significand) - length(integer_part) - exponent
    # Bind the parts to a lambda argument so they are evaluated once, however often they are referenced.
    return transform(
        array(
            struct(ltrim(significand, lit("0")).alias("digits"), places.alias("places"))
        ),
        round_half_even,
    )[0]
