"""Date and time parsing and conversion.

A *wall-clock time* is a ``timestamp_ntz``, a local time with no zone; an *instant* is a ``timestamp``.
Conversions between the two always take the time zone as an argument, so results never depend on the
session or system time zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
ISO_DATE = "%Y-%m-%d"

# Spark's casts are much more lenient than the feed formats, so validate with a regex first.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DATE_PARTS = {
    "%Y": "(?<year>(?!0000)[0-9]{4})",
    "%m": "(?<month>[0-9]{1,2})",
    "%d": "(?<day>[0-9]{1,2})",
}
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_LOCAL_TIMESTAMP = rf"\A{_DATE}[ \t]+{_TIME_OF_DAY}\z"
_CANONICAL_LOCAL_TIMESTAMP = rf"\A{_DATE} {_TIME_OF_DAY}\z"
_FEED_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:\+00:00Z|Z|[+-][0-9]{2}:[0-5][0-9])\z"
)
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse ``text`` with ``date_format``, returning null if it doesn't match or is not a valid date.

    ``%Y`` matches four digits, and ``%m`` and ``%d`` match one or two. All other characters are literals.
    """
    parts = re.split("(%.?)", date_format)
    if sorted(parts[1::2]) != sorted(_DATE_PARTS):
        raise ValueError(
            f"A date format needs %Y, %m and %d, once each, and no other; {date_format!r} has not."
        )
    pattern = (
        rf"\A{''.join(_DATE_PARTS.get(part) or re.escape(part) for part in parts)}\z"
    )
    iso_text = (
        text
        if date_format == ISO_DATE
        else regexp_replace(text, pattern, "${year}-${month}-${day}")
    )
    return when(text.rlike(pattern), iso_text.try_cast("date"))


def parse_time_of_day(text: Column) -> Column:
    """Parse an ``H:M:S`` time, with optional zero padding, into milliseconds since midnight."""
    epoch_day_ts = concat(lit("1970-01-01 "), text, lit("Z")).try_cast("timestamp_ltz")
    return when(
        text.rlike(rf"\A{_TIME_OF_DAY}\z"), unix_millis(epoch_day_ts).cast("int")
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse a date and time separated by spaces or tabs as ``timestamp_ntz``, rejecting surrounding characters."""
    canonical = when(text.rlike(_CANONICAL_LOCAL_TIMESTAMP), text)
    normalized = regexp_replace(text, r"[ \t]+", " ")
    return canonical.when(text.rlike(_LOCAL_TIMESTAMP), normalized).try_cast(
        "timestamp_ntz"
    )


def parse_local_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse ``text`` as a wall-clock time in ``zone`` and convert it to an instant."""
    return to_instant(parse_wall_clock(text), zone)


def parse_feed_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset. Also accepts the ``+00:00Z`` suffix sent by older units."""
    normalized = replace(text, lit("+00:00Z"), lit("Z"))
    return when(text.rlike(_FEED_TIMESTAMP), normalized.try_cast("timestamp_ltz"))


def to_instant(local_ts: Column, zone: str = "UTC") -> Column:
    """Convert a wall-clock time in ``zone`` to an instant with second precision.

    An ambiguous time (DST overlap) resolves to the earlier instant. A nonexistent time (DST gap) uses the
    offset in effect before the transition.
    """
    utc_ts = local_ts if zone == "UTC" else _convert_timezone(local_ts, zone, "UTC")
    return timestamp_seconds((utc_ts - expr(_NTZ_EPOCH)).cast("bigint"))


def clock_state(local_ts: Column, zone: str) -> Column:
    """Classify a wall-clock time in ``zone`` as ``skipped`` (DST gap), ``repeated`` (DST overlap) or ``normal``."""
    earlier_utc = _convert_timezone(local_ts, zone, "UTC")
    next_day = earlier_utc + expr("INTERVAL 24 HOURS")
    later_utc = local_ts - (_convert_timezone(next_day, "UTC", zone) - next_day)
    return (
        when(_convert_timezone(earlier_utc, "UTC", zone) != local_ts, "skipped")
        .when(
            (later_utc > earlier_utc)
            & (_convert_timezone(later_utc, "UTC", zone) == local_ts),
            "repeated",
        )
        .when(local_ts.isNotNull(), "normal")
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a UTC ``timestamp_ntz``, truncated to seconds."""
    return expr(_NTZ_EPOCH) + unix_seconds(instant).cast("interval second")


def format_utc_timestamp(instant: Column) -> Column:
    """Format ``instant`` in UTC, truncated to seconds, e.g. ``2024-04-01 06:00:00``."""
    return to_utc_ntz(instant).cast("string")


def format_feed_timestamp(instant: Column) -> Column:
    """``instant`` in UTC, cut to seconds, like ``2024-04-01T06:00:00Z``."""
    return concat(replace(format_utc_timestamp(instant), lit(" "), lit("T")), lit("Z"))


def period_number(instant: Column, seconds: int) -> Column:
    """Return the number of whole ``seconds``-long periods from the Unix epoch to ``instant``, negative before 1970."""
    return floor(unix_seconds(instant) / seconds)


def period_start(instant: Column, seconds: int) -> Column:
    return timestamp_seconds(period_number(instant, seconds) * seconds)


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to the current time. A naive datetime is assumed to be UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def timestamp_literal(dt: datetime) -> Column:
    return expr(f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'")


def _convert_timezone(local_ts: Column, source_zone: str, target_zone: str) -> Column:
    return convert_timezone(lit(source_zone), lit(target_zone), local_ts)
