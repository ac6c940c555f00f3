"""Helpers for wall-clock (``timestamp_ntz``) values, independent of the session time zone and daylight saving time."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01"
_ISO_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\z"
_DAY_FIRST_12H_PATTERN = (
    r"\A\d\d?/\d\d?/\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)
_DAY_FIRST_24H_PATTERN = r"\A\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d:[0-5]\d\z"


def timestamp_ntz_literal(iso_string: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or datetime string."""
    return F.expr(f"TIMESTAMP_NTZ'{datetime.fromisoformat(iso_string)}'")


def hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL '{int(hours)}' HOUR")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def month_start(time: Column | str) -> Column:
    return F.trunc(F.to_date(time), "month")


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(F.to_date(time), "week")


def ntz_to_utc_timestamp(time: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks require a time-zone-aware timestamp."""
    return F.timestamp_seconds(seconds_between(timestamp_ntz_literal(_EPOCH), time))


def utc_timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC. Inverse of :func:`ntz_to_utc_timestamp`."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(timestamp)


def parse_file_time(text: Column) -> Column:
    """Read ``2024-03-07 15:04:05`` or, day first, ``7/03/2024 3:04:05 PM``. Other forms and false dates are null."""
    # Rewrite hour 12 as 0, since it is the first hour of the AM or PM period on a 12-hour clock.
    zero_based_text = F.replace(text, F.lit(" 12:"), F.lit(" 0:"))
    am_ts = F.regexp_replace(
        zero_based_text, r"(\d+)/(\d+)/(\d+) (\S+) .M", "$3-$2-$1 $4"
    ).try_cast("timestamp_ntz")
    day_first_ts = am_ts + hours_interval(12) * text.endswith("PM").cast("int")
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_DAY_FIRST_12H_PATTERN), day_first_ts
    )


def parse_service_time(text: Column) -> Column:
    """Read ``07/03/2024 15:04:05``, day first. Other text and impossible dates are null."""
    year_first_text = F.regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    return F.when(
        text.rlike(_DAY_FIRST_24H_PATTERN), year_first_text.try_cast("timestamp_ntz")
    )
