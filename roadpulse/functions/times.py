"""Parsing and rendering of reading times.

Rendering works from epoch arithmetic rather than the session time zone, so
the texts, hours and dates are UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The trainer's strict form: millisecond-style fraction of 1-3 digits and a zone.
STRICT_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]{1,3})(Z|[+-][0-9]{2}:[0-9]{2})$"
# The lenient form: T or a space, optional fraction up to microseconds, optional zone.
LENIENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_EDGE_SPACE = r"^\s+|\s+$"

SECONDS_PER_DAY = 86400


def parse_reading_time(text: Column) -> Column:
    """Instant of ``yyyy-MM-dd'T'HH:mm:ss.S[SS]`` followed by ``Z`` or ``±hh:mm``.

    The offset is applied.  Texts without a fraction, with more than three
    fraction digits, with a space for ``T``, with surrounding space, or naming
    an impossible date or time give NULL.
    """
    # One pattern check; the parts then sit at fixed places (the zone is
    # "Z" or the last six characters, the fraction lies between them).
    zone_len = F.when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
    fraction = F.substring(text, F.lit(21), F.length(text) - F.lit(20) - zone_len)
    zone = F.substring(text, F.length(text) - zone_len + F.lit(1), zone_len)
    normal = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(fraction, 3, "0"), zone)
    return F.when(text.rlike(STRICT_TIME_PATTERN), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))


def parse_reading_time_lenient(text: Column) -> Column:
    """Instant of a reading time, accepting a space for ``T``, 0-6 fraction digits and no zone.

    Surrounding white space is removed first; a time without a zone is UTC.
    Every text that :func:`parse_reading_time` accepts gives the same instant.
    """
    p = LENIENT_TIME_PATTERN
    s = F.regexp_replace(text, _EDGE_SPACE, "")
    fraction = F.regexp_extract(s, p, 4)
    zone = F.regexp_extract(s, p, 5)
    normal = F.concat(
        F.regexp_extract(s, p, 1),
        F.lit("T"),
        F.regexp_extract(s, p, 2),
        F.lit("."),
        F.rpad(F.when(fraction == "", F.lit("0")).otherwise(fraction), 6, "0"),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(s.rlike(p), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def _second_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    days = ((F.unix_seconds(ts) - _second_of_day(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """UTC hour of the day (0-23) of an instant."""
    return F.floor(_second_of_day(ts) / F.lit(3600)).cast("int")


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def _clock_text(ts: Column) -> Column:
    sod = _second_of_day(ts)
    hh = F.floor(sod / F.lit(3600))
    mm = F.floor(F.pmod(sod, F.lit(3600)) / F.lit(60))
    ss = F.pmod(sod, F.lit(60))
    return F.concat(_two_digits(hh), F.lit(":"), _two_digits(mm), F.lit(":"), _two_digits(ss))


def format_batch_time(ts: Column) -> Column:
    """``MM-dd-yyyy HH:mm:ss`` in UTC, the fraction cut off: the trainer's category key."""
    return F.concat(F.date_format(utc_date(ts), "MM-dd-yyyy"), F.lit(" "), _clock_text(ts))


def format_stream_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, the fraction cut off: the scorer's display key."""
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), _clock_text(ts))


def floor_to_micros(ts: Column, length_us: int) -> Column:
    """Start of the epoch-aligned interval of ``length_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(length_us)))


# --- DuckDB reference SQL (a ``readings`` view; naive UTC timestamps) ---------------------

_DUCK_STRICT = (
    r"CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,3}(Z|[+-][0-9]{2}:[0-9]{2})') "
    r"THEN make_timestamp(epoch_us(TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || '.' "
    r"|| rpad(regexp_extract(t, '\.([0-9]{1,3})', 1), 3, '0') "
    r"|| replace(regexp_extract(t, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 'Z', '+00:00') AS TIMESTAMPTZ))) END"
)

PARSE_READING_TIME_SQL = f'SELECT t AS raw, {_DUCK_STRICT} AS reading_time FROM (SELECT "timestamp" AS t FROM readings)'

FORMAT_READING_TIME_SQL = f"""SELECT raw, reading_time, strftime(reading_time, '%m-%d-%Y %H:%M:%S') AS batch_text,
  strftime(reading_time, '%Y-%m-%d %H:%M:%S') AS stream_text FROM ({PARSE_READING_TIME_SQL})"""

PARSE_READING_TIME_LENIENT_SQL = r"""SELECT raw, CASE WHEN regexp_full_match(s,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN make_timestamp(epoch_us(TRY_CAST(substr(s, 1, 10) || ' ' || substr(s, 12, 8) || '.'
    || rpad(coalesce(NULLIF(regexp_extract(s, '\.([0-9]{1,6})', 1), ''), '0'), 6, '0')
    || coalesce(NULLIF(replace(regexp_extract(s, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 'Z', '+00:00'), ''), '+00:00')
    AS TIMESTAMPTZ))) END AS reading_time
FROM (SELECT "timestamp" AS raw, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS s FROM readings)"""
