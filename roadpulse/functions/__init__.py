"""Column-level functions: number and time parsing, time rendering, JSON payloads.

All are built from Spark's own expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from roadpulse.functions.numbers import finite, is_present, parse_number
from roadpulse.functions.times import (
    floor_to_micros,
    format_batch_time,
    format_stream_time,
    parse_reading_time,
    parse_reading_time_lenient,
    utc_date,
    utc_hour,
)

__all__ = [
    "finite",
    "is_present",
    "parse_number",
    "floor_to_micros",
    "format_batch_time",
    "format_stream_time",
    "parse_reading_time",
    "parse_reading_time_lenient",
    "utc_date",
    "utc_hour",
]
