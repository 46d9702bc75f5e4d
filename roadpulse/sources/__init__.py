"""Readers for readings files, message records, saved models, dictionaries and points."""

from roadpulse.sources.tables import (
    read_category_index,
    read_messages,
    read_raw_readings,
    read_series_points,
    read_speed_models,
)

__all__ = [
    "read_category_index",
    "read_messages",
    "read_raw_readings",
    "read_series_points",
    "read_speed_models",
]
