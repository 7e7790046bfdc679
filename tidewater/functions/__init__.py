"""Column expressions: event-time parsing, UTC calendar parts, text measures."""

from tidewater.functions.text import line_array, vowel_count
from tidewater.functions.time import (
    archive_hour,
    date_parts,
    epoch_seconds,
    parse_event_time,
    time_columns,
    time_parts,
    utc_day,
    utc_hour_start,
)

__all__ = [
    "archive_hour",
    "date_parts",
    "epoch_seconds",
    "line_array",
    "parse_event_time",
    "time_columns",
    "time_parts",
    "utc_day",
    "utc_hour_start",
    "vowel_count",
]
