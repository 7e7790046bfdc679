"""Event-time expressions that never depend on the session time zone.

Spark's ``hour(ts)`` or ``year(ts)`` read a timestamp in the session zone. The archive's times are
UTC, so every part here is computed from epoch seconds instead, which keeps whole-stage codegen
and gives the same answer whatever zone the session carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ssZ with hour 00-23, minute and second 00-59; length is checked separately
# because Java's `$` also matches before a trailing line break.
_EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"

# Hour directory of an archive path: year=2024/month=01/day=05/hour=7/...
_ARCHIVE_HOUR_PATTERN = r"year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/hour=([0-9]+)(/|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse archive time text to a UTC timestamp; anything but the exact format gives NULL.

    Fractions, offsets, surrounding spaces and impossible dates (2024-02-30) yield NULL, never an
    error, so one bad line cannot fail a batch.
    """
    s = _col(text)
    well_formed = (F.length(s) == 20) & s.rlike(_EVENT_TIME_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC"))
    return F.when(well_formed, ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z."""
    return F.unix_seconds(_col(ts))


def _days(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(86400))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    t = _col(ts)
    return F.date_from_unix_date(_days(t).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    t = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / F.lit(3600)) * F.lit(3600))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and day of month in UTC, as ints."""
    d = utc_day(ts)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Hour (0-23), minute and whole second in UTC, as ints."""
    t = _col(ts)
    second_of_day = F.pmod(F.unix_seconds(t), F.lit(86400))
    return {
        "hour": (second_of_day / F.lit(3600)).cast("int"),
        "minute": (F.pmod(second_of_day, F.lit(3600)) / F.lit(60)).cast("int"),
        "second": F.pmod(second_of_day, F.lit(60)).cast("int"),
    }


def time_columns(ts: Column | str) -> dict[str, Column]:
    """The seven derived columns of the curated record, all NULL when the time is NULL."""
    cols = {**date_parts(ts), **time_parts(ts), "ts": epoch_seconds(ts)}
    return cols


def archive_hour(path: Column | str) -> Column:
    """The UTC hour an archive path names (``year=/month=/day=/hour=`` directories)."""
    p = _col(path)

    def key(i: int) -> Column:
        return F.regexp_extract(p, _ARCHIVE_HOUR_PATTERN, i).cast("int")

    return F.try_make_timestamp(key(1), key(2), key(3), key(4), F.lit(0), F.lit(0), F.lit("UTC"))
