"""Common row sets over raw events: kept rows, event time, calendar keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import archive_hour, parse_event_time, utc_day, utc_hour_start
from tidewater.operators.curate import kept


def with_event_time(raw: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time (NULL unless the text is exactly the archive format)."""
    return raw.withColumn(name, parse_event_time(F.col("created_at")))


def kept_events(raw: DataFrame) -> DataFrame:
    """Kept rows with their event time; rows with an unparseable time stay, with NULL."""
    return with_event_time(raw.where(kept()))


def kept_timed(raw: DataFrame) -> DataFrame:
    """Kept rows that have an event time, with ``day`` and ``hour_start`` in UTC."""
    df = kept_events(raw).where(F.col("event_time").isNotNull())
    return df.withColumns({"day": utc_day("event_time"), "hour_start": utc_hour_start("event_time")})


def with_archive_hour(raw: DataFrame, name: str = "archive_hour") -> DataFrame:
    """Add the UTC hour the row's archive file names."""
    return raw.withColumn(name, archive_hour(F.col("archive_path")))
