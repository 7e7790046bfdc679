"""Curated events stored for look-ups by account and by repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.curate import curate_events
from tidewater.session import pin_utc, scratch_path
from tidewater.sinks.lookup import file_ranges, files_per_value, write_for_lookups
from tidewater.sources.lake import load

KEYS = {"user": "user_id", "repository": "repository_id"}


def curated_lookup_layout(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the curated events once for both kinds of look-up, and report how many files each account and repository needs."""
    pin_utc(spark)
    path = path or scratch_path(spark, "lookups")
    write_for_lookups(curate_events(load(spark, root, "raw_events")), path, tuple(KEYS.values()), tie="event_id")
    total = file_ranges(spark, path).agg(F.count(F.lit(1)).alias("total_files"))
    found = [files_per_value(spark, path, key).select(F.lit(kind).alias("key_kind"), "key_id", "events", "files") for kind, key in KEYS.items()]
    return found[0].unionByName(found[1]).withColumn("total_files", total.scalar())
