"""Archive audits: repeated deliveries, late filing, type census, per-file reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import utc_hour_start
from tidewater.operators.curate import kept
from tidewater.operators.events import with_archive_hour, with_event_time
from tidewater.schemas import PARTITION_KEYS
from tidewater.sources.manifest import raw_relative_path


def dedup_events(raw: DataFrame) -> DataFrame:
    """One curated row per distinct kept event id, taken from the earliest-hour file carrying it.

    Among copies in that file the choice is made reproducible: a copy with a valid time first,
    then the earliest time, then the type. ``min_by`` is a partial aggregate, so an id delivered
    many times is reduced inside each task before the shuffle.
    """
    k = with_archive_hour(with_event_time(raw.where(kept())))
    order = F.struct("archive_hour", F.col("event_time").isNull(), "event_time", "type")
    first = k.groupBy("id").agg(
        F.min_by(F.struct("archive_path", "type", "event_time"), order).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return first.select(
        F.col("id").alias("event_id"),
        F.col("first.type").alias("event_type"),
        F.col("first.event_time").alias("created_at"),
        F.col("first.archive_path").alias("first_archive_path"),
        "copies",
    )


def differing_events(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Events whose rows differ between a stored curated table and a fresh curation, per partition.

    Rows are compared in all columns and in number, NULL equal to NULL. ``difference`` is ``missing``
    (not stored), ``extra`` (not in the fresh rows) or ``changed``. Equal rows are counted inside each
    task before the shuffle.
    """
    columns = fresh.columns
    sides = stored.select(*columns, F.lit(1).alias("is_stored")).unionByName(fresh.select(*columns, F.lit(0).alias("is_stored")))
    rows = sides.groupBy(*columns).agg(F.sum("is_stored").alias("table_rows"), F.sum(1 - F.col("is_stored")).alias("fresh_rows"))
    events = rows.groupBy(*PARTITION_KEYS, "event_id").agg(
        F.max(F.col("table_rows") != F.col("fresh_rows")).alias("differs"),
        F.sum("table_rows").alias("table_rows"),
        F.sum("fresh_rows").alias("fresh_rows"),
    )
    difference = F.when(F.col("table_rows") == 0, "missing").when(F.col("fresh_rows") == 0, "extra").otherwise("changed")
    return events.where("differs").select(*PARTITION_KEYS, "event_id", difference.alias("difference"), "table_rows", "fresh_rows")


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Events filed in an archive hour later than the hour they happened in, with the delay."""
    r = with_archive_hour(with_event_time(raw)).where(F.col("event_time").isNotNull())
    r = r.withColumn("event_hour", utc_hour_start("event_time")).where(F.col("event_hour") < F.col("archive_hour"))
    per = r.groupBy("id", "archive_hour").agg(F.min("event_hour").alias("event_hour"))
    delay = ((F.unix_seconds("archive_hour") - F.unix_seconds("event_hour")) / F.lit(3600)).cast("int")
    return per.select(F.col("id").alias("event_id"), "event_hour", "archive_hour", delay.alias("delay_hours"))


def event_type_census(raw: DataFrame) -> DataFrame:
    """Rows and distinct ids per type value exactly as delivered, flagging the kept ones."""
    c = raw.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("distinct_ids"))
    return c.withColumn("kept", F.coalesce(kept("type"), F.lit(False)))


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Per archive file: raw, kept, dropped, timeless, late and repeated rows.

    ``kept_rows + dropped_rows = raw_rows`` holds by construction.
    """
    is_kept = F.coalesce(kept(), F.lit(False))
    r = with_archive_hour(with_event_time(raw)).withColumns(
        {"k": is_kept, "event_hour": utc_hour_start("event_time")}
    )
    return r.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("k")).alias("kept_rows"),
        F.count_if(~F.col("k")).alias("dropped_rows"),
        F.count_if(F.col("k") & F.col("event_time").isNull()).alias("null_time_rows"),
        F.count_if(F.col("k") & (F.col("event_hour") < F.col("archive_hour"))).alias("late_rows"),
        (F.count(F.lit(1)) - F.countDistinct("id")).alias("duplicate_rows"),
    )


def partition_inventory(table: DataFrame) -> DataFrame:
    """Per partition of the curated table: rows, distinct events and the time range."""
    return table.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def archive_gap_report(raw: DataFrame) -> DataFrame:
    """Every hour of the archive's span with its file's rows, kept rows and a status.

    status is ``missing`` for an hour with no file (no row names it), ``no_kept_rows`` for a file
    whose rows are all dropped by the type filter, otherwise ``ok``. The span runs from the first
    to the last hour the paths name; hours come from exploding that one-row span.
    """
    per_file = with_archive_hour(raw).groupBy("archive_hour").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.coalesce(kept(), F.lit(False))).alias("kept_rows")
    )
    span = per_file.agg(F.min("archive_hour").alias("lo"), F.max("archive_hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    out = hours.join(per_file, hours.hour_start == per_file.archive_hour, "left")
    status = (
        F.when(F.col("raw_rows").isNull(), F.lit("missing"))
        .when(F.col("kept_rows") == 0, F.lit("no_kept_rows"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "hour_start",
        raw_relative_path(F.col("hour_start")).alias("raw_path"),
        F.coalesce("raw_rows", F.lit(0).cast("bigint")).alias("raw_rows"),
        F.coalesce("kept_rows", F.lit(0).cast("bigint")).alias("kept_rows"),
        status.alias("status"),
    )
