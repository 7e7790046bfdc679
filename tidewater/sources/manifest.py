"""Hourly manifests: one row per archive hour with its source URI and raw-zone path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import archive_hour
from tidewater.session import pin_utc


def raw_relative_path(hour_start: Column) -> Column:
    """``year=YYYY/month=MM/day=DD/hour=H/YYYY-MM-DD-H.json.gz`` for a UTC hour (hour not padded)."""
    secs = F.unix_seconds(hour_start)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    hour = (F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int").cast("string")
    y = F.lpad(F.year(day).cast("string"), 4, "0")
    m = F.lpad(F.month(day).cast("string"), 2, "0")
    d = F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    return F.concat(
        F.lit("year="), y, F.lit("/month="), m, F.lit("/day="), d, F.lit("/hour="), hour, F.lit("/"),
        y, F.lit("-"), m, F.lit("-"), d, F.lit("-"), hour, F.lit(".json.gz"),
    )


def hourly_manifest(
    spark: SparkSession,
    start: dt.date,
    end: dt.date | None = None,
    base_uri: str = "https://data.gharchive.org",
    mirror_layout: str = "flat",
) -> DataFrame:
    """24 rows per day of the inclusive range [start, end] (a single day when ``end`` is None).

    Columns: hour_start (UTC), raw_path (relative raw-zone path) and source_uri. The source is
    ``<base_uri>/<YYYY-MM-DD-H>.json.gz`` for a flat mirror, or ``<base_uri>/<raw_path>`` for a
    mirror laid out like the raw zone. A reversed range gives an empty manifest.
    """
    pin_utc(spark)
    end = end or start
    t0 = dt.datetime(start.year, start.month, start.day)
    t1 = dt.datetime(end.year, end.month, end.day, 23)
    lo = F.make_timestamp(F.lit(t0.year), F.lit(t0.month), F.lit(t0.day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    hi = F.make_timestamp(F.lit(t1.year), F.lit(t1.month), F.lit(t1.day), F.lit(23), F.lit(0), F.lit(0), F.lit("UTC"))
    hours = spark.range(1).select(
        F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).otherwise(F.array().cast("array<timestamp>"))).alias("hour_start")
    )
    rel = raw_relative_path(F.col("hour_start"))
    name = F.element_at(F.split(rel, "/"), -1)
    src = F.concat(F.lit(base_uri.rstrip("/") + "/"), rel if mirror_layout == "partitioned" else name)
    return hours.select("hour_start", rel.alias("raw_path"), src.alias("source_uri"))


def archive_span_manifest(raw: DataFrame, base_uri: str, mirror_layout: str = "flat") -> DataFrame:
    """Manifest of every hour from the first to the last hour an archive's paths name.

    The span is one aggregate over ``archive_path``; each hour row then comes from exploding that
    one-row span, so hours with no file in the archive are listed too.
    """
    span = raw.agg(F.min(archive_hour(F.col("archive_path"))).alias("lo"), F.max(archive_hour(F.col("archive_path"))).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    rel = raw_relative_path(F.col("hour_start"))
    name = F.element_at(F.split(rel, "/"), -1)
    src = F.concat(F.lit(base_uri.rstrip("/") + "/"), rel if mirror_layout == "partitioned" else name)
    return hours.select("hour_start", rel.alias("raw_path"), src.alias("source_uri"))
