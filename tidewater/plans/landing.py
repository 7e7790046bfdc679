"""Land a date range of hourly archives in the raw zone and curate them into the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.curate import kept
from tidewater.plans.curation import curate_to_table
from tidewater.session import pin_utc
from tidewater.sinks.tables import stage
from tidewater.sources.events import read_events
from tidewater.sources.landing import land_archives
from tidewater.sources.manifest import hourly_manifest

#: The one field that tells which rows are kept.
TYPES_ONLY = T.StructType([T.StructField("type", T.StringType())])


def land_and_curate_days(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    mirror_uri: str,
    raw_root: str,
    table: str,
    status_path: str,
    mirror_layout: str = "partitioned",
) -> DataFrame:
    """Manifest, land, curate and report, one row per hour of the inclusive date range.

    Hours the mirror lacks get status ``missing`` and 0 kept rows. Landed files are curated into
    the catalog table in one partition-overwrite load. kept_rows counts kept rows per landed file,
    read from the landed bytes. Columns: hour_start, raw_path, status, kept_rows.
    """
    pin_utc(spark)
    manifest = hourly_manifest(spark, start, end, base_uri=mirror_uri, mirror_layout=mirror_layout)
    status = land_archives(spark, manifest, raw_root, status_path, failed_status="missing")
    landed = [f"{raw_root.rstrip('/')}/{r[0]}" for r in status.where(F.col("status") == "landed").select("raw_path").collect()]
    if landed:
        curate_to_table(spark, landed, table)
        # Reading the types again takes less than keeping a copy of all rows for the counts.
        rows = read_events(spark, landed, schema=TYPES_ONLY, with_source=True).where(kept())
        raw_path = F.regexp_extract("source_file", r"(year=[^/]+/month=[^/]+/day=[^/]+/hour=[^/]+/[^/]+)$", 1)
        per_file = stage(spark, rows.groupBy(raw_path.alias("raw_path")).agg(F.count(F.lit(1)).alias("kept_rows")))
    else:
        per_file = spark.createDataFrame([], "raw_path string, kept_rows bigint")
    return status.join(per_file, "raw_path", "left").select(
        "hour_start", "raw_path", "status", F.coalesce("kept_rows", F.lit(0).cast("bigint")).alias("kept_rows")
    )
