"""Distinct accounts per day, week and month from small hourly summaries.

A summary is a sketch of the accounts active in one event hour. Sketches merge without counting anyone
twice, so a new archive file only touches the hours it has events for, loading a file again changes
nothing, and reports never read events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.events import kept_timed
from tidewater.sinks.tables import ensure_table, merge_by_key

#: Two to this power are a sketch's registers: estimates are within 0.8 % in two cases of three, for 16 KB an hour.
PRECISION = 14
SUMMARY = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("accounts", T.BinaryType()), T.StructField("day", T.DateType())])


def update_summaries(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Add the accounts of newly arrived ``raw`` events to the hourly summaries of ``table``, which is created if missing."""
    ensure_table(spark, table, SUMMARY, partition_by=["day"])
    fresh = kept_timed(raw).where("actor.id IS NOT NULL").groupBy("hour_start", "day").agg(F.hll_sketch_agg("actor.id", PRECISION).alias("accounts")).checkpoint()
    stored = spark.table(table).join(fresh.select("hour_start", "day"), ["hour_start", "day"], "left_semi")
    merged = fresh.unionByName(stored).groupBy("hour_start", "day").agg(F.hll_union_agg("accounts").alias("accounts"))
    merge_by_key(spark, merged, table, "hour_start")


def rolling_active_accounts(spark: SparkSession, table: str) -> DataFrame:
    """Per UTC day with events: about how many accounts were active on it, in the 7 days and in the 30 days ending with it."""
    days = spark.table(table).groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts"))
    counted = days.select("accounts", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("age", "day")).join(days.select("day"), "day", "left_semi")

    def accounts(length: int):
        sketch = F.hll_union_agg(F.when(F.col("age") < length, F.col("accounts")))
        return F.hll_sketch_estimate(sketch).cast("double").alias(f"accounts_{length}d")

    return counted.groupBy("day").agg(*[accounts(n) for n in (1, 7, 30)])
