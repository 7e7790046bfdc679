"""Trips table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trip_fare_stats(trips: DataFrame) -> DataFrame:
    """Per vendor (NULL a group): trips, total and mean fare, mean distance as double."""
    return trips.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
    )
