"""Named tables of a lake folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the lake folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
