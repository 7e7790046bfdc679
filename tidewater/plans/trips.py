"""Trips table jobs: create, save and read back, bind positional rows, replace, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import TRIPS_SCHEMA
from pyspark.sql.types import StructType

from tidewater.sinks.tables import align_by_name, conform_to_table, ensure_table, merge_by_key, partition_columns, replace_table
from tidewater.sources.lake import load

TRIPS_TABLE = "db.taxis"


def typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Incoming positional rows (``_1`` to ``_5``) bound to the trips schema by position."""
    return conform_to_table(load(spark, root, "trip_rows"), TRIPS_SCHEMA)


def create_table(spark: SparkSession, root: str, table: str = TRIPS_TABLE) -> DataFrame:
    """Create the trips table if missing, load the current trips, then create again (a no-op)."""
    trips = load(spark, root, "taxi_trips")
    if not ensure_table(spark, table, TRIPS_SCHEMA) and partition_columns(spark, table):
        replace_table(spark, align_by_name(trips, TRIPS_SCHEMA), table)
    align_by_name(trips, spark.table(table).schema).write.insertInto(table, overwrite=True)
    ensure_table(spark, table, TRIPS_SCHEMA)
    return spark.table(table).select(*TRIPS_SCHEMA.names)


def table_scan(spark: SparkSession, root: str, table: str = TRIPS_TABLE) -> DataFrame:
    """Save the trips as a catalog table and resolve it again by its qualified name."""
    replace_table(spark, load(spark, root, "taxi_trips"), table)
    return spark.table(table).select(*TRIPS_SCHEMA.names)


def replace_table_job(spark: SparkSession, root: str, table: str = TRIPS_TABLE) -> DataFrame:
    """Save all trips unpartitioned, then replace the table with the flagged trips by vendor."""
    trips = load(spark, root, "taxi_trips")
    replace_table(spark, trips, table)
    replace_table(spark, trips.where(F.col("store_and_fwd_flag") == "Y"), table, partition_by=["vendor_id"])
    return spark.table(table).select(*TRIPS_SCHEMA.names)


def seed_and_replace(spark: SparkSession, root: str, table: str = TRIPS_TABLE) -> DataFrame:
    """Ensure the trips table, bind incoming rows to its schema, replace it partitioned by vendor.

    The table starts as the current trips; the schema for binding is read from the catalog.
    """
    if ensure_table(spark, table, TRIPS_SCHEMA):
        align_by_name(load(spark, root, "taxi_trips"), spark.table(table).schema).write.insertInto(table, overwrite=True)
    stored = spark.table(table).schema
    # Positional binding follows the trips' logical column order, with the types the catalog holds.
    schema = StructType([stored[name] for name in TRIPS_SCHEMA.names])
    bound = conform_to_table(load(spark, root, "trip_rows"), schema)
    replace_table(spark, bound, table, partition_by=["vendor_id"])
    return spark.table(table).select(*TRIPS_SCHEMA.names)


def trips_upsert(spark: SparkSession, root: str, table: str = TRIPS_TABLE) -> DataFrame:
    """Merge incoming positional rows into the trips table by trip id (rows without an id skipped)."""
    replace_table(spark, conform_to_table(load(spark, root, "taxi_trips"), TRIPS_SCHEMA), table, partition_by=["vendor_id"])
    incoming = conform_to_table(load(spark, root, "trip_rows"), TRIPS_SCHEMA)
    merge_by_key(spark, incoming, table, key="trip_id")
    return spark.table(table).select(*TRIPS_SCHEMA.names)
