"""Write sequences on Parquet datasets and catalog tables."""

from __future__ import annotations

import pathlib
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidewater.schemas import TRIPS_SCHEMA
from tidewater.sinks import tables
from tidewater.sinks import parquet as pq


def _name(prefix="t"):
    return f"testdb.{prefix}_{uuid.uuid4().hex[:8]}"


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k int, v string, year int, month int, day int, hour int")


def test_append_twice_doubles(spark, scratch):
    df = _rows(spark, [(1, "a", 2024, 1, 1, 0), (2, "b", 2024, 1, 1, 1), (3, "c", None, None, None, None)])
    pq.append_parquet(df, scratch)
    pq.append_parquet(df, scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == 6
    assert back.where(F.col("year").isNull()).count() == 2


def test_batches_written_at_once_all_arrive(spark, scratch):
    """Each batch waits for the other one to have begun, and both create the same partitions."""
    both = threading.Barrier(2, timeout=60)

    def batch(i):
        both.wait()
        return _rows(spark, [(i, "x", 2024, 1, 1, 0), (i, "y", None, None, None, None)])

    path = f"{scratch}/ds"
    pq.append_parquet(_rows(spark, [(9, "z", 2024, 1, 1, 0)]), path)
    pq.append_batches(spark, [lambda i=i: batch(i) for i in range(4)], path, at_once=2)
    expected = [(9, "z", 2024)] + [row for i in range(4) for row in ((i, "x", 2024), (i, "y", None))]
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v", "year").collect())) == sorted(expected)
    assert [p.name for p in pathlib.Path(scratch).iterdir()] == ["ds"]


def test_delete_by_key_drops_emptied_partitions(spark):
    name = _event_table(spark)
    rows = [(1, "a", 2024, 1, 1, 0), (1, "a", 2024, 1, 1, 0), (2, "b", 2024, 1, 1, 0), (1, "c", 2024, 1, 1, 1), (None, "d", 2024, 1, 1, 2), (1, "e", None, None, None, None)]
    tables.overwrite_partitions(spark, _rows(spark, rows), name)
    doomed = spark.createDataFrame([(1,), (1,), (None,), (9,)], "k int")
    for _ in range(2):
        tables.delete_by_key(spark, doomed, name, "k")
        assert sorted(r.v for r in spark.table(name).collect()) == ["b", "d"]


def test_delete_by_key_without_partitions(spark):
    name = _name("flat")
    tables.replace_table(spark, spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string"), name)
    tables.delete_by_key(spark, spark.createDataFrame([(1,)], "k int"), name, "k")
    assert sorted(r.v for r in spark.table(name).collect()) == ["b", "c"]


def _event_table(spark):
    name = _name("ev")
    schema = "k int, v string, year int, month int, day int, hour int"
    tables.ensure_table(spark, name, spark.createDataFrame([], schema).schema, partition_by=["year", "month", "day", "hour"])
    return name


def test_ensure_table_keeps_rows(spark):
    name = _name("trips")
    assert tables.ensure_table(spark, name, TRIPS_SCHEMA)
    spark.createDataFrame([(1, 10, 1.5, 3.0, "N")], TRIPS_SCHEMA).write.insertInto(name)
    assert not tables.ensure_table(spark, name, TRIPS_SCHEMA)
    assert spark.table(name).count() == 1


def test_overwrite_partitions_sequence(spark):
    name = _event_table(spark)
    seed = _rows(spark, [(1, "a", 2024, 1, 1, 0), (2, "b", 2024, 1, 1, 1), (3, "c", None, None, None, None)])
    tables.overwrite_partitions(spark, seed, name)
    batch = _rows(spark, [(4, "d", 2024, 1, 1, 1), (4, "d", 2024, 1, 1, 1), (5, "e", None, None, None, None)])
    tables.overwrite_partitions(spark, batch, name)
    once = rows_of(spark.table(name).select("k", "v", "year", "month", "day", "hour"))
    tables.overwrite_partitions(spark, batch, name)
    tables.overwrite_partitions(spark, batch.limit(0), name)
    again = rows_of(spark.table(name).select("k", "v", "year", "month", "day", "hour"))
    assert once == again
    assert once == rows_of(_rows(spark, [(1, "a", 2024, 1, 1, 0), (4, "d", 2024, 1, 1, 1), (4, "d", 2024, 1, 1, 1), (5, "e", None, None, None, None)]))


def test_overwrite_aligns_by_name(spark):
    name = _event_table(spark)
    df = _rows(spark, [(1, "a", 2024, 1, 1, 0)]).select("hour", "v", "day", "k", "month", "year")
    tables.overwrite_partitions(spark, df, name)
    assert spark.table(name).select("k", "v").first() == (1, "a")


def test_schema_evolution_adds_column_and_rejects_clash(spark):
    name = _event_table(spark)
    tables.overwrite_partitions(spark, _rows(spark, [(1, "a", 2024, 1, 1, 0)]), name)
    newer = _rows(spark, [(2, "b", 2024, 1, 1, 1)]).withColumn("ts", F.lit(99).cast("bigint"))
    assert tables.overwrite_partitions(spark, newer, name, merge_schema=True) == ["ts"]
    got = {r["k"]: r["ts"] for r in spark.table(name).collect()}
    assert got == {1: None, 2: 99}
    clash = _rows(spark, [(3, "c", 2024, 1, 1, 2)]).withColumn("ts", F.lit("x"))
    with pytest.raises(TypeError):
        tables.overwrite_partitions(spark, clash, name, merge_schema=True)
    with pytest.raises(ValueError):
        tables.overwrite_partitions(spark, _rows(spark, [(3, "c", 2024, 1, 1, 2)]).withColumn("extra", F.lit(1)), name)


def test_conform_to_table_binds_by_position(spark):
    rows = spark.createDataFrame([(1, 7, 1.8, -2.5, "y"), (None, None, None, None, None)], "_1 bigint, _2 bigint, _3 double, _4 double, _5 string")
    out = tables.conform_to_table(rows, TRIPS_SCHEMA)
    assert out.schema == TRIPS_SCHEMA
    first = out.where("trip_id = 7").select(F.col("trip_distance").cast("double")).first()[0]
    assert first == pytest.approx(1.7999999523162842, abs=0)
    assert out.where("trip_id IS NULL").count() == 1


def test_replace_table_changes_partitioning(spark):
    name = _name("trips")
    trips = spark.createDataFrame([(1, 1, 1.0, 5.0, "Y"), (2, 2, 2.0, 6.0, "N"), (2, 3, 3.0, 7.0, "Y")], TRIPS_SCHEMA)
    tables.replace_table(spark, trips, name)
    assert tables.partition_columns(spark, name) == []
    tables.replace_table(spark, trips.where("store_and_fwd_flag = 'Y'"), name, partition_by=["vendor_id"])
    assert tables.partition_columns(spark, name) == ["vendor_id"]
    assert sorted(r["trip_id"] for r in spark.table(name).collect()) == [1, 3]
    tables.replace_table(spark, spark.table(name).where("trip_id = 3"), name, partition_by=["vendor_id"])
    assert [r["trip_id"] for r in spark.table(name).collect()] == [3]


@pytest.mark.parametrize("partition_by", [[], ["vendor_id"]])
def test_merge_by_key(spark, partition_by):
    name = _name("trips")
    target = spark.createDataFrame(
        [(1, 1, 1.0, 5.0, "N"), (1, 2, 2.0, 6.0, "N"), (1, 2, 2.0, 6.0, "N"), (2, 3, 3.0, 7.0, "Y")], TRIPS_SCHEMA
    )
    tables.replace_table(spark, target, name, partition_by=partition_by)
    source = spark.createDataFrame(
        [(2, 2, 9.0, 9.0, "Y"), (1, 4, 4.0, 4.0, "n"), (None, None, 1.0, 1.0, "N"), (2, 1, 8.0, 8.0, "N")], TRIPS_SCHEMA
    )
    tables.merge_by_key(spark, source, name, key="trip_id")
    got = {r["trip_id"]: (r["vendor_id"], r["fare_amount"]) for r in spark.table(name).collect()}
    assert spark.table(name).count() == 4
    assert got == {1: (2, 8.0), 2: (2, 9.0), 3: (2, 7.0), 4: (1, 4.0)}
    tables.merge_by_key(spark, source, name, key="trip_id")
    assert spark.table(name).count() == 4


def test_provider_detection(spark):
    name = _name("trips")
    tables.ensure_table(spark, name, TRIPS_SCHEMA)
    assert tables.table_provider(spark, name) == "parquet"
    assert not tables.is_table_format("parquet") and tables.is_table_format("iceberg")
    assert tables.table_provider(spark, _name("missing")) is None


def test_merge_moves_rows_out_of_the_null_partition(spark):
    name = _event_table(spark)
    seed = _rows(spark, [(1, "a", None, None, None, None), (2, "b", 2024, 1, 1, 0), (3, "c", 2024, 1, 1, 5)])
    tables.overwrite_partitions(spark, seed, name)
    source = _rows(spark, [(1, "a2", 2024, 1, 1, 0), (3, "c2", 2024, 1, 1, 6)])
    tables.merge_by_key(spark, source, name, key="k")
    got = sorted((r["k"], r["v"], r["hour"]) for r in spark.table(name).collect())
    assert got == [(1, "a2", 0), (2, "b", 0), (3, "c2", 6)]


def test_failed_replacement_keeps_the_table(spark):
    table = "db.kept_after_failure"
    tables.replace_table(spark, spark.range(3), table)
    with pytest.raises(Exception):
        tables.replace_table(spark, spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("id")), table)
    assert spark.table(table).count() == 3
    tables.replace_table(spark, spark.table(table).withColumn("part", F.col("id") % 2), table, partition_by=["part"])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(0, 0), (1, 1), (2, 0)]


def test_replacement_cut_off_between_renames(spark, monkeypatch):
    name = _name("cut_off")
    tables.replace_table(spark, spark.range(5), name)
    plain = type(spark).sql

    def stops(self, statement, *args, **kwargs):
        if "__next` RENAME TO" in statement or "__previous` RENAME TO" in statement:
            raise KeyboardInterrupt
        return plain(self, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stops)
    with pytest.raises(KeyboardInterrupt):
        tables.replace_table(spark, spark.range(7), name)
    monkeypatch.undo()
    assert not spark.catalog.tableExists(name) and tables.read_table(spark, name).count() == 7
    tables.replace_table(spark, tables.read_table(spark, name).where("id > 0"), name)
    assert spark.table(name).count() == 6
