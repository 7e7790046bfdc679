"""Partitions wiped by late rows are restored, and no others are written."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import curation
from tidewater.plans.repair import repair_hour_partitions
from tidewater.schemas import RAW_EVENT_SCHEMA
from tidewater.sinks.tables import overwrite_partitions


def test_late_rows_no_longer_wipe_an_hour(spark):
    times = ["2024-01-05T10:00:01Z", "2024-01-05T10:30:00Z", "2024-01-05T10:30:00Z", "2024-01-05T11:00:00Z", "junk"]

    def rows(ids_and_times):
        made = spark.createDataFrame([(i, "PushEvent", t) for i, t in ids_and_times], "id string, type string, created_at string")
        return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_EVENT_SCHEMA])

    first = rows(zip("abbcd", times))
    late = rows([("e", times[0]), ("f", "2024-01-06T00:00:00Z")])
    table = "lake.repair_test"
    curation.ensure_event_table(spark, table)
    other = curation.curate_batch_for_table(rows([("z", "2023-12-31T05:00:00Z")]))
    for batch in (other, curation.curate_batch_for_table(first), curation.curate_batch_for_table(late)):
        overwrite_partitions(spark, batch, table, merge_schema=True)
    raw = first.unionByName(late)
    assert [tuple(r) for r in repair_hour_partitions(spark, raw, table).collect()] == [(2024, 1, 5, 10, 1, 4)]
    assert sorted(r.event_id for r in spark.table(table).collect()) == sorted("abbcdefz")
    assert repair_hour_partitions(spark, raw, table).count() == 0
