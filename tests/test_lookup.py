"""The layout for look-ups: nothing is lost, and either key opens few files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidewater.operators.curate import curate_events
from tidewater.plans.lookup_layout import KEYS, curated_lookup_layout
from tidewater.sinks.lookup import file_ranges, look_up


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookups_open_few_files(spark, data_dir, scratch, folder):
    root, path = os.path.join(data_dir, folder), f"{scratch}/events"
    report = curated_lookup_layout(spark, root, path).collect()
    curated = curate_events(spark.read.parquet(f"{root}/raw_events.parquet"))
    stored = spark.read.parquet(path)
    assert stored.columns == curated.columns and rows_of(stored) == rows_of(curated)
    files = stored.select(F.col("_metadata.file_path").alias("file"), *KEYS.values()).distinct().collect()
    total = len({r.file for r in files})
    assert total >= 64 and {r.total_files for r in report} == {total}
    ranges = {r.file: r for r in file_ranges(spark, path).collect()}
    for kind, key in KEYS.items():
        events = {r[key]: r["count"] for r in curated.where(F.col(key).isNotNull()).groupBy(key).count().collect()}
        got = {r.key_id: r for r in report if r.key_kind == kind}
        assert {k: r.events for k, r in got.items()} == events
        for i, r in list(got.items())[::50]:
            assert r.files == sum(x[f"min_{key}"] is not None and x[f"min_{key}"] <= i <= x[f"max_{key}"] for x in ranges.values())
        assert sum(r.files for r in got.values()) / len(got) <= total / 4
        busiest = max(events, key=events.get)
        assert look_up(spark, path, key, busiest).count() == events[busiest]
    assert look_up(spark, path, "user_id", -1).count() == 0
