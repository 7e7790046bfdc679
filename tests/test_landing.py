"""Hourly manifests and executor-side landing from a local mirror."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import uuid

import pytest
from pyarrow import fs as pafs

from tidewater.plans.landing import land_and_curate_days
from tidewater.session import checkpoint_root
from tidewater.sources.landing import filesystem_for, land_archives, object_store_options
from tidewater.sources.manifest import hourly_manifest


def test_manifest_range_and_paths(spark):
    m = hourly_manifest(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1), base_uri="https://example.test")
    rows = m.orderBy("hour_start").collect()
    assert len(rows) == 72
    assert rows[0]["raw_path"] == "year=2024/month=02/day=28/hour=0/2024-02-28-0.json.gz"
    assert rows[29]["raw_path"] == "year=2024/month=02/day=29/hour=5/2024-02-29-5.json.gz"
    assert rows[-1]["source_uri"] == "https://example.test/2024-03-01-23.json.gz"
    assert hourly_manifest(spark, dt.date(2024, 3, 2), dt.date(2024, 3, 1)).count() == 0
    assert hourly_manifest(spark, dt.date(2024, 1, 2)).count() == 24


def test_land_copies_bytes_and_reports_missing(spark, tmp_path):
    mirror = tmp_path / "mirror"
    manifest = hourly_manifest(spark, dt.date(2024, 1, 2), base_uri=str(mirror), mirror_layout="partitioned")
    expected = {}
    for r in manifest.collect():
        if r["hour_start"].hour == 5:
            continue
        payload = os.urandom(1000 + r["hour_start"].hour)
        p = mirror / r["raw_path"]
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(payload)
        expected[r["raw_path"]] = payload
    zone = str(tmp_path / "zone")
    for attempt in range(2):
        status = land_archives(spark, manifest, zone, str(tmp_path / f"status{attempt}"))
        rows = {r["raw_path"]: (r["status"], r["bytes"]) for r in status.collect()}
        assert len(rows) == 24
        failed = [k for k, v in rows.items() if v[0] == "failed"]
        assert failed == ["year=2024/month=01/day=02/hour=5/2024-01-02-5.json.gz"] and rows[failed[0]][1] == 0
        for rel, payload in expected.items():
            assert rows[rel] == ("landed", len(payload))
            assert (tmp_path / "zone" / rel).read_bytes() == payload
    leftovers = [f for _, _, files in os.walk(zone) for f in files if f.startswith(".landing-")]
    assert leftovers == []


def test_curating_landed_hours_keeps_no_copy_of_the_rows(spark, tmp_path):
    """Made-up events: the counts per file are right, and the checkpoint folder holds them alone."""
    hour = tmp_path / "mirror/year=2024/month=01/day=02/hour=3"
    hour.mkdir(parents=True)
    lines = [json.dumps({"id": str(i), "type": "PushEvent" if i % 4 else "IssuesEvent", "created_at": "2024-01-02T03:00:00Z", "repo": {"id": i, "name": f"owner{i}/repository{i}"}}) for i in range(20_000)]
    (hour / "2024-01-02-3.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    def stored():
        root = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    before, table = stored(), f"testdb.landed_{uuid.uuid4().hex[:8]}"
    day = dt.date(2024, 1, 2)
    report = land_and_curate_days(spark, day, day, str(tmp_path / "mirror"), str(tmp_path / "zone"), table, str(tmp_path / "status"))
    assert {(r.hour_start.hour, r.kept_rows) for r in report.where("status = 'landed'").collect()} == {(3, 15_000)}
    assert report.where("status = 'missing' AND kept_rows = 0").count() == 23 and spark.table(table).count() == 15_000
    assert stored() - before < 100_000


def test_object_store_settings_reach_the_client(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Made-up settings; nothing is contacted.
    settings = {"fs.s3a.endpoint": "http://store.test:9000", "fs.s3a.path.style.access": "true", "fs.s3a.access.key": "reader", "fs.s3a.secret.key": "made-up"}
    before = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        options = object_store_options(spark)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    region = {"region": options["region"]} if "region" in options else {}
    assert options == {"endpoint_override": "store.test:9000", "scheme": "http", "access_key": "reader", "secret_key": "made-up"} | region
    store, path = filesystem_for("s3a://lake/raw/events", options | {"region": "us-east-1"})
    assert isinstance(store, pafs.S3FileSystem) and path == "lake/raw/events"


def test_unknown_destination_is_refused_before_any_transfer(spark, tmp_path):
    manifest = hourly_manifest(spark, dt.date(2024, 1, 2), base_uri=str(tmp_path))
    with pytest.raises(ValueError):
        land_archives(spark, manifest, "nowhere://lake/raw", str(tmp_path / "status"))
    assert not (tmp_path / "status").exists()
