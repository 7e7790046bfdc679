"""Curation jobs on a small archive written by the test, covering the archive's odd rows."""

from __future__ import annotations

import gzip
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.plans import curation
from tidewater.schemas import CURATED_COLUMNS
from tidewater.session import conf_override
from tidewater.sources import events as ev


def _event(i, typ, created, org=True, **payload):
    # Made-up events for the test, shaped like archive lines.
    row = {
        "id": str(i),
        "type": typ,
        "created_at": created,
        "repo": {"id": 100 + i % 3, "name": f"owner/r{i % 3}", "url": f"https://example.test/r/{i % 3}"},
        "actor": {"id": 10 + i % 2, "login": f"user{i % 2}", "url": "https://example.test/u", "avatar_url": "https://example.test/a"},
        "payload": payload,
        "public": True,
    }
    if org:
        row["org"] = {"id": 7, "login": "org7", "url": "https://example.test/o", "avatar_url": "https://example.test/oa"}
    return row


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for line in lines:
            fh.write((line if isinstance(line, str) else json.dumps(line)) + "\n")
    return path


@pytest.fixture()
def archive(tmp_path):
    root = str(tmp_path / "raw")
    h0 = _write(
        root,
        "year=2024/month=01/day=02/hour=0/2024-01-02-0.json.gz",
        [
            _event(1, "PushEvent", "2024-01-02T00:00:01Z", push_id=9007199254740993, size=3, distinct_size=2),
            _event(1, "PushEvent", "2024-01-02T00:00:01Z", push_id=9007199254740993, size=3, distinct_size=2),
            _event(2, "WatchEvent", "2024-01-02T00:10:00Z", org=False),
            _event(3, "PullRequestEvent", "2024-01-02T00:20:00Z", pull_request={"base": {"repo": {"language": "Go"}}, "head": {"repo": {"language": "C"}}}),
            _event(4, "IssuesEvent", "2024-01-02T00:30:00Z"),
            _event(5, "pushevent", "2024-01-02T00:30:00Z"),
            _event(6, "PushEvent ", "2024-01-02T00:30:00Z"),
            _event(7, None, "2024-01-02T00:30:00Z"),
            _event(8, "ForkEvent", "2024-01-02T00:40:00.123Z"),
            _event(9, "ForkEvent", None),
            "{broken",
        ],
    )
    h1 = _write(
        root,
        "year=2024/month=01/day=02/hour=1/2024-01-02-1.json.gz",
        [_event(10, "PublicEvent", "2024-01-02T01:00:00Z"), _event(11, "WatchEvent", "2024-01-02T00:59:59Z")],
    )
    return root, h0, h1


def test_curate_to_parquet_rules(spark, archive, scratch):
    root, h0, h1 = archive
    dest = f"{scratch}/curated"
    curation.curate_to_parquet(spark, root, dest)
    df = spark.read.parquet(dest).select(*CURATED_COLUMNS)
    assert df.columns == list(CURATED_COLUMNS)
    ids = sorted(r["event_id"] for r in df.collect())
    assert ids == ["1", "1", "10", "11", "2", "3", "8", "9"]
    one = df.where("event_id = '1'").first()
    assert one["push_id"] == 9007199254740993 and one["number_of_commits"] == 2 and one["ts"] == 1704153601
    assert (one["year"], one["month"], one["day"], one["hour"]) == (2024, 1, 2, 0)
    assert df.where("event_id = '2'").first()["org_id"] is None
    assert df.where("event_id = '3'").first()["language"] == "Go"
    for bad in ("8", "9"):
        r = df.where(F.col("event_id") == bad).first()
        assert r["created_at"] is None and r["year"] is None and r["ts"] is None
    curation.curate_to_parquet(spark, root, dest)
    assert spark.read.parquet(dest).count() == 16


def test_curate_to_table_late_row_replaces_partition(spark, archive):
    root, h0, h1 = archive
    name = f"testdb.events_{uuid.uuid4().hex[:8]}"
    curation.curate_to_table(spark, h0, name)
    assert "ts" in spark.table(name).columns
    assert len(spark.table(name).columns) == 24
    curation.curate_to_table(spark, h1, name)
    hour0 = sorted(r["event_id"] for r in spark.table(name).where("hour = 0").collect())
    assert hour0 == ["11"]
    first = sorted(r["event_id"] for r in spark.table(name).collect())
    curation.curate_to_table(spark, h1, name)
    assert sorted(r["event_id"] for r in spark.table(name).collect()) == first
    t = spark.table(name).where("event_id = '11'").first()
    assert t["user_id"] == "11" and t["repository_id"] == "102"


def test_hourly_loads_resume(spark, archive, scratch):
    root, h0, h1 = archive
    files = [h0, h1]
    straight = f"testdb.events_{uuid.uuid4().hex[:8]}"
    curation.load_files_in_order(spark, files, straight, f"{scratch}/log-a")
    resumed = f"testdb.events_{uuid.uuid4().hex[:8]}"
    assert curation.load_files_in_order(spark, files, resumed, f"{scratch}/log-b", stop_after=1) == 1
    assert curation.load_files_in_order(spark, files, resumed, f"{scratch}/log-b") == 1
    assert curation.load_files_in_order(spark, files, resumed, f"{scratch}/log-b") == 0

    def content(t):
        return sorted(tuple(r) for r in curation.read_curated_table(spark, t).collect())

    assert content(straight) == content(resumed)


def test_quarantine_split(spark, archive, scratch):
    root, h0, h1 = archive
    raw = ev.read_events(spark, root, with_source=True).withColumnRenamed("source_file", "archive_path")
    q = curation.curate_with_quarantine(spark, raw, f"{scratch}/good", f"testdb.q_{uuid.uuid4().hex[:8]}")
    got = {r["event_id"]: r["reason"] for r in q.collect()}
    assert got == {"8": "bad_time", "9": "missing_time"}
    assert spark.read.parquet(f"{scratch}/good").count() == 6


def test_read_period_lists_one_day(spark, archive):
    root, h0, h1 = archive
    day = ev.read_period(spark, root, 2024, 1, 2)
    assert sorted(day.select("hour").distinct().toPandas()["hour"]) == [0, 1]
    hour = ev.read_period(spark, root, 2024, 1, 2, hour=1)
    assert hour.count() == 2


def test_inferred_schema_leaves(spark, archive):
    leaves = dict(ev.inferred_schema_report(spark, archive[0]).collect())
    assert leaves["id"] == "string" and leaves["repo.id"] == "bigint" and leaves["public"] == "boolean"
    assert leaves["payload.pull_request.base.repo.language"] == "string"


def test_session_zone_does_not_move_partitions(spark, archive, scratch):
    root, h0, h1 = archive
    dest = f"{scratch}/ny"
    with conf_override(spark, "spark.sql.session.timeZone", "America/New_York"):
        raw = ev.read_events(spark, root)
        from tidewater.sinks.parquet import append_parquet

        append_parquet(curation.curate_events(raw), dest)
    hours = sorted(r["hour"] for r in spark.read.parquet(dest).where("hour IS NOT NULL").select("hour").distinct().collect())
    assert hours == [0, 1]


def test_curated_folders_are_unpadded(spark, archive, scratch):
    root, h0, h1 = archive
    dest = f"{scratch}/curated"
    curation.curate_to_parquet(spark, h1, dest)
    assert os.path.isdir(os.path.join(dest, "year=2024", "month=1", "day=2", "hour=1"))
    assert os.path.isdir(os.path.join(dest, "year=2024", "month=1", "day=2", "hour=0"))


def test_totals_over_no_rows_are_zero(spark):
    from tidewater.operators.fields import total_commits
    from tidewater.operators.text import corpus_vowel_total
    from tidewater.schemas import RAW_EVENT_SCHEMA

    assert corpus_vowel_total(spark.createDataFrame([], "text_id bigint, body string")).first()["vowels"] == 0
    assert total_commits(spark.createDataFrame([], RAW_EVENT_SCHEMA)).first()["total_commits"] == 0


def test_empty_archive_folder_reads_as_no_rows(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    df = curation.curate_events(ev.read_events(spark, str(empty)))
    assert df.count() == 0
    assert df.columns == list(CURATED_COLUMNS)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curating_a_union_equals_the_union_of_curated_parts(spark, data_dir, seed):
    from tests.conftest import rows_of

    raw = spark.read.parquet(os.path.join(data_dir, "odd", "raw_events.parquet"))
    left, right = raw.randomSplit([0.5, 0.5], seed=seed)
    left, right = left.cache(), right.cache()
    whole = curation.curate_events(left.unionByName(right))
    parts = curation.curate_events(left).unionByName(curation.curate_events(right))
    assert rows_of(whole) == rows_of(parts)
    assert rows_of(whole) == rows_of(curation.curate_events(raw))
    left.unpersist()
    right.unpersist()


def test_neighbouring_loads_end_as_one_by_one(spark, scratch):
    """Made-up files with late rows and rows without a time: each partition holds the rows of the last file that touched it."""
    files, last = [], {}
    for i in range(5):
        rows = [(f"{i}-{hour}", hour) for hour in (i, i - 2, None) if hour is None or hour >= 0]
        lines = [json.dumps({"id": name, "type": "PushEvent", "created_at": None if hour is None else f"2024-01-02T{hour:02d}:00:00Z"}) for name, hour in rows]
        files.append(f"{scratch}/{i}.json")
        with open(files[-1], "w") as out:
            out.write("\n".join(lines))
        last |= {hour: name for name, hour in rows}
    table = f"testdb.events_{uuid.uuid4().hex[:8]}"
    assert curation.load_files_in_order(spark, files, table, f"{scratch}/log", stop_after=4, at_once=3) == 4
    assert curation.load_files_in_order(spark, files, table, f"{scratch}/log", at_once=3) == 1
    assert {r.hour: r.event_id for r in spark.table(table).collect()} == last and spark.table(table).count() == len(last)


def test_only_late_rows_are_shuffled(spark, tmp_path):
    root = str(tmp_path / "raw")
    late = [_event(3, "ForkEvent", "2024-01-02T09:59:59Z"), _event(4, "ForkEvent", None), _event(5, "ForkEvent", "bad")]
    _write(root, "year=2024/month=01/day=02/hour=9/2024-01-02-9.json.gz", [_event(1, "PushEvent", "2024-01-02T09:00:00Z")])
    _write(root, "year=2024/month=01/day=02/hour=10/2024-01-02-10.json.gz", [_event(2, "PushEvent", "2024-01-02T10:00:00Z"), *late])
    _write(root, "elsewhere/2024-01-02-10.json.gz", [_event(6, "PushEvent", "2024-01-02T10:00:00Z")])
    placed = curation.curate_in_place(ev.read_events(spark, root, with_source=True))
    # Spark knows the input file of a row only until the row is shuffled.
    shuffled = {r["event_id"]: not r["file"] for r in placed.select("event_id", F.input_file_name().alias("file")).collect()}
    assert shuffled == {"1": False, "2": False, "3": True, "4": True, "5": True, "6": True}
    curation.curate_to_parquet(spark, root, str(tmp_path / "curated"))
    hours = spark.read.parquet(str(tmp_path / "curated")).select("event_id", "hour").collect()
    assert {r["event_id"]: r["hour"] for r in hours} == {"1": 9, "2": 10, "3": 9, "4": None, "5": None, "6": 10} and len(hours) == 6
