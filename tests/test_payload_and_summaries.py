"""Payloads kept whole through curation, and account summaries that merge, on small made-up archives."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from tidewater.plans import active_accounts, curation


def write_hour(folder, hour, payloads):
    os.makedirs(f"{folder}/hour={hour}")
    with open(f"{folder}/hour={hour}/events.json", "w") as f:
        for i, payload in enumerate(payloads):
            f.write(json.dumps({"id": f"{hour}-{i}", "type": "PushEvent", "created_at": f"2024-01-01T{hour:02}:00:00Z", "payload": payload}) + "\n")


def test_fields_of_a_later_file_are_kept(spark, scratch):
    big = 2**62 + 1
    write_hour(f"{scratch}/raw", 1, [{"push_id": big, "commits": []}, None, {"ref": "a\r\nb ", "number": big}])
    curation.curate_with_payload(spark, f"{scratch}/raw/hour=1", f"{scratch}/out")
    write_hour(f"{scratch}/raw", 2, [{"brand_new": {"deep": [1, "x"]}, "commits": [{}, {}], "push_id": 7}])
    curation.curate_with_payload(spark, f"{scratch}/raw/hour=2", f"{scratch}/out")
    stored = spark.read.parquet(f"{scratch}/out")
    details = {r.event_id: r for r in curation.payload_details(stored).collect()}
    assert [details[f"{i}"].listed_commits for i in ("1-0", "1-1", "1-2", "2-0")] == [0, None, None, 2]
    assert (details["1-2"].ref, details["1-2"].number) == ("a\r\nb ", big)
    assert {r.event_id: r.push_id for r in stored.collect()} == {"1-0": big, "1-1": None, "1-2": None, "2-0": 7}
    assert stored.where("event_id = '2-0'").select(F.variant_get("payload", "$.brand_new.deep[1]", "string")).first()[0] == "x"
    assert "brand_new" in curation.payload_schemas(stored).first().payload_schema


def test_summaries_take_late_and_repeated_files(spark):
    table = f"testdb.summaries_{uuid.uuid4().hex[:8]}"
    days = [dt.date(2024, 1, d) for d in (1, 2, 8, 31)]
    rows = [("PushEvent", f"{day}T0{h}:00:00Z", (1000 * i + 100 * h + n,)) for i, day in enumerate(days) for h in range(3) for n in range(150)]
    rows += [("PushEvent", "no time", (1,)), ("PushEvent", "2024-01-01T00:00:00Z", (None,)), ("OtherEvent", "2024-01-05T00:00:00Z", (1,))]
    raw = spark.createDataFrame(rows, "type string, created_at string, actor struct<id long>")
    late = F.col("created_at").contains("T01")
    for part in (raw.where(~late), raw.where(late), raw.where(late)):
        active_accounts.update_summaries(spark, part, table)
    assert spark.table(table).count() == 12
    exact = {day: [len({a[0] for _, t, a in rows if a[0] and t[4:5] == "-" and t[-1] == "Z" and 0 <= (day - dt.date.fromisoformat(t[:10])).days < n and _ == "PushEvent"}) for n in (1, 7, 30)] for day in days}
    got = {r.day: list(r)[1:] for r in active_accounts.rolling_active_accounts(spark, table).collect()}
    assert set(got) == set(exact)
    assert all(abs(g - e) <= 0.05 * e for day in days for g, e in zip(got[day], exact[day]))
