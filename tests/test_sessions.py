"""Session stitching across time buckets, checked against a brute-force sessionizer."""

from __future__ import annotations

import datetime as dt
import random

from tidewater.operators.activity import user_sessions
from tidewater.schemas import RAW_EVENT_SCHEMA

BASE = dt.datetime(2024, 1, 5, 22, 0, 0)


def _raw(spark, events):
    rows = []
    for i, (user, eid, t) in enumerate(events):
        stamp = t.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((eid, "PushEvent", (user, f"u{user}", None, None, None), (1, "o/r", None), None, True, stamp, None))
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def _brute(events, gap=1800):
    triples = sorted(set(events), key=lambda e: (e[0], e[2], e[1]))
    out = {}
    by_user = {}
    for u, eid, t in triples:
        by_user.setdefault(u, []).append((t, eid))
    for u, items in by_user.items():
        items.sort()
        start = prev = items[0][0]
        ids = {items[0][1]}
        for t, eid in items[1:]:
            if (t - prev).total_seconds() > gap:
                out[(u, start)] = (prev, len(ids))
                start, ids = t, set()
            ids.add(eid)
            prev = t
        out[(u, start)] = (prev, len(ids))
    return out


def test_sessions_match_brute_force(spark):
    # Made-up activity: account 1 is hot (a third of all events, one long session over many
    # buckets and across midnight); others have gaps of exactly 30 and 31 minutes.
    events = [(1, f"h{i}", BASE + dt.timedelta(minutes=7 * i)) for i in range(60)]
    events += [(2, "a", BASE), (2, "b", BASE + dt.timedelta(minutes=30)), (2, "c", BASE + dt.timedelta(minutes=61))]
    events += [(3, "x", BASE + dt.timedelta(minutes=9)), (3, "x", BASE + dt.timedelta(minutes=25)), (3, "x", BASE + dt.timedelta(minutes=25))]
    rng = random.Random(7)
    for i in range(60):
        u = 4 + i % 5
        events.append((u, f"r{i}", BASE + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))))
    expected = _brute(events)
    got = {
        (r["user_id"], r["session_start"]): (r["session_end"], r["events"])
        for r in user_sessions(_raw(spark, events)).collect()
    }
    assert got == expected
    assert len([k for k in got if k[0] == 1]) == 1
    assert got[(2, BASE)] == (BASE + dt.timedelta(minutes=30), 2)
    assert got[(3, BASE + dt.timedelta(minutes=9))] == (BASE + dt.timedelta(minutes=25), 1)
