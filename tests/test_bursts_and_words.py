"""Activity bursts and frequent commit words against plain restatements."""

from __future__ import annotations

import collections
import itertools
import math
import os

import numpy as np
import pytest

from tests.conftest import duck
from tidewater.operators.bursts import activity_bursts, busier, steady_stretches
from tidewater.plans import reference_sql as ref
from tidewater.plans import reports
from tidewater.sources.lake import load


def cheapest(series: list[int], penalty: float) -> list[tuple[int, int, int]]:
    """All ways to cut a series, tried one by one."""

    def pieces(cuts):
        edges = [0, *cuts, len(series)]
        return [(a, b - a, sum(series[a:b])) for a, b in zip(edges, edges[1:])]

    def cost(cuts):
        return round(penalty * len(cuts) + sum(2 * s * math.log(n / s) for _, n, s in pieces(cuts) if s), 8)

    every = (c for k in range(len(series)) for c in itertools.combinations(range(1, len(series)), k))
    return pieces(min(every, key=lambda c: (cost(c), len(c), c)))


@pytest.mark.parametrize("penalty", [1.0, 4.0, 20.0])
def test_stretches_are_the_cheapest(penalty):
    rng = np.random.default_rng(7)
    fixed = [[0] * 9, [5], [0, 0, 9, 0, 0], [9, 0, 0, 0, 9], [3] * 8, [0, 40, 40, 0, 0, 40, 40, 0]]
    for series in fixed + [rng.poisson(rng.choice([0.2, 3, 30], 10)).tolist() for _ in range(40)]:
        hours = np.flatnonzero(series)
        assert steady_stretches(hours, np.array(series)[hours], len(series), penalty) == cheapest(series, penalty), series


def test_busier_than_both_sides():
    assert busier([(0, 5, 9)]) == []
    assert busier([(0, 2, 8), (2, 2, 2), (4, 1, 3), (5, 1, 3)]) == [(0, 2, 8)]
    assert busier([(0, 2, 2), (2, 2, 8), (4, 4, 2)]) == [(2, 2, 8)]


@pytest.mark.parametrize("penalty", [2.0, 8.0])
def test_reported_bursts(spark, data_dir, penalty):
    """Every repository's series, cut without dropping quiet or even ones. Small tables need cheap cuts to show bursts."""
    folder = os.path.join(data_dir, "sf0.01")
    con = duck(folder)
    first, length = con.execute(f"SELECT min(h), date_diff('hour', min(h), max(h)) + 1 FROM (SELECT {ref.ARCHIVE_HOUR} AS h FROM raw_events)").fetchone()
    counts = collections.defaultdict(dict)
    sql = f"SELECT repo.id, date_diff('hour', TIMESTAMP '{first}', date_trunc('hour', {ref.EVENT_TIME})) AS h, count(DISTINCT id) FROM raw_events WHERE {ref.KEPT} AND repo.id IS NOT NULL GROUP BY ALL"
    for repo, hour, n in con.execute(sql).fetchall():
        if hour is not None and 0 <= hour < length:
            counts[repo][hour] = n
    expected = set()
    for repo, found in counts.items():
        hours = np.array(sorted(found))
        expected |= {(repo, *b) for b in busier(steady_stretches(hours, np.array([found[h] for h in hours]), length, penalty))}
    rows = activity_bursts(load(spark, folder, "raw_events"), penalty).collect()
    got = {(r.repository_id, int((r.burst_start - first).total_seconds() // 3600), r.hours, r.events) for r in rows}
    assert got == expected and len(rows) == len(got) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_commit_words(spark, data_dir, folder):
    con = duck(os.path.join(data_dir, folder))
    counts = collections.defaultdict(collections.Counter)
    sql = f"""SELECT date_trunc('hour', any_value({ref.EVENT_TIME})), any_value(payload.commits) FROM raw_events
              WHERE type = 'PushEvent' AND payload.commits IS NOT NULL AND {ref.EVENT_TIME} IS NOT NULL GROUP BY id"""
    for hour, commits in con.execute(sql).fetchall():
        for c in commits:
            for word in (c["message"] or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" "):
                if word:
                    counts[hour][word] += 1
    listed = collections.defaultdict(set)
    for r in reports.commit_words_hourly(spark, os.path.join(data_dir, folder)).collect():
        total = sum(counts[r.hour_start].values())
        true = counts[r.hour_start][r.word]
        assert r.total_words == total and abs(r.n - true) <= 0.001 * total and true >= 0.009 * total
        assert r.word not in listed[r.hour_start]
        listed[r.hour_start].add(r.word)
    for hour, words in counts.items():
        assert {w for w, n in words.items() if n >= 0.01 * sum(words.values())} <= listed[hour]
