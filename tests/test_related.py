"""Related repositories, names as of a time and the funnel, on small made-up events."""

from __future__ import annotations

import collections
import random

import pytest

from tidewater.operators.funnel import contributor_funnel
from tidewater.operators.names import name_periods, names_as_of
from tidewater.operators.related import related_repositories


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pruned_pairs_never_matter(spark, seed):
    """Two accounts star nearly everything, so most pairs share only them."""
    rng = random.Random(seed)
    links = {(r, a) for a in range(40) for r in rng.sample(range(60), rng.choice([1, 2, 5]))}
    links |= {(r, 100 + a) for a in range(2) for r in range(60) if rng.random() < 0.9}
    fans = collections.defaultdict(set)
    for r, a in links:
        fans[r].add(a)
    expected = []
    for r in fans:
        near = [(-len(fans[r] & fans[o]), -len(fans[r] & fans[o]) / len(fans[r] | fans[o]), o) for o in fans if o != r and fans[r] & fans[o]]
        expected += [(r, i, o, -shared, -part) for i, (shared, part, o) in enumerate(sorted(near)[:3], 1)]
    got = related_repositories(spark.createDataFrame(sorted(links), "repository_id long, user_id long"), most=3, block=7)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_pairs_are_counted_where_the_lists_are(spark):
    """An account with 3,000 stars stands for millions of pairs: none of them is a row of the plan."""
    links = spark.range(3000).selectExpr("id AS repository_id", "1L AS user_id").union(spark.range(3000).selectExpr("id AS repository_id", "2 + id % 1500 AS user_id"))
    found = related_repositories(links)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "Join" not in plan.split("FlatMapGroupsInPandas")[0]
    assert [tuple(r)[1:4] for r in found.where("repository_id = 7").orderBy("rank").collect()] == [(1, 1507, 2), *[(i + 2, i, 1) for i in range(7)], (9, 8, 1), (10, 9, 1)]


def event(kind, repo, user, time, name=None, action=None):
    return (kind, f"2024-01-{time}Z", (repo, name), (user,), (action,))


SCHEMA = "type string, created_at string, repo struct<id long, name string>, actor struct<id long>, payload struct<action string>"


def test_funnel_takes_the_best_star(spark):
    rows = [
        event("WatchEvent", 1, 1, "01T00:00:00"), event("WatchEvent", 1, 1, "05T00:00:00"), event("ForkEvent", 1, 1, "09T00:00:00"),
        event("PullRequestEvent", 1, 1, "12T00:00:00", action="opened"),
        event("WatchEvent", 1, 2, "01T00:00:00"), event("ForkEvent", 1, 2, "08T00:00:00"), event("PullRequestEvent", 1, 2, "08T00:00:01", action="opened"),
        event("ForkEvent", 1, 3, "01T00:00:00"), event("WatchEvent", 1, 3, "01T00:00:01"), event("PullRequestEvent", 1, 3, "02T00:00:00", action="opened"),
        event("ForkEvent", 2, 1, "01T00:00:00"),
    ]
    assert [tuple(r) for r in contributor_funnel(spark.createDataFrame(rows + rows, SCHEMA)).collect()] == [(1, 3, 2, 1)]


def test_names_at_the_time(spark):
    sightings = [("01T00:00:00", "old"), ("01T00:10:00", "old"), ("01T05:00:00", "new"), ("01T05:00:00", "newer"), ("01T07:00:00", "old"), ("01T08:00:00", "old")]
    periods = name_periods(spark.createDataFrame([event("Any", 7, None, t, n) for t, n in sightings], SCHEMA))
    assert [n for _, n in periods.first().names] == ["old", "new", "old"]
    stored = [("a", "7", "old", "2023-12-31 00:00:00"), ("b", "7", "old", "2024-01-01 05:00:00"), ("c", "7", "old", "2024-01-02 00:00:00"), ("d", "7", None, "2024-01-02 00:00:00"), ("e", None, "x", None)]
    events = spark.createDataFrame(stored, "event_id string, repository_id string, repository_name string, at string").selectExpr("*", "CAST(at AS timestamp) AS created_at")
    assert {r.event_id: (r.name_then, r.stale) for r in names_as_of(events, periods).collect()} == {
        "a": (None, False), "b": ("new", True), "c": ("old", False), "d": ("old", True), "e": (None, False)
    }
