"""Core numbers against plain peeling, on made-up graphs."""

from __future__ import annotations

import collections
import random

import pytest

from tidewater.operators.cores import collaboration_cores, core_numbers


def peel(links):
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    core, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        core[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_match_peeling(spark, seed):
    rng = random.Random(seed)
    links = {(rng.randrange(30), 100 + rng.randrange(30)) for _ in range(150)} | {(i, 200 + i) for i in range(15)} | {(i + 1, 200 + i) for i in range(15)}
    links |= {(99, 100 + i) for i in range(30)}
    got = core_numbers(spark.createDataFrame(sorted(links), "a long, b long"))
    assert dict(map(tuple, got.collect())) == peel(links)


def test_nodes_without_partner_have_core_zero(spark):
    rows = [("PushEvent", (1,), (1,)), ("PushEvent", (1,), (1,)), ("ForkEvent", (2,), None), ("PushEvent", None, (3,)), ("OtherEvent", (4,), (4,))]
    raw = spark.createDataFrame(rows, "type string, actor struct<id long>, repo struct<id long>")
    assert sorted(map(tuple, collaboration_cores(raw).collect())) == [("repository", 1, 1), ("repository", 3, 0), ("user", 1, 1), ("user", 2, 0)]


def test_a_round_moves_only_numbers(spark, monkeypatch):
    """The links are placed once; each round then has a single shuffle."""
    plans, links = [], spark.createDataFrame([(a, b) for a in range(9) for b in range(100, 109 + a)], "a long, b long")
    checkpoint = type(links).checkpoint

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(type(links), "checkpoint", noted)
    core_numbers(links)
    assert plans[-1].count("Exchange") == 1
