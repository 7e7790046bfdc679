"""Graph jobs against brute-force versions on small graphs built by the test."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.operators.graph import connected_components, pagerank, repo_components

EDGES = [(1, 10), (1, 11), (2, 11), (3, 12), (4, 13), (4, 14), (5, 14), (5, 15), (6, 16), (6, 16), (7, 10)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "user_id bigint, repository_id bigint").distinct()


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, r in pairs:
        a, b = find(("u", u)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for _, r in pairs:
        groups.setdefault(find(("r", r)), set()).add(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g}


def test_components_match_union_find(spark):
    got = {r["repository_id"]: (r["component"], r["size"]) for r in repo_components(spark, _edges(spark, EDGES)).collect()}
    assert got == _union_find(EDGES)


def test_pagerank_matches_power_iteration(spark):
    pairs = sorted(set(EDGES))
    nodes = sorted({("user", u) for u, _ in pairs} | {("repository", r) for _, r in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for u, r in pairs:
        adj[idx[("user", u)], idx[("repository", r)]] = 1
        adj[idx[("repository", r)], idx[("user", u)]] = 1
    deg = adj.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        rank = 0.15 / n + 0.85 * adj.T @ (rank / deg)
    got = {(r["node_kind"], r["node_id"]): r["rank"] for r in pagerank(spark, _edges(spark, pairs)).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for node, i in idx.items():
        assert got[node] == pytest.approx(rank[i], rel=1e-4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_graph_jobs_on_archive_tables(spark, data_dir, folder):
    import os

    from tests.conftest import duck
    from tidewater.plans import reports

    root = os.path.join(data_dir, folder)
    pairs = duck(root).execute(
        "SELECT DISTINCT actor.id, repo.id FROM raw_events WHERE type IN "
        "('PushEvent', 'ForkEvent', 'PublicEvent', 'WatchEvent', 'PullRequestEvent') "
        "AND actor.id IS NOT NULL AND repo.id IS NOT NULL"
    ).fetchall()
    got = {r["repository_id"]: (r["component"], r["size"]) for r in reports.user_repo_components(spark, root).collect()}
    assert got == _union_find(pairs)

    nodes = sorted({("user", u) for u, _ in pairs} | {("repository", r) for _, r in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[("user", u)] for u, r in pairs] + [idx[("repository", r)] for u, r in pairs])
    dst = np.array([idx[("repository", r)] for u, r in pairs] + [idx[("user", u)] for u, r in pairs])
    deg = np.bincount(src, minlength=n).astype(float)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        rank = 0.15 / n + 0.85 * np.bincount(dst, weights=rank[src] / deg[src], minlength=n)
    ranks = {(r["node_kind"], r["node_id"]): r["rank"] for r in reports.actor_repo_pagerank(spark, root).collect()}
    assert set(ranks) == set(nodes)
    worst = max(abs(ranks[node] - rank[i]) / rank[i] for node, i in idx.items())
    assert worst < 1e-4


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(500, 501), (600, 600)], "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert found == {i: 0 for i in range(151)} | {500: 500, 501: 500, 600: 600}
