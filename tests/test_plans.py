"""Physical plans: pruning, pushdown, partial limits and no Python in the row path."""

from __future__ import annotations

import os

from tidewater.operators.curate import curate_events
from tidewater.plans import reports
from tidewater.sources.events import read_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_fields(spark, data_dir):
    plan = _plan(reports.daily_active_users(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<id:string,type:string,actor:struct<id:bigint>,created_at:string>" in plan
    assert "PushedFilters: [In(type" in plan


def test_top_repos_limits_before_shuffle(spark, data_dir):
    plan = _plan(reports.top_repos_daily(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_curation_runs_without_python(spark, tmp_path):
    path = tmp_path / "x.json"
    path.write_text('{"id": "1", "type": "PushEvent", "created_at": "2024-01-01T00:00:00Z"}\n')
    plan = _plan(curate_events(read_events(spark, str(path))))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [In(type" in plan


def _exchanges_fed_by_partial_aggregates(plan: str) -> bool:
    """Every hash exchange in the plan sits directly on a partial (map-side) aggregate."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            child = next((x for x in lines[i + 1 :] if x.strip()), "")
            if "HashAggregate" not in child and "ObjectHashAggregate" not in child and "SortAggregate" not in child:
                return False
    return True


def test_hot_key_reports_combine_before_shuffles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (
        reports.daily_active_users,
        reports.org_activity_daily,
        reports.hourly_distinct_repos,
        reports.dedup_events,
        reports.event_type_census,
        reports.commits_by_repo_day,
        reports.push_size_quantiles,
    ):
        assert _exchanges_fed_by_partial_aggregates(_plan(job(spark, root))), job.__name__


def test_sessions_shuffle_events_once(spark, data_dir):
    df = reports.user_sessions(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    assert "ReusedExchange" in _plan(df)
