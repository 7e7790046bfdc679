"""Report jobs against their DuckDB restatements, on the smallest tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql, duck
from tidewater.plans import reference_sql as ref
from tidewater.plans import reports, star_schema, trips

JOBS = {
    "project_rename": (reports.project_rename, ref.PROJECT_RENAME_SQL),
    "flatten_structs": (reports.flatten_structs, ref.FLATTEN_STRUCTS_SQL),
    "payload_extract": (reports.payload_extract, ref.PAYLOAD_EXTRACT_SQL),
    "cast_ids": (reports.cast_ids, ref.CAST_IDS_SQL),
    "event_filter": (reports.event_filter, ref.EVENT_FILTER_SQL),
    "parse_timestamp": (reports.parse_timestamp, ref.PARSE_TIMESTAMP_SQL),
    "derive_columns": (reports.derive_columns, ref.DERIVE_COLUMNS_SQL),
    "time_parts": (reports.time_parts, ref.TIME_PARTS_SQL),
    "epoch_seconds": (reports.epoch_seconds, ref.EPOCH_SECONDS_SQL),
    "date_parts": (reports.date_parts, ref.DATE_PARTS_SQL),
    "global_sum": (reports.global_sum, ref.GLOBAL_SUM_SQL),
    "vowel_count": (reports.vowel_count, ref.VOWEL_COUNT_SQL),
    "corpus_vowel_total": (reports.corpus_vowel_total, ref.CORPUS_VOWEL_TOTAL_SQL),
    "text_lines": (reports.text_lines, ref.TEXT_LINES_SQL),
    "line_vowel_counts": (reports.line_vowel_counts, ref.LINE_VOWEL_COUNTS_SQL),
    "trip_fare_stats": (reports.trip_fare_stats, ref.TRIP_FARE_STATS_SQL),
    "daily_active_users": (reports.daily_active_users, ref.DAILY_ACTIVE_USERS_SQL),
    "top_repos_daily": (reports.top_repos_daily, ref.TOP_REPOS_DAILY_SQL),
    "repo_activity_summary": (reports.repo_activity_summary, ref.REPO_ACTIVITY_SUMMARY_SQL),
    "commits_by_repo_day": (reports.commits_by_repo_day, ref.COMMITS_BY_REPO_DAY_SQL),
    "pr_language_share": (reports.pr_language_share, ref.PR_LANGUAGE_SHARE_SQL),
    "commits_by_language": (reports.commits_by_language, ref.COMMITS_BY_LANGUAGE_SQL),
    "account_retention": (reports.account_retention, ref.ACCOUNT_RETENTION_SQL),
    "org_activity_daily": (reports.org_activity_daily, ref.ORG_ACTIVITY_DAILY_SQL),
    "hourly_distinct_repos": (reports.hourly_distinct_repos, ref.HOURLY_DISTINCT_REPOS_SQL),
    "top_actors": (reports.top_actors, ref.TOP_ACTORS_SQL),
    "repo_first_seen": (reports.repo_first_seen, ref.REPO_FIRST_SEEN_SQL),
    "repo_name_history": (reports.repo_name_history, ref.REPO_NAME_HISTORY_SQL),
    "commits_exploded": (reports.commits_exploded, ref.COMMITS_EXPLODED_SQL),
    "activity_rollup": (reports.activity_rollup, ref.ACTIVITY_ROLLUP_SQL),
    "user_activity_streaks": (reports.user_activity_streaks, ref.USER_ACTIVITY_STREAKS_SQL),
    "user_sessions": (reports.user_sessions, ref.USER_SESSIONS_SQL),
    "dedup_events": (reports.dedup_events, ref.DEDUP_EVENTS_SQL),
    "late_arrivals": (reports.late_arrivals, ref.LATE_ARRIVALS_SQL),
    "event_type_census": (reports.event_type_census, ref.EVENT_TYPE_CENSUS_SQL),
    "partition_inventory": (reports.partition_inventory, ref.PARTITION_INVENTORY_SQL),
    "load_reconciliation": (reports.load_reconciliation, ref.LOAD_RECONCILIATION_SQL),
    "hourly_manifest": (reports.hourly_manifest, ref.HOURLY_MANIFEST_SQL),
    "archive_gap_report": (reports.archive_gap_report, ref.ARCHIVE_GAP_REPORT_SQL),
    "account_first_seen": (reports.account_first_seen, ref.ACCOUNT_FIRST_SEEN_SQL),
    "event_star_schema": (star_schema.event_star_schema, ref.EVENT_STAR_SCHEMA_SQL),
    "related_repos": (reports.related_repos, ref.RELATED_REPOS_SQL),
    "table_names_as_of": (reports.table_names_as_of, ref.TABLE_NAMES_AS_OF_SQL),
    "contributor_funnel": (reports.contributor_funnel, ref.CONTRIBUTOR_FUNNEL_SQL),
    "pull_request_turnaround": (reports.pull_request_turnaround, ref.PULL_REQUEST_TURNAROUND_SQL),
    "typed_rows": (trips.typed_rows, ref.TYPED_ROWS_SQL),
    "table_scan": (trips.table_scan, ref.TABLE_SCAN_SQL),
    "create_table": (trips.create_table, ref.CREATE_TABLE_SQL),
    "replace_table": (trips.replace_table_job, ref.REPLACE_TABLE_SQL),
    "seed_and_replace": (trips.seed_and_replace, ref.SEED_AND_REPLACE_SQL),
}

# Both folders: the smallest scale and the copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def cons(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, data_dir, cons, folder, name):
    job, sql = JOBS[name]
    df = job(spark, os.path.join(data_dir, folder))
    assert_matches_sql(df, cons[folder], sql)


def test_approx_users_within_bound(spark, data_dir, cons):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["day"]: r["approx_users"] for r in reports.approx_daily_active_users(spark, folder).collect()}
    exact = dict(duck(folder).execute(ref.DAILY_ACTIVE_USERS_SQL).fetchall() and [
        (d, u) for d, u, _ in duck(folder).execute(ref.DAILY_ACTIVE_USERS_SQL).fetchall()
    ])
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_push_quantiles_within_rank_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duck(folder)
    values = {}
    sql = f"""
        SELECT CAST(event_time AS DATE) AS day, id, max(payload.distinct_size) AS v
        FROM (SELECT *, {ref.EVENT_TIME} AS event_time FROM raw_events) e
        WHERE type = 'PushEvent' AND payload.distinct_size IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    for day, _, v in con.execute(sql).fetchall():
        values.setdefault(day, []).append(v)
    for r in reports.push_size_quantiles(spark, folder).collect():
        vals = sorted(values[r["day"]])
        n = len(vals)
        assert r["pushes"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, got
            assert min(abs(k - target) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.01 * n + 1
