"""Report jobs over a lake folder holding ``raw_events``, ``event_table``, ``taxi_trips`` and ``texts``.

Each job takes (spark, root) and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import activity, audit, behaviour, bursts, commit_words, cores, fields, funnel, graph, names, pull_requests, related, text, trips
from tidewater.session import pin_utc
from tidewater.sinks.tables import replace_table
from tidewater.sources.manifest import archive_span_manifest
from tidewater.sources.lake import load


def _raw(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return load(spark, root, "raw_events")


# Row-for-row projections of raw events.
def project_rename(spark: SparkSession, root: str) -> DataFrame:
    return fields.project_rename(_raw(spark, root))


def flatten_structs(spark: SparkSession, root: str) -> DataFrame:
    return fields.flatten_structs(_raw(spark, root))


def payload_extract(spark: SparkSession, root: str) -> DataFrame:
    return fields.payload_extract(_raw(spark, root))


def cast_ids(spark: SparkSession, root: str) -> DataFrame:
    return fields.cast_ids(_raw(spark, root))


def event_filter(spark: SparkSession, root: str) -> DataFrame:
    return fields.event_filter(_raw(spark, root))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return fields.parse_timestamps(_raw(spark, root))


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    return fields.derive_columns(_raw(spark, root))


def time_parts(spark: SparkSession, root: str) -> DataFrame:
    return fields.event_time_parts(_raw(spark, root))


def epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    return fields.event_epoch_seconds(_raw(spark, root))


def global_sum(spark: SparkSession, root: str) -> DataFrame:
    return fields.total_commits(_raw(spark, root))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return fields.table_date_parts(load(spark, root, "event_table"))


# Activity reports.
def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(_raw(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_active_users(_raw(spark, root))


def top_repos_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_repos_daily(_raw(spark, root))


def repo_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.repo_activity_summary(_raw(spark, root))


def commits_by_repo_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.commits_by_repo_day(_raw(spark, root))


def pr_language_share(spark: SparkSession, root: str) -> DataFrame:
    return activity.pr_language_share(_raw(spark, root))


def commits_by_language(spark: SparkSession, root: str) -> DataFrame:
    return activity.commits_by_language(_raw(spark, root))


def account_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.account_retention(_raw(spark, root))


def org_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.org_activity_daily(_raw(spark, root))


def hourly_distinct_repos(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_distinct_repos(_raw(spark, root))


def top_actors(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_actors(_raw(spark, root))


def push_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.push_size_quantiles(_raw(spark, root))


def repo_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return activity.repo_first_seen(_raw(spark, root))


def account_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return activity.account_first_seen(_raw(spark, root))


def repo_name_history(spark: SparkSession, root: str) -> DataFrame:
    return activity.repo_name_history(_raw(spark, root))


def commits_exploded(spark: SparkSession, root: str) -> DataFrame:
    return activity.commits_exploded(_raw(spark, root))


def activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_rollup(_raw(spark, root))


def user_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity_streaks(_raw(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_sessions(_raw(spark, root))


def contributor_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.contributor_funnel(_raw(spark, root))


def related_repos(spark: SparkSession, root: str) -> DataFrame:
    return related.related_repositories(related.star_links(_raw(spark, root)))


# Archive audits.
def table_names_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Which events of the catalog table are stored under a name their repository did not carry at the time."""
    return names.names_as_of(load(spark, root, "event_table"), names.name_periods(_raw(spark, root)))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return audit.dedup_events(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_arrivals(_raw(spark, root))


def event_type_census(spark: SparkSession, root: str) -> DataFrame:
    return audit.event_type_census(_raw(spark, root))


def archive_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.archive_gap_report(_raw(spark, root))


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return audit.partition_inventory(load(spark, root, "event_table"))


def load_reconciliation(spark: SparkSession, root: str, report_table: str = "audit.load_reconciliation") -> DataFrame:
    """Reconcile every archive file and write the report as a catalog table, then read it back."""
    report = audit.load_reconciliation(_raw(spark, root))
    replace_table(spark, report, report_table)
    return spark.table(report_table)


# Graphs and behaviour.
def user_repo_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.repo_components(spark, graph.activity_edges(_raw(spark, root)))


def actor_repo_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.pagerank(spark, graph.activity_edges(_raw(spark, root)))


def collaboration_cores(spark: SparkSession, root: str) -> DataFrame:
    return cores.collaboration_cores(_raw(spark, root))


def bot_actor_detection(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.bot_scores(_raw(spark, root))


def hourly_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.hourly_volume_forecast(_raw(spark, root))


def repo_activity_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.activity_bursts(_raw(spark, root))


def pull_request_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return pull_requests.pull_request_turnaround(_raw(spark, root))


def commit_words_hourly(spark: SparkSession, root: str) -> DataFrame:
    return commit_words.commit_words_hourly(_raw(spark, root))


def hourly_manifest(spark: SparkSession, root: str, base_uri: str = "https://data.gharchive.org") -> DataFrame:
    """Hourly manifest over the span the raw archive's paths cover."""
    return archive_span_manifest(_raw(spark, root), base_uri)


# Texts and trips.
def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return text.split_lines(load(spark, root, "texts"))


def line_vowel_counts(spark: SparkSession, root: str) -> DataFrame:
    return text.line_vowel_counts(load(spark, root, "texts"))


def vowel_count(spark: SparkSession, root: str) -> DataFrame:
    return text.text_vowels(load(spark, root, "texts"))


def corpus_vowel_total(spark: SparkSession, root: str) -> DataFrame:
    return text.corpus_vowel_total(load(spark, root, "texts"))


def trip_fare_stats(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_fare_stats(load(spark, root, "taxi_trips"))
