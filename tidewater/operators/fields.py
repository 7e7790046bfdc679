"""Row-for-row projections of raw events: renames, flattening, payload fields, time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import date_parts, epoch_seconds, parse_event_time, time_columns, time_parts
from tidewater.operators.curate import keep_types, project, stringify

_STRUCT_FIELDS = {
    "event_id": "id",
    "repository_id": "repo.id",
    "repository_name": "repo.name",
    "repository_url": "repo.url",
    "user_id": "actor.id",
    "user_name": "actor.login",
    "user_url": "actor.url",
    "user_avatar_url": "actor.avatar_url",
    "org_id": "org.id",
    "org_name": "org.login",
    "org_url": "org.url",
    "org_avatar_url": "org.avatar_url",
}


def project_rename(raw: DataFrame) -> DataFrame:
    """Event id and type under their curated names, unchanged, no filter."""
    return project(raw, {"event_id": "id", "event_type": "type"})


def flatten_structs(raw: DataFrame) -> DataFrame:
    """Repository, account and organisation fields lifted to flat columns; NULL record, NULL fields."""
    return project(raw, _STRUCT_FIELDS)


def payload_extract(raw: DataFrame) -> DataFrame:
    """Push id, distinct commit count and pull-request base language, not gated on type."""
    return project(
        raw,
        {
            "event_id": "id",
            "push_id": "payload.push_id",
            "number_of_commits": "payload.distinct_size",
            "language": "payload.pull_request.base.repo.language",
        },
    )


def cast_ids(raw: DataFrame) -> DataFrame:
    """The four numeric ids as base-ten text, NULLs kept."""
    ids = project(
        raw,
        {"event_id": "id", "repository_id": "repo.id", "user_id": "actor.id", "org_id": "org.id", "push_id": "payload.push_id"},
    )
    return stringify(ids)


def event_filter(raw: DataFrame) -> DataFrame:
    """Ids and types of kept rows only."""
    return project(keep_types(raw), {"event_id": "id", "event_type": "type"})


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Event time text and its strict parse."""
    return raw.select(
        F.col("id").alias("event_id"), F.col("created_at").alias("created_at_text"), parse_event_time("created_at").alias("created_at")
    )


def derive_columns(raw: DataFrame) -> DataFrame:
    """Event id and time with the seven derived calendar and epoch columns."""
    t = raw.select(F.col("id").alias("event_id"), parse_event_time("created_at").alias("created_at"))
    return t.withColumns(time_columns("created_at"))


def event_time_parts(raw: DataFrame) -> DataFrame:
    """Hour, minute and whole second of each raw event's UTC time."""
    t = parse_event_time("created_at")
    return raw.select(F.col("id").alias("event_id"), *[c.alias(n) for n, c in time_parts(t).items()])


def event_epoch_seconds(raw: DataFrame) -> DataFrame:
    """Epoch seconds of each raw event's time."""
    return raw.select(F.col("id").alias("event_id"), epoch_seconds(parse_event_time("created_at")).alias("ts"))


def table_date_parts(table: DataFrame) -> DataFrame:
    """UTC year, month and day computed from a stored timestamp (not the partition columns)."""
    return table.select("event_id", *[c.alias(n) for n, c in date_parts("created_at").items()])


def total_commits(raw: DataFrame) -> DataFrame:
    """Sum of distinct_size over kept rows, every row counted; 0 when there is nothing to add."""
    return keep_types(raw).agg(
        F.coalesce(F.sum("payload.distinct_size"), F.lit(0).cast("bigint")).alias("total_commits")
    )
