"""Schemas and column mappings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The five event types the curated data carries; matching is exact (case and spaces matter).
KEPT_EVENT_TYPES = ("PushEvent", "ForkEvent", "PublicEvent", "WatchEvent", "PullRequestEvent")

# Archive time format: a literal T and Z, whole seconds, no offset.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

PARTITION_KEYS = ("year", "month", "day", "hour")

_ACTOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)
_REPO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
_ORG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)
_COMMIT = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("distinct", T.BooleanType()),
        T.StructField("author_name", T.StringType()),
    ]
)
_PR_SIDE = T.StructType(
    [
        T.StructField("ref", T.StringType()),
        T.StructField(
            "repo",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
    ]
)
_PULL_REQUEST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("base", _PR_SIDE),
        T.StructField("head", _PR_SIDE),
    ]
)
_PAYLOAD = T.StructType(
    [
        T.StructField("push_id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("distinct_size", T.LongType()),
        T.StructField("ref", T.StringType()),
        T.StructField("commits", T.ArrayType(_COMMIT)),
        T.StructField("action", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("pull_request", _PULL_REQUEST),
    ]
)

# Full nested record of one archive line, as the public event archive writes it.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor", _ACTOR),
        T.StructField("repo", _REPO),
        T.StructField("payload", _PAYLOAD),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("org", _ORG),
    ]
)

# Only the fields curation reads. Reading JSON with this schema skips converting the rest of the
# payload (commit lists, pull-request titles), which is most of each line.
CURATION_READ_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("repo", _REPO),
        T.StructField("actor", T.StructType([f for f in _ACTOR.fields if f.name != "display_login"])),
        T.StructField("org", _ORG),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("push_id", T.LongType()),
                    T.StructField("distinct_size", T.LongType()),
                    T.StructField(
                        "pull_request",
                        T.StructType(
                            [
                                T.StructField(
                                    "base",
                                    T.StructType(
                                        [
                                            T.StructField(
                                                "repo",
                                                T.StructType([T.StructField("language", T.StringType())]),
                                            )
                                        ]
                                    ),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Curated column name -> dotted path in the raw record, in curated order.
CURATED_FIELD_PATHS = {
    "event_id": "id",
    "event_type": "type",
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
    "push_id": "payload.push_id",
    "number_of_commits": "payload.distinct_size",
    "language": "payload.pull_request.base.repo.language",
}

ID_COLUMNS = ("repository_id", "user_id", "org_id", "push_id")

DERIVED_TIME_COLUMNS = ("year", "month", "day", "hour", "minute", "second", "ts")

# Curated record column order: 17 projected, 6 calendar parts, then epoch seconds.
CURATED_COLUMNS = (
    "event_id",
    "event_type",
    "created_at",
    "repository_id",
    "repository_name",
    "repository_url",
    "user_id",
    "user_name",
    "user_url",
    "user_avatar_url",
    "org_id",
    "org_name",
    "org_url",
    "org_avatar_url",
    "push_id",
    "number_of_commits",
    "language",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "ts",
)


def curated_schema(id_type: T.DataType = T.LongType(), with_ts: bool = True) -> T.StructType:
    """The flat curated record; ids are bigint for Parquet datasets and string for the catalog table."""
    fields = []
    for name in CURATED_COLUMNS:
        if name == "ts" and not with_ts:
            continue
        if name == "created_at":
            dtype: T.DataType = T.TimestampType()
        elif name in ID_COLUMNS:
            dtype = id_type
        elif name in ("number_of_commits", "ts"):
            dtype = T.LongType()
        elif name in DERIVED_TIME_COLUMNS:
            dtype = T.IntegerType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


# The trips table.
TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
    ]
)
