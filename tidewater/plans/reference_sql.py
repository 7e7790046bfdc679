"""DuckDB SQL stating what each report returns, over the lake tables registered as views.

These are independent restatements used to test the Spark jobs: the same rules written as
plain SQL, with no shared code path. Timestamps come back as naive UTC values.
"""

from __future__ import annotations

# Strict archive time: exactly yyyy-MM-ddTHH:mm:ssZ naming a real date and time, else NULL.
EVENT_TIME = (
    "CASE WHEN length(created_at) = 20 AND regexp_full_match(created_at, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z') "
    "THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END"
)

KEPT = "type IN ('PushEvent', 'ForkEvent', 'PublicEvent', 'WatchEvent', 'PullRequestEvent')"

ARCHIVE_HOUR = (
    "make_timestamp(CAST(regexp_extract(archive_path, 'year=([0-9]+)', 1) AS BIGINT), "
    "CAST(regexp_extract(archive_path, 'month=([0-9]+)', 1) AS BIGINT), "
    "CAST(regexp_extract(archive_path, 'day=([0-9]+)', 1) AS BIGINT), "
    "CAST(regexp_extract(archive_path, 'hour=([0-9]+)', 1) AS BIGINT), 0, 0)"
)

_EV = f"SELECT *, {EVENT_TIME} AS event_time, {ARCHIVE_HOUR} AS archive_hour FROM raw_events"


def _curated(id_type: str, with_ts: bool = True) -> str:
    ts = ", CAST(date_diff('second', TIMESTAMP '1970-01-01', event_time) AS BIGINT) AS ts" if with_ts else ""
    return f"""
SELECT id AS event_id, type AS event_type, event_time AS created_at,
  CAST(repo.id AS {id_type}) AS repository_id, repo.name AS repository_name, repo.url AS repository_url,
  CAST(actor.id AS {id_type}) AS user_id, actor.login AS user_name, actor.url AS user_url, actor.avatar_url AS user_avatar_url,
  CAST(org.id AS {id_type}) AS org_id, org.login AS org_name, org.url AS org_url, org.avatar_url AS org_avatar_url,
  CAST(payload.push_id AS {id_type}) AS push_id, payload.distinct_size AS number_of_commits,
  payload.pull_request.base.repo.language AS language,
  CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
  CAST(day(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour,
  CAST(minute(event_time) AS INTEGER) AS minute, CAST(second(event_time) AS INTEGER) AS second{ts},
  archive_path, archive_hour
FROM ({_EV}) e"""


CURATED_INT_IDS = _curated("BIGINT")
CURATED_TEXT_IDS = _curated("VARCHAR")

_CURATED_COLS = (
    "event_id, event_type, created_at, repository_id, repository_name, repository_url, user_id, user_name, "
    "user_url, user_avatar_url, org_id, org_name, org_url, org_avatar_url, push_id, number_of_commits, language, "
    "year, month, day, hour, minute, second"
)

CURATE_TO_PARQUET_SQL = f"SELECT {_CURATED_COLS}, ts FROM ({CURATED_INT_IDS}) c WHERE {KEPT.replace('type', 'event_type')}"

KEPT_EVENTS_BY_HOUR_SQL = f"""
SELECT year, month, day, hour, event_type, count(*) AS n
FROM ({CURATE_TO_PARQUET_SQL}) c GROUP BY ALL"""

PROJECT_RENAME_SQL = "SELECT id AS event_id, type AS event_type FROM raw_events"

FLATTEN_STRUCTS_SQL = """
SELECT id AS event_id, repo.id AS repository_id, repo.name AS repository_name, repo.url AS repository_url,
  actor.id AS user_id, actor.login AS user_name, actor.url AS user_url, actor.avatar_url AS user_avatar_url,
  org.id AS org_id, org.login AS org_name, org.url AS org_url, org.avatar_url AS org_avatar_url
FROM raw_events"""

PAYLOAD_EXTRACT_SQL = """
SELECT id AS event_id, payload.push_id AS push_id, payload.distinct_size AS number_of_commits,
  payload.pull_request.base.repo.language AS language
FROM raw_events"""

CAST_IDS_SQL = """
SELECT id AS event_id, CAST(repo.id AS VARCHAR) AS repository_id, CAST(actor.id AS VARCHAR) AS user_id,
  CAST(org.id AS VARCHAR) AS org_id, CAST(payload.push_id AS VARCHAR) AS push_id
FROM raw_events"""

EVENT_FILTER_SQL = f"SELECT id AS event_id, type AS event_type FROM raw_events WHERE {KEPT}"

PARSE_TIMESTAMP_SQL = f"SELECT id AS event_id, created_at AS created_at_text, {EVENT_TIME} AS created_at FROM raw_events"

DERIVE_COLUMNS_SQL = f"""
SELECT event_id, created_at, year, month, day, hour, minute, second, ts FROM ({CURATED_INT_IDS}) c"""

TIME_PARTS_SQL = f"SELECT event_id, hour, minute, second FROM ({CURATED_INT_IDS}) c"

EPOCH_SECONDS_SQL = f"SELECT event_id, ts FROM ({CURATED_INT_IDS}) c"

DATE_PARTS_SQL = """
SELECT event_id, CAST(year(timezone('UTC', created_at)) AS INTEGER) AS year,
  CAST(month(timezone('UTC', created_at)) AS INTEGER) AS month,
  CAST(day(timezone('UTC', created_at)) AS INTEGER) AS day
FROM event_table"""

GLOBAL_SUM_SQL = f"SELECT CAST(coalesce(sum(payload.distinct_size), 0) AS BIGINT) AS total_commits FROM raw_events WHERE {KEPT}"

VOWEL_COUNT_SQL = """
SELECT text_id, CAST(length(body) - length(regexp_replace(body, '[aeiouAEIOU]', '', 'g')) AS INTEGER) AS vowels FROM texts"""

CORPUS_VOWEL_TOTAL_SQL = """
SELECT CAST(coalesce(sum(length(body) - length(regexp_replace(body, '[aeiouAEIOU]', '', 'g'))), 0) AS BIGINT) AS vowels FROM texts"""

_LINES = """
WITH parts AS (
  SELECT text_id, regexp_split_to_array(body, '\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x{85}\\x{2028}\\x{2029}]') AS a FROM texts WHERE body IS NOT NULL
), trimmed AS (
  SELECT text_id, CASE WHEN a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM parts
)
SELECT text_id, CAST(i AS INTEGER) AS line_no, a[i] AS line
FROM trimmed, LATERAL (SELECT unnest(generate_series(1, len(a))) AS i) g
WHERE len(a) > 0"""

TEXT_LINES_SQL = _LINES

LINE_VOWEL_COUNTS_SQL = f"""
SELECT text_id, line_no, line, CAST(length(line) - length(regexp_replace(line, '[aeiouAEIOU]', '', 'g')) AS INTEGER) AS vowels
FROM ({_LINES}) l"""

_TRIP_ROWS = """
SELECT _1 AS vendor_id, _2 AS trip_id, CAST(_3 AS FLOAT) AS trip_distance, _4 AS fare_amount, _5 AS store_and_fwd_flag FROM trip_rows"""

TYPED_ROWS_SQL = _TRIP_ROWS
SEED_AND_REPLACE_SQL = _TRIP_ROWS
TABLE_SCAN_SQL = "SELECT vendor_id, trip_id, trip_distance, fare_amount, store_and_fwd_flag FROM taxi_trips"
CREATE_TABLE_SQL = TABLE_SCAN_SQL
REPLACE_TABLE_SQL = TABLE_SCAN_SQL + " WHERE store_and_fwd_flag = 'Y'"

TRIP_FARE_STATS_SQL = """
SELECT vendor_id, count(*) AS trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
  avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM taxi_trips GROUP BY vendor_id"""

_KEPT_TIMED = f"SELECT *, CAST(event_time AS DATE) AS day FROM ({_EV}) e WHERE {KEPT} AND event_time IS NOT NULL"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT day, count(DISTINCT actor.id) AS users, count(DISTINCT id) AS events FROM ({_KEPT_TIMED}) k GROUP BY day"""

TOP_REPOS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, repository_id, events FROM (
  SELECT day, repository_id, events,
    row_number() OVER (PARTITION BY day ORDER BY events DESC, repository_id) AS rank
  FROM (SELECT day, repo.id AS repository_id, count(DISTINCT id) AS events
        FROM ({_KEPT_TIMED}) k WHERE repo.id IS NOT NULL GROUP BY ALL) c
) r WHERE rank <= 10"""

REPO_ACTIVITY_SUMMARY_SQL = f"""
WITH k AS (SELECT repo.id AS repository_id, type, id, actor.id AS user_id, payload.distinct_size AS ds
           FROM raw_events WHERE {KEPT} AND repo.id IS NOT NULL),
per AS (SELECT repository_id, type, id, max(ds) AS ds FROM k GROUP BY ALL),
c AS (SELECT repository_id,
        count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
        count(*) FILTER (WHERE type = 'WatchEvent') AS watches,
        count(*) FILTER (WHERE type = 'ForkEvent') AS forks,
        count(*) FILTER (WHERE type = 'PullRequestEvent') AS pull_requests,
        count(*) FILTER (WHERE type = 'PublicEvent') AS publics,
        CAST(coalesce(sum(coalesce(ds, 0)) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits
      FROM per GROUP BY repository_id),
s AS (SELECT repository_id, count(DISTINCT user_id) AS stargazers FROM k WHERE type = 'WatchEvent' GROUP BY repository_id)
SELECT c.repository_id, pushes, watches, forks, pull_requests, publics, coalesce(stargazers, 0) AS stargazers, commits
FROM c LEFT JOIN s USING (repository_id)"""

COMMITS_BY_REPO_DAY_SQL = f"""
WITH p AS (SELECT repo.id AS repository_id, CAST(event_time AS DATE) AS day, id, max(payload.distinct_size) AS ds
           FROM ({_EV}) e WHERE type = 'PushEvent' AND event_time IS NOT NULL AND repo.id IS NOT NULL GROUP BY ALL)
SELECT repository_id, day, count(*) AS pushes, CAST(sum(coalesce(ds, 0)) AS BIGINT) AS commits FROM p GROUP BY ALL"""

PR_LANGUAGE_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT CAST(event_time AS DATE) AS day, payload.pull_request.base.repo.language AS language, id
           FROM ({_EV}) e WHERE type = 'PullRequestEvent' AND event_time IS NOT NULL),
t AS (SELECT day, count(DISTINCT id) AS total FROM p GROUP BY day)
SELECT p.day, language, count(*) AS prs, count(*) / any_value(total) AS share FROM p JOIN t USING (day) GROUP BY p.day, language"""

COMMITS_BY_LANGUAGE_SQL = f"""
WITH e AS (SELECT *, payload.pull_request.base.repo AS base FROM ({_EV}) v),
named AS (SELECT base.id AS repository_id, base.language AS language FROM e WHERE base.id IS NOT NULL AND base.language IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY base.id ORDER BY event_time DESC NULLS LAST, base.language) = 1),
p AS (SELECT CAST(event_time AS DATE) AS day, language, id, repo.id AS repository, payload.distinct_size AS ds
      FROM e LEFT JOIN named ON named.repository_id = e.repo.id WHERE type = 'PushEvent' AND event_time IS NOT NULL),
per AS (SELECT day, language, id, max(ds) AS ds FROM p GROUP BY ALL),
repos AS (SELECT day, language, count(DISTINCT repository) AS repositories FROM p GROUP BY ALL)
SELECT per.day, per.language, count(*) AS pushes, CAST(sum(coalesce(ds, 0)) AS BIGINT) AS commits, any_value(repositories) AS repositories
FROM per JOIN repos ON per.day = repos.day AND per.language IS NOT DISTINCT FROM repos.language GROUP BY per.day, per.language"""

ACCOUNT_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT actor.id AS user_id, day FROM ({_KEPT_TIMED}) k WHERE actor.id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
c AS (SELECT cohort_day, count(*) AS size FROM f GROUP BY cohort_day)
SELECT f.cohort_day, CAST(d.day - f.cohort_day AS INTEGER) AS day_number, count(*) AS accounts, count(*) / any_value(size) AS share
FROM d JOIN f ON d.user_id = f.user_id JOIN c ON c.cohort_day = f.cohort_day GROUP BY 1, 2"""

ORG_ACTIVITY_DAILY_SQL = f"""
SELECT org.id AS org_id, day, count(DISTINCT id) AS events, count(DISTINCT actor.id) AS users, count(DISTINCT repo.id) AS repos
FROM ({_KEPT_TIMED}) k WHERE org.id IS NOT NULL GROUP BY ALL"""

HOURLY_DISTINCT_REPOS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(DISTINCT repo.id) AS repos, count(DISTINCT actor.id) AS users,
  count(DISTINCT id) AS events
FROM ({_KEPT_TIMED}) k GROUP BY ALL"""

TOP_ACTORS_SQL = f"""
WITH k AS (SELECT * FROM ({_EV}) e WHERE {KEPT}),
total AS (SELECT count(DISTINCT id) AS n FROM k),
per AS (SELECT actor.id AS user_id, count(DISTINCT id) AS events, arg_max(actor.login, archive_hour) AS login
        FROM k WHERE actor.id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
  events / (SELECT n FROM total) AS share, login
FROM per ORDER BY events DESC, user_id LIMIT 20"""

REPO_FIRST_SEEN_SQL = f"""
SELECT repo.id AS repository_id, min(event_time) AS first_at, max(event_time) AS last_at, count(DISTINCT id) AS events
FROM ({_EV}) e WHERE repo.id IS NOT NULL GROUP BY ALL HAVING min(event_time) IS NOT NULL"""

REPO_NAME_HISTORY_SQL = f"""
WITH p AS (SELECT repo.id AS repository_id, repo.name AS repository_name, min(event_time) AS first_at, max(event_time) AS last_at
           FROM ({_EV}) e WHERE event_time IS NOT NULL AND repo.id IS NOT NULL AND repo.name IS NOT NULL GROUP BY ALL),
m AS (SELECT *, count(*) OVER (PARTITION BY repository_id) AS names FROM p)
SELECT repository_id, repository_name, first_at, last_at,
  CAST(row_number() OVER (PARTITION BY repository_id ORDER BY first_at, repository_name) AS INTEGER) AS name_rank
FROM m WHERE names >= 2"""

COMMITS_EXPLODED_SQL = """
WITH one AS (SELECT id, any_value(payload.commits) AS commits FROM raw_events
             WHERE type = 'PushEvent' AND payload.commits IS NOT NULL GROUP BY id)
SELECT id AS event_id, CAST(i - 1 AS INTEGER) AS position, commits[i].sha AS sha, commits[i].message AS message,
  commits[i]."distinct" AS is_distinct, commits[i].author_name AS author_name
FROM one, LATERAL (SELECT unnest(generate_series(1, len(commits))) AS i) g WHERE len(commits) > 0"""

ACTIVITY_ROLLUP_SQL = f"""
WITH d AS (SELECT DISTINCT day, type AS event_type, id FROM ({_KEPT_TIMED}) k)
SELECT day, event_type, CAST(2 - grouping(day) - grouping(event_type) AS INTEGER) AS level, count(*) AS events
FROM d GROUP BY ROLLUP (day, event_type)"""

USER_ACTIVITY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT actor.id AS user_id, day FROM ({_KEPT_TIMED}) k WHERE actor.id IS NOT NULL),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT user_id, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days FROM g GROUP BY user_id, grp"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT actor.id AS user_id, id, event_time FROM ({_KEPT_TIMED}) k WHERE actor.id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(DISTINCT id) AS events
FROM s GROUP BY user_id, session"""

DEDUP_EVENTS_SQL = f"""
SELECT event_id, f.t AS event_type, f.e AS created_at, f.p AS first_archive_path, copies FROM (
  SELECT id AS event_id, count(*) AS copies,
    arg_min({{'t': type, 'e': event_time, 'p': archive_path}}, (archive_hour, event_time IS NULL, event_time, type)) AS f
  FROM ({_EV}) e WHERE {KEPT} GROUP BY id) d"""

LATE_ARRIVALS_SQL = f"""
SELECT id AS event_id, min(date_trunc('hour', event_time)) AS event_hour, archive_hour,
  CAST(date_diff('hour', min(date_trunc('hour', event_time)), archive_hour) AS INTEGER) AS delay_hours
FROM ({_EV}) e WHERE event_time IS NOT NULL AND date_trunc('hour', event_time) < archive_hour GROUP BY id, archive_hour"""

EVENT_TYPE_CENSUS_SQL = f"""
SELECT type, count(*) AS n, count(DISTINCT id) AS distinct_ids, coalesce({KEPT}, false) AS kept FROM raw_events GROUP BY type"""

LOAD_RECONCILIATION_SQL = f"""
WITH e AS (SELECT *, coalesce({KEPT}, false) AS k FROM ({_EV}) e)
SELECT archive_path, count(*) AS raw_rows, count(*) FILTER (WHERE k) AS kept_rows, count(*) FILTER (WHERE NOT k) AS dropped_rows,
  count(*) FILTER (WHERE k AND event_time IS NULL) AS null_time_rows,
  count(*) FILTER (WHERE k AND date_trunc('hour', event_time) < archive_hour) AS late_rows,
  count(*) - count(DISTINCT id) AS duplicate_rows
FROM e GROUP BY archive_path"""

PARTITION_INVENTORY_SQL = """
SELECT year, month, day, hour, count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
  timezone('UTC', min(created_at)) AS first_at, timezone('UTC', max(created_at)) AS last_at
FROM event_table GROUP BY ALL"""

CURATE_WITH_QUARANTINE_SQL = f"""
SELECT id AS event_id, archive_path, created_at AS created_at_text,
  CASE WHEN created_at IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM ({_EV}) e WHERE {KEPT} AND event_time IS NULL"""

PARTITION_SCAN_SQL = """
SELECT id, type, created_at, CAST(regexp_extract(archive_path, 'hour=([0-9]+)', 1) AS INTEGER) AS hour
FROM raw_events WHERE starts_with(archive_path, 'year=2024/month=01/day=02/')"""

PARTITIONED_APPEND_SQL = f"""
WITH c AS (SELECT * FROM ({CURATED_INT_IDS}) c WHERE {KEPT.replace('type', 'event_type')})
SELECT year, month, day, hour,
  2 * count(*) FILTER (WHERE starts_with(archive_path, 'year=2024/month=01/day=01/'))
    + count(*) FILTER (WHERE starts_with(archive_path, 'year=2024/month=01/day=02/')) AS n
FROM c WHERE starts_with(archive_path, 'year=2024/month=01/day=01/') OR starts_with(archive_path, 'year=2024/month=01/day=02/')
GROUP BY ALL"""

CREATE_PARTITIONED_TABLE_SQL = f"""
SELECT year, month, day, hour, count(*) AS n FROM ({CURATED_TEXT_IDS}) c
WHERE {KEPT.replace('type', 'event_type')} AND starts_with(archive_path, 'year=2024/month=01/day=02/') GROUP BY ALL"""

_EVENT_TABLE_TS = (
    f"SELECT {_CURATED_COLS.replace('created_at', 'timezone(' + chr(39) + 'UTC' + chr(39) + ', created_at) AS created_at')}, "
    "CAST(NULL AS BIGINT) AS ts FROM event_table"
)


def _overwrite(batch: str, with_ts: bool = True) -> str:
    ts = ", ts" if with_ts else ""
    return f"""
WITH b AS ({batch}),
touched AS (SELECT DISTINCT year, month, day, hour FROM b)
SELECT {_CURATED_COLS}{ts} FROM b
UNION ALL
SELECT {_CURATED_COLS}{ts} FROM ({_EVENT_TABLE_TS}) t
WHERE NOT EXISTS (SELECT 1 FROM touched p WHERE p.year IS NOT DISTINCT FROM t.year AND p.month IS NOT DISTINCT FROM t.month
                  AND p.day IS NOT DISTINCT FROM t.day AND p.hour IS NOT DISTINCT FROM t.hour)"""


CURATE_TO_TABLE_SQL = _overwrite(f"SELECT * FROM ({CURATED_TEXT_IDS}) c WHERE {KEPT.replace('type', 'event_type')}")

OVERWRITE_PARTITIONS_SQL = _overwrite(f"SELECT * FROM ({CURATED_TEXT_IDS}) c WHERE event_type = 'PushEvent'", with_ts=False)

SCHEMA_EVOLUTION_SQL = f"""
SELECT event_id, year, month, day, hour, ts FROM ({_overwrite(
    f"SELECT * FROM ({CURATED_TEXT_IDS}) c WHERE {KEPT.replace('type', 'event_type')} "
    "AND starts_with(archive_path, 'year=2024/month=01/day=03/')")}) r"""

LAND_AND_CURATE_DAYS_SQL = f"""
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-14 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
paths AS (SELECT hour_start, 'year=' || strftime(hour_start, '%Y') || '/month=' || strftime(hour_start, '%m') || '/day=' || strftime(hour_start, '%d')
            || '/hour=' || CAST(hour(hour_start) AS VARCHAR) || '/' || strftime(hour_start, '%Y-%m-%d') || '-' || CAST(hour(hour_start) AS VARCHAR)
            || '.json.gz' AS raw_path FROM hours),
files AS (SELECT archive_path, count(*) FILTER (WHERE {KEPT}) AS kept_rows FROM raw_events GROUP BY archive_path)
SELECT hour_start, raw_path, CASE WHEN f.archive_path IS NULL THEN 'missing' ELSE 'landed' END AS status,
  coalesce(kept_rows, 0) AS kept_rows
FROM paths LEFT JOIN files f ON f.archive_path = paths.raw_path"""

STREAM_HOURLY_TYPE_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, type AS event_type, count(*) AS n FROM ({_KEPT_TIMED}) k GROUP BY ALL"""

STREAM_DEDUP_EVENTS_SQL = f"""
SELECT id AS event_id, arg_min(type, archive_hour) AS event_type, arg_min(archive_path, archive_hour) AS archive_path
FROM ({_EV}) e GROUP BY id"""

HOURLY_TABLE_LOADS_RESTART_SQL = f"""
WITH b AS (SELECT * FROM ({CURATED_TEXT_IDS}) c WHERE {KEPT.replace('type', 'event_type')}),
last_file AS (SELECT year, month, day, hour, max(archive_hour) AS last_hour FROM b GROUP BY ALL),
winners AS (SELECT b.* FROM b JOIN last_file l ON b.year IS NOT DISTINCT FROM l.year AND b.month IS NOT DISTINCT FROM l.month
            AND b.day IS NOT DISTINCT FROM l.day AND b.hour IS NOT DISTINCT FROM l.hour AND b.archive_hour = l.last_hour)
SELECT {_CURATED_COLS}, ts FROM winners
UNION ALL
SELECT {_CURATED_COLS}, ts FROM ({_EVENT_TABLE_TS}) t
WHERE NOT EXISTS (SELECT 1 FROM last_file p WHERE p.year IS NOT DISTINCT FROM t.year AND p.month IS NOT DISTINCT FROM t.month
                  AND p.day IS NOT DISTINCT FROM t.day AND p.hour IS NOT DISTINCT FROM t.hour)"""

JSON_SCAN_SQL = "SELECT id, type, actor, repo, payload, public, created_at, org, archive_path FROM raw_events"

HOURLY_MANIFEST_SQL = f"""
WITH span AS (SELECT min({ARCHIVE_HOUR}) AS lo, max({ARCHIVE_HOUR}) AS hi FROM raw_events),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span),
paths AS (SELECT hour_start, 'year=' || strftime(hour_start, '%Y') || '/month=' || strftime(hour_start, '%m') || '/day=' || strftime(hour_start, '%d')
            || '/hour=' || CAST(hour(hour_start) AS VARCHAR) || '/' || strftime(hour_start, '%Y-%m-%d') || '-' || CAST(hour(hour_start) AS VARCHAR)
            || '.json.gz' AS raw_path FROM hours)
SELECT hour_start, raw_path, 'https://data.gharchive.org/' || regexp_extract(raw_path, '[^/]+$') AS source_uri FROM paths"""

ACCOUNT_FIRST_SEEN_SQL = f"""
SELECT actor.id AS user_id, min(event_time) AS first_at, max(event_time) AS last_at, count(DISTINCT id) AS events
FROM ({_EV}) e WHERE actor.id IS NOT NULL GROUP BY ALL HAVING min(event_time) IS NOT NULL"""

ARCHIVE_GAP_REPORT_SQL = f"""
WITH files AS (SELECT archive_hour, count(*) AS raw_rows, count(*) FILTER (WHERE coalesce({KEPT}, false)) AS kept_rows
               FROM ({_EV}) e GROUP BY archive_hour),
hours AS (SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR)) AS hour_start FROM files)
SELECT hour_start,
  'year=' || strftime(hour_start, '%Y') || '/month=' || strftime(hour_start, '%m') || '/day=' || strftime(hour_start, '%d')
    || '/hour=' || CAST(hour(hour_start) AS VARCHAR) || '/' || strftime(hour_start, '%Y-%m-%d') || '-' || CAST(hour(hour_start) AS VARCHAR)
    || '.json.gz' AS raw_path,
  coalesce(raw_rows, 0) AS raw_rows, coalesce(kept_rows, 0) AS kept_rows,
  CASE WHEN raw_rows IS NULL THEN 'missing' WHEN kept_rows = 0 THEN 'no_kept_rows' ELSE 'ok' END AS status
FROM hours LEFT JOIN files ON files.archive_hour = hours.hour_start"""

_SAME_PARTITION = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in ("year", "month", "day", "hour"))
_STORED_COLS = _CURATED_COLS.replace("created_at", "timezone('UTC', created_at) AS created_at")

CURATED_TABLE_DIFF_SQL = f"""
WITH fresh AS (SELECT {_CURATED_COLS}, ts, CAST(archive_hour AS DATE) AS load_day
               FROM ({CURATED_TEXT_IDS}) c WHERE {KEPT.replace('type', 'event_type')}),
last_load AS (SELECT year, month, day, hour, max(load_day) AS load_day FROM fresh GROUP BY ALL),
stored AS (SELECT a.* EXCLUDE (load_day) FROM fresh a JOIN last_load b ON a.load_day = b.load_day AND {_SAME_PARTITION}
           UNION ALL
           SELECT {_STORED_COLS}, CAST(NULL AS BIGINT) AS ts FROM event_table a
           WHERE NOT EXISTS (SELECT 1 FROM last_load b WHERE {_SAME_PARTITION})),
sides AS (SELECT *, 1 AS s, 0 AS f FROM stored UNION ALL SELECT * EXCLUDE (load_day), 0 AS s, 1 AS f FROM fresh),
counted AS (SELECT {_CURATED_COLS}, ts, sum(s) AS s, sum(f) AS f FROM sides GROUP BY ALL)
SELECT year, month, day, hour, event_id,
  CASE WHEN sum(s) = 0 THEN 'missing' WHEN sum(f) = 0 THEN 'extra' ELSE 'changed' END AS difference,
  CAST(sum(s) AS BIGINT) AS table_rows, CAST(sum(f) AS BIGINT) AS fresh_rows
FROM counted GROUP BY year, month, day, hour, event_id HAVING bool_or(s <> f)"""

ERASE_BOT_ACCOUNTS_SQL = f"""
WITH marked AS (SELECT CAST(actor.id AS VARCHAR) AS user_id FROM raw_events WHERE actor.login LIKE '%[bot]'
                UNION SELECT user_id FROM event_table WHERE user_name LIKE '%[bot]')
SELECT {_STORED_COLS} FROM event_table e WHERE NOT EXISTS (SELECT 1 FROM marked m WHERE m.user_id = e.user_id)"""


def _current_names(id_path: str, name_path: str) -> str:
    return f"""SELECT {id_path} AS id, {name_path} AS name FROM ({_EV}) e
      WHERE {KEPT} AND {id_path} IS NOT NULL AND {name_path} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {id_path} ORDER BY event_time DESC NULLS LAST, {name_path}) = 1"""


EVENT_STAR_SCHEMA_SQL = f"""
WITH fact AS (SELECT * FROM ({_EV}) e WHERE {KEPT}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY archive_hour, event_time NULLS LAST, type, payload.distinct_size NULLS FIRST,
                             repo.id NULLS FIRST, actor.id NULLS FIRST, org.id NULLS FIRST) = 1)
SELECT fact.id AS event_id, type AS event_type, event_time AS created_at, payload.distinct_size AS number_of_commits,
  repo.id AS repository_id, r.name AS repository_name, actor.id AS user_id, u.name AS user_name, org.id AS org_id, o.name AS org_name
FROM fact LEFT JOIN ({_current_names('repo.id', 'repo.name')}) r ON r.id = fact.repo.id
  LEFT JOIN ({_current_names('actor.id', 'actor.login')}) u ON u.id = fact.actor.id
  LEFT JOIN ({_current_names('org.id', 'org.login')}) o ON o.id = fact.org.id"""

RELATED_REPOS_SQL = """
WITH stars AS (SELECT DISTINCT repo.id AS r, actor.id AS a FROM raw_events WHERE type = 'WatchEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL),
sizes AS (SELECT r, count(*) AS n FROM stars GROUP BY r),
pairs AS (SELECT x.r, y.r AS o, count(*) AS shared FROM stars x JOIN stars y ON x.a = y.a AND x.r <> y.r GROUP BY ALL),
scored AS (SELECT p.r, o, shared, shared / (s.n + t.n - shared) AS similarity FROM pairs p JOIN sizes s ON s.r = p.r JOIN sizes t ON t.r = p.o),
ranked AS (SELECT *, row_number() OVER (PARTITION BY r ORDER BY shared DESC, similarity DESC, o) AS place FROM scored)
SELECT r AS repository_id, CAST(place AS INTEGER) AS rank, o AS related_id, shared, similarity FROM ranked WHERE place <= 10"""

TABLE_NAMES_AS_OF_SQL = f"""
WITH seen AS (SELECT CAST(repo.id AS VARCHAR) AS id, event_time, min(repo.name) AS name FROM ({_EV}) e
              WHERE event_time IS NOT NULL AND repo.id IS NOT NULL AND repo.name IS NOT NULL GROUP BY ALL),
stored AS (SELECT event_id, repository_id, repository_name, timezone('UTC', created_at) AS stored_at, row_number() OVER () AS n FROM event_table),
found AS (SELECT n, arg_max(name, event_time) AS name_then FROM stored JOIN seen ON id = repository_id AND event_time <= stored_at GROUP BY n)
SELECT event_id, repository_id, repository_name, name_then, name_then IS NOT NULL AND name_then IS DISTINCT FROM repository_name AS stale
FROM stored LEFT JOIN found USING (n)"""

CONTRIBUTOR_FUNNEL_SQL = f"""
WITH e AS (SELECT DISTINCT repo.id AS r, actor.id AS a, event_time AS at, type, payload.action AS action FROM ({_EV}) e
           WHERE event_time IS NOT NULL AND repo.id IS NOT NULL AND actor.id IS NOT NULL),
s AS (SELECT * FROM e WHERE type = 'WatchEvent'),
f AS (SELECT s.r, s.a, s.at AS star, e.at AS fork FROM s JOIN e USING (r, a) WHERE e.type = 'ForkEvent' AND e.at BETWEEN s.at AND s.at + INTERVAL 7 DAY),
c AS (SELECT f.r, f.a FROM f JOIN e USING (r, a) WHERE e.type = 'PullRequestEvent' AND action = 'opened' AND e.at BETWEEN fork AND star + INTERVAL 7 DAY)
SELECT r AS repository_id, count(DISTINCT a) AS starred,
  (SELECT count(DISTINCT a) FROM f WHERE f.r = s.r) AS forked, (SELECT count(DISTINCT a) FROM c WHERE c.r = s.r) AS contributed
FROM s GROUP BY r"""

CURATE_WITH_PAYLOAD_SQL = f"""
SELECT id AS event_id, payload.action AS action, payload.ref AS ref, payload.number AS number, payload.pull_request.id AS pull_request_id,
  payload.pull_request.title AS title, payload.pull_request.head.repo.language AS head_language, CAST(len(payload.commits) AS INTEGER) AS listed_commits
FROM raw_events WHERE {KEPT}"""

STREAM_REVIEW_ALERTS_SQL = f"""
WITH e AS (SELECT repo.id AS r, payload.pull_request.number AS n, type, payload.action AS action, event_time FROM ({_EV}) e WHERE event_time IS NOT NULL),
o AS (SELECT r, n, min(event_time) AS opened_at FROM e WHERE type = 'PullRequestEvent' AND action = 'opened' AND r IS NOT NULL AND n IS NOT NULL GROUP BY ALL)
SELECT r AS repository_id, n AS number, opened_at, opened_at + INTERVAL 24 HOUR AS due_at FROM o
WHERE opened_at + INTERVAL 24 HOUR <= (SELECT max(archive_hour) + INTERVAL 1 HOUR FROM ({_EV}) a)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.r = o.r AND e.n = o.n AND event_time BETWEEN opened_at AND opened_at + INTERVAL 24 HOUR
                  AND (type = 'PullRequestReviewEvent' OR (type = 'PullRequestEvent' AND action = 'closed')))"""

PULL_REQUEST_TURNAROUND_SQL = f"""
WITH e AS (SELECT repo.id AS r, payload.pull_request.number AS n, type, payload.action AS action, event_time AS seen FROM ({_EV}) e
           WHERE event_time IS NOT NULL AND repo.id IS NOT NULL AND payload.pull_request.number IS NOT NULL),
o AS (SELECT r, n, min(seen) AS opened_at FROM e WHERE type = 'PullRequestEvent' AND action = 'opened' GROUP BY ALL),
t AS (SELECT r, n, opened_at,
  (SELECT min(seen) FROM e WHERE e.r = o.r AND e.n = o.n AND seen >= opened_at AND type = 'PullRequestReviewEvent') AS first_review_at,
  (SELECT max(seen) FROM e WHERE e.r = o.r AND e.n = o.n AND seen >= opened_at AND type = 'PullRequestEvent' AND action = 'closed') AS c,
  (SELECT max(seen) FROM e WHERE e.r = o.r AND e.n = o.n AND type = 'PullRequestEvent' AND action = 'reopened') AS again FROM o),
u AS (SELECT *, CASE WHEN again IS NULL OR again <= c THEN c END AS closed_at FROM t)
SELECT r AS repository_id, n AS number, opened_at, first_review_at, closed_at,
  date_diff('second', opened_at, first_review_at) AS review_seconds, date_diff('second', opened_at, closed_at) AS close_seconds FROM u"""

# Queries whose SQL is the curated record itself.
COMPACT_PARTITIONS_SQL = CURATE_TO_PARQUET_SQL
STREAM_CURATE_APPEND_SQL = CURATE_TO_PARQUET_SQL


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
