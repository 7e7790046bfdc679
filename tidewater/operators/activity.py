"""Activity reports over raw events: accounts, repositories, organisations, time.

Every report counts distinct event ids, so a repeated delivery of an event never counts twice.
Aggregations are keyed by (group, value) first and partially aggregated before each shuffle,
which keeps hot keys (a very active automation account or repository) from overloading a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day
from tidewater.operators.curate import kept
from tidewater.operators.events import kept_events, kept_timed, with_archive_hour, with_event_time


def daily_active_users(raw: DataFrame) -> DataFrame:
    """Per UTC day: distinct accounts and distinct events among kept rows with an event time."""
    k = kept_timed(raw).select("day", F.col("actor.id").alias("user_id"), "id")
    return k.groupBy("day").agg(F.countDistinct("user_id").alias("users"), F.countDistinct("id").alias("events"))


def approx_daily_active_users(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct accounts.

    Each task keeps one fixed-size sketch per day, so memory and shuffle stay constant however
    many rows or repeats a day has. ``relative_sd`` 0.01 keeps the error well inside 5%.
    """
    k = kept_timed(raw).select("day", F.col("actor.id").alias("user_id"))
    return k.groupBy("day").agg(F.approx_count_distinct("user_id", relative_sd).alias("approx_users"))


def top_repos_daily(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with the most distinct events each day (ties by smaller id).

    The rank filter becomes a partial per-task limit before the shuffle, so only ``k`` rows per
    day and task travel to the final ranking.
    """
    c = (
        kept_timed(raw)
        .where(F.col("repo.id").isNotNull())
        .select("day", F.col("repo.id").alias("repository_id"), "id")
        .groupBy("day", "repository_id")
        .agg(F.countDistinct("id").alias("events"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("events"), F.asc("repository_id"))
    return c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("day", "rank", "repository_id", "events")


def repo_activity_summary(raw: DataFrame) -> DataFrame:
    """Per repository: distinct pushes, watches, forks, pull requests, publics, stargazers, commits.

    Commits add each distinct push's largest distinct_size among its copies, NULL as 0.
    """
    # Each row gives its event and, for a watch, its account, so one scan and one shuffle count both.
    event = F.struct(F.col("type").alias("kind"), F.col("id").alias("value"), F.col("payload.distinct_size").alias("distinct_size"))
    account = F.struct(F.lit("stargazer").alias("kind"), F.col("actor.id").cast("string").alias("value"), F.lit(None).cast("bigint").alias("distinct_size"))
    watcher = F.when((F.col("type") == "WatchEvent") & F.col("actor.id").isNotNull(), account)
    counted = (
        raw.where(kept() & F.col("repo.id").isNotNull())
        .select(F.col("repo.id").alias("repository_id"), F.explode(F.array_compact(F.array(event, watcher))).alias("x"))
        .groupBy("repository_id", "x.kind", "x.value")
        .agg(F.max("x.distinct_size").alias("distinct_size"))
    )

    def n(kind: str):
        return F.count(F.when(F.col("kind") == kind, F.lit(1)))

    return counted.groupBy("repository_id").agg(
        n("PushEvent").alias("pushes"),
        n("WatchEvent").alias("watches"),
        n("ForkEvent").alias("forks"),
        n("PullRequestEvent").alias("pull_requests"),
        n("PublicEvent").alias("publics"),
        n("stargazer").alias("stargazers"),
        F.coalesce(
            F.sum(F.when(F.col("kind") == "PushEvent", F.coalesce(F.col("distinct_size"), F.lit(0)))), F.lit(0).cast("bigint")
        ).alias("commits"),
    )


def commits_by_repo_day(raw: DataFrame) -> DataFrame:
    """Distinct pushes and their distinct commits per repository and UTC day."""
    p = (
        with_event_time(raw.where((F.col("type") == "PushEvent") & F.col("repo.id").isNotNull()))
        .where(F.col("event_time").isNotNull())
        .select(
            F.col("repo.id").alias("repository_id"),
            utc_day("event_time").alias("day"),
            "id",
            F.col("payload.distinct_size").alias("distinct_size"),
        )
    )
    per_push = p.groupBy("repository_id", "day", "id").agg(F.max("distinct_size").alias("distinct_size"))
    return per_push.groupBy("repository_id", "day").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.coalesce(F.sum(F.coalesce("distinct_size", F.lit(0))), F.lit(0).cast("bigint")).alias("commits"),
    )


def pr_language_share(raw: DataFrame) -> DataFrame:
    """Share of a day's distinct pull-request events per base-repository language (NULL a group)."""
    prs = (
        with_event_time(raw.where(F.col("type") == "PullRequestEvent"))
        .where(F.col("event_time").isNotNull())
        .select(utc_day("event_time").alias("day"), F.col("payload.pull_request.base.repo.language").alias("language"), "id")
    )
    # The roll-up counts languages and whole days in one pass; the window then spans one day's few languages.
    counts = prs.rollup("day", "language").agg(F.countDistinct("id").alias("prs"), F.grouping_id().alias("level"))
    day_prs = F.max(F.when(F.col("level") == 1, F.col("prs"))).over(Window.partitionBy("day"))
    shares = counts.where(F.col("level") < 2).withColumn("share", F.col("prs") / day_prs)
    return shares.where(F.col("level") == 0).select("day", "language", "prs", "share")


def commits_by_language(raw: DataFrame) -> DataFrame:
    """Distinct pushes, their commits and repositories per UTC day and language (NULL a group).

    Pushes carry no language, so a repository has the one its latest pull-request record names.
    """
    base = F.col("payload.pull_request.base.repo")
    age = -F.coalesce(F.unix_seconds("event_time"), F.lit(-(1 << 62)))
    languages = (
        with_event_time(raw.where(base["id"].isNotNull() & base["language"].isNotNull()))
        .groupBy(base["id"].alias("repository_id"))
        .agg(F.min(F.struct(age.alias("age"), base["language"].alias("language")))["language"].alias("language"))
    )
    pushes = with_event_time(raw.where(F.col("type") == "PushEvent")).where(F.col("event_time").isNotNull()).select(
        utc_day("event_time").alias("day"), F.col("repo.id").alias("repository_id"), "id", F.col("payload.distinct_size").alias("distinct_size")
    )
    push = F.struct(F.lit("push").alias("kind"), F.col("id").alias("value"), F.col("distinct_size"))
    repository = F.struct(F.lit("repository").alias("kind"), F.col("repository_id").cast("string").alias("value"), F.lit(None).cast("bigint").alias("distinct_size"))
    counted = (
        pushes.join(languages, "repository_id", "left")
        .select("day", "language", F.explode(F.array_compact(F.array(push, F.when(F.col("repository_id").isNotNull(), repository)))).alias("x"))
        .groupBy("day", "language", "x.kind", "x.value")
        .agg(F.max("x.distinct_size").alias("distinct_size"))
    )
    return counted.groupBy("day", "language").agg(
        F.count(F.when(F.col("kind") == "push", 1)).alias("pushes"),
        F.coalesce(F.sum("distinct_size"), F.lit(0).cast("bigint")).alias("commits"),
        F.count(F.when(F.col("kind") == "repository", 1)).alias("repositories"),
    )


def account_retention(raw: DataFrame) -> DataFrame:
    """Per day of first activity, how many of its accounts are active again, by days since then."""
    active = kept_timed(raw).where(F.col("actor.id").isNotNull()).select(F.col("actor.id").alias("user_id"), "day").distinct()
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("accounts"))
    size = F.max("accounts").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("accounts") / size)


def org_activity_daily(raw: DataFrame) -> DataFrame:
    """Per organisation and UTC day: distinct events, active accounts and repositories."""
    k = (
        kept_timed(raw.where(F.col("org.id").isNotNull()))
        .select(F.col("org.id").alias("org_id"), "day", "id", F.col("actor.id").alias("user_id"), F.col("repo.id").alias("repository_id"))
    )
    return k.groupBy("org_id", "day").agg(
        F.countDistinct("id").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("repository_id").alias("repos"),
    )


def hourly_distinct_repos(raw: DataFrame) -> DataFrame:
    """Per UTC hour: distinct repositories, accounts and events among kept rows."""
    k = kept_timed(raw).select("hour_start", F.col("repo.id").alias("r"), F.col("actor.id").alias("u"), "id")
    return k.groupBy("hour_start").agg(
        F.countDistinct("r").alias("repos"), F.countDistinct("u").alias("users"), F.countDistinct("id").alias("events")
    )


def top_actors(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most distinct kept events, with their share of all of them.

    The login is the one on the account's latest-filed row. The global top-k is a per-task
    top-k merged once (no single-partition sort of all accounts); the total is a scalar subquery.
    """
    kept_rows = raw.where(kept())
    total = kept_rows.select(F.countDistinct("id")).scalar()
    per = (
        with_archive_hour(kept_rows.where(F.col("actor.id").isNotNull()))
        .select(F.col("actor.id").alias("user_id"), "id", F.col("actor.login").alias("login"), "archive_hour")
        .groupBy("user_id")
        .agg(F.countDistinct("id").alias("events"), F.max_by("login", "archive_hour").alias("login"))
    )
    top = per.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "user_id",
        "events",
        (F.col("events") / total).alias("share"),
        "login",
    )


def push_size_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: pushes and approximate p50, p90, p99 of distinct commits per push.

    Uses Spark's mergeable quantile sketch; rank error is at most 1/``accuracy`` of the count.
    """
    p = (
        with_event_time(raw.where((F.col("type") == "PushEvent") & F.col("payload.distinct_size").isNotNull()))
        .where(F.col("event_time").isNotNull())
        .select(utc_day("event_time").alias("day"), "id", F.col("payload.distinct_size").alias("v"))
    )
    per_push = p.groupBy("day", "id").agg(F.max("v").alias("v"))
    q = per_push.groupBy("day").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "day",
        "pushes",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def repo_first_seen(raw: DataFrame) -> DataFrame:
    """First and last event time of each repository over all rows, with its distinct events.

    Repositories whose rows all lack a valid time are left out.
    """
    r = with_event_time(raw.where(F.col("repo.id").isNotNull())).select(F.col("repo.id").alias("repository_id"), "id", "event_time")
    out = r.groupBy("repository_id").agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"), F.countDistinct("id").alias("events")
    )
    return out.where(F.col("first_at").isNotNull())


def account_first_seen(raw: DataFrame) -> DataFrame:
    """First and last event time of each account over all rows and types, with distinct events.

    Accounts whose rows all lack a valid time are left out.
    """
    r = with_event_time(raw.where(F.col("actor.id").isNotNull())).select(F.col("actor.id").alias("user_id"), "id", "event_time")
    out = r.groupBy("user_id").agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"), F.countDistinct("id").alias("events")
    )
    return out.where(F.col("first_at").isNotNull())


def repo_name_history(raw: DataFrame) -> DataFrame:
    """Every name of repositories seen under two or more names, ranked by when each appeared."""
    r = (
        with_event_time(raw.where(F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull()))
        .where(F.col("event_time").isNotNull())
        .select(F.col("repo.id").alias("repository_id"), F.col("repo.name").alias("repository_name"), "event_time")
    )
    pairs = r.groupBy("repository_id", "repository_name").agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )
    per_repo = Window.partitionBy("repository_id")
    ranked = Window.partitionBy("repository_id").orderBy("first_at", "repository_name")
    return (
        pairs.withColumn("names", F.count(F.lit(1)).over(per_repo))
        .where(F.col("names") >= 2)
        .withColumn("name_rank", F.row_number().over(ranked))
        .drop("names")
    )


def commits_exploded(raw: DataFrame) -> DataFrame:
    """One row per commit listed in push payloads, one copy per event id, in list order."""
    p = raw.where((F.col("type") == "PushEvent") & F.col("payload.commits").isNotNull()).select(
        "id", F.col("payload.commits").alias("commits")
    )
    one = p.dropDuplicates(["id"])
    ex = one.select(F.col("id").alias("event_id"), F.posexplode("commits").alias("position", "c"))
    return ex.select(
        "event_id",
        "position",
        F.col("c.sha").alias("sha"),
        F.col("c.message").alias("message"),
        F.col("c.distinct").alias("is_distinct"),
        F.col("c.author_name").alias("author_name"),
    )


def activity_rollup(raw: DataFrame) -> DataFrame:
    """Distinct events by day and type, with day subtotals (level 1) and a grand total (level 0)."""
    k = kept_timed(raw).select("day", F.col("type").alias("event_type"), "id").distinct()
    r = k.rollup("day", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        (F.lit(2) - F.grouping("day") - F.grouping("event_type")).cast("int").alias("level"),
    )
    return r.select("day", "event_type", "level", "events")


def user_activity_streaks(raw: DataFrame) -> DataFrame:
    """Maximal runs of consecutive UTC days on which an account had kept activity.

    Days are deduplicated per account first, so the window holds at most one row per active day.
    """
    d = kept_timed(raw).where(F.col("actor.id").isNotNull()).select(F.col("actor.id").alias("user_id"), "day").distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    g = d.withColumn("grp", F.date_sub("day", F.row_number().over(w)))
    return g.groupBy("user_id", "grp").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("grp")


def user_sessions(raw: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Split each account's events into sessions broken by more than ``gap_seconds`` of silence.

    Sessionizing a whole account in one window would put a hot account's entire history in one
    task. Instead sessions are first found inside short time buckets (partitioned by account and
    bucket), then the much smaller list of bucket-local sessions is stitched per account, and
    each event is mapped to its stitched session by an equi-join.
    """
    ev = (
        kept_timed(raw)
        .where(F.col("actor.id").isNotNull())
        .select(F.col("actor.id").alias("user_id"), "id", F.unix_seconds("event_time").alias("s"))
        .distinct()
        .withColumn("bucket", F.floor(F.col("s") / F.lit(bucket_seconds)))
        .where(F.col("bucket").isNotNull())
    )
    w1 = Window.partitionBy("user_id", "bucket").orderBy("s")
    local = ev.withColumn(
        "starts", F.coalesce((F.col("s") - F.lag("s").over(w1)) > gap_seconds, F.lit(True)).cast("int")
    ).withColumn("local", F.sum("starts").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Each span also carries max(id), and the tagged rows keep only spans where it is not NULL
    # (true of every span: each holds at least one event). This keeps ``id`` in both branches;
    # with the bucket filter above (which the join would otherwise infer for one branch only),
    # their plans below the (user, bucket) shuffle are identical and Spark reuses that exchange:
    # the events are scanned, deduplicated and shuffled once.
    spans = local.groupBy("user_id", "bucket", "local").agg(
        F.min("s").alias("ls"), F.max("s").alias("le"), F.max("id").alias("last_id")
    )
    w2 = Window.partitionBy("user_id").orderBy("ls")
    stitched = spans.withColumn(
        "starts", F.coalesce((F.col("ls") - F.lag("le").over(w2)) > gap_seconds, F.lit(True)).cast("int")
    ).withColumn("session", F.sum("starts").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    mapping = stitched.select("user_id", "bucket", "local", "session", "last_id")
    tagged = local.join(mapping, ["user_id", "bucket", "local"]).where(F.col("last_id").isNotNull())
    out = tagged.groupBy("user_id", "session").agg(
        F.min("s").alias("start_s"), F.max("s").alias("end_s"), F.countDistinct("id").alias("events")
    )
    return out.select(
        "user_id",
        F.timestamp_seconds("start_s").alias("session_start"),
        F.timestamp_seconds("end_s").alias("session_end"),
        "events",
    )
