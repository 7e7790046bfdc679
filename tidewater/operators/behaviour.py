"""Behavioural reports: automation scoring and hourly volume forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import utc_hour_start
from tidewater.operators.events import kept_timed, with_event_time
from tidewater.session import checkpoint_root


def bot_scores(raw: DataFrame) -> DataFrame:
    """Score each account in [0, 1] by how automated its activity looks.

    Signals, each in [0, 1]: a login ending in ``[bot]`` or ``-bot``; a high event rate per active
    hour (saturating at 60 per hour); activity spread over most hours of the day (at least 20 of
    24); and activity concentrated on few repositories relative to its volume, which tells the more the
    more events there are. The score is a weighted mean; ``likely_bot`` marks scores of 0.5 or more. Only aggregates are used, so a
    hot account is reduced inside each task before any shuffle.
    """
    r = with_event_time(raw.where(F.col("actor.id").isNotNull())).select(
        F.col("actor.id").alias("user_id"),
        F.col("actor.login").alias("login"),
        "id",
        F.col("repo.id").alias("repository_id"),
        "event_time",
        utc_hour_start("event_time").alias("hour_start"),
        _hour_of_day(F.col("event_time")).alias("hour_of_day"),
    )
    per = r.groupBy("user_id").agg(
        F.max("login").alias("login"),
        F.countDistinct("id").alias("events"),
        F.countDistinct("hour_start").alias("active_hours"),
        F.countDistinct("hour_of_day").alias("hours_of_day"),
        F.countDistinct("repository_id").alias("repos"),
    )
    login = F.lower(F.coalesce("login", F.lit("")))
    name_signal = F.when(login.endswith("[bot]") | login.endswith("-bot"), 1.0).otherwise(0.0)
    rate = F.col("events") / F.greatest(F.col("active_hours"), F.lit(1))
    rate_signal = F.least(rate / F.lit(60.0), F.lit(1.0))
    spread_signal = F.least(F.col("hours_of_day") / F.lit(20.0), F.lit(1.0))
    focus_signal = F.when(F.col("events") > 0, (F.col("events") - F.col("repos")) / (F.col("events") + F.lit(50))).otherwise(0.0)
    score = (F.lit(0.4) * name_signal + F.lit(0.25) * rate_signal + F.lit(0.2) * spread_signal + F.lit(0.15) * focus_signal)
    return per.select(
        "user_id",
        "login",
        "events",
        "active_hours",
        "repos",
        rate.alias("events_per_active_hour"),
        score.alias("score"),
        (score >= 0.5).alias("likely_bot"),
    )


def _hour_of_day(c):
    return F.pmod(F.floor(F.unix_seconds(c) / F.lit(3600)), F.lit(24)).cast("int")


def hourly_volume_forecast(raw: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Forecast kept events per type for the ``horizon_hours`` after the archive's last hour.

    Seasonal-mean model: the forecast for an hour is the type's mean count at that hour of day
    over the archive's span (hours without events count as 0), scaled by the ratio of the type's
    last-24-hour volume to its mean daily volume. The span bounds are scalar subqueries, and each
    type's aggregate row explodes its own future hours, so the job reads only the archive.
    Columns: hour_start, event_type, forecast, history_hours, step.
    """
    k = kept_timed(raw).select(F.col("type").alias("event_type"), "hour_start", "id")
    # The hourly counts (types x hours, small) feed four consumers; checkpointing them once in
    # the shared folder means the archive is scanned once.
    checkpoint_root(raw.sparkSession)
    counts = k.groupBy("event_type", "hour_start").agg(F.countDistinct("id").alias("n")).checkpoint(eager=True)
    first_hour = counts.select(F.min("hour_start")).scalar()
    last_hour = counts.select(F.max("hour_start")).scalar()
    history_hours = (F.unix_seconds(last_hour) - F.unix_seconds(first_hour)) / F.lit(3600) + F.lit(1)
    # Number of times an hour of day occurs in [first_hour, last_hour].
    offset = F.pmod(F.col("hod") - _hour_of_day(first_hour), F.lit(24))
    occurrences = F.floor((history_hours - offset - F.lit(1)) / F.lit(24)) + F.lit(1)
    profile = (
        counts.groupBy("event_type", _hour_of_day(F.col("hour_start")).alias("hod"))
        .agg(F.sum("n").alias("n"))
        .withColumn("mean", F.col("n") / occurrences)
        .select("event_type", "hod", "mean")
    )
    recent_window = F.col("hour_start") > last_hour - F.expr("INTERVAL 24 HOURS")
    per_type = counts.groupBy("event_type").agg(
        F.sum("n").alias("total"), F.sum(F.when(recent_window, F.col("n")).otherwise(F.lit(0))).alias("recent")
    )
    future = per_type.select(
        "event_type",
        (F.col("recent") / (F.col("total") / (history_hours / F.lit(24)))).alias("level"),
        F.explode(
            F.sequence(
                last_hour + F.expr("INTERVAL 1 HOUR"),
                last_hour + F.expr(f"INTERVAL {int(horizon_hours)} HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start"),
    ).withColumns(
        {
            "hod": _hour_of_day(F.col("hour_start")),
            "step": ((F.unix_seconds("hour_start") - F.unix_seconds(last_hour)) / F.lit(3600)).cast("int"),
        }
    )
    out = future.join(profile, ["event_type", "hod"], "left")
    return out.select(
        "hour_start",
        "event_type",
        (F.coalesce(F.col("mean"), F.lit(0.0)) * F.col("level")).alias("forecast"),
        history_hours.cast("bigint").alias("history_hours"),
        "step",
    )
