"""Open-ended reports checked by their purpose on the test tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tidewater.plans import reports


def test_bot_scores_flag_the_automation_account(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scores = reports.bot_actor_detection(spark, root)
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.count() == scores.select("user_id").distinct().count()
    bot = scores.where(F.col("login") == "deploy-relay[bot]").first()
    assert bot is not None and bot["likely_bot"]
    top = scores.orderBy(F.desc("score")).first()
    assert top["login"] == "deploy-relay[bot]"
    assert scores.where("likely_bot").count() < 0.05 * scores.count()


def test_forecast_covers_every_type_and_future_hour(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fc = reports.hourly_volume_forecast(spark, root).collect()
    raw = spark.read.parquet(f"{root}/raw_events.parquet")
    last = max(r["hour_start"] for r in reports.hourly_distinct_repos(spark, root).collect())
    types = {r["type"] for r in raw.where(F.col("type").isin("PushEvent", "ForkEvent", "PublicEvent", "WatchEvent", "PullRequestEvent")).select("type").distinct().collect()}
    assert {r["event_type"] for r in fc} == types
    assert len(fc) == 24 * len(types)
    for r in fc:
        assert r["forecast"] >= 0
        assert r["hour_start"] == last + dt.timedelta(hours=r["step"])
        assert 1 <= r["step"] <= 24
    pushes = sum(r["forecast"] for r in fc if r["event_type"] == "PushEvent")
    watches = sum(r["forecast"] for r in fc if r["event_type"] == "WatchEvent")
    assert pushes > watches
