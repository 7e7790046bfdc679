"""Frequent words in commit messages, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import utc_hour_start
from tidewater.operators.events import with_event_time


def commit_words_hourly(raw: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """(hour_start, word, n, total_words): words that make up at least ``share`` of an hour's commit messages.

    Each task keeps a frequent-items sketch of ``tracked`` words an hour, and only sketches are shuffled and merged, so
    no table of all words exists. ``n`` exceeds the true count by at most 3.5 / ``tracked`` of the hour's words.
    Words are listed from 95 % of ``share`` on; at the defaults, none below 0.9 % appears. Pushes count once per id.
    """
    pushes = with_event_time(raw.where("type = 'PushEvent' AND payload.commits IS NOT NULL")).where("event_time IS NOT NULL")
    pushes = pushes.select("id", utc_hour_start("event_time").alias("hour_start"), F.col("payload.commits.message").alias("messages")).dropDuplicates(["id"])
    words = pushes.select("hour_start", F.explode("messages").alias("message")).select("hour_start", F.explode(F.split("message", "[ \t\r\n]+")).alias("word")).where("word != ''")
    most = int(1 / share) * 2
    hourly = words.groupBy("hour_start").agg(F.count(F.lit(1)).alias("total_words"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    listed = hourly.select("hour_start", "total_words", F.explode("top").alias("x")).where(F.col("x.count") >= 0.95 * share * F.col("total_words"))
    return listed.select("hour_start", F.col("x.item").alias("word"), F.col("x.count").alias("n"), "total_words")
