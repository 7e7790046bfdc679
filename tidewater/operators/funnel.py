"""From a star to a fork to a pull request: how many accounts go how far, per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_seconds
from tidewater.operators.events import with_event_time


def contributor_funnel(raw: DataFrame, within_seconds: int = 7 * 86400) -> DataFrame:
    """Per repository with a star: accounts that starred it, then forked it, then opened a pull request, in this order and time.

    Of an account's stars before a fork the latest leaves the most time, and of its pull requests after the
    fork the earliest takes the least, so each fork needs only these two.
    """
    step = F.when(F.col("type") == "WatchEvent", "star").when(F.col("type") == "ForkEvent", "fork")
    step = step.when((F.col("type") == "PullRequestEvent") & (F.col("payload.action") == "opened"), "pull")
    rows = with_event_time(raw.where(F.col("type").isin("WatchEvent", "ForkEvent", "PullRequestEvent")))
    steps = (
        rows.select(F.col("repo.id").alias("repository_id"), F.col("actor.id").alias("user_id"), epoch_seconds("event_time").alias("at"), step.alias("step"))
        .where("repository_id IS NOT NULL AND user_id IS NOT NULL AND at IS NOT NULL AND step IS NOT NULL")
        .distinct()
    )
    by_time = Window.partitionBy("repository_id", "user_id").orderBy("at")
    star = F.max(F.when(F.col("step") == "star", F.col("at"))).over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    pull = F.min(F.when(F.col("step") == "pull", F.col("at"))).over(by_time.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    is_fork = F.col("step") == "fork"
    reached = {
        "starred": F.col("step") == "star",
        "forked": is_fork & (F.col("at") - F.col("star") <= within_seconds),
        "contributed": is_fork & (F.col("pull") - F.col("star") <= within_seconds),
    }
    accounts = steps.withColumns({"star": star, "pull": pull}).groupBy("repository_id", "user_id").agg(*[F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in reached.items()])
    return accounts.where("starred").groupBy("repository_id").agg(*[F.count_if(F.col(n)).alias(n) for n in reached])
