"""How long pull requests wait for a review and for their closing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_seconds
from tidewater.operators.events import with_event_time


def pull_request_turnaround(raw: DataFrame) -> DataFrame:
    """Per opened pull request: its earliest opening, the first review and the last closing since, and the seconds to both.

    A pull request that was reopened after its last closing is not closed. Only extremes are kept, so repeated
    rows change nothing and a pull request with very many reviews is reduced before the shuffle.
    """
    action = F.col("payload.action")
    step = F.when(F.col("type") == "PullRequestReviewEvent", "reviewed").when(action.isin("opened", "closed", "reopened"), action)
    steps = (
        with_event_time(raw.where(F.col("type").isin("PullRequestEvent", "PullRequestReviewEvent")))
        .select(F.col("repo.id").alias("repository_id"), F.col("payload.pull_request.number").alias("number"), F.col("event_time").alias("at"), step.alias("step"))
        .where("repository_id IS NOT NULL AND number IS NOT NULL AND at IS NOT NULL AND step IS NOT NULL")
    )
    opened = steps.where("step = 'opened'").groupBy("repository_id", "number").agg(F.min("at").alias("opened_at"))

    def of(name: str):
        return F.when(F.col("step") == name, F.col("at"))

    since = (
        steps.join(opened, ["repository_id", "number"])
        .where("at >= opened_at")
        .groupBy("repository_id", "number", "opened_at")
        .agg(F.min(of("reviewed")).alias("first_review_at"), F.max(of("closed")).alias("closed_at"), F.max(of("reopened")).alias("reopened_at"))
        .withColumn("closed_at", F.when(F.col("reopened_at").isNull() | (F.col("reopened_at") <= F.col("closed_at")), F.col("closed_at")))
    )
    waits = [(epoch_seconds(end) - epoch_seconds("opened_at")).alias(name) for end, name in (("first_review_at", "review_seconds"), ("closed_at", "close_seconds"))]
    return since.select("repository_id", "number", "opened_at", "first_review_at", "closed_at", *waits)
