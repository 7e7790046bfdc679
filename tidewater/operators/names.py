"""Repository names as they were at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_hour_start
from tidewater.operators.events import with_event_time


def name_periods(raw: DataFrame) -> DataFrame:
    """Per repository, since when it carried which name: (repository_id as text, names: array of since, name), in order.

    Every row with an event time, a repository id and a name is a sighting; of several names in one
    second the smallest counts. Sightings are thinned out to changes within each hour first, so that a very
    active repository is never sorted whole.
    """
    seen = with_event_time(raw).where("event_time IS NOT NULL AND repo.id IS NOT NULL AND repo.name IS NOT NULL")
    seen = seen.groupBy(F.col("repo.id").alias("id"), F.col("event_time").alias("since")).agg(F.min("repo.name").alias("name"))

    def changes(rows: DataFrame, *group) -> DataFrame:
        before = F.lag("name").over(Window.partitionBy(*group).orderBy("since"))
        return rows.withColumn("before", before).where("before IS NULL OR before != name").drop("before")

    changed = changes(changes(seen, "id", utc_hour_start("since")), "id")
    return changed.groupBy(F.col("id").cast("string").alias("repository_id")).agg(F.sort_array(F.collect_list(F.struct("since", "name"))).alias("names"))


def names_as_of(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Each of ``events`` (event_id, repository_id, repository_name, created_at) with the name its repository carried then.

    ``stale`` tells whether that name is known and not the stored one. A repository has few names, so
    its periods travel as one short array, and events meet them by an equality join.
    """
    then = F.try_element_at(F.filter("names", lambda p: p["since"] <= F.col("created_at")), F.lit(-1))["name"]
    return (
        events.join(periods, "repository_id", "left")
        .withColumn("name_then", then)
        .select("event_id", "repository_id", "repository_name", "name_then", (F.col("name_then").isNotNull() & ~F.col("name_then").eqNullSafe(F.col("repository_name"))).alias("stale"))
    )
