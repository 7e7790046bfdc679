"""Curated events as a star schema: a fact table of ids, and one table of current names per kind of id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.curate import kept
from tidewater.operators.events import with_archive_hour, with_event_time
from tidewater.session import pin_utc, scratch_path
from tidewater.sources.lake import load

# Kind of id -> where the raw record holds the id and its name.
NAMED_IDS = {"repository": ("repo.id", "repo.name"), "user": ("actor.id", "actor.login"), "org": ("org.id", "org.login")}


def write_star_schema(raw: DataFrame, root: str) -> None:
    """Write ``events``, ``repository``, ``user`` and ``org`` as Parquet datasets under ``root``.

    ``events`` has one row per kept event id, from the copy in the earliest hour's file. The others have
    one row per id with its latest name: names seen without an event time count as oldest, ties take the
    smallest text, and an id that never had a name keeps NULL.
    """
    events = with_archive_hour(with_event_time(raw.where(kept())))
    fact = F.struct(
        F.col("type").alias("event_type"),
        F.col("event_time").alias("created_at"),
        F.col("payload.distinct_size").alias("number_of_commits"),
        *[F.col(id_path).alias(f"{kind}_id") for kind, (id_path, _) in NAMED_IDS.items()],
    )
    first = F.min_by(fact, F.struct("archive_hour", F.col("event_time").isNull(), "event_time", fact))
    events.groupBy(F.col("id").alias("event_id")).agg(first.alias("fact")).select("event_id", "fact.*").write.parquet(f"{root}/events")
    for kind, (id_path, name_path) in NAMED_IDS.items():
        age = -F.coalesce(F.unix_seconds("event_time"), F.lit(-(1 << 62)))
        newest = F.min(F.when(F.col(name_path).isNotNull(), F.struct(age.alias("age"), F.col(name_path).alias("name"))))
        (
            events.where(F.col(id_path).isNotNull())
            .groupBy(F.col(id_path).alias(f"{kind}_id"))
            .agg(newest["name"].alias(f"{kind}_name"))
            .write.parquet(f"{root}/{kind}")
        )


def read_named_events(spark: SparkSession, root: str) -> DataFrame:
    """The facts under ``root`` with the current name of each id."""
    events = spark.read.parquet(f"{root}/events")
    for kind in NAMED_IDS:
        events = events.join(spark.read.parquet(f"{root}/{kind}"), f"{kind}_id", "left")
    named = [f"{kind}_{part}" for kind in NAMED_IDS for part in ("id", "name")]
    return events.select("event_id", "event_type", "created_at", "number_of_commits", *named)


def event_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Split the raw events of ``root`` into the star schema and read them back with current names."""
    pin_utc(spark)
    star = scratch_path(spark, "star")
    write_star_schema(load(spark, root, "raw_events"), star)
    return read_named_events(spark, star)
