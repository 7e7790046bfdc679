"""Stretches of hours in which a repository was clearly busier than just before and after."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import archive_hour, epoch_seconds
from tidewater.operators.events import kept_timed
from tidewater.session import ship_package


def steady_stretches(hours: np.ndarray, counts: np.ndarray, length: int, penalty: float) -> list[tuple[int, int, int]]:
    """Cut a series of ``length`` hours into stretches of steady activity: (first hour, hours, events) of each.

    ``hours`` are the hours with events, ascending, and ``counts`` their events. A stretch of L hours with S
    events costs 2 S ln(L / S), each cut costs ``penalty``, and the total is smallest; of equal totals the
    fewest and then the earliest cuts are taken. The best cuts have an hour with events on one side, so
    quiet hours cost no time. Ends that a later cut always beats are dropped on the way.
    """
    edges = np.unique(np.concatenate([[0, length], hours, hours + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(hours, edges)]
    last = len(edges) - 1
    # From each edge on: the lowest total including the cut at the edge itself, its cuts, and where its first stretch ends.
    total, cuts, until = np.zeros(last + 1), np.zeros(last + 1, np.int64), np.zeros(last + 1, np.int64)
    ends = np.array([last])
    for start in range(last - 1, -1, -1):
        events = before[ends] - before[start]
        costs = 2 * events * np.log((edges[ends] - edges[start]) / np.maximum(events, 1)) + total[ends]
        least = costs.min()
        rounding = 1e-12 * max(1000.0, abs(least))
        equal = ends[costs <= least + rounding]
        until[start] = min(equal, key=lambda e: (cuts[e], e))
        total[start], cuts[start] = least + penalty, cuts[until[start]] + 1
        ends = np.append(ends[costs <= total[start] + rounding], start)
    found, at = [], 0
    while at < last:
        end = until[at]
        found.append((int(edges[at]), int(edges[end] - edges[at]), int(before[end] - before[at])))
        at = end
    return found


def busier(stretches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The stretches with more events an hour than each one next to them; none if there is only one."""

    def above(a: tuple[int, int, int], b: tuple[int, int, int]) -> bool:
        return a[2] * b[1] > b[2] * a[1]

    pairs = list(zip(stretches, stretches[1:]))
    rises = [True, *(above(b, a) for a, b in pairs)]
    falls = [*(above(a, b) for a, b in pairs), True]
    return [s for s, up, down in zip(stretches, rises, falls) if up and down and pairs]


def activity_bursts(raw: DataFrame, penalty: float = 20.0) -> DataFrame:
    """(repository_id, burst_start, hours, events) of every burst in the repositories' hourly distinct kept events.

    Series run from the first to the last hour that an archive path names. Events are counted per hour before a
    series is put together, so a series holds at most one number per archive hour, however active the repository.
    Series too even for any cut to pay are left out by a bound on what cuts can save.
    """
    ship_package(raw.sparkSession)
    named = epoch_seconds(archive_hour(F.col("archive_path"))) / 3600
    first, last = raw.agg(F.min(named).cast("long"), F.max(named).cast("long")).first()
    first, length = first or 0, 0 if first is None else last - first + 1

    @F.arrow_udf("array<struct<begin: int, hours: int, events: bigint>>")
    def bursts(series: pa.Array) -> pa.Array:
        found = []
        for one in series.to_pylist():
            hours, counts = np.array([(x["hour"], x["n"]) for x in one], np.int64).T
            found.append([dict(zip(("begin", "hours", "events"), b)) for b in busier(steady_stretches(hours, counts, length, penalty))])
        return pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("hours", pa.int32()), ("events", pa.int64())])))

    events = kept_timed(raw.where("repo.id IS NOT NULL AND id IS NOT NULL"))
    hour = (epoch_seconds("hour_start") / 3600).cast("long") - first
    hourly = (
        events.select(F.col("repo.id").alias("repository_id"), hour.alias("hour"), "id")
        .where(F.col("hour").between(0, length - 1))
        .distinct()
        .groupBy("repository_id", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    series = hourly.groupBy("repository_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "n"))).alias("series"), F.sum("n").alias("events"), F.sum(F.col("n") * F.log("n")).alias("evenness")
    )
    most_saved = 2 * F.col("events") * F.log(F.lit(length) / F.col("events")) + 2 * F.col("evenness")
    found = series.where(most_saved >= penalty - 1e-6).select("repository_id", F.explode(bursts("series")).alias("b"))
    return found.select("repository_id", F.timestamp_seconds((F.col("b.begin") + F.lit(first)) * 3600).alias("burst_start"), "b.hours", "b.events")
