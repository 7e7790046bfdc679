"""Filtering web captures by dated host lists.

Lists of unwanted hosts change over time. Their dated additions and removals become intervals in which
an entry holds, and each capture is judged by the entries in force when it was fetched, not by today's
list. An entry covers its host and all hosts below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: No host name is longer, so a longer one can be on no list.
LONGEST_HOST = 253


def host_of(url: Column | str) -> Column:
    """The host of an absolute URL in lower case, without user, port and final dot; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)", 1))
    bare = F.regexp_replace(found, r"\.$", "")
    return F.when((F.length(bare) > 0) & (F.length(bare) <= LONGEST_HOST), bare)


def validity(changes: DataFrame) -> DataFrame:
    """(entry, category, valid_from, valid_to) from ``changes`` (entry, category, listed, changed_at).

    ``listed`` is true for an addition and false for a removal. ``valid_to`` is exclusive, null while the
    entry still holds. Repeated additions and removals change nothing; of changes at one instant a removal
    wins. Rows with a null entry, time or ``listed`` are ignored; a null category is a category of its own.
    """
    known = changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL").select(
        F.regexp_replace(F.lower("entry"), r"\.$", "").alias("entry"), "category", "changed_at", "listed"
    )
    states = known.groupBy("entry", "category", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("entry", "category").orderBy("changed_at")
    turns = states.withColumn("before", F.coalesce(F.lag("listed").over(history), F.lit(False))).where("listed != before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed").select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, changes: DataFrame, slices: int = 16) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with a struct ``listing``: host, blocked, and the entries in force.

    Each distinct host is looked up once with all its parent domains; what was ever listed about it, a few
    intervals, then joins the captures. Captures of one host are dealt over ``slices`` join keys, so a host
    with a large share of them is spread out. A capture without host or time is not blocked. All rows and columns are kept.
    """
    keyed = captures.withColumn("_url_host", host_of("url")).withColumn("_url_slice", F.pmod(F.xxhash64("url", "fetched_at"), F.lit(slices)).cast("int"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = keyed.select(F.col("_url_host").alias("host")).where("host IS NOT NULL").distinct().select("host", F.explode(parents).alias("entry"))
    listings = (
        hosts.join(validity(changes), "entry")
        .groupBy(F.col("host").alias("_url_host"))
        .agg(F.sort_array(F.collect_list(F.struct("entry", "category", "valid_from", "valid_to"))).alias("_url_ever"))
        .withColumn("_url_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    )
    time = F.col("fetched_at")
    active = F.filter("_url_ever", lambda x: (x["valid_from"] <= time) & (x["valid_to"].isNull() | (time < x["valid_to"])))
    entries = F.coalesce(F.transform(active, lambda x: F.struct(x["entry"].alias("entry"), x["category"].alias("category"))), F.array().cast("array<struct<entry: string, category: string>>"))
    return (
        keyed.join(listings, ["_url_host", "_url_slice"], "left")
        .withColumn("listing", F.struct(F.col("_url_host").alias("host"), (F.size(entries) > 0).alias("blocked"), entries.alias("entries")))
        .drop("_url_host", "_url_slice", "_url_ever")
    )
