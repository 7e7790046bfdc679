"""Repositories starred by the same accounts.

Two repositories share an account if both are in its list, so an account's list stands for the square of
its length in pairs. The pairs are never sent between machines: repositories are dealt into strips, each
strip gets the lists of the accounts that starred one of its repositories, and counts its pairs there.

Most pairs are not even counted. If two repositories share only the account with the widest reach among
those of both, they share one account, and of such pairs only the repositories with the fewest stars can
come among the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, ship_package

RELATED = "repository_id long, related_id long, shared long, similarity double"


def star_links(raw: DataFrame) -> DataFrame:
    """Distinct (repository_id, user_id) pairs of ``WatchEvent`` rows with both ids."""
    stars = raw.where((F.col("type") == "WatchEvent") & F.col("actor.id").isNotNull() & F.col("repo.id").isNotNull())
    return stars.select(F.col("repo.id").alias("repository_id"), F.col("actor.id").alias("user_id")).distinct()


def _first(a: np.ndarray, keys: list[np.ndarray], most: int) -> np.ndarray:
    """Positions of the ``most`` first entries of each ``a``, ordered by ``keys``, the most important first."""
    order = np.lexsort([*keys[::-1], a])
    starts = np.flatnonzero(np.diff(a[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < most]


def count_shared(lists: pd.DataFrame, most: int, at_once: int = 4_000_000) -> pd.DataFrame:
    """The ``most`` first related repositories of each repository that is ``mine``, among those in ``lists``.

    ``lists`` has a row per account and starred repository, with the repository's ``stars`` and ``widest``
    account, and whether it is ``mine`` and to be compared (``other``). About ``at_once`` pairs are held at a time.
    """
    ids, code = np.unique(lists["repository_id"].to_numpy(), return_inverse=True)
    user, stars_of, widest_of = (lists[c].to_numpy() for c in ("user_id", "stars", "widest"))
    stars, widest = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    stars[code], widest[code] = stars_of, widest_of
    is_widest = user == widest_of

    # An account's list: first the repositories that it isn't the widest account of, then the others by stars.
    theirs = np.flatnonzero(lists["other"].to_numpy())
    theirs = theirs[np.lexsort((code[theirs], stars_of[theirs], is_widest[theirs], user[theirs]))]
    listed, narrow = code[theirs], theirs[~is_widest[theirs]]
    mine = np.flatnonzero(lists["mine"].to_numpy())
    mine = mine[np.argsort(code[mine], kind="stable")]
    begin, end = (np.searchsorted(user[theirs], user[mine], side) for side in ("left", "right"))
    split = begin + np.searchsorted(user[narrow], user[mine], "right") - np.searchsorted(user[narrow], user[mine], "left")
    end = np.where(is_widest[mine], np.minimum(end, split + most + 1), end)
    split = np.where(is_widest[mine], split, end)

    found = []
    edges = np.flatnonzero(np.diff(code[mine], prepend=-1, append=-1))
    pairs = np.concatenate([[0], np.cumsum(end - begin)])
    at = 0
    while at < len(edges) - 1:
        upto = max(at + 1, int(np.searchsorted(pairs[edges], pairs[edges[at]] + at_once, "right")) - 1)
        part = slice(edges[at], edges[upto])
        at = upto
        n = (end - begin)[part]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[part], n)
        # The last bit says whether the pair counts here, or is a short list's and counted once below.
        met = (np.repeat(code[mine[part]], n) * len(ids) + listed[place]) * 2 + (place < np.repeat(split[part], n))
        met.sort()
        first = np.flatnonzero(np.diff(met >> 1, prepend=-1))
        if not len(first):
            continue
        shared = np.add.reduceat(met & 1, first)
        a, b = np.divmod(met[first] >> 1, len(ids))
        shared += widest[a] == widest[b]
        # Where enough others share two accounts or more, those that share one are not among the first.
        enough = np.bincount(a[(shared > 1) & (a != b)] - a[0], minlength=a[-1] - a[0] + 1) >= most
        keep = (a != b) & ((shared > 1) | ~enough[a - a[0]])
        a, b, shared = a[keep], b[keep], shared[keep]
        similarity = shared / (stars[a] + stars[b] - shared)
        best = _first(a, [-shared, -similarity, b], most)
        found.append(pd.DataFrame({"repository_id": ids[a[best]], "related_id": ids[b[best]], "shared": shared[best], "similarity": similarity[best]}))
    return pd.concat(found) if found else pd.DataFrame({"repository_id": [], "related_id": [], "shared": [], "similarity": []})


def related_repositories(links: DataFrame, most: int = 10, strips: int = 32, block: int = 4_000_000) -> DataFrame:
    """Per repository, the ``most`` others with the most shared accounts, then the highest similarity, then the smallest id.

    ``links`` holds distinct pairs. Similarity is the shared accounts' part of all accounts of both. Each link
    is sent to at most ``strips`` tasks; with more than ``block`` links, each strip is compared with the others in
    several tasks, so that none holds all links.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    reach = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("reach"))
    links = links.join(reach, "user_id")
    repositories = links.groupBy("repository_id").agg(F.count(F.lit(1)).alias("stars"), F.max(F.struct("reach", "user_id"))["user_id"].alias("widest"))
    links = links.where("reach > 1").join(repositories, "repository_id").select("user_id", "repository_id", "stars", "widest").checkpoint()
    blocks = -(-links.count() // block) or 1

    def dealt(n: int):
        return F.pmod(F.xxhash64("repository_id"), F.lit(n)).cast("int")

    links = links.withColumns({"own": dealt(strips), "block": dealt(blocks)})
    wanted = links.groupBy("user_id").agg(F.collect_set("own").alias("strips"))
    sent = links.join(wanted, "user_id").withColumn("strip", F.explode("strips"))
    if blocks > 1:
        # A strip's own links go to all of its tasks, the others to one.
        every = F.sequence(F.lit(0), F.lit(blocks - 1))
        sent = sent.withColumn("task", F.explode(F.when(F.col("own") == F.col("strip"), every).otherwise(F.array("block"))))
    else:
        sent = sent.withColumn("task", F.lit(0))
    sent = sent.select("strip", "task", "user_id", "repository_id", "stars", "widest", (F.col("own") == F.col("strip")).alias("mine"), (F.col("block") == F.col("task")).alias("other"))
    found = sent.groupBy("strip", "task").applyInPandas(lambda lists: count_shared(lists.drop(columns=["strip", "task"]), most), RELATED)
    order = Window.partitionBy("repository_id").orderBy(F.desc("shared"), F.desc("similarity"), "related_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("repository_id", "rank", "related_id", "shared", "similarity")
