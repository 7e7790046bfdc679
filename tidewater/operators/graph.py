"""Account-repository activity graph: connected components and PageRank.

Both are iterative DataFrame jobs. Each round is a join of edges with the current values and a
partially aggregated group-by; lineage is cut with reliable checkpoints in the session's shared
checkpoint folder, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.curate import kept
from tidewater.session import checkpoint_root


def activity_edges(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, repository_id) pairs of kept rows with both ids."""
    return (
        raw.where(kept() & F.col("actor.id").isNotNull() & F.col("repo.id").isNotNull())
        .select(F.col("actor.id").alias("user_id"), F.col("repo.id").alias("repository_id"))
        .distinct()
    )


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, of one orderable type).

    ``component`` is the smallest node reachable. Alternating star rounds: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every smaller one. The
    number of links never grows and long chains shrink fast, so few rounds are needed; they go on
    until none changes a link. A link from a node to itself keeps a node that has no other.
    """
    checkpoint_root(spark)
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = links.where("a != b").distinct().checkpoint()

    def relink(both: DataFrame) -> DataFrame:
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        return both.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))

    def state(links: DataFrame):
        return links.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = relink(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = relink(down)
        links = (
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        after = state(links)
        if after == before:
            break
        before = after
    return nodes.join(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def repo_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each repository with the smallest repository id reachable through shared accounts.

    Repositories and accounts are the nodes of one graph, repositories ordered first, so the smallest
    node of a component is a repository. Returns (repository_id, component, size).
    """

    def node(kind: int, column: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))

    found = connected_components(spark, edges.select(node(0, "repository_id").alias("a"), node(1, "user_id").alias("b")))
    labels = found.where("node.kind = 0").select(F.col("node.id").alias("repository_id"), F.col("component.id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("repository_id", "component", "size")


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 200,
    check_every: int = 5,
) -> DataFrame:
    """PageRank over the undirected account-repository graph (ranks sum to 1).

    r(v) = (1 - d)/N + d * sum over neighbours u of r(u)/deg(u). Every ``check_every`` rounds the
    ranks (one row per node, small next to the edges) are checkpointed and the largest relative
    change is measured; iteration stops below ``tolerance``, which bounds the remaining error by
    about ``tolerance * d / (1 - d)``. Returns (node_kind, node_id, rank).
    """
    checkpoint_root(spark)
    directed = edges.select(
        F.lit("user").alias("src_kind"), F.col("user_id").alias("src_id"), F.lit("repository").alias("dst_kind"), F.col("repository_id").alias("dst_id")
    ).unionByName(
        edges.select(
            F.lit("repository").alias("src_kind"), F.col("repository_id").alias("src_id"), F.lit("user").alias("dst_kind"), F.col("user_id").alias("dst_id")
        )
    )
    degree = directed.groupBy("src_kind", "src_id").agg(F.count(F.lit(1)).alias("deg"))
    directed = directed.join(degree, ["src_kind", "src_id"]).checkpoint(eager=True)
    n = degree.count()
    if n == 0:
        return spark.createDataFrame([], "node_kind string, node_id bigint, rank double")
    base = (1.0 - damping) / n
    # Start from degree / total degree: without damping that is the walk's stationary
    # distribution on an undirected graph, so far fewer rounds are needed than from uniform.
    total_degree = directed.count()
    ranks = degree.select(
        F.col("src_kind").alias("kind"), F.col("src_id").alias("id"), (F.col("deg") / F.lit(float(total_degree))).alias("rank")
    ).checkpoint(eager=True)
    for i in range(1, max_rounds + 1):
        contrib = (
            directed.join(ranks, (directed.src_kind == ranks.kind) & (directed.src_id == ranks.id))
            .groupBy(F.col("dst_kind").alias("kind"), F.col("dst_id").alias("id"))
            .agg(F.sum(F.col("rank") / F.col("deg")).alias("s"))
        )
        new = contrib.select("kind", "id", (F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))
        if (i + 1) % check_every == 0 or i + 1 == max_rounds:
            # The next round compares its ranks with these, so they are kept rather than computed twice.
            ranks = new.checkpoint(eager=True)
        elif i % check_every == 0 or i == max_rounds:
            new = new.checkpoint(eager=True)
            delta = (
                new.alias("a")
                .join(ranks.alias("b"), ["kind", "id"])
                .select(F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("b.rank")).alias("d"))
                .first()["d"]
            )
            ranks = new
            if delta is not None and delta < tolerance:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {max_rounds} rounds")
    return ranks.select(F.col("kind").alias("node_kind"), F.col("id").alias("node_id"), "rank")
