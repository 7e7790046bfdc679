"""Core numbers of the account-repository graph: how dense a part of the graph each node belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.curate import kept
from tidewater.session import checkpoint_root, conf_override


def core_numbers(links: DataFrame) -> DataFrame:
    """(node, core) of every node of ``links`` (distinct pairs a, b, each given once).

    ``core`` is the largest k for which the node lies in a part of the graph where every node has k
    neighbours. Each node starts with its number of neighbours and takes, round by round, the largest k
    for which k neighbours have at least k themselves; when nothing changes, these are the core numbers.
    The links stay where their sender's number is; a round only moves one number per link. Nodes at 1
    can't fall, so nothing is sent to them.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.select("a", "b").checkpoint()
    parts = links.count() // 100_000 + 2
    # Checkpoints keep their rows' partitioning only if it is fixed when planned.
    with conf_override(spark, "spark.sql.adaptive.enabled", "false"):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.repartition(parts, "a").sortWithinPartitions("a").checkpoint()
        cores = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("core")).checkpoint()
        ones = cores.where("core = 1").select(F.col("node").alias("b"))
        sent = both.repartition(parts, "b").join(ones, "b", "left_anti").select("a", "b").repartition(parts, "a").sortWithinPartitions("a").checkpoint()
        down = Window.partitionBy("node").orderBy(F.desc("value"))
        while True:
            values = sent.hint("merge").join(cores.select(F.col("node").alias("a"), F.col("core").alias("value")), "a")
            met = values.select(F.col("b").alias("node"), "value").repartition(parts, "node")
            counts = met.groupBy("node", "value").agg(F.count(F.lit(1)).alias("n"))
            # With ``at_least`` neighbours of this value or more, the lesser of both is reached.
            reached = counts.withColumn("at_least", F.sum("n").over(down)).groupBy("node").agg(F.max(F.least("value", "at_least")).alias("reached"))
            after = cores.hint("merge").join(reached, "node", "left").select("node", F.coalesce("reached", "core").alias("core"), F.coalesce(F.col("reached") != F.col("core"), F.lit(False)).alias("changed"))
            after = after.checkpoint()
            cores = after.drop("changed")
            if after.where("changed").isEmpty():
                return cores


def collaboration_cores(raw: DataFrame) -> DataFrame:
    """Core numbers of all accounts and repositories of kept rows; those without a partner have 0."""
    rows = raw.where(kept()).select(F.col("actor.id").alias("user"), F.col("repo.id").alias("repository"))
    # A flag for the kind makes a link shorter than its name does.
    ends = [F.struct(F.lit(kind == "user").alias("is_user"), F.col(kind).alias("node_id")) for kind in ("user", "repository")]
    links = rows.where("user IS NOT NULL AND repository IS NOT NULL").distinct().select(ends[0].alias("a"), ends[1].alias("b"))
    nodes = rows.distinct().select(F.explode(F.array(*ends)).alias("node")).where("node.node_id IS NOT NULL").distinct()
    kind = F.when(F.col("node.is_user"), "user").otherwise("repository").alias("node_kind")
    return nodes.join(core_numbers(links), "node", "left").select(kind, "node.node_id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
