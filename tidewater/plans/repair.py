"""Restoring partitions of the curated catalog table from the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.curation import curate_batch_for_table
from tidewater.schemas import PARTITION_KEYS
from tidewater.session import pin_utc
from tidewater.sinks.tables import align_by_name, overwrite_partitions, stage


def _contents(rows: DataFrame, count: str, digest: str) -> DataFrame:
    """Rows per partition and a digest of them that does not depend on their order."""
    cells = [F.col(c) for c in rows.columns]
    row = F.xxhash64(*cells, *[c.isNull() for c in cells]).cast("decimal(38,0)")
    return rows.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias(count), F.sum(row).alias(digest))


def repair_hour_partitions(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Rewrite the partitions of ``table`` that do not hold exactly the kept rows ``raw`` has for them.

    Loads that overwrite whole hours lose rows when a late row arrives in a later day's archive: its hour is then
    replaced by the late row alone. Partitions are compared by row count and digest, so only damaged ones are written.
    Partitions without kept rows in ``raw`` stay as they are. Returns (year, month, day, hour, rows_before, rows_after)
    of the rewritten partitions; a second repair finds none.
    """
    pin_utc(spark)
    stored = spark.table(table)
    right = align_by_name(curate_batch_for_table(raw), stored.schema)
    now, then = _contents(right, "rows_after", "digest_after").alias("r"), _contents(stored, "rows_before", "digest_before").alias("s")

    def same(a: str, b: str):
        one, *more = [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in PARTITION_KEYS]
        for m in more:
            one = one & m
        return one

    damaged = now.join(then, same("r", "s"), "left").where("NOT (rows_before <=> rows_after AND digest_before <=> digest_after)")
    report = stage(spark, damaged.select(*[f"r.{k}" for k in PARTITION_KEYS], F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after"))
    overwrite_partitions(spark, right.alias("a").join(report.alias("b"), same("a", "b"), "left_semi"), table)
    return report
