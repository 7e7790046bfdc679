"""A Parquet dataset laid out so that looking up a value of either of two keys opens few of its files.

Rows are sorted along a space-filling curve over both keys, so each file covers a small range of one and
a small range of the other. These ranges are stored beside the dataset and tell which files a look-up needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each key is cut into two to this power parts of about equally many rows.
BITS = 6
RANGES = "_ranges"


def write_for_lookups(df: DataFrame, path: str, keys: tuple[str, str], tie: str, least_files: int = 64, file_rows: int = 2_000_000) -> None:
    """Write ``df`` to the new folder ``path`` in files of about ``file_rows`` rows, but at least ``least_files`` if it has as many rows.

    Rows that agree in both keys are spread by ``tie``, so a very frequent pair fills several files. Rows
    with null keys are kept; look-ups never find them.
    """
    steps = F.array(*[F.lit(i / (1 << BITS)) for i in range(1, 1 << BITS)])
    bounds = df.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(k, steps, 10_000).alias(k) for k in keys]).first()
    # Range partitioning works from a sample, and a few of its parts may stay empty.
    files = max(least_files + least_files // 2, -(-bounds["n"] // file_rows))
    parts = [_part(F.col(k), bounds[k]) for k in keys]
    curve = reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(p, i).bitwiseAND(F.lit(1)), 2 * i + j) for i in range(BITS) for j, p in enumerate(parts)])
    order = [curve, F.xxhash64(tie)]
    df.repartitionByRange(files, *order).sortWithinPartitions(*keys).write.parquet(path)
    ends = [end(k).alias(f"{name}_{k}") for k in keys for name, end in (("min", F.min), ("max", F.max))]
    df.sparkSession.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends).write.parquet(f"{path}/{RANGES}")


def _part(key: Column, bounds: list | None) -> Column:
    """Which of the parts between ``bounds`` a key lies in; 0 for null."""
    return reduce(Column.__add__, [F.coalesce((key > b).cast("int"), F.lit(0)) for b in sorted(set(bounds or []))], F.lit(0))


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Per file of the dataset at ``path``, the least and the greatest value of each key."""
    return spark.read.parquet(f"{path}/{RANGES}")


def look_up(spark: SparkSession, path: str, key: str, value: int) -> DataFrame:
    """The rows of the dataset whose ``key`` is ``value``, from the files that can hold it."""
    needed = [r.file for r in file_ranges(spark, path).where((F.col(f"min_{key}") <= value) & (F.col(f"max_{key}") >= value)).select("file").collect()]
    rows = spark.read.parquet(*needed) if needed else spark.read.parquet(path).limit(0)
    return rows.where(F.col(key) == value)


def files_per_value(spark: SparkSession, path: str, key: str) -> DataFrame:
    """(key_id, events, files): per value of ``key``, its rows and how many files a look-up opens.

    Values meet the files' ranges through parts of the key, so that each is compared with few files.
    """
    values = spark.read.parquet(path).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_id")).agg(F.count(F.lit(1)).alias("events"))
    steps = F.array(*[F.lit(i / (1 << BITS)) for i in range(1, 1 << BITS)])
    bounds = values.agg(F.percentile_approx("key_id", steps, 10_000)).first()[0]
    low, high = F.col(f"min_{key}"), F.col(f"max_{key}")
    ranges = file_ranges(spark, path).where(low.isNotNull()).select(low.alias("low"), high.alias("high"), F.explode(F.sequence(_part(low, bounds), _part(high, bounds))).alias("part"))
    met = values.withColumn("part", _part(F.col("key_id"), bounds)).join(ranges, "part").where("key_id BETWEEN low AND high")
    return met.groupBy("key_id", "events").agg(F.count(F.lit(1)).alias("files"))
