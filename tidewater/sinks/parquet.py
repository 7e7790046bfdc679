"""Partitioned Parquet datasets addressed by path."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import PARTITION_KEYS
from tidewater.session import hadoop_fs


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by partition keys before a partitioned write.

    A ``rebalance`` hint makes one shuffle that groups each key's rows into few tasks, so each
    partition directory gets few files, while adaptive execution still splits a hot key into
    several evenly sized tasks instead of one huge file.
    """
    return df.hint("rebalance", *keys) if keys else df


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_KEYS, clustered: bool = False) -> None:
    """Append Parquet files under key directories; existing files and rows stay untouched.

    Nothing is deduplicated: appending the same batch twice doubles it. NULL keys go to the
    ``__HIVE_DEFAULT_PARTITION__`` directory. ``clustered`` rows are written where they are, without a shuffle.
    """
    rows = df if clustered else cluster_by(df, list(partition_by))
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def append_batches(spark: SparkSession, batches: Sequence[Callable[[], DataFrame]], path: str, partition_by: Sequence[str] = PARTITION_KEYS, at_once: int = 16) -> None:
    """Append each batch on its own, as :func:`append_parquet` does, while up to ``at_once`` are being written.

    Writes to one folder at the same time would disturb each other. So each batch is written to a new
    folder beside the dataset, and its files are then moved in, batch after batch in the given order.
    A batch whose write fails adds nothing, and neither do those after it.
    """
    root = path.rstrip("/")
    incoming = f"{root}.incoming-{uuid.uuid4().hex[:10]}"

    def write(i: int) -> str:
        folder = f"{incoming}/{i}"
        append_parquet(batches[i](), folder, partition_by)
        return folder

    fs, target = hadoop_fs(spark, root)
    fs.mkdirs(target)
    known: set[str] = set()
    with ThreadPoolExecutor(at_once) as pool:
        writes = [pool.submit(write, i) for i in range(len(batches))]
        try:
            for done in writes:
                _move_files(spark, done.result(), root, len(partition_by), known)
        finally:
            for waiting in writes:
                waiting.cancel()
    fs.delete(hadoop_fs(spark, incoming)[1], True)


def _move_files(spark: SparkSession, source: str, target: str, depth: int, known: set[str]) -> None:
    """Move the data files of a partitioned folder to the same partitions of another; ``known`` ones exist there."""
    fs, folder = hadoop_fs(spark, source)
    found = fs.listFiles(folder, True)
    files = []
    while found.hasNext():
        files.append(found.next().getPath())
    for file in files:
        if file.getName().startswith("_"):
            continue
        partition = "/".join(file.toString().split("/")[-depth - 1 : -1])
        folder = hadoop_fs(spark, f"{target}/{partition}")[1]
        if partition not in known:
            fs.mkdirs(folder)
            known.add(partition)
        if not fs.rename(file, folder):
            raise OSError(f"{file.toString()} could not be moved to {folder.toString()}")
