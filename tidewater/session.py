"""Session settings the jobs rely on, and shared scratch locations."""

from __future__ import annotations

import contextlib
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so timestamps display and bind as the archive means them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextlib.contextmanager
def conf_override(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a SQL conf for the duration of an eager action, then restore the caller's value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor reaches. Only a local-mode session
    without the setting gets a fresh folder under the machine's temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint root for staged data of one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and Path object for ``path`` (any scheme Spark is configured for)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors of the session, once per Spark application."""
    sc = spark.sparkContext
    if getattr(sc, "_tidewater_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="tidewater-package-"), "tidewater"), "zip", os.path.dirname(package), "tidewater")
    sc.addPyFile(archive)
    sc._tidewater_shipped = True
