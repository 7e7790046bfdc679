"""Removing lines that many documents repeat, incrementally and reversibly.

A ``LineIndex`` keeps an exact table of references (which document holds which line) and, in front
of it, cuckoo filters that hold the repeated lines, one filter per shard of the line keys. Cleaning
asks the filters about each distinct line first, so only lines that may be repeated reach the exact
table. Deleting documents takes their references back and, where a line is no longer repeated, its
filter entry too, unless that might be another line's: cleaning then gives the same as if they had
never been inserted.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.cuckoo import CuckooFilter
from tidewater.llm.text import SPACES, utf8
from tidewater.session import checkpoint_root, scratch_path, ship_package
from tidewater.sources.lake import load

#: Line keys that one task compares with a filter.
SHARD_LINES = 100_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer white space and with A-Z lowered; None if shorter than ``min_chars``."""
    line = line.strip(SPACES)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


class LineIndex:
    """Index of the lines of a corpus, kept in ``folder`` (storage that all executors share).

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold is repeated.
    ``shards`` is the number of cuckoo filters; a shard holds the repeated lines whose keys fall to
    it. By default there is one per ``SHARD_LINES`` lines of the first documents inserted; give a number
    if far more are to follow. Documents are told apart by ``doc_id``;
    rows with the same id, or with a null id, count as one document each time they are inserted.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, min_chars: int = 20, shards: int | None = None):
        checkpoint_root(spark)
        ship_package(spark)
        self.spark, self.folder, self.min_docs, self.min_chars, self.shards = spark, folder.rstrip("/"), min_docs, min_chars, shards
        self.batches: list[str] = []
        self.filters: DataFrame | None = None

    def insert(self, docs: DataFrame) -> None:
        """Add the documents' lines."""
        self._apply(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take back documents inserted before, given with the same ids and texts."""
        self._apply(docs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the repeated lines removed from ``text``, except in the largest ``doc_id`` that holds them.

        Adds ``line_counts`` (lines before, lines dropped). Null and empty texts are one empty line, and
        come back as empty text. All rows and all other columns are kept.
        """
        held = self._lines(docs).checkpoint()
        maybe = self._ask(held.select("key").distinct(), held.count())
        # Written and read again, so that the join below may split a line that very many documents hold.
        found = f"{self.folder}/repeated/{uuid.uuid4().hex}"
        self._documents(maybe, self.batches).where(F.col("documents") >= self.min_docs).write.parquet(found)
        repeated = self.spark.read.parquet(found)
        drops = (
            held.join(repeated.select("key", "last_doc"), "key")
            .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("doc_id").alias("_line_doc"))
            .agg(F.collect_list("key").alias("_line_keys"))
        )
        min_chars = self.min_chars

        @F.arrow_udf("struct<text: string, lines: bigint, dropped: bigint>")
        def without(texts: pa.Array, keys: pa.Array) -> pa.Array:
            rows = []
            for text, drop in zip(utf8(texts), keys.to_pylist()):
                lines = text.split(b"\n")
                gone = set(drop or ())
                kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
            text, lines, dropped = zip(*rows) if rows else ([], [], [])
            return pa.StructArray.from_arrays([pa.array(text, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], ["text", "lines", "dropped"])

        return (
            docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_line_doc")), "left")
            .withColumn("_line_kept", without("text", "_line_keys"))
            .withColumn("text", F.col("_line_kept.text"))
            .withColumn("line_counts", F.struct("_line_kept.lines", "_line_kept.dropped"))
            .drop("_line_kept", "_line_keys", "_line_doc")
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """The distinct line keys of each row: (doc_id, key)."""
        min_chars = self.min_chars

        @F.arrow_udf("array<binary>")
        def keys(texts: pa.Array) -> pa.Array:
            found = [{line_key(x, min_chars) for x in t.split(b"\n")} - {None} for t in utf8(texts)]
            return pa.array([sorted(x) for x in found], pa.list_(pa.binary()))

        return docs.select("doc_id", F.explode(keys("text")).alias("key"))

    def _shard(self) -> Column:
        return F.pmod(F.hash("key"), F.lit(self.shards)).alias("shard")

    def _references(self, batches: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/references/{b}" for b in batches])

    def _documents(self, keys: DataFrame | None, batches: list[str]) -> DataFrame:
        """How many documents of ``batches`` hold each of the ``keys`` (all if None), and the largest.

        References are dealt out by line and document before they are counted, so that the references
        of one very common line spread over all tasks.
        """
        references = self._references(batches)
        if keys is not None:
            references = references.join(keys.select("key"), "key", "left_semi").repartition("key", "doc_id")
        per_document = references.groupBy("key", "doc_id").agg(F.sum("refs").alias("refs"))
        return per_document.where("refs > 0").groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc"))

    def _ask(self, keys: DataFrame, lines: int) -> DataFrame:
        """Those of the distinct ``keys``, at most ``lines``, that the filters may hold.

        Where a shard has many keys, they meet copies of its filter in several slices.
        """
        slices = lines // (self.shards * SHARD_LINES) + 1

        def ask(filters: pa.Table, keys: pa.Table) -> pa.Table:
            known = CuckooFilter.from_bytes(filters["filter"][0].as_py())
            return keys.select(["key"]).filter(pa.array(known.contains(_numbers(keys["key"]))))

        copies = self.filters.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
        dealt = keys.select("key", self._shard(), F.pmod(F.xxhash64("key"), F.lit(slices)).alias("slice"))
        return copies.groupBy("shard", "slice").cogroup(dealt.groupBy("shard", "slice")).applyInArrow(ask, "key binary")

    def _apply(self, docs: DataFrame, refs: int) -> None:
        """Write the documents' references, then bring the filters up to date and publish both."""
        batch = uuid.uuid4().hex
        self._lines(docs).withColumn("refs", F.lit(refs)).write.parquet(f"{self.folder}/references/{batch}")
        after = [*self.batches, batch]
        if self.filters is None:
            self.shards = self.shards or self._references([batch]).count() // SHARD_LINES + 1
            self.filters = self.spark.range(self.shards).select(F.col("id").cast("int").alias("shard"), F.lit(CuckooFilter().to_bytes()).alias("filter"))
        keys = self._references([batch]).select("key").distinct()
        now = self._documents(keys if self.batches else None, after).where(F.col("documents") >= self.min_docs).select("key", F.lit(1).alias("now"))
        changes = keys.join(now, "key", "left").withColumn("was", F.lit(0))
        if self.batches:
            was = self._documents(keys, self.batches).where(F.col("documents") >= self.min_docs).select("key", F.lit(1).alias("was"))
            changes = keys.join(now, "key", "left").join(was, "key", "left")
        changes = changes.select(self._shard(), "key", (F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("change")).where("change != 0")

        def update(filters: pa.Table, changes: pa.Table) -> pa.Table:
            known = CuckooFilter.from_bytes(filters["filter"][0].as_py())
            numbers, change = _numbers(changes["key"]), changes["change"].to_numpy()
            known.delete(numbers[change < 0])
            known.insert(np.sort(numbers[change > 0]))
            return pa.table({"shard": filters["shard"], "filter": pa.array([known.to_bytes()], pa.binary())})

        path = f"{self.folder}/filters/{batch}"
        self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, "shard int, filter binary").write.parquet(path)
        self.batches, self.filters = after, self.spark.read.parquet(path)


def _numbers(keys: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each key as a number."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2] if len(keys) else np.zeros(0, np.uint64)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Index ``docs`` in a fresh folder under the shared checkpoint folder and clean them against each other."""
    index = LineIndex(spark, scratch_path(spark, "lines"))
    index.insert(docs)
    return index.clean(docs)


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many are dropped as repeated, and the SHA-256 of the text that stays."""
    cleaned = drop_repeated_lines(spark, load(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("line_counts.lines").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
