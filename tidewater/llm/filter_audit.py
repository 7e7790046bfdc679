"""What each filter of a corpus contributes when several run one after another, in any order.

For every part of the corpus and every filter, the failing rows are kept as a sorted list, cut into
ranges of bounded length. What a filter removes after others is its list without the union of theirs.
Lists are merged window by window: every list gallops to the window's last entry, so a short list
costs little beside a long one. Ranges are independent, and their sizes are simply added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import utf8
from tidewater.session import scratch_path, ship_package
from tidewater.sources.lake import load

LISTS = "part string, n_rows long, lists array<binary>"
CAPITALS = bytes(range(65, 91))
MARKUP = b"#$%&*|"


def gallop(rows: np.ndarray, start: int, bound: int) -> int:
    """The first place from ``start`` on whose entry is beyond ``bound``: steps double, then a binary search in the last one."""
    step = 1
    while start + step < len(rows) and rows[start + step] <= bound:
        step *= 2
    low = start + step // 2
    return low + int(np.searchsorted(rows[low : start + step + 1], bound, side="right"))


def windows(lists: Sequence[np.ndarray], size: int = 4096) -> Iterator[list[np.ndarray]]:
    """Walk sorted lists together: slices that cover the same range of values, of at most ``size`` entries a list."""
    at = [0] * len(lists)
    while left := [i for i, rows in enumerate(lists) if at[i] < len(rows)]:
        bound = min(lists[i][min(at[i] + size, len(lists[i])) - 1] for i in left)
        ends = [gallop(rows, a, bound) if a < len(rows) else a for rows, a in zip(lists, at)]
        yield [rows[a:b] for rows, a, b in zip(lists, at, ends)]
        at = ends


def union(lists: Sequence[np.ndarray]) -> np.ndarray:
    """The entries of any of the sorted lists, sorted."""
    return np.concatenate([np.zeros(0, np.int32), *(np.unique(np.concatenate(w)) for w in windows(lists))])


def without(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The entries of the sorted list ``rows`` that the sorted list ``others`` lacks."""
    return np.concatenate([np.zeros(0, np.int32), *(np.setdiff1d(a, b, assume_unique=True) for a, b in windows([rows, others]))])


def posting_lists(rows: DataFrame, flags: Sequence[str], part: str = "part", key: str = "doc_id", range_rows: int = 65_536) -> DataFrame:
    """Per part and range of keys, one sorted list for each boolean column of ``flags``: the rows where it is true.

    Lists hold row numbers within their range, so repeated and null keys count as rows of their own. A
    null flag counts as false, a null part as the empty string.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.string()), ("n_rows", pa.int64()), ("lists", pa.list_(pa.binary()))])

        def closed(part: str, held: list[np.ndarray]) -> pa.RecordBatch:
            table = np.concatenate(held, axis=1)
            return pa.RecordBatch.from_pylist([{"part": part, "n_rows": table.shape[1], "lists": [np.flatnonzero(f).astype("<i4").tobytes() for f in table]}], schema)

        current, held, size = None, [], 0
        for batch in batches:
            parts = np.array(batch.column(0).to_pylist(), object)
            table = np.stack([c.to_numpy(zero_copy_only=False).astype(bool) for c in batch.columns[1:]])
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
            for a, b in zip(edges, edges[1:]):
                while a < b:
                    if held and (parts[a] != current or size == range_rows):
                        yield closed(current, held)
                        held, size = [], 0
                    current, end = parts[a], min(b, a + range_rows - size)
                    held.append(table[:, a:end])
                    a, size = end, size + end - a
        if held:
            yield closed(current, held)

    columns = [F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *[F.coalesce(F.col(f), F.lit(False)).alias(f"f{i}") for i, f in enumerate(flags)]]
    ordered = rows.select(F.col(key).alias("key"), *columns).sortWithinPartitions("part", "key")
    return ordered.drop("key").mapInArrow(run, LISTS)


def removed_after(lists: DataFrame, filters: int, marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes after every set of the others, per part.

    ``lists`` come from :func:`posting_lists` over ``filters`` filters, then one flag for each of ``marks``.
    A row holds the filters applied before (``before``, one bit each), the filter (``filter``, from 0),
    the part's rows, those the filter fails (``failing``), those failing an earlier one (``gone``), those
    it removes (``removed``), and how many of these carry each mark.
    """
    counts = ["n_rows", "failing", "gone", "removed", *marks]
    names = ["part", "before", "filter", *counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [np.frombuffer(x, "<i4") for x in row["lists"]]
                fails, marked = found[:filters], [np.bincount(x, minlength=row["n_rows"]).astype(bool) for x in found[filters:]]
                out = []
                for before in range((1 << filters) - 1):
                    gone = union([f for i, f in enumerate(fails) if before >> i & 1])
                    for i in (i for i in range(filters) if not before >> i & 1):
                        new = without(fails[i], gone)
                        out.append([before, i, row["n_rows"], len(fails[i]), len(gone), len(new), *(int(m[new].sum()) for m in marked)])
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(out)), *(pa.array(c, pa.int64()) for c in zip(*out))], names)

    sizes = lists.mapInArrow(run, "part string, " + ", ".join(f"`{n}` long" for n in names[1:]))
    return sizes.groupBy("part", "before", "filter").agg(*[F.sum(c).alias(c) for c in counts])


def audit_orders(removed: DataFrame, names: str) -> DataFrame:
    """Every order of the filters, step by step, from the result of :func:`removed_after`; ``names`` has one letter a filter.

    ``unique_fails`` counts rows that fail the step's filter only, ``shapley`` adds up what the filter
    removes over all orders.
    """
    steps = [(order, at + 1, sum(1 << names.index(c) for c in order[:at]), names.index(c)) for order in map("".join, permutations(names)) for at, c in enumerate(order)]
    orders = removed.sparkSession.createDataFrame(steps, "filter_order string, step int, before long, filter long")
    own = Window.partitionBy("part", "filter")
    return (
        removed.join(F.broadcast(orders), ["before", "filter"])
        .withColumn("kept", F.col("n_rows") - F.col("gone") - F.col("removed"))
        .withColumn("redundant", F.col("failing") - F.col("removed"))
        .withColumn("unique_fails", F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(own))
        .withColumn("shapley", F.sum("removed").over(own))
    )


def text_failures(text: str) -> Column:
    """Whether a text has under 100 words (A), under 80 % distinct words (B), over 10 % capitals (C), or markup signs (D), and a digest of it."""

    @F.arrow_udf("struct<A boolean, B boolean, C boolean, D boolean, digest binary>")
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for t in utf8(texts):
            words = t.split()
            few, dull = len(words) < 100, 100 * len(set(words)) < 80 * len(words)
            loud = 100 * (len(t) - len(t.translate(None, CAPITALS))) > 10 * len(t.decode())
            found.append({"A": few, "B": dull, "C": loud, "D": len(t.translate(None, MARKUP)) < len(t), "digest": hashlib.blake2b(t, digest_size=16).digest()})
        return pa.array(found, pa.struct([*[(c, pa.bool_()) for c in "ABCD"], ("digest", pa.binary())]))

    return run(text)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): its part, the filters A to E that it fails, and whether it is labelled good or toxic.

    E fails for a text that a smaller id has too. A null text counts as empty, and a null id as larger
    than all others. Several labels of one document count as one: good or toxic if any says so.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "failures")
    docs.select("doc_id", F.col("lang").alias("part"), text_failures("text").alias("f")).select("doc_id", "part", "f.*").write.parquet(path)
    rows = spark.read.parquet(path)
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    # A text's first holder is looked up by id, so that rows of a much copied text do not meet in one task.
    holders = first.where("first IS NOT NULL").select(F.col("first").alias("doc_id"), "digest", F.lit(False).alias("E"))
    named = rows.where("doc_id IS NOT NULL").join(holders, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    unnamed = rows.where("doc_id IS NULL").join(first.select("digest", F.col("first").isNotNull().alias("E")), "digest", "left")
    return named.withColumn("E", F.col("E").isNull()).unionByName(unnamed, allowMissingColumns=True).drop("digest")


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Per language and order of five text filters, what each step keeps, removes and would have removed, and the labelled documents it costs."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    lists = posting_lists(document_failures(docs, load(spark, root, "labels")), [*"ABCDE", "good", "bad"])
    steps = audit_orders(removed_after(lists, 5, ["good_lost", "toxic_lost"]), "ABCDE")
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
