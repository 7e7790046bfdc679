"""Finding passages of test items in a corpus, through a positional inverted index.

The index is made of segments, each over the words of some documents: the sorted terms, and for each
term the positions where it stands. A query phrase starts from its rarest term in the segment; the
lists of its other terms, shifted by their places in the phrase, are intersected with it in order of
length. Segments are independent, so the search needs no shuffle. Test items are sent to them in blocks of
bounded size, one block after the other, so that neither the driver nor a task ever holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import hash_words, utf8, word_table
from tidewater.session import conf_override, scratch_path, ship_package
from tidewater.sources.lake import load

#: Words are runs of digits, ASCII letters (A-Z lowered) and all bytes beyond ASCII.
_WORDS = word_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: Free positions between documents, so that no phrase spans two.
GAP = 64
SEGMENT = "segment long, doc_ids array<long>, begins binary, lengths binary, terms binary, lists binary, positions binary"
#: Arrow batches and row groups hold few segments at a time, as these are large rows.
BATCH = 4 << 20
MATCH = "segment long, place int, item string, start long, length long, exact boolean"


def build_index(docs: DataFrame, path: str, segment_bytes: int = 500_000) -> DataFrame:
    """Write the postings of all words of ``docs`` to ``path`` and return the segments. Null texts have no words."""
    ship_package(docs.sparkSession)

    def segment(number: int, ids: list, texts: list[bytes]) -> dict:
        words, firsts = hash_words(texts, _WORDS)
        lengths = np.diff(firsts)
        begins = firsts[:-1] + GAP * np.arange(1, len(texts) + 1)
        where = np.arange(len(words)) + np.repeat(begins - firsts[:-1], lengths)
        order = np.argsort(words, kind="stable")
        words = words[order]
        lists = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
        columns = {"begins": begins, "lengths": lengths, "lists": lists, "positions": where[order]}
        return {"segment": number, "doc_ids": ids, "terms": words[lists].tobytes()} | {k: v.astype("<i4").tobytes() for k, v in columns.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        schema = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("begins", "lengths", "terms", "lists", "positions")]])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= segment_bytes:
                    yield pa.RecordBatch.from_pylist([segment(number, ids, texts)], schema)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([segment(number, ids, texts)], schema)

    spark = docs.sparkSession
    segments = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SEGMENT)
    _write(segments, path)
    return spark.read.parquet(path)


def _write(rows: DataFrame, path: str) -> None:
    """Add rows that are large, or made from large ones, to the dataset at ``path``, with few of them in memory at a time."""
    with conf_override(rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH)):
        rows.write.mode("append").option("parquet.block.size", BATCH).option("compression", "zstd").parquet(path)


class Phrases(NamedTuple):
    """The phrases of some items: the hashes of all their words, and by length, where phrases start and which item they belong to.

    A phrase is a number of consecutive words of an item; an item of fewer words, but not none, is one phrase.
    """

    words: np.ndarray
    starts: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> Phrases:
        words, firsts = hash_words(texts, _WORDS)
        lengths = np.diff(firsts)
        starts = {}
        for size in np.unique(np.minimum(lengths, width)[lengths > 0]).tolist():
            items = np.flatnonzero(np.minimum(lengths, width) == size)
            times = lengths[items] - size + 1
            inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            starts[size] = (np.repeat(firsts[items], times) + inner, np.repeat(items, times))
        return cls(words, starts)


class Segment:
    """Read side of one row of the index."""

    def __init__(self, row: dict):
        self.number = row["segment"]
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.begins, self.lists, positions = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("begins", "lists", "positions"))
        self.sizes = np.diff(np.append(self.lists, len(positions)))
        self.keys = (np.repeat(np.arange(len(self.terms)), self.sizes) << 32) + positions

    def find(self, phrases: Phrases, size: int, slop: int, most: int = 250_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item, start, exact) of every place where all terms of a phrase of ``size`` words stand within ``slop`` words of their place."""
        if not len(self.terms):
            return
        known = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        missing = np.concatenate([[0], np.cumsum(self.terms[known] != phrases.words)])
        starts, items = phrases.starts[size]
        whole = missing[starts + size] == missing[starts]
        starts, items = starts[whole], items[whole]
        terms = known[starts[:, None] + np.arange(size)]
        rarest = np.argsort(self.sizes[terms], axis=1, kind="stable")
        seeds = self.sizes[np.take_along_axis(terms, rarest[:, :1], 1)[:, 0]] if len(terms) else np.zeros(0, np.int64)
        ends = np.cumsum(seeds)
        for part in np.split(np.arange(len(terms)), np.flatnonzero(np.diff(ends // most)) + 1):
            if not len(part):
                continue
            which = np.repeat(part, seeds[part])
            first = terms[part, rarest[part, 0]]
            inner = np.arange(len(which)) - np.repeat(np.cumsum(seeds[part]) - seeds[part], seeds[part])
            start = (self.keys[np.repeat(self.lists[first], seeds[part]) + inner] & 0xFFFFFFFF) - rarest[which, 0]
            exact = np.ones(len(which), bool)
            for k in range(1, size):
                place = rarest[which, k]
                wanted = (terms[which, place] << 32) + start + place
                near = np.searchsorted(self.keys, wanted - slop)
                hit = self.keys[np.minimum(near, len(self.keys) - 1)]
                alive = (hit >= wanted - slop) & (hit <= wanted + slop)
                if slop:
                    at = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)]
                    exact &= at == wanted
                which, start, exact = which[alive], start[alive], exact[alive]
            yield items[which], start, exact

    def matches(self, phrases: Phrases, names: list[str], slop: int) -> Iterator[tuple]:
        """Runs of overlapping or touching phrase matches: (segment, document's place, item, start, length, exact)."""
        found = [np.stack([item, exact, start, start + size]) for size in phrases.starts for item, start, exact in self.find(phrases, size, slop)]
        if not found:
            return
        item, exact, start, end = np.concatenate(found, axis=1)
        # A near match may start up to ``slop`` words before its document.
        place = np.searchsorted(self.begins, start + slop, side="right") - 1
        order = np.lexsort((start, place, exact, item))
        item, exact, start, end, place = (x[order] for x in (item, exact, start, end, place))
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (place[1:] != place[:-1]) | (start[1:] > end[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item)) - 1
        for a, b in zip(first, last):
            p = int(place[a])
            yield self.number, p, names[item[a]], max(0, int(start[a] - self.begins[p])), int(end[b] - start[a]), bool(exact[a])


def find_phrases(index: DataFrame, items: DataFrame, width: int = 13, slop: int = 2, block_bytes: int = 8_000_000) -> DataFrame:
    """Where the documents of ``index`` hold phrases of ``items`` (item_id, text): exact matches, and near ones within ``slop``.

    A row is a run of matched phrases of one item: ``place`` is the document's place in its segment,
    ``start`` its word. All items are searched for, in blocks of about ``block_bytes`` of text, each with
    a scan of the index; the matches are written to the shared checkpoint folder. Items
    without words match nothing; a null item_id is reported as null.
    """

    spark = index.sparkSession
    path = scratch_path(spark, "matches")
    spark.createDataFrame([], MATCH).write.parquet(path)

    def search(names: list[str], phrases: Phrases) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            for batch in batches:
                for i in range(batch.num_rows):
                    rows = list(Segment(batch.slice(i, 1).to_pylist()[0]).matches(phrases, names, slop))
                    columns = zip(*rows) if rows else [[]] * 6
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in MATCH.split(", ")])

        return index.drop("doc_ids", "lengths").mapInArrow(run, MATCH)

    size = 0

    def block(item) -> int:
        nonlocal size
        size += len(item.text.encode())
        return size // block_bytes

    rows = items.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator()
    for _, part in groupby(rows, key=block):
        names, texts = zip(*((r.item_id, r.text.encode()) for r in part))
        _write(search(list(names), Phrases.of(list(texts), width)), path)
    return spark.read.parquet(path)


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """Per row of ``docs``: its words, those inside phrases of the items, which items, and whether it is contaminated.

    A document is contaminated if at least a twentieth of its words, and at least one, are hit. Null and
    wordless texts are not. ``n_near`` counts items that only match nearly (words moved by up to two places).
    """
    index = build_index(docs, scratch_path(spark, "phrases"))
    found = find_phrases(index, items, width)
    by_start = Window.partitionBy("segment", "place").orderBy("start", "length", "item")
    reached = F.coalesce(F.max(F.col("start") + F.col("length")).over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest("start", reached))
    hits = (
        found.where("exact")
        .withColumn("fresh", fresh)
        .groupBy("segment", "place")
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    )
    near = found.groupBy("segment", "place", "item").agg(F.max("exact").alias("exact")).where("NOT exact").groupBy("segment", "place").agg(F.count(F.lit(1)).alias("n_near"))
    sizes = _numbers("lengths")
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", sizes.alias("words"))).alias("place", "doc")).select(
        "segment", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.words").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, ["segment", "place"], "left").join(near, ["segment", "place"], "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def _numbers(column: str):
    """A column of packed 32-bit integers as an array of longs."""

    @F.arrow_udf("array<bigint>")
    def run(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(p, "<i4") for p in packed.to_pylist()], pa.list_(pa.int64()))

    return run(column)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages of 13 words, how much of each document they cover, and a digest of the items."""
    found = contamination(spark, load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near"
    )
