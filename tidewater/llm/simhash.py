"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are compared through an inverted index over their eight positional bytes. Two that
differ in few bits must agree in most bytes: pairs on a common list are counted by the bytes they
share, and those that reach the guaranteed number are verified bit by bit. Groups are the connected
components of the links that remain.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import utf8
from tidewater.operators.graph import connected_components
from tidewater.session import checkpoint_root, ship_package
from tidewater.sources.lake import load

BYTES = 8


def simhash(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the word shingles, repeats included: a bit is set if over half their XXH64 values (seed 42) set it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """``simhash`` of a text column as a signed long; null texts have no words and give 0."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in utf8(texts)], pa.int64())

    return run(text)


def _masks(runs: list[list[int]]) -> list[Column]:
    """For each list of byte positions, the signed long that keeps these bytes of a fingerprint."""
    return [F.lit(int(np.array([sum(0xFF << 8 * p for p in run)], np.uint64).view(np.int64)[0])) for run in runs]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` (0 to 7) bits, a below b.

    The eight positional bytes form ``max_bits + 2`` runs, of which differing bits leave two equal, so each
    fingerprint goes onto one list per two runs, keyed by its bytes there. For each pair on a list the equal
    bytes are tallied. Pairs with the ``8 - max_bits`` that are guaranteed are then compared bit by bit.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must lie between 0 and {BYTES - 1}")
    runs = [r.tolist() for r in np.array_split(np.arange(BYTES), min(BYTES, max_bits + 2))]
    keys = [sum(kept, []) for kept in combinations(runs, len(runs) - max_bits)]
    lists = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(m) for m in _masks(keys)])).alias("positions", "shared"))
    a, b = lists.alias("a"), lists.alias("b")
    differing = F.col("a.print").bitwiseXOR(F.col("b.print"))
    equal_bytes = sum((F.when(differing.bitwiseAND(m) == 0, 1).otherwise(0) for m in _masks([[p] for p in range(BYTES)])), F.lit(0))
    on = (F.col("a.positions") == F.col("b.positions")) & (F.col("a.shared") == F.col("b.shared")) & (F.col("a.print") < F.col("b.print"))
    near = a.join(b, on & (equal_bytes >= BYTES - max_bits) & (F.bit_count(differing) <= max_bits))
    return near.select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of each document under links of at most ``max_bits`` bits.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included. Equal
    fingerprints always link, so repeated rows and all wordless texts (null, empty, blank) share a
    group. Rows with a null ``doc_id`` are returned too but never name a group of others. Links are
    found between distinct fingerprints, so copies add rows but no pairs.
    """
    checkpoint_root(spark)
    ship_package(spark)
    marked = docs.select("doc_id", fingerprint("text", shingle).alias("print")).checkpoint()
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = connected_components(spark, close_pairs(firsts.select("print"), max_bits)).withColumnsRenamed({"node": "print", "component": "root"})
    rooted = firsts.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of the documents: three-word shingles, at most two differing bits."""
    return near_duplicates(spark, load(spark, root, "documents"))
