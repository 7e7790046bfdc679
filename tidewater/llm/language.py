"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the product of its letters' vectors,
each permuted by its place, and a text is the sum of its n-grams. Summing the texts of a language gives
its prototype, and a text belongs to the language whose prototype points most nearly the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import fold, utf8
from tidewater.session import ship_package
from tidewater.sources.lake import load

WIDTH, N, LETTERS = 1024, 3, 128
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    """For each code point: 0 if it is no letter, else 1 to 127. Letters are lowered; a to z and the common accented ones stay apart."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(len(codes)):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            codes[c] = low - 96 if low < 128 else 27 + low % 100
    return codes


_CODES = _letter_codes()


def letter_vectors() -> np.ndarray:
    """The random vectors of all letter codes, always the same; code 0, the gap between words, has one too."""
    return np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, WIDTH))


_LETTER_VECTORS = letter_vectors()


def ngram_vectors(ngrams: np.ndarray) -> np.ndarray:
    """Bound vectors of n-gram numbers (base ``LETTERS`` digits, first letter highest)."""
    bound = np.ones((len(ngrams), WIDTH), np.int8)
    for place in range(N):
        letter = ngrams // LETTERS ** (N - 1 - place) % LETTERS
        bound *= np.roll(_LETTER_VECTORS, place, axis=1)[letter]
    return bound


def text_vectors(texts: list[bytes]) -> np.ndarray:
    """The bundled vector of each whole text; all zero if it has no letter."""
    numbers, owners = [], []
    for i, t in enumerate(texts):
        points = np.frombuffer(t.decode().encode("utf-32-le"), "<u4")
        codes = np.concatenate([[0], _CODES[points], [0]]).astype(np.int32)
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) >= N:
            found = sum(codes[p : len(codes) - N + 1 + p] * LETTERS ** (N - 1 - p) for p in range(N))
            numbers.append(found)
            owners.append(np.full(len(found), i))
    if not numbers:
        return np.zeros((len(texts), WIDTH), np.float32)
    number, owner = np.concatenate(numbers), np.concatenate(owners)
    seen = np.zeros(LETTERS**N, bool)
    seen[number] = True
    ngrams = np.flatnonzero(seen)
    index = np.zeros(LETTERS**N, np.int32)
    index[ngrams] = np.arange(len(ngrams))
    counts = np.bincount(owner * len(ngrams) + index[number], minlength=len(texts) * len(ngrams)).reshape(len(texts), -1)
    return counts.astype(np.float32) @ ngram_vectors(ngrams).astype(np.float32)


def _blocks(texts: list[bytes], rows: int = 64, size: int = 1 << 20):
    """Consecutive blocks of at most ``rows`` texts and, but for a longer single text, ``size`` bytes."""
    block, held = [], 0
    for t in texts:
        if block and (len(block) == rows or held + len(t) > size):
            yield block
            block, held = [], 0
        block.append(t)
        held += len(t)
    if block:
        yield block


def _sample(docs: DataFrame, most: int) -> DataFrame:
    """(doc_id, lang): of each language the ``most`` ids with the smallest hashes.

    Only ids are ranked, first within 64 parts of each language, so that no task sorts all ids of a common one.
    """
    ids = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("order")).distinct()
    for group in (["lang", F.pmod("order", F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= most).drop("place")
    return ids.select("doc_id", "lang")


def prototypes(docs: DataFrame, most: int = 300) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes, from at most ``most`` documents of each ``lang``.

    Rows with a null language, text or ``doc_id`` are ignored. Each text counts with the same weight. Tasks add up the
    texts they read and only sums travel; they are whole numbers, so the result does not depend on their order.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = iter(batch.column(0).to_pylist())
            for block in _blocks(utf8(batch.column(1))):
                vectors = text_vectors(block).astype(float)
                units = np.rint(vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9) * 2**30).astype(np.int64)
                for unit in units:
                    lang = next(langs)
                    totals[lang] = totals.get(lang, 0) + unit
        columns = [pa.array(list(totals), pa.string()), pa.array([t.tolist() for t in totals.values()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "vector"])

    # At most ``most`` ids a language.
    taken = docs.select("doc_id", "lang", "text").where("text IS NOT NULL").join(F.broadcast(_sample(docs, most)), ["doc_id", "lang"])
    parts = taken.select("lang", "text").mapInArrow(bundle, "lang string, vector array<bigint>")
    sums = parts.select("lang", F.posexplode("vector").alias("place", "x")).groupBy("lang", "place").agg(F.sum("x").alias("x"))
    found = sorted(sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "x"))).alias("vector")).select("lang", "vector.x").collect())
    vectors = np.array([r.x for r in found], float).reshape(-1, WIDTH)
    return [r.lang for r in found], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, learn: DataFrame) -> DataFrame:
    """``docs`` with a struct ``language``: ``lang``, learned from ``learn`` (doc_id, text, lang), and ``score``, its cosine (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is every text if nothing was learned.
    """
    ship_package(docs.sparkSession)
    names, profiles = prototypes(learn)

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in _blocks(utf8(texts)):
            vectors = text_vectors(block)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ profiles.T / np.maximum(norms, 1e-9)[:, None] if names else np.zeros((len(block), 1))
            best = cosines.argmax(1)
            known = (norms > 0) & bool(names)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, np.clip(cosines.max(1), 0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn("language", run("text"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, learned from two of three folds of the documents, and the cosine to that language."""
    docs, held_out = load(spark, root, "documents"), fold(folds=3) == 1
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
