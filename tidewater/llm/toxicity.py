"""Toxicity scoring with subword-bag embeddings.

A word is the average of the vectors of its character n-grams, a passage the average of its words,
and a linear softmax over that vector says whether the passage is toxic. Misspelled words share most
n-grams with words seen in training. Vectors and softmax are trained together. A text is as toxic as
its worst passage, so length does not dilute an insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import bounded_sample, fold, utf8
from tidewater.session import ship_package
from tidewater.sources.lake import load

BUCKETS, SIZES, PASSAGE = 1 << 17, (3, 4, 5), 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]
_LOWER[list(b"\t\n\x0b\x0c\r")] = 32


@dataclass
class Grams:
    """The n-gram buckets of all words, where each word's begin, and where each text's words begin (one entry more each)."""

    buckets: np.ndarray
    words: np.ndarray
    texts: np.ndarray


def grams(texts: list[bytes]) -> Grams:
    """Character n-grams (bytes, A-Z lowered) of the words of each text; one space on each side marks a word's ends."""
    data = _LOWER[np.frombuffer(b" " + b"".join(t + b" " for t in texts) + b"    ", np.uint8)]
    blank = data == 32
    begins = np.flatnonzero(blank[:-1] & ~blank[1:])
    spaces = np.cumsum(blank)
    found, owners = [], []
    code = data[: len(data) - 1].astype(np.uint32) * np.uint32(257) + data[1:]
    for n in range(3, max(SIZES) + 1):
        m = len(data) - n + 1
        code = code[:m] * np.uint32(0x01000193) ^ data[n - 1 :]
        if n in SIZES:
            at = np.flatnonzero(spaces[n - 2 : n - 2 + m] == spaces[:m])
            at = at[~(blank[at] & blank[at + 1])]
            h = code[at] * np.uint32(0x9E3779B1)
            found.append((h >> np.uint32(15)).astype(np.int32))
            owners.append(np.searchsorted(begins, at, side="right").astype(np.int32) - 1)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    firsts = np.searchsorted(owner[order], np.arange(len(begins) + 1))
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Grams(np.concatenate(found)[order], firsts, np.searchsorted(begins, ends))


def _means(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Mean of each stretch of ``values``; 0 for an empty one."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)


def worst_passages(g: Grams, bucket_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text, the passage of up to ``PASSAGE`` words with the highest mean score: its score, first word and length."""
    sums = np.concatenate([[0.0], np.cumsum(_means(bucket_scores[g.buckets], g.words))])
    n = len(g.texts) - 1
    best, first, length = np.zeros(n), g.texts[:-1].copy(), np.minimum(np.diff(g.texts), PASSAGE)
    for i in np.flatnonzero(length):
        a, b, k = g.texts[i], g.texts[i + 1], length[i]
        means = (sums[a + k : b + 1] - sums[a : b + 1 - k]) / k
        j = int(np.argmax(means))
        best[i], first[i] = means[j], a + j
    return best, first, length


def train(texts: list[bytes], toxic: np.ndarray, width: int = 8, epochs: int = 40, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax; returns each bucket's contribution to the toxic logit, and the bias.

    The first epochs read whole texts, the others only each text's worst passage, chosen anew each time.
    Texts are held as n-grams in blocks of about a megabyte. Steps are scaled per parameter by past gradients. Without both labels nothing is learned: all score alike.
    """
    if not len(toxic) or toxic.all() or not toxic.any():
        return np.zeros(BUCKETS), float(np.clip(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)), -8, 8))
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, width))
    out, bias = rng.normal(0, 0.1, (width, 2)), np.zeros(2)
    past = [np.full_like(vectors, 1e-8), np.full_like(out, 1e-8), np.full_like(bias, 1e-8)]
    target = np.stack([~toxic, toxic], 1).astype(float)
    ends = np.cumsum([len(t) for t in texts]) >> 20
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    blocks = [(grams(texts[i:j]), target[i:j]) for i, j in zip(cuts, cuts[1:])]
    for epoch in range(epochs):
        steps = [np.zeros_like(vectors), np.zeros_like(out), np.zeros_like(bias)]
        for g, wanted in blocks:
            first, length = g.texts[:-1], np.diff(g.texts)
            if epoch >= 2:
                _, first, length = worst_passages(g, vectors @ (out[:, 1] - out[:, 0]))
            text = np.repeat(np.arange(len(wanted)), length)
            word = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(first, length)
            sizes = g.words[word + 1] - g.words[word]
            weight = np.repeat(1 / (np.maximum(sizes, 1) * length[text]), sizes)
            at = np.arange(len(weight)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(g.words[word], sizes)
            bucket, owner = g.buckets[at], np.repeat(text, sizes)
            mean = np.stack([np.bincount(owner, weight * vectors[bucket, d], len(wanted)) for d in range(width)], 1)
            logits = mean @ out + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - wanted) / len(texts)
            back = error @ out.T
            for d in range(width):
                steps[0][:, d] += np.bincount(bucket, weight * back[owner, d], BUCKETS)
            steps[1] += mean.T @ error
            steps[2] += error.sum(0)
        for value, step, seen in zip((vectors, out, bias), steps, past):
            seen += step**2
            value -= rate * step / np.sqrt(seen)
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def toxicity(docs: DataFrame, labels: DataFrame, most: int = 1000) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that the whole text is toxic.

    Learns from ``labels`` (doc_id, toxic 0 or 1; other values are ignored): the texts of at most
    ``most`` toxic and twice as many other documents. Null and empty texts get the score of no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = [bounded_sample(labels.where((F.col("toxic") == y) & F.col("doc_id").isNotNull()).select("doc_id", "toxic"), "doc_id", n) for y, n in ((1, most), (0, 2 * most))]
    rows = docs.select("doc_id", "text").join(F.broadcast(known[0].unionByName(known[1])), "doc_id").toArrow().sort_by("doc_id")
    table, bias = train(utf8(rows["text"].combine_chunks()), np.array(rows["toxic"].to_pylist(), int) == 1)
    shared = spark.sparkContext.broadcast(table.astype(np.float32))

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        scores, rows, size = [], [], 0
        for t in [*utf8(texts), None]:
            if t is None or size > 1 << 20:
                scores.append(worst_passages(grams(rows), shared.value)[0])
                rows, size = [], 0
            if t is not None:
                rows.append(t)
                size += len(t)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(scores) + bias, -50, 50))))

    return docs.withColumn("toxicity", run("text"))


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Per document: its toxicity, learned from three of four folds of the labelled documents, and the prediction at ``threshold``."""
    held_out = fold(folds=4) == 2
    scored = toxicity(load(spark, root, "documents").select("doc_id", "text"), load(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
