"""Scoring texts with an n-gram language model spread over shards.

Three-word counts over all training texts form tries: contexts of two words, pointers to their
successors, and smoothed probabilities. Both levels are monotone sequences in Elias-Fano form, and a
successor is looked up inside the range that its context points to. No machine holds the whole
model: texts are gathered into chunks, each chunk sends its distinct n-grams to the shards that know
them and gets probabilities back. A frequent n-gram is sent once per chunk, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import SPACES, fold, hash_words, utf8, word_table
from tidewater.session import scratch_path, ship_package
from tidewater.sources.lake import load

_WORDS = word_table(SPACES, lower=True)
#: The token that ends every text; two of them also precede it.
END = np.uint64(0x5851F42D4C957F2D)
#: A context is known by 40 bits of its hash, a successor within it by 24.
NEXT_BITS = 24
DISCOUNT, PRIOR = 0.75, 20.0


#: For each byte, the places of its one bits in order.
_ONES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable")


class EliasFano:
    """A sorted sequence of numbers: the low bytes packed apart, the high parts as a unary bitmap with a count every 64 bits.

    Views one flat buffer, which may be a mapped file, and is searched as it is stored: only the places asked for are read.
    """

    def __init__(self, data: np.ndarray):
        self.n, self.width, words = (int(x) for x in data[:24].view(np.uint64))
        parts = np.split(data[24:], np.cumsum([self.n * self.width, 8 * words]))
        self.low, self.bitmap = parts[0].reshape(self.n, self.width), parts[1].reshape(words, 8)
        #: One bits before each word of the bitmap.
        self.ones = parts[2].view("<u4")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values, n = values.astype(np.uint64), len(values)
        # The nearest whole byte: the bitmap then has at most 17 bits a value.
        width = (int(values[-1] // np.uint64(n)).bit_length() + 3) // 8 if n else 0
        low = values[:, None].view(np.uint8).reshape(n, 8)[:, :width].tobytes()
        high = (values >> np.uint64(8 * width)).astype(np.int64) + np.arange(n)
        # A zero follows the last number.
        words = (int(high[-1]) + 2 + 63) // 64 if n else 0
        bits = np.zeros(64 * words, np.uint8)
        bits[high] = 1
        ones = np.cumsum(bits.reshape(words, 64).sum(1, dtype=np.int64)) - bits.reshape(words, 64).sum(1, dtype=np.int64)
        return np.array([n, width, words], np.uint64).tobytes() + low + np.packbits(bits, bitorder="little").tobytes() + ones.astype("<u4").tobytes()

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the bitmap has its ``k``-th (from 0) one or zero."""
        before = self.ones if bit else np.arange(0, 64 * len(self.ones), 64, dtype=np.uint32) - self.ones
        word = np.searchsorted(before, k.astype(np.uint32), side="right") - 1
        data = self.bitmap[word] if bit else ~self.bitmap[word]
        k = k - before[word]
        seen = np.cumsum(np.bitwise_count(data), axis=1, dtype=np.uint8)
        byte = (seen <= k[:, None]).sum(1)
        rows = np.arange(len(k))
        k = k - np.where(byte > 0, seen[rows, byte - 1], 0)
        return 64 * word + 8 * byte + _ONES[data[rows, byte], k]

    def _low(self, places: np.ndarray) -> np.ndarray:
        full = np.zeros((len(places), 8), np.uint8)
        full[:, : self.width] = self.low[places]
        return full.view(np.uint64)[:, 0]

    def get(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        return ((self._select(places, 1) - places).astype(np.uint64) << np.uint64(8 * self.width)) | self._low(places)

    def find(self, values: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each value its first place from ``begin`` to before ``end``, and whether it is there."""
        most = 64 * len(self.ones) - int(self.ones[-1]) - int(np.bitwise_count(self.bitmap[-1]).sum()) - 1
        high = values >> np.uint64(8 * self.width)
        inside = high <= np.uint64(most)
        high = np.minimum(high, np.uint64(most)).astype(np.int64)
        # Numbers with these high parts lie between two zeros of the bitmap.
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        last = np.minimum(self._select(high, 0) - high, self.n if end is None else end)
        low, stop = np.maximum(first, begin), np.maximum(last, 0)
        wanted = values & np.uint64((1 << 8 * self.width) - 1)
        up = stop.copy()
        open_ = np.flatnonzero(low < up)
        while len(open_):
            middle = (low[open_] + up[open_]) // 2
            less = self._low(middle) < wanted[open_]
            low[open_[less]] = middle[less] + 1
            up[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < up[open_]]
        found = inside & (low < stop)
        found[found] = self._low(low[found]) == wanted[found]
        return low, found


def quantise(x: np.ndarray) -> np.ndarray:
    """Natural logarithms from -32 to 32 in 16 bits; 0 stands for a value of zero."""
    with np.errstate(divide="ignore"):
        return np.where(x > 0, np.clip(np.rint((np.log(x) + 32) * 1023), 1, 65535), 0).astype("<u2")


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp(codes / 1023 - 32.0), 0.0)


class Trie:
    """The n-grams of one shard: contexts, pointers into the successors, successors, and their quantised weights.

    ``path`` may be a file, which is then memory-mapped, or the same bytes in memory.
    """

    def __init__(self, path: str | bytes):
        data = np.frombuffer(path, np.uint8) if isinstance(path, bytes) else np.memmap(path, np.uint8, "r")
        sizes, at, parts = data[:48].view(np.uint64), 48, []
        for size in sizes:
            parts.append(data[at : at + int(size)])
            at += int(size)
        self.contexts, self.first, self.next = (EliasFano(p) for p in parts[:3])
        self.seen, self.backoff, self.probability = (p.view("<u2") for p in parts[3:])

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> bytes:
        """From distinct sorted keys (context bits, then successor bits) and how often each occurs."""
        context = keys >> np.uint64(NEXT_BITS)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(keys)))
        totals = np.add.reduceat(counts, first) if len(keys) else np.zeros(0)
        rank = np.repeat(np.arange(len(first), dtype=np.uint64), sizes)
        successors = (keys & np.uint64((1 << NEXT_BITS) - 1)) + (rank << np.uint64(NEXT_BITS))
        parts = [EliasFano.encode(context[first]), EliasFano.encode(np.append(first, len(keys))), EliasFano.encode(successors)]
        weights = totals, DISCOUNT * sizes / totals, (counts - DISCOUNT) / np.repeat(totals, sizes)
        parts += [quantise(x).tobytes() for x in weights]
        return np.array([len(p) for p in parts], np.uint64).tobytes() + b"".join(parts)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """For each key a row of codes: the context's count, its back-off weight, and the successor's discounted probability."""
        found = np.zeros((len(keys), 3), "<u2")
        if not self.contexts.n:
            return found
        rank, is_known = self.contexts.find(keys >> np.uint64(NEXT_BITS))
        known, rank = np.flatnonzero(is_known), rank[is_known]
        found[known, 0], found[known, 1] = self.seen[rank], self.backoff[rank]
        wanted = (keys[known] & np.uint64((1 << NEXT_BITS) - 1)) + (rank.astype(np.uint64) << np.uint64(NEXT_BITS))
        begin, end = self.first.get(rank).astype(np.int64), self.first.get(rank + 1).astype(np.int64)
        place, hit = self.next.find(wanted, begin, end)
        found[known[hit], 2] = self.probability[place[hit]]
        return found


@dataclass
class Tokens:
    """The tokens of a chunk of texts: word hashes with one END after each text, and where each text begins."""

    words: np.ndarray
    begins: np.ndarray

    @classmethod
    def read(cls, texts: list[bytes]) -> Tokens:
        words, firsts = hash_words(texts, _WORDS)
        return cls(np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts)))

    def keys(self) -> np.ndarray:
        """For each token its n-gram's 64 bits: 40 of the two tokens before it, 24 of its own. Then each text's last pair, as a context."""
        back = np.arange(len(self.words)) - np.repeat(self.begins[:-1], np.diff(self.begins))
        one = np.where(back >= 1, np.roll(self.words, 1), END)
        two = np.where(back >= 2, np.roll(self.words, 2), END)
        last = self.begins[1:] - 1
        return _key(np.append(two, one[last]), np.append(one, self.words[last]), np.append(self.words, np.full(len(last), END)))


def _key(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    pair = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xC2B2AE3D27D4EB4F)
    pair ^= pair >> np.uint64(29)
    return (pair >> np.uint64(NEXT_BITS) << np.uint64(NEXT_BITS)) | (c >> np.uint64(64 - NEXT_BITS))


def _shard_firsts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among sorted keys, and their number.

    A shard is a range of the highest 32 bits. They are hashed, so shards are even; they belong to the
    context, so its successors stay together; and neighbours within a range differ little, which
    keeps the exchanged differences short however many shards there are.
    """
    bounds = (np.arange(1, shards, dtype=np.uint64) << np.uint64(32)) // np.uint64(shards) << np.uint64(32)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


CHUNK = "chunk long, doc_ids array<long>, held array<boolean>, begins binary, tokens binary, words binary"
ASKED = "shard int, chunk long, kind string, keys binary, counts binary"


def _chunks(docs: DataFrame, held_out, path: str, chunk_bytes: int) -> DataFrame:
    """Texts gathered into chunks: the distinct words of each, and every token as a place among them."""

    def pack(number: int, ids: list, held: list, texts: list[bytes]) -> dict:
        t = Tokens.read(texts)
        words, which = np.unique(t.words, return_inverse=True)
        return {"chunk": number, "doc_ids": ids, "held": held, "begins": _squeeze(t.begins.astype("<i4")), "tokens": _squeeze(which.astype("<i4")), "words": _squeeze(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), *[(c, pa.binary()) for c in ("begins", "tokens", "words")]])
        number, ids, held, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                ids.append(doc_id)
                held.append(out)
                texts.append(text)
                size += len(text)
                if size >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist([pack(number, ids, held, texts)], schema)
                    number, ids, held, texts, size = number + 1, [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([pack(number, ids, held, texts)], schema)

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held"), "text").mapInArrow(run, CHUNK).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _tokens(row: dict) -> Tokens:
    return Tokens(_spread(row["words"], np.uint64)[_spread(row["tokens"], "<i4")], _spread(row["begins"], "<i4").astype(np.int64))


def _distinct(row: dict, shards: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind: the distinct keys, sorted; where each shard begins; where each token's key stands; and training counts."""
    t = _tokens(row)
    lengths, train = np.diff(t.begins), ~np.array(row["held"], bool)
    weight = np.repeat(train, lengths)
    for kind, keys, weights in (("words", t.words, weight), ("grams", t.keys(), np.append(weight, train))):
        found, which = np.unique(keys, return_inverse=True)
        yield kind, found, _shard_firsts(found, shards), which, np.bincount(which, weights, len(found)).astype(np.int64)


def score_texts(docs: DataFrame, held_out, chunk_bytes: int = 4_000_000, shard_bytes: int = 24_000_000) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    The model learns from rows where the column ``held_out`` is false. Tokens are words between white
    space with A-Z lowered, and an end. ``base_score`` is the log10 probability under add-half counts of
    single tokens; ``score`` that of the interpolated model, in which unknown words share one class.
    ``n_known`` counts tokens that training texts hold. Null and empty texts are an end alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chunks = _chunks(docs, held_out, scratch_path(spark, "ngram-chunks"), chunk_bytes)
    size = chunks.agg(F.sum(F.length("tokens") + F.length("words"))).first()[0] or 0
    shards = int(size * 4 // shard_bytes) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for kind, keys, firsts, _, counts in _distinct(row, shards):
                    parts = [(s, firsts[s], firsts[s + 1]) for s in range(shards) if firsts[s] < firsts[s + 1]]
                    deltas = [_squeeze(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts]
                    columns = [[s for s, _, _ in parts], [row["chunk"]] * len(parts), [kind] * len(parts), deltas, [_squeeze(counts[a:b].astype("<i4")) for _, a, b in parts]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary()))], names=["shard", "chunk", "kind", "keys", "counts"])

    def answer(rows: pa.Table) -> pa.Table:
        kind = rows["kind"][0].as_py()
        asked = [np.cumsum(_spread(k, np.uint64), dtype=np.uint64) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([_spread(c, "<i4") for c in rows["counts"].to_pylist()])
        every = np.concatenate(asked)
        order = np.argsort(every[counts > 0], kind="stable")
        keys, counts = every[counts > 0][order], counts[counts > 0][order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if kind == "words":
            place = [np.minimum(np.searchsorted(keys, a), max(len(keys) - 1, 0)) for a in asked]
            answers = [np.where(keys[p] == a, counts[p], 0) if len(keys) else np.zeros(len(a), np.int64) for p, a in zip(place, asked)]
        else:
            trie = Trie(Trie.build(keys, counts))
            answers = [trie.look_up(a).T.copy() for a in asked]
        n = len(asked)
        return pa.table({
            "chunk": rows["chunk"], "shard": rows["shard"], "kind": rows["kind"], "answer": pa.array([_squeeze(a.ravel()) for a in answers], pa.binary()),
            "types": pa.array([len(keys) if kind == "words" else 0] + [0] * (n - 1), pa.int64()), "total": pa.array([int(counts.sum()) if kind == "words" else 0] + [0] * (n - 1), pa.int64()),
        })

    path = scratch_path(spark, "ngram-answers")
    asked = chunks.mapInArrow(ask, ASKED)
    asked.groupBy("kind", "shard").applyInArrow(answer, "chunk long, shard int, kind string, answer binary, types long, total long").write.parquet(path)
    answers = spark.read.parquet(path)
    types, total = answers.agg(F.sum("types"), F.sum("total")).first()
    types, total = types or 0, total or 0

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        got = {(k, s): _spread(a, np.int64 if k == "words" else "<u2") for k, s, a in zip(found["kind"].to_pylist(), found["shard"].to_pylist(), found["answer"].to_pylist())}
        t, parts = _tokens(row), {}
        for kind, keys, firsts, place, _ in _distinct(row, shards):
            if kind == "words":
                parts[kind] = np.concatenate([got[kind, s] for s in range(shards) if (kind, s) in got])[place]
            else:
                parts[kind] = np.concatenate([got[kind, s].reshape(3, -1) for s in range(shards) if (kind, s) in got], axis=1)[:, place]
        count, n = parts["words"], len(t.words)
        last = t.begins[1:] - 1
        base = np.log10((count + 0.5) / (total + 0.5 * (types + 1)))
        one = np.where(count > 0, count - DISCOUNT * (count > 0), DISCOUNT * types + 1) / (total + 1)
        seen, backoff, found3 = (restore(c) for c in parts["grams"])
        # The pair of tokens that ends here is the context of the next token, or of the extra entry after a text's end.
        following = np.arange(1, n + 1)
        following[last] = n + np.arange(len(last))
        pair = np.where(seen[following] > 0, seen[following], 0.0)
        before = np.concatenate([[0], count[:-1]]).astype(float)
        before[t.begins[:-1]] = 0.0
        two = np.where(before > 0, (pair + PRIOR * one) / (before + PRIOR), one)
        three = np.where(seen[:n] > 0, found3[:n] + backoff[:n] * two, two)
        known = np.add.reduceat(count > 0, t.begins[:-1], dtype=np.int64)
        ids, held = pa.array(row["doc_ids"], pa.int64()), pa.array(row["held"], pa.bool_())
        sums = [np.add.reduceat(x, t.begins[:-1]) for x in (base, np.log10(np.minimum(three, 1.0)))]
        return pa.table({"doc_id": ids, "held_out": held, "n_tokens": np.diff(t.begins), "n_known": known, "train_tokens": np.full(len(ids), total), "base_score": sums[0], "score": sums[1]})

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def _squeeze(numbers: np.ndarray) -> bytes:
    """An array as compressed bytes. Equal-ranking bytes lie together, so the empty high bytes of small numbers cost nothing."""
    size = numbers.dtype.itemsize
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, size).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _spread(data: bytes, kind: type | str) -> np.ndarray:
    """The array of numbers of ``kind`` that ``_squeeze`` took."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)


def ngram_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its probability under single-token counts and under the n-gram model, learned from four of five folds."""
    return score_texts(load(spark, root, "documents"), fold(folds=5) == 1)
