"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return. ``bytes.split()`` uses the same six.
SPACES = b" \t\n\x0b\x0c\r"


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string array as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones each time: those whose ``key`` has the smallest hashes."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


_ODD = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers, modulo 2**64, of an odd number (up) or of its inverse (down)."""
    if len(_powers[kind]) < n:
        base = _ODD if kind == "up" else pow(_ODD, -1, 1 << 64)
        steps = np.full(max(n, _BLOCK + 4096), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def word_table(separators: bytes, lower: bool) -> np.ndarray:
    """For ``hash_words``: the value of each byte, 0 for those that end a word; ``lower`` makes A-Z count as a-z."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def hash_words(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and where each text's words begin (one entry more than texts).

    A word's hash is a polynomial of its bytes, found for many words at once from running sums. It
    depends on the word alone, so it is the same in every process.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if table[10]:
        raise ValueError("a line feed must end words")
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + _BLOCK)
        while end < len(data) and table[data[end - 1]]:
            end += 1
        values = table[data[at:end]]
        inside = np.zeros(len(values) + 2, np.int8)
        inside[1:-1] = values != 0
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("up", len(values)), out=sums[1:])
        h = (sums[last] - sums[first]) * _power("down", len(values) + 1)[first]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        hashes.append(h)
        starts.append(first + at)
        at = end
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)
