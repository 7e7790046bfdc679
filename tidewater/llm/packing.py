"""Packing tokenised examples into fixed-length training sequences.

An example has three demands: tokens, one segment, and loss-bearing tokens (those the model is
trained to predict; in instruction data the prompt's tokens carry no loss). A sequence has a limit
on each. Every task packs the examples of its own partition from a bounded window, so packing needs
no shuffle and a hot source or a very long document costs no more than its tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import utf8
from tidewater.session import ship_package
from tidewater.sources.lake import load

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``window`` is how many waiting examples a task chooses from."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    window: int = 1024


@dataclass
class Piece:
    """Tokens [start, start + length) of one example; those from ``loss_from`` on bear loss."""

    doc: int
    start: int
    length: int
    loss_from: int

    def loss(self, length: int | None = None) -> int:
        end = self.start + (self.length if length is None else length)
        return max(0, end - max(self.start, self.loss_from))

    def fitting(self, tokens: int, loss: int) -> int:
        """The longest prefix within ``tokens`` tokens and ``loss`` loss-bearing tokens."""
        return min(self.length, tokens, max(0, self.loss_from - self.start) + loss)


class Packer:
    """Bin packing of a stream of examples by the dot-product heuristic.

    The open sequence takes the waiting example whose demands point most in the direction of its
    free room (largest dot product) among those that fit. If none fits, the best-aligned example is
    cut, so a sequence closes full unless its segments or loss-bearing tokens run out first. A
    sequence that closes short is dealt into power-of-two lengths, which need no padding.
    """

    def __init__(self, limits: Limits, emit: Callable[[Piece, int, int], None]):
        self.limits, self.emit = limits, emit
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Piece] = []
        self.demand = np.zeros((3, 0))
        self.arrived: list[Piece] = []
        self.sequences = 0

    def add(self, piece: Piece) -> None:
        self.arrived.append(piece)
        if len(self.arrived) >= self.limits.window:
            self.pack(keep=self.limits.window)

    def _need(self, p: Piece) -> tuple[int, int, int]:
        return p.length, 1, p.loss()

    def pack(self, keep: int = 0) -> None:
        """Fill sequences until at most ``keep`` examples wait."""
        self.demand = np.hstack([self.demand, np.array([self._need(p) for p in self.arrived], float).reshape(-1, 3).T])
        self.waiting += self.arrived
        self.arrived = []
        alive = np.ones(len(self.waiting), bool)
        left = len(self.waiting)
        while left > keep:
            room, placed = self.size.copy(), []
            while left and room[0] >= 1 and room[1] >= 1:
                align = (room / self.size**2) @ self.demand
                fits = alive & (self.demand[0] <= room[0]) & (self.demand[1] <= room[1]) & (self.demand[2] <= room[2])
                whole = bool(fits.any())
                i = int(np.argmax(np.where(fits if whole else alive, align, -1.0)))
                p = self.waiting[i]
                take = p.length if whole else p.fitting(int(room[0]), int(room[2]))
                if not take:
                    break
                placed.append(Piece(p.doc, p.start, take, p.loss_from))
                room -= self._need(placed[-1])
                if take == p.length:
                    alive[i] = False
                    left -= 1
                else:
                    p.start, p.length = p.start + take, p.length - take
                    self.demand[:, i] = self._need(p)
            self.close(placed)
        self.waiting = [p for p, a in zip(self.waiting, alive) if a]
        self.demand = self.demand[:, alive]

    def close(self, placed: list[Piece]) -> None:
        total = sum(p.length for p in placed)
        lengths = [total] if total == self.limits.tokens else [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
        parts = iter(placed)
        p = next(parts, None)
        for length in lengths:
            offset = 0
            while offset < length:
                take = min(p.length, length - offset)
                self.emit(Piece(p.doc, p.start, take, p.loss_from), self.sequences, offset)
                offset += take
                p = Piece(p.doc, p.start + take, p.length - take, p.loss_from) if take < p.length else next(parts, None)
            self.sequences += 1


class CachedTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes, remembering each word's ids.

    Meant for tokenizers that lower ASCII letters and first split a text at white space and between
    letters and punctuation. A text's ids are then those of its words in order, and a plain word, with
    or without a closing punctuation mark, goes straight to the merges. Texts that may hold a special
    token keep their letter case. The memory is emptied when it holds ``most`` words.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.most, self.known = most, {}

    def __call__(self, text: bytes) -> bytes:
        words = (text if b"<|" in text else text.lower()).split()
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > self.most:
            known.clear()
        odd = []
        for word in {w for w in words if w not in known}:
            plain = word.rstrip(b".,")
            letters = plain.decode()
            if letters.isalpha() and letters == letters.lower() and is_normalized("NFC", letters):
                known[word] = self._piece(plain) + (self._piece(word[len(plain) :]) if len(plain) < len(word) else b"")
            else:
                odd.append(word)
        for word, found in zip(odd, self.tokenizer.encode_batch_fast([w.decode() for w in odd], add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(known.__getitem__, words))

    def _piece(self, piece: bytes) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            symbols = piece.decode() if piece.isascii() else self.symbols(piece.decode())[0][0]
            ids = self.known[piece] = b"".join([t.id.to_bytes(4, "little") for t in self.merge(symbols)])
        return ids


_TOKENIZERS: dict[str, CachedTokenizer] = {}


def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = CachedTokenizer(path)
    return _TOKENIZERS[path]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Tokenise every whole text and pack the tokens into sequences within ``limits``.

    ``tokenizer`` is a tokenizer file whose pieces never span white space, readable on executors.
    Each example ends with ``end_id``. ``prompt`` names a text column that precedes ``text`` and bears
    no loss. One row per piece: its document, the tokens before it in the document, its length, the
    CRC-32 of its ids (as unsigned little-endian 32-bit integers), the document's tokens, its
    sequence, its offset there, and how many of its tokens bear loss.

    Null and empty texts are one token long. Repeated rows are packed each time. A null doc_id stays
    null. An empty table gives no rows. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out = _tokenizer(tokenizer), []
        end = np.array([end_id], "<u4").tobytes()
        examples: dict[int, list] = {}  # number -> [doc_id, ids, tokens not yet emitted]
        first = TaskContext.get().partitionId() << 33

        def emit(p: Piece, sequence: int, offset: int) -> None:
            example = examples[p.doc]
            ids = example[1]
            out.append((example[0], p.start, p.length, zlib.crc32(memoryview(ids)[4 * p.start : 4 * (p.start + p.length)]), len(ids) // 4, first + sequence, offset, p.loss()))
            example[2] -= p.length
            if not example[2]:
                del examples[p.doc]

        def rows() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * 8
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])
            out.clear()
            return batch

        packer, number = Packer(limits, emit), 0
        for batch in batches:
            for doc_id, before, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), utf8(batch.column(2))):
                lead = encode(before)
                ids = lead + encode(text) + end
                examples[number] = [doc_id, ids, len(ids) // 4]
                packer.add(Piece(number, 0, len(ids) // 4, len(lead) // 4))
                number += 1
            yield rows()
        packer.pack()
        yield rows()

    ship_package(docs.sparkSession)
    before = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), before.alias("prompt"), "text").mapInArrow(run, PIECES)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens of the lower-casing word tokenizer."""
    return pack_for_training(load(spark, root, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the corpus's tokenizer, from the folder that TOKENIZER_DIR names; id 1 ends a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
