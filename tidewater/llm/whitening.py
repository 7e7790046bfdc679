"""Whitening of embeddings: the leading principal components of a table of vectors, and each vector in their units.

The components come from a Chebyshev-filtered subspace iteration. The covariance is never formed: a
pass over the vectors multiplies it with a narrow block of directions, centring each vector first. A
polynomial in such products damps the directions of small variance, a QR step makes the rest orthogonal
again, and a Rayleigh-Ritz step gives eigenvectors and what is still missing in them. The iteration
ends when that is next to nothing. Only blocks as wide as a vector and some tens of columns reach the
driver, one for each parallel task.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path, ship_package
from tidewater.sources.lake import load

BLOCKS = "width int, ids array<long>, vectors binary, sums binary"
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
#: Vectors are packed in blocks of about this many bytes.
BLOCK_BYTES = 4_000_000


class Grid(NamedTuple):
    """Entries become whole numbers, ``floor(scale * entry) + shift``, so that their sums are exact. Steps beyond 2**40 count as that."""

    scale: int = 1024
    shift: int = 100_000

    def whole(self, packed: bytes, width: int) -> np.ndarray:
        return np.clip(np.floor(self.scale * np.frombuffer(packed, "<f8").reshape(-1, width)), -(2**40), 2**40).astype(np.int64) + self.shift


class Components(NamedTuple):
    """Leading eigenvectors (columns) and eigenvalues of the covariance of ``n`` vectors with sums ``sums``."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def pack_vectors(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Write the usable vectors (vec_id, embedding) in blocks of one width, each with its sums per dimension.

    Null and empty vectors are left out, and those with null or non-finite entries.
    """
    ship_package(vectors.sparkSession)
    path = scratch_path(vectors.sparkSession, "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("width", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("sums", pa.binary())])
        for batch in batches:
            lists = batch.column(1)
            widths = np.diff(lists.offsets.to_numpy())
            entries = lists.values.to_numpy(zero_copy_only=False).astype("<f8")
            starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
            entries = entries[lists.offsets[0].as_py() :]
            usable = lists.is_valid().to_numpy(zero_copy_only=False) & (widths > 0)
            for width in np.unique(widths[usable]).tolist():
                rows = np.flatnonzero(usable & (widths == width))
                table = entries[starts[rows][:, None] + np.arange(width)]
                fine = np.isfinite(table).all(axis=1)
                rows, table = rows[fine], table[fine]
                step = max(1, BLOCK_BYTES // (8 * width))
                for a in range(0, len(rows), step):
                    part = table[a : a + step].tobytes()
                    sums = grid.whole(part, width).sum(axis=0).astype("<i8").tobytes()
                    yield pa.RecordBatch.from_pylist([{"width": width, "ids": batch.column(0).take(pa.array(rows[a : a + step])).to_pylist(), "vectors": part, "sums": sums}], schema)

    entries = F.col("embedding").cast("array<double>")
    vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("embedding")).mapInArrow(run, BLOCKS).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def count_and_sums(blocks: DataFrame) -> tuple[int, list[int]]:
    """How many vectors the blocks hold, and their sums per dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            n += int(batch.column(0).to_numpy().sum())
            sums = sums + sum(np.frombuffer(s.as_py(), "<i8").astype(object) for s in batch.column(1))
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "sums": [[str(s) for s in sums]]})

    tasks = blocks.sparkSession.sparkContext.defaultParallelism
    parts = blocks.select(F.size("ids").alias("n"), "sums").coalesce(tasks).mapInArrow(run, "n long, sums array<string>").collect()
    return sum(p.n for p in parts), [sum(map(int, s)) for s in zip(*(p.sums for p in parts))]


def covariance_times(blocks: DataFrame, grid: Grid, mean: np.ndarray, n: int, directions: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times the columns of ``directions``, and its trace, from one pass over the vectors."""
    width = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, trace = np.zeros(directions.shape), 0.0
        for batch in batches:
            for packed in batch.column(0):
                centred = grid.whole(packed.as_py(), width) - mean
                product += centred.T @ (centred @ directions)
                trace += float(np.square(centred).sum())
        yield pa.RecordBatch.from_pydict({"product": [product.tobytes()], "trace": [trace]})

    tasks = blocks.sparkSession.sparkContext.defaultParallelism
    parts = blocks.select("vectors").coalesce(tasks).mapInArrow(run, "product binary, trace double").collect()
    return sum(np.frombuffer(p.product).reshape(directions.shape) for p in parts) / n, sum(p.trace for p in parts) / n


def leading_components(blocks: DataFrame, grid: Grid, components: int = 8, columns: int = 32, tolerance: float = 1e-12, most_passes: int = 2000) -> Components | None:
    """The eigenvectors of the largest eigenvalues, each within ``tolerance`` of fulfilling its equation, relative to the largest.

    ``columns`` directions are iterated, more than are wanted: the further the last of them lies below
    the wanted ones, the fewer passes are needed. Directions without variance are no components. None if
    there are no vectors.
    """
    n, sums = count_and_sums(blocks)
    if not n:
        return None
    mean = np.array([s / n for s in sums])
    width = len(mean)
    wanted, columns = min(components, width), min(max(columns, components), width)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, columns)))[0]
    passes = 0
    while True:
        product, trace = covariance_times(blocks, grid, mean, n, q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        missing = float(np.linalg.norm(product - q * values, axis=0)[:wanted].max())
        passes += 1
        varied = values[0] * n > 0.25  # Whole numbers that differ at all have a variance of at least 1 / 2n.
        if missing <= tolerance * values[0] or not varied:
            break
        if passes > most_passes:
            raise RuntimeError(f"components are not settled after {passes} passes: {missing / values[0]:.1e} is missing")
        # Damp what lies between zero and the last iterated value; grow the wanted part enough, but keep the columns apart.
        half = max(values[-1], 1e-9 * values[0]) / 2
        growth = [float(np.arccosh(max(values[i] / half - 1, 1 + 1e-9))) for i in (0, wanted - 1)]
        degree = int(np.clip(np.log(missing / (tolerance * values[0])) / growth[1] + 2, 2, max(2, 20 / growth[0])))
        scale = first = half / (values[0] - half)
        before, q = q, (product - half * q) * (scale / half)
        for _ in range(degree - 1):
            after = 1 / (2 / first - scale)
            product, _ = covariance_times(blocks, grid, mean, n, q)
            before, q, scale = q, 2 * after / half * (product - half * q) - scale * after * before, after
            passes += 1
        q = np.linalg.qr(q)[0]
    kept = int((values[:wanted] > 1e-12 * values[0]).sum()) if varied else 0
    q, product, values = q[:, :kept], product[:, :kept], values[:kept]
    inner = q.T @ product / np.sqrt(np.outer(values, values))
    return Components(n, sums, q, values, trace, float(np.abs(inner - np.eye(kept)).max(initial=0)))


def whiten(vectors: DataFrame, components: int = 8, grid: Grid = Grid()) -> DataFrame:
    """Each vector of ``vectors`` (vec_id, embedding) projected on the leading components, in units of unit variance.

    One row per usable vector and component, numbered from 1 by falling variance; components without
    variance give no rows. Null and empty vectors are left out, and those with null or non-finite entries.
    If lengths differ, the most frequent one counts (the longest of several), and other vectors are left
    out. Repeated and null ids are rows like any other. ``deviation`` is the exact squared distance from
    the mean, times the square of the number of vectors; ``explained`` is the component's share of all
    variance, and ``identity_error`` how far the covariance of the result is from the identity.
    """
    blocks = pack_vectors(vectors, grid)
    width = blocks.groupBy("width").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("width")).limit(1).collect()
    blocks = blocks.where(F.col("width") == (width[0].width if width else 0))
    fit = leading_components(blocks, grid, components) if width else None
    if fit is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    mean, sums = np.array([s / fit.n for s in fit.sums]), np.array(fit.sums, object)
    turn, kept = fit.vectors / np.sqrt(fit.values), len(fit.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x = grid.whole(row["vectors"], len(mean))
                size = len(x)
                far = np.square(fit.n * (x - mean)).sum(axis=1).max(initial=0)
                away = fit.n * (x if far < 2**62 else x.astype(object)) - (sums.astype(np.int64) if far < 2**62 else sums)
                deviation = pa.array([Decimal(int(v)) for v in (away * away).sum(axis=1)], pa.decimal128(38, 0))
                each = np.repeat(np.arange(size), kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], pa.int64()).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                        pa.array(np.full(len(each), fit.n)),
                        deviation.take(pa.array(each)),
                        pa.array(((x - mean) @ turn).ravel()),
                        pa.array(np.tile(fit.values / fit.trace, size)),
                        pa.array(np.full(len(each), fit.identity_error)),
                    ],
                    names=[c.split()[0] for c in WHITENED.split(", ")],
                )

    return blocks.select("ids", "vectors").mapInArrow(run, WHITENED)


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the eight leading components of the table, whitened. A deviation too large for a long is null."""
    return whiten(load(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
