"""Whitening of vectors from an exact integer covariance.

Components are integers here, so every sum can be exact. Each task cuts the rows into bit
planes: one bit per row says whether a component, counted from its smallest value, has that
bit. The product of two components, summed over 64 rows, is then a weighted count of the bits
that two machine words share. The sums are centred as integers, and only the finished
covariance is rounded, once per entry, before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored

#: Rows whose bit planes one task holds at a time.
PLANE_ROWS = 1 << 16
#: Components with less than this share of the greatest variance count as constant.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into whitened components: ``(n * x - sums) / n @ axes``."""

    n: int
    sums: list[int]
    #: One column per component, divided by the root of its variance.
    axes: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: np.ndarray
    #: Greatest distance of any component's value from its mean, times ``n``.
    reach: int


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and cells (rows by components) of each batch, whose rows have one length."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("id"), batch.column("cells").flatten().to_numpy().reshape(batch.num_rows, -1)


def _extent(cells: DataFrame) -> tuple[int, list[int], list[int]] | None:
    """Number of vectors of the most common length, and each component's lowest and highest value."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("cells")
            lengths, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy()
            of_value = np.repeat(lengths, lengths)
            for dims in np.unique(lengths[lengths > 0]):
                part = flat[of_value == dims].reshape(-1, dims)
                yield pa.RecordBatch.from_pydict(
                    {
                        "dims": pa.array(np.full(dims, dims), pa.int32()),
                        "place": pa.array(np.arange(dims), pa.int32()),
                        "n": pa.array(np.full(dims, len(part)), pa.int64()),
                        "low": part.min(0),
                        "high": part.max(0),
                    }
                )

    found = cells.mapInArrow(measure, "dims int, place int, n long, low long, high long")
    places = found.groupBy("dims", "place").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    best = places.groupBy("dims").agg(F.max("n").alias("n")).orderBy(F.desc("n"), "dims").first()
    if best is None:
        return None
    rows = places.where(F.col("dims") == best["dims"]).orderBy("place").collect()
    return best["n"], [r["low"] for r in rows], [r["high"] for r in rows]


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bits of non-negative values (rows by components) as 64-row words: component, bit, word."""
    rows, dims = values.shape
    planes = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((values.T >> bit & 1).astype(bool), axis=1)
        planes[:, bit, : packed.shape[1]] = packed
    return planes.view(np.uint64)


def cross_sums(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows: of each component, and of the product of each pair."""
    dims, bits, _ = planes.shape
    # Products of more bits don't fit a machine integer when summed over a block.
    kind = np.int64 if 2 * bits + 18 < 63 else object
    weights = np.array([1 << b for b in range(bits)], kind)
    products = np.zeros((dims, dims), kind)
    for i in range(dims):
        for bit in range(bits):
            shared = np.bitwise_count(planes[i, bit] & planes[i:]).sum(-1, dtype=np.int64)
            products[i, i:] += (shared.astype(kind) * weights).sum(1) * weights[bit]
    totals = (np.bitwise_count(planes).sum(-1, dtype=np.int64).astype(kind) * weights).sum(1)
    return totals, products


def _scatter(cells: DataFrame, low: list[int], bits: int) -> tuple[list[int], dict[tuple[int, int], int]]:
    """Exact sums of all shifted components and of their products, over all rows."""
    dims, base = len(low), np.array(low, np.int64)
    ends = np.triu_indices(dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, products = np.zeros(dims, object), np.zeros(len(ends[0]), object)
        held: list[np.ndarray] = []

        def close() -> None:
            nonlocal totals, products
            if held:
                t, p = cross_sums(bit_planes(np.concatenate(held), bits))
                totals, products = totals + t.astype(object), products + p[ends].astype(object)
                held.clear()

        for _, values in _matrices(batches):
            for start in range(0, len(values), PLANE_ROWS):
                held.append(values[start : start + PLANE_ROWS] - base)
                if sum(map(len, held)) >= PLANE_ROWS:
                    close()
        close()
        yield pa.RecordBatch.from_pydict(
            {
                "i": pa.array([*range(dims), *ends[0]], pa.int32()),
                "j": pa.array([*[-1] * dims, *ends[1]], pa.int32()),
                "total": [str(v) for v in [*totals, *products]],
            }
        )

    parts = cells.mapInArrow(add, "i int, j int, total string")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    by_place = {(r["i"], r["j"]): int(r["total"]) for r in sums}
    return [by_place[i, -1] for i in range(dims)], by_place


def fit(cells: DataFrame, most: int) -> tuple[DataFrame, Whitening | None]:
    """Fit the whitening to all vectors; keep at most ``most`` components.

    ``cells`` has ``id`` and ``cells``, integers whose spread per component is below 2**50.
    Vectors of another length than the most common one (ties: the shortest) are left out; the
    rest is returned with the whitening. Repeated vectors count as often as they stand there.
    None if no component varies, so also for an empty table or a single vector.
    """
    extent = _extent(cells)
    if extent is None:
        return cells.limit(0), None
    n, low, high = extent
    kept = cells.where(F.size("cells") == len(low))
    shifted, sums = _scatter(kept, low, max(1, max(h - b for h, b in zip(high, low, strict=True)).bit_length()))
    covariance = np.zeros((len(low), len(low)))
    for i in range(len(low)):
        for j in range(i, len(low)):
            # Exact up to this one division.
            covariance[i, j] = covariance[j, i] = (n * sums[i, j] - shifted[i] * shifted[j]) / n**2
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:most]
    order = order[variance[order] > max(variance.max(), 0) * LEAST_VARIANCE]
    if not len(order):
        return kept, None
    totals = [s + n * b for s, b in zip(shifted, low, strict=True)]
    reach = max(max(n * h - t, t - n * b) for h, b, t in zip(high, low, totals, strict=True))
    scaled = axes[:, order] / np.sqrt(variance[order])
    return kept, Whitening(n, totals, scaled, variance[order] / np.trace(covariance), reach)


def whiten(cells: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` (squared distance from the mean times n squared, exact) and
    ``whitened`` (one double per component) of each vector."""
    shared = cells.sparkSession.sparkContext.broadcast(model)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        fits = len(m.sums) * m.reach**2 < 2**63 and m.n * max(map(abs, m.sums)) < 2**63
        sums = np.array(m.sums, np.int64 if fits else object)
        for ids, values in _matrices(batches):
            centred = values.astype(sums.dtype) * m.n - sums
            squares = (centred**2).sum(1)
            deviation = pa.array(squares).cast(pa.string()) if fits else pa.array([str(v) for v in squares])
            whitened = centred.astype(float) / m.n @ m.axes
            ends = np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, deviation, pa.ListArray.from_arrays(ends, whitened.ravel())], ["id", "deviation", "whitened"]
            )

    turned = cells.mapInArrow(turn, "id long, deviation string, whitened array<double>")
    return turned.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, np.zeros(components), np.zeros((components, components))
        for batch in batches:
            if batch.num_rows:
                values = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, components)
                n, total, products = n + len(values), total + values.sum(0), products + values.T @ values
        sums = np.concatenate([[n], total, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums)], ["place", "total"])

    parts = whitened.select("whitened").mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.array([r["total"] for r in parts.orderBy("place").collect()])
    mean = sums[1 : components + 1] / sums[0]
    covariance = sums[components + 1 :].reshape(components, components) / sums[0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(components)).max())


def whitened_vectors(cells: DataFrame, most: int) -> DataFrame:
    """Whiten all vectors and report on the fit, one row per vector and component.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit),
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``. Components without
    variance can't be scaled to one and are left out.
    """
    kept, model = fit(stored(cells, "whitening-cells"), most)
    if model is None:
        columns = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return cells.sparkSession.createDataFrame([], columns)
    vectors = whiten(kept, model)
    error = identity_error(vectors, len(model.explained))
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return vectors.select("id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "id",
        (F.col("_place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("_place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
