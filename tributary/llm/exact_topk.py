"""Exact top-k search by inner product over integer-quantised vectors.

Vectors are packed into tiles of a few thousand rows. Each query tile meets each
shard of tiles once: one matrix product per pair of tiles gives all scores, of
which only every query's best k leave the task. The per-shard lists are then merged
in a tree, ``fan_in`` lists at a time, so no task ever sees all lists of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
QUERY_ROWS = 512
_TILE = "dims int, n int, ids binary, cells binary"


def quantise(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id`` and ``cells`` = floor(scale * x) of each component as a long.

    Vectors that are null or hold a null or non-finite component are left out.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("v").isNotNull() & F.forall("v", finite))
        .select("id", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("long")).alias("cells"))
    )


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Pack the rows of each partition into tiles, apart by vector length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def tile(dims: int) -> pa.RecordBatch:
            ids, cells = zip(*sorted(held.pop(dims), key=lambda r: r[0]), strict=True)
            return pa.RecordBatch.from_pydict(
                {
                    "dims": pa.array([dims], pa.int32()),
                    "n": pa.array([len(ids)], pa.int32()),
                    "ids": [np.array(ids, np.int64).tobytes()],
                    "cells": [np.array(cells, np.int64).tobytes()],
                }
            )

        for batch in batches:
            cells = batch.column("cells")
            flat, ends = cells.flatten().to_numpy(), np.cumsum(cells.value_lengths().to_numpy(zero_copy_only=False))
            start = 0
            for key, end in zip(batch.column("id").to_pylist(), ends, strict=True):
                held.setdefault(int(end - start), []).append((key, flat[start:end]))
                if len(held[int(end - start)]) == size:
                    yield tile(int(end - start))
                start = end
        for dims in list(held):
            yield tile(dims)

    return rows.mapInArrow(pack, _TILE)


def _rows(ids: bytes, cells: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, np.int64)
    return keys, np.frombuffer(cells, np.int64).reshape(len(keys), dims)


def _best(queries: tuple, shard: tuple, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best k rows of one tile for each query of another: (query id, id, score)."""
    (q_ids, q), (ids, v) = queries, shard
    top = max(1, int(np.abs(q).max(initial=0))) * max(1, int(np.abs(v).max(initial=0))) * max(1, q.shape[1])
    # Whole numbers stay exact in floating point up to 2**24 and 2**53; beyond that the integer product is used.
    kind = np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64
    scores = (q.astype(kind) @ v.T.astype(kind)).astype(np.int64)
    for row, query in enumerate(q_ids):
        score = scores[row]
        own = ids != query
        if len(score) > k + 1:
            # ids ascend within a tile, so of equal scores the first ones have the smaller ids
            least = np.partition(score, len(score) - k - 1)[len(score) - k - 1]
            own &= score >= least
        at = np.flatnonzero(own)
        at = at[np.argsort(-score[at], kind="stable")[:k]]
        yield np.full(len(at), query), ids[at], score[at]


def top_k(candidates: DataFrame, queries: DataFrame, k: int, shards: int, fan_in: int = 16) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both inputs are results of :func:`quantise`. A query's own row (same id) is no
    candidate; ties go to the smaller id; vectors are compared with those of the
    same length only. Returns ``query_id, rank, vec_id, score``; a query without
    any candidate has no row. Scores must fit in a long.
    """
    tiles = _tiles(candidates, TILE_ROWS).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    asked = _tiles(queries, QUERY_ROWS).select(
        "dims",
        F.col("ids").alias("q_ids"),
        F.col("cells").alias("q_cells"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked_rows = _rows(row["q_ids"], row["q_cells"], row["dims"])
                found = list(_best(asked_rows, _rows(row["ids"], row["cells"], row["dims"]), k))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns] + [pa.array(np.full(len(columns[0]), row["shard"], np.int32))],
                    ["query_id", "vec_id", "score", "shard"],
                )

    best = tiles.join(asked, ["shard", "dims"]).mapInArrow(multiply, "query_id long, vec_id long, score long, shard int")
    groups = shards
    while True:
        groups = -(-groups // fan_in)
        merged = F.floor(F.col("shard") / fan_in).cast("int") if groups > 1 else F.lit(0)
        best = best.withColumn("shard", merged)
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if groups == 1:
            return best.select("query_id", "rank", "vec_id", "score")
