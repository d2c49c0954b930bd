"""Mixing sources to target weights with proportionate-fair block scheduling.

Each source is cut into blocks of equal size. With a target weight of w (a share of
all output), block i of a source (from 0) is released at slot i / w and is due by
slot (i + 1) / w, both rounded outwards. Taking, slot by slot, the released block
with the earliest deadline keeps every source less than one block away from its
target share at any point of the output.

Times are computed from the exact weights, so the deviation doesn't add up over a long
output. The driver places the blocks one by one; it handles only their numbers,
and rows find their block's slot by a join.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to this many blocks, the table of their slots is sent to all tasks; a larger one is joined by a shuffle.
SENT_BLOCKS = 2_000_000


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, array[int]]:
    """The slots of each source's blocks, in order. ``blocks`` says how many it has."""
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    total = sum(exact.values())
    # Slots between two blocks of a source, as a fraction.
    gaps = {source: (total / exact[source]).as_integer_ratio() for source, n in blocks.items() if n}
    slots = {source: array("q") for source in blocks}
    waiting = [(0, source) for source in sorted(gaps)]
    ready: list[tuple[int, str]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            over, under = gaps[source]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * over // under), source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        slot += 1
        if len(slots[source]) < blocks[source]:
            over, under = gaps[source]
            heapq.heappush(waiting, (len(slots[source]) * over // under, source))
    return slots


def numbered(rows: DataFrame, group: Column, order: Column, bucket_rows: int = 50_000) -> DataFrame:
    """Add ``_number``, the place of each row in its group from 0, in hash order.

    A group is split into buckets by its rows' hash, so that a source with a third of
    all rows is numbered by many tasks; bucket sizes are added up in a small table.
    """
    total = rows.count()
    buckets = max(1, -(-total // bucket_rows))
    keyed = rows.withColumn("_group", group).withColumn("_hash", F.xxhash64(order))
    keyed = keyed.withColumn("_bucket", F.floor((F.shiftrightunsigned("_hash", 33) * buckets) / F.lit(1 << 31)))
    sizes = keyed.groupBy("_group", "_bucket").count()
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_group", "_bucket").orderBy("_hash", order)
    placed = keyed.withColumn("_row", F.row_number().over(within) - 1).join(
        offsets.withColumnsRenamed({"_group": "_g", "_bucket": "_b"}),
        F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")),
    )
    return placed.withColumn("_number", F.col("_row") + F.col("_before")).drop("_hash", "_row", "_before", "_g", "_b", "_bucket")


def mix(docs: DataFrame, weights: Mapping[str, float], source: str = "source", key: str = "doc_id", block_rows: int = 32) -> DataFrame:
    """Give every document its place in an output that follows the target weights.

    Adds ``slot`` (the block's place in the output) and ``place`` (the row's place in
    its block); order by both to read the mixture. A null source counts as the empty
    name. Every source of the data needs a positive weight. No row is dropped or
    repeated, and columns of these two names are replaced. When a source has run out, slots
    stay empty and the others keep to their own weights.
    """
    name = F.coalesce(F.col(source), F.lit(""))
    blocks = {r.s: -(-r["count"] // block_rows) for r in docs.groupBy(name.alias("s")).count().collect()}
    slots = schedule(weights, blocks)
    columns = [
        pa.array([s for s, placed in slots.items() for _ in placed], pa.string()),
        pa.array([n for placed in slots.values() for n in range(len(placed))], pa.int64()),
        pa.array([slot for placed in slots.values() for slot in placed], pa.int64()),
    ]
    table = docs.sparkSession.createDataFrame(pa.table(columns, ["_source", "_n", "_slot"]))
    whole = docs.select(F.struct("*").alias("_doc"), name.alias("_source"), F.col(key).alias("_key"))
    rows = numbered(whole, F.col("_source"), F.col("_key")).withColumn("_n", F.floor(F.col("_number") / block_rows))
    placed = rows.join(F.broadcast(table) if len(columns[0]) <= SENT_BLOCKS else table, ["_source", "_n"])
    return placed.select(
        *[F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("slot", "place")],
        F.col("_slot").alias("slot"),
        (F.col("_number") % block_rows).cast("int").alias("place"),
    )


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.7) -> dict[str, float]:
    """Weights in proportion to each source's rows to the power ``exponent``.

    An exponent below 1 raises small sources against large ones. The number of
    sources must fit the driver, as must any table of target weights.
    """
    counts = docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("s")).count().collect()
    return {r.s: r["count"] ** exponent for r in counts}
