"""Size checks that guard broadcasts.

A side is broadcast only after its row count is measured against a bound;
beyond the bound the join falls back to a shuffle, so growth of the data
can't turn a broadcast into a driver or executor out-of-memory failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count runs a job over ``df``; callers pass small derived frames
    (distinct keys of a batch, per-partition bounds), not base tables.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
