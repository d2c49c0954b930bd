"""Reconcile a replica with its source, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_by_key(source: DataFrame, replica: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Keys that are 'missing' (source only), 'extra' (replica only) or
    'different' (any of ``columns`` differs; NULL equals NULL, text compares
    exactly). Equal keys give no row.

    Both sides are projected to the key and compared columns before a
    single full outer join on the key, so the shuffle carries only those
    columns. Keys are unique on each side (a source table's primary key,
    a replica's collapsed state), so the join is one-to-one and a hot key
    can't multiply rows.
    """
    src = source.select(*key, *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_in_source"))
    rep = replica.select(*key, *[F.col(c).alias(f"_r_{c}") for c in columns], F.lit(True).alias("_in_replica"))
    joined = src.join(rep, key, "full_outer")
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_r_{c}"))
    status = (
        F.when(F.col("_in_replica").isNull(), F.lit("missing"))
        .when(F.col("_in_source").isNull(), F.lit("extra"))
        .when(differs, F.lit("different"))
    )
    return joined.select(*key, status.alias("status")).filter(F.col("status").isNotNull())
