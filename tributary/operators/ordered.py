"""Ordered computations per key that stay balanced when one key is hot.

A window partitioned by key sends all rows of a key to one task. When a
single key holds a large share of all changes (one product updated all
week), that one task would sort that share alone. These helpers split
each key's rows into ordered *buckets*: a coarse value that never decreases
along the order, such as the minute of a time or a block of offsets. The
row-level window runs per (key, bucket), and a small per-(key, bucket)
aggregate carries what crosses bucket borders (counts, maxima, first and
last values). The heaviest task then holds one bucket of one key, and the
bucket size is a parameter.

The aggregate has one row per (key, bucket), at most one per input row
and far fewer for busy keys. It is joined back on (key, bucket) with a merge
join, for which the rows already lie in order. It is never broadcast: with
many quiet keys it has nearly as many rows as the input, and Spark's size
estimate behind a JSON decode is hundreds of times too small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(BUCKET, bucket)


def _join_buckets(rows: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.join(per_bucket.hint("merge"), [*keys, BUCKET], "left")


def sequence_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, name: str = "seq"
) -> DataFrame:
    """Number rows 1, 2, … per key in ``order``.

    A row's number is its rank within its bucket plus the row count of the
    key's earlier buckets.
    """
    b = _with_bucket(df, bucket)
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    ranked = b.withColumn("_rank", F.row_number().over(within))
    return (
        _join_buckets(ranked, starts, keys)
        .withColumn(name, (F.col("_rank") + F.col("_before")).cast("bigint"))
        .drop("_rank", "_before", BUCKET)
    )


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
    first_in_bucket: Column,
    name: str,
    is_last: str | None = None,
) -> DataFrame:
    """The following row's ``value`` per key in ``order`` (NULL for the last row).

    ``first_in_bucket`` is an aggregate giving ``value`` of a bucket's first
    row in ``order`` (for a value that leads the order, ``min(value)``).
    ``is_last`` optionally names a boolean column that is true for the
    key's last row.
    """
    b = _with_bucket(df, bucket)
    firsts = b.groupBy(*keys, BUCKET).agg(first_in_bucket.alias("_first"))
    after = Window.partitionBy(*keys).orderBy(BUCKET)
    following = firsts.select(*keys, BUCKET, F.lead("_first").over(after).alias("_next_bucket_first"),
                              F.lead(F.lit(1)).over(after).isNull().alias("_last_bucket"))
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    stepped = b.withColumn("_next_in_bucket", F.lead(value).over(within)).withColumn(
        "_has_next_in_bucket", F.lead(F.lit(1)).over(within).isNotNull()
    )
    out = _join_buckets(stepped, following, keys).withColumn(
        name, F.when(F.col("_has_next_in_bucket"), F.col("_next_in_bucket")).otherwise(F.col("_next_bucket_first"))
    )
    if is_last:
        out = out.withColumn(is_last, ~F.col("_has_next_in_bucket") & F.col("_last_bucket"))
    return out.drop("_next_in_bucket", "_has_next_in_bucket", "_next_bucket_first", "_last_bucket", BUCKET)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
    last_in_bucket: Column,
    name: str,
) -> DataFrame:
    """The preceding row's ``value`` per key in ``order`` (NULL for the first row).

    ``last_in_bucket`` is an aggregate giving ``value`` of a bucket's last row.
    """
    b = _with_bucket(df, bucket)
    lasts = b.groupBy(*keys, BUCKET).agg(last_in_bucket.alias("_last"))
    before = Window.partitionBy(*keys).orderBy(BUCKET)
    preceding = lasts.select(*keys, BUCKET, F.lag("_last").over(before).alias("_prev_bucket_last"))
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    stepped = b.withColumn("_prev_in_bucket", F.lag(value).over(within)).withColumn(
        "_first_in_bucket", F.row_number().over(within) == 1
    )
    return (
        _join_buckets(stepped, preceding, keys)
        .withColumn(name, F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in_bucket")))
        .drop("_prev_in_bucket", "_first_in_bucket", "_prev_bucket_last", BUCKET)
    )


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, value: str, name: str
) -> DataFrame:
    """The greatest ``value`` among the key's earlier rows in ``order``
    (NULL for the first row)."""
    b = _with_bucket(df, bucket)
    maxima = b.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(*keys, BUCKET, F.max("_bucket_max").over(earlier_buckets).alias("_prior_max"))
    earlier_rows = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stepped = b.withColumn("_within_max", F.max(value).over(earlier_rows))
    return (
        _join_buckets(stepped, prior, keys)
        .withColumn(name, F.greatest(F.col("_within_max"), F.col("_prior_max")))
        .drop("_within_max", "_prior_max", BUCKET)
    )
