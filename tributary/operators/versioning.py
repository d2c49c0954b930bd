"""Versioned tables: collapse a change history to its current state.

A replicated table is an append-only history of change rows. Its current
state is, per key, the row greatest in the version order
``(source_ts_ms, _offset, _partition, _topic)``, *kept even when it is a
delete* (a tombstone). Live rows are the current rows that are not deletes.
The delete filter must come after the collapse, or a deleted key would come
back through an older version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.sizing import broadcast_if_small
from tributary.schemas import VERSION_ORDER

TABLE_KEY = ["table_name", "id"]


def _version_desc():
    return [F.col(c).desc() for c in VERSION_ORDER]


def latest_version(changes: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The highest-version row per key, tombstones kept.

    Planned as ``row_number() == 1`` over the key. Spark turns that into a
    window group limit that also runs *before* the shuffle, so each map task
    sends at most one row per key: a key that holds a large share of all
    changes is reduced on the map side and doesn't skew the reduce side.
    Repeated input rows (redelivered records) are identical, so they can't
    change the winner; the result is idempotent and order-independent.
    """
    key = key or TABLE_KEY
    w = Window.partitionBy(*key).orderBy(*_version_desc())
    return changes.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def live_rows(changes: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Current contents: the latest version per key, unless it is a delete."""
    return latest_version(changes, key).filter(F.col("is_deleted") == 0)


def state_as_of(changes: DataFrame, version_ms: int, key: list[str] | None = None) -> DataFrame:
    """Live rows as they stood at ``version_ms``: only changes with
    ``source_ts_ms <= version_ms`` count. The filter is on the history, so
    it is pushed down to the scan."""
    return live_rows(changes.filter(F.col("source_ts_ms") <= F.lit(version_ms)), key)


def apply_changes(
    state: DataFrame,
    batch: DataFrame,
    key: list[str] | None = None,
    broadcast_keys_below: int = 2_000_000,
    batch_rows: int | None = None,
) -> DataFrame:
    """Upsert a batch of change rows into compacted state.

    Per key the greatest of the stored row and the batch rows wins, so an
    older event never overwrites a newer one and replaying a batch changes
    nothing. Keys the batch doesn't touch keep their state row untouched:
    they pass through an anti join against the batch's distinct keys,
    which is broadcast when the key count is within ``broadcast_keys_below``
    (so the large state isn't shuffled), and shuffled otherwise. Only
    touched keys go through the version collapse. A caller that already
    knows the batch's row count passes it as ``batch_rows``, which bounds
    the key count without running a count.
    """
    key = key or TABLE_KEY
    keys = batch.select(*key).distinct()
    if batch_rows is not None and batch_rows <= broadcast_keys_below:
        touched = F.broadcast(keys)
    else:
        touched = broadcast_if_small(keys, broadcast_keys_below)
    untouched = state.join(touched, key, "left_anti")
    contenders = state.join(touched, key, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_version(contenders, key))


def net_changes(before: DataFrame, after: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Net effect between two states of live rows: 'created', 'removed' or
    'changed' (same key, different ``data``) per key; equal keys give nothing."""
    key = key or TABLE_KEY
    a = before.select(*key, F.col("data").alias("_old"))
    b = after.select(*key, F.col("data").alias("_new"))
    joined = a.join(b, key, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("created"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed"))
    )
    return joined.select(*key, change.alias("change")).filter(F.col("change").isNotNull())


def snapshot_rows(snapshot: DataFrame, table_name: str, ts_ms: int, database: str, image: Column) -> DataFrame:
    """A source table snapshot as change rows: one ``r`` row per source row
    at version time ``ts_ms``, the row as its JSON payload.

    Snapshot rows sort below every record position at the same version time,
    so a change committed at exactly that time wins over the snapshot.
    """
    return snapshot.select(
        F.lit(table_name).alias("table_name"),
        F.col("id").cast("long").alias("id"),
        image.alias("data"),
        F.lit("r").alias("op"),
        F.lit(0).alias("is_deleted"),
        F.lit(ts_ms).cast("long").alias("source_ts_ms"),
        F.lit(database).alias("source_db"),
        F.lit(table_name).alias("source_table"),
        F.lit("").alias("_raw_message"),
        F.timestamp_millis(F.lit(ts_ms)).alias("_ingestion_time"),
        F.lit("").alias("_topic"),
        F.lit(-1).alias("_partition"),
        F.lit(-1).cast("long").alias("_offset"),
    )


def merge_snapshot(
    state: DataFrame,
    snapshot: DataFrame,
    table_name: str,
    ts_ms: int,
    prune: bool = False,
    database: str = "inventory",
    key: list[str] | None = None,
) -> DataFrame:
    """Merge a fresh snapshot of a source table into stored state.

    Snapshot rows supersede stored rows of older versions. A re-snapshot
    carries no deletes, so a key deleted while capture was down stays live;
    with ``prune`` such keys (live in state, absent from the snapshot, and
    older than it) get a delete row at the snapshot time.
    """
    from tributary.operators.capture import row_image

    key = key or TABLE_KEY
    rows = snapshot_rows(snapshot, table_name, ts_ms, database, row_image(snapshot))
    merged = apply_changes(state, rows, key)
    if not prune:
        return merged
    vanished = (
        state.filter((F.col("is_deleted") == 0) & (F.col("source_ts_ms") < F.lit(ts_ms)))
        .join(rows.select(*key), key, "left_anti")
        .withColumn("op", F.lit("d"))
        .withColumn("is_deleted", F.lit(1))
        .withColumn("source_ts_ms", F.lit(ts_ms).cast("long"))
        .withColumn("_ingestion_time", F.timestamp_millis(F.lit(ts_ms)))
    )
    return apply_changes(merged, vanished, key)
