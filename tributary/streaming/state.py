"""Streaming current state.

Each micro-batch of decoded change rows is collapsed to its own latest row
per key and written as a delta named by the epoch id; every few epochs the newest base version and the deltas since are folded
into a new base version. Readers take the latest row per key over the
newest base plus the later deltas. The latest-version collapse gives the
same answer however its input is split, so the result equals the latest
version over all records whatever the micro-batch boundaries, and a
micro-batch costs as much as its own rows, not the whole state. A retried
epoch finds its delta complete and reuses it; after a restart the query
resumes from its checkpoint. There is no watermark: a late record is still
compared by version, so nothing is dropped as too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.decode import decode_changes, assign_tables, to_change_rows
from tributary.operators.versioning import latest_version
from tributary.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA
from tributary.sinks import folders
from tributary.sinks import versions as V


def change_row_stream(raw: DataFrame, topic_tables: dict[str, list[str]], clock: Column | None = None) -> DataFrame:
    """Decoded change rows of the task topics, as a stream."""
    kept = raw.filter(F.col("topic").isin(sorted(topic_tables)))
    return to_change_rows(decode_changes(assign_tables(kept, topic_tables)), clock)


# Epochs between compactions of the state deltas into a new base version.
COMPACT_EVERY = 50


def _delta_base(state_base: str) -> str:
    return f"{state_base.rstrip('/')}/deltas"


def _first_version(spark: SparkSession, state_base: str) -> int:
    """The version of the running query's epoch 0, behind all deltas of earlier queries.

    A query with a new checkpoint counts its epochs from 0 again; its first version is
    stored under its id, so that it finds the same one after a restart.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    path = f"{state_base.rstrip('/')}/queries/{query_id}"
    if not V.path_exists(spark, f"{path}/_SUCCESS"):
        newest = V.latest_complete(spark, _delta_base(state_base))
        first = 0 if newest is None else newest + 1
        spark.range(1).select(F.lit(first).cast("long").alias("first")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["first"]


def _state_writer(state_base: str, compact_every: int):
    deltas = _delta_base(state_base)

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch_id += _first_version(spark, state_base)
        # The batch's own latest row per key; a retried epoch rewrites the
        # same delta unless it is already complete.
        V.publish(latest_version(batch.select(*CHANGE_COLUMNS)), deltas, epoch_id)
        if (epoch_id + 1) % compact_every == 0 and _outgrown(spark, state_base):
            compact_state(spark, state_base, upto_epoch=epoch_id)

    return write


def _outgrown(spark: SparkSession, state_base: str) -> bool:
    """Whether the deltas since the newest base take at least half its size.

    Compaction rewrites the whole state, so with this the bytes written stay in proportion to the changes.
    """
    base, deltas = V.latest_complete(spark, state_base) or 0, _delta_base(state_base)
    later = sum(folders.size(spark, V.version_path(deltas, e)) for e in V.complete_versions(spark, deltas) if e >= base)
    return 2 * later >= (folders.size(spark, V.version_path(state_base, base)) if base else 0)


def _state_parts(spark: SparkSession, state_base: str, upto_epoch: int | None = None) -> tuple[int, DataFrame | None]:
    """The newest base version (covering epochs below its number) and the
    deltas of later epochs up to ``upto_epoch``."""
    base_version = V.latest_complete(spark, state_base) or 0
    if upto_epoch is not None:
        base_version = max([v for v in V.complete_versions(spark, state_base) if v <= upto_epoch + 1] or [0])
    parts = []
    if base_version:
        parts.append(V.version_path(state_base, base_version))
    for epoch in V.complete_versions(spark, _delta_base(state_base)):
        if epoch >= base_version and (upto_epoch is None or epoch <= upto_epoch):
            parts.append(V.version_path(_delta_base(state_base), epoch))
    return base_version, spark.read.schema(CHANGE_SCHEMA).parquet(*parts) if parts else None


def compact_state(spark: SparkSession, state_base: str, upto_epoch: int) -> None:
    """Fold the newest base and the deltas up to ``upto_epoch`` into base
    version ``upto_epoch + 1``, laid out in key order. Readers switch to it
    once it is complete; a retried compaction finds it complete and stops. What only the
    versions before the previous base need is removed."""
    base, parts = _state_parts(spark, state_base, upto_epoch)
    if parts is None:
        return
    V.publish(
        latest_version(parts),
        state_base,
        upto_epoch + 1,
        sort_by=["table_name", "id"],
        range_partition_by=["table_name", "id"],
    )
    # Readers may still use the base before this one with its deltas, but nothing older.
    V.remove_before(spark, state_base, base)
    V.remove_before(spark, _delta_base(state_base), base)


def start_state_stream(
    changes: DataFrame,
    state_base: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = 5,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep current state (tombstones kept) up to date from a stream of change rows.

    Each micro-batch writes only its own changed keys, so its cost grows
    with the batch, not with the state; every ``compact_every`` epochs the
    deltas are folded into a new base version, if they have grown to half its size.
    """
    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _state_writer(state_base, compact_every)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_state(spark: SparkSession, state_base: str) -> DataFrame:
    """Current state: the latest version per key over the newest base and
    the deltas written since."""
    _, parts = _state_parts(spark, state_base)
    if parts is None:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return latest_version(parts)
