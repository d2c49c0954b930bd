"""Sink jobs: store change rows in history tables and maintain current state.

The batch sink reads the change topics, decodes them, quarantines records
that can't be decoded, and appends change rows to one history table per
task table. State jobs fold the history into a published current-state
table, either in one pass (compaction) or batch by batch (upserts).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.decode import (
    RAW_POSITION,
    accepted,
    add_change_fields,
    assign_tables,
    decode_envelopes,
    keyless_reason,
    normalize_changes,
    record_time_clock,
    rejected,
)
from tributary.operators.versioning import apply_changes as upsert, latest_version, live_rows
from tributary.plans.inputs import history, records, tasks
from tributary.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, RAW_SCHEMA
from tributary.session import new_run_dir
from tributary.sinks import history as H
from tributary.sinks import parts
from tributary.sinks import versions as V
from tributary.sources.tables import SinkTask, table_names, topic_tables

SPLIT_TIME_MS = 1772668800000  # 2026-03-05 00:00 UTC
LAST_MINUTES = dt.datetime(2026, 3, 8, 23, 58, tzinfo=dt.timezone.utc)

# Accepted records without a numeric key, kept as they came.
KEYLESS_TABLE = "keyless_records"
KEYLESS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [f for f in RAW_SCHEMA.fields if f.name in RAW_POSITION]
    + [T.StructField(c, T.StringType()) for c in ("reason", "key", "value")]
)


class Store:
    """A fresh catalog database with its folder, for one run of a job."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.location = new_run_dir(spark, label)
        self.database = f"{label}_{uuid.uuid4().hex[:10]}"

    def ensure(self, table: str) -> DataFrame:
        return H.ensure_table(self.spark, self.database, table, self.location)

    def read(self, table: str) -> DataFrame:
        return H.read_history(self.spark, self.database, table)

    def read_all(self, tables: list[str]) -> DataFrame:
        out = None
        for t in tables:
            part = self.read(t)
            out = part if out is None else out.unionByName(part)
        return out


def run_batch_sink(
    spark: SparkSession,
    raw: DataFrame,
    task_list: list[SinkTask],
    store: Store,
    batch_id: str,
    clock: Column | None = None,
    keyless: str = "keep",
) -> None:
    """Decode ``raw`` records of the task topics and append them to the task tables.

    Undecodable records go to the quarantine table. With ``keyless="reject"`` records
    without a numeric key go to a table of their own, where they don't overwrite key 0.
    The few records set aside are found in a pass of their own. Decoded records are many times
    the size of their files, so they are never kept in memory between the passes.
    """
    mapping = topic_tables(task_list)
    names = table_names(task_list)
    for t in names:
        store.ensure(t)
    quarantine = H.ensure_quarantine(spark, store.database, store.location)
    decoded = decode_envelopes(raw.filter(F.col("topic").isin(sorted(mapping))))
    bad = rejected(decoded).select("topic", "partition", "offset", "timestamp", "value", "reject_reason")
    H.append_batch(spark, bad, store.database, quarantine, batch_id, position=RAW_POSITION)
    if keyless == "reject":
        H.ensure_table(spark, store.database, KEYLESS_TABLE, store.location, KEYLESS_SCHEMA)
        judged = assign_tables(add_change_fields(accepted(decoded)), mapping).withColumn("reason", keyless_reason())
        unkeyed = judged.filter("reason is not null").select(*KEYLESS_SCHEMA.names)
        H.append_batch(spark, unkeyed, store.database, KEYLESS_TABLE, batch_id, position=["table_name", *RAW_POSITION])
    append_records(spark, raw, mapping, store, batch_id, clock, keyless)


def append_records(
    spark: SparkSession,
    raw: DataFrame,
    mapping: dict[str, list[str]],
    store: Store,
    batch_id: str,
    clock: Column | None = None,
    keyless: str = "keep",
) -> None:
    """Decode the records of each table's own topics and append them to it.

    Copies are removed from the short raw records, not from the change rows, which hold their text twice.
    """
    for table in sorted({t for tables in mapping.values() for t in tables}):
        feeds = {topic: [table] for topic, tables in mapping.items() if table in tables}
        changes = normalize_changes(raw, feeds, clock if clock is not None else record_time_clock(), keyless=keyless)
        H.append_batch(spark, changes, store.database, table, batch_id, copies=False)


def sink_changes_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch sink; the history tables after the run."""
    task_list = tasks(spark, tables_dir)
    store = Store(spark, "history")
    run_batch_sink(spark, records(spark, tables_dir), task_list, store, batch_id="full")
    return store.read_all(table_names(task_list)).select(*CHANGE_COLUMNS)


def keyless_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sink with keyless records set aside; those records, for repair."""
    task_list = tasks(spark, tables_dir)
    store = Store(spark, "keyed")
    run_batch_sink(spark, records(spark, tables_dir), task_list, store, batch_id="full", keyless="reject")
    return store.read(KEYLESS_TABLE)


def append_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all decoded change rows to their task tables once; the stored rows."""
    task_list = tasks(spark, tables_dir)
    store = Store(spark, "append")
    names = table_names(task_list)
    for t in names:
        store.ensure(t)
    append_records(spark, records(spark, tables_dir), topic_tables(task_list), store, batch_id="all")
    return store.read_all(names).select(*CHANGE_COLUMNS)


def ensure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create one change table per task table in a new store; their row counts."""
    store = Store(spark, "tables")
    rows = []
    for t in table_names(tasks(spark, tables_dir)):
        rows.append((t, store.ensure(t).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def task_fanout_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one sink per task into a shared store; rows and distinct ids per table."""
    task_list = tasks(spark, tables_dir)
    store = Store(spark, "fanout")
    raw = records(spark, tables_dir)
    for task in task_list:
        run_batch_sink(spark, raw, [task], store, batch_id=f"task-{task.task_name}")
    names = table_names(task_list)
    stored = store.read_all(names).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )
    listed = spark.createDataFrame([(n,) for n in names], "table_name string")
    return listed.join(stored, "table_name", "left").select(
        "table_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )


def compact_history(history_rows: DataFrame, base: str, version: int) -> DataFrame:
    """Publish the latest version per key, tombstones kept, sorted by key,
    as a new version under ``base``; returns the published table."""
    current = latest_version(history_rows)
    path = V.publish(current, base, version, sort_by=["table_name", "id"], range_partition_by=["table_name", "id"])
    return history_rows.sparkSession.read.schema(CHANGE_SCHEMA).parquet(path)


def compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the change history into a new stored table, one row per key."""
    base = new_run_dir(spark, "compacted")
    return compact_history(history(spark, tables_dir, dedupe=False, spread=True), base, 1)


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink the history, then compact each table into a new version and read
    the current version back; the history tables stay as they are."""
    task_list = tasks(spark, tables_dir)
    store = Store(spark, "history")
    run_batch_sink(spark, records(spark, tables_dir), task_list, store, batch_id="full")
    stored = store.read_all(table_names(task_list)).select(*CHANGE_COLUMNS)
    base = f"{store.location}/compacted"
    version = (V.latest_complete(spark, base) or 0) + 1
    compact_history(stored, base, version)
    return V.read_current(spark, base, CHANGE_SCHEMA)


def fold_batches(changes: DataFrame, batch_of: Column, base: str) -> DataFrame:
    """Fold change rows into published state one batch at a time.

    ``batch_of`` gives each row's batch number; batches are applied in
    ascending order with :func:`tributary.operators.versioning.apply_changes`,
    starting from empty state. The rows are first written once, partitioned
    by batch, so each step reads only its own partition; each merge is
    published as a new version that the next step reads back, which keeps
    every plan short. Only the two newest versions stay. A rerun skips
    versions that are already complete. Copies of a change don't matter.
    """
    spark = changes.sparkSession
    staged_path = f"{base}/batches"
    if not V.path_exists(spark, f"{staged_path}/_SUCCESS"):
        changes.withColumn("_batch_key", batch_of.cast("long")).write.mode("overwrite").partitionBy(
            "_batch_key"
        ).option("compression", "zstd").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # One row per batch; the number of batches is bounded by the time range.
    sizes = staged.groupBy("_batch_key").agg(F.count(F.lit(1)).alias("n")).orderBy("_batch_key").collect()
    state = spark.createDataFrame([], CHANGE_SCHEMA)
    for version, row in enumerate(sizes, start=1):
        batch = staged.filter(F.col("_batch_key") == F.lit(row["_batch_key"])).select(*CHANGE_COLUMNS)
        path = V.publish(upsert(state, batch, batch_rows=row["n"]), f"{base}/state", version)
        state = spark.read.schema(CHANGE_SCHEMA).parquet(path)
        # Readers may still use the version before this one, but nothing older.
        V.remove_before(spark, f"{base}/state", version - 1)
    return state


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the changes recorded from 2026-03-05 into the state before it."""
    changes = history(spark, tables_dir, dedupe=False, spread=True)
    split = F.timestamp_millis(F.lit(SPLIT_TIME_MS))
    base = new_run_dir(spark, "upsert")
    # The upsert reads both sides several times; stored, each message is decoded once.
    state = V.stored_changes(latest_version(changes.filter(F.col("_ingestion_time") < split)), f"{base}/state")
    batch = V.stored_changes(changes.filter(F.col("_ingestion_time") >= split), f"{base}/batch")
    return upsert(state, batch)


def replica_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each UTC day's change rows into published state, in day order."""
    base = new_run_dir(spark, "daily-state")
    return fold_batches(history(spark, tables_dir, dedupe=False), F.floor(F.unix_seconds("_ingestion_time") / 86400), base)


def fold_batches_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the history hour by hour through the upsert; equals a full recompute."""
    base = new_run_dir(spark, "hourly-state")
    return fold_batches(history(spark, tables_dir, dedupe=False), F.floor(F.unix_seconds("_ingestion_time") / 3600), base)


def state_partial_merge(spark: SparkSession, tables_dir: str, ids_per_part: int = 1000) -> DataFrame:
    """Merge the changes recorded in the last two minutes into state stored in parts.

    ``rewritten`` tells the parts that the merge wrote anew; the others stayed in place.
    """
    base, changes = new_run_dir(spark, "parts"), history(spark, tables_dir, dedupe=False)
    parts.merge_batch(spark, base, changes.filter(F.col("_ingestion_time") < F.lit(LAST_MINUTES)), ids_per_part)
    merge = parts.merge_batch(spark, base, changes.filter(F.col("_ingestion_time") >= F.lit(LAST_MINUTES)), ids_per_part)
    return parts.read_parts(spark, base).select(
        "table_name", "id", "op", "is_deleted", "source_ts_ms", "data", "_topic", "_partition", "_offset",
        "part", (F.col("written") == F.lit(merge or 0)).alias("rewritten"),
    )


def replica_live_from_compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows read from the compacted table (equal to live rows of the history)."""
    return live_rows(compact(spark, tables_dir))
