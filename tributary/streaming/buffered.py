"""A sink that writes when enough rows wait or enough time has passed.

Change rows wait in one buffer per topic partition, which is Structured Streaming state: it is
saved with the position up to which the topic was read, so a restart neither loses nor repeats
a row. A buffer is written as soon as it holds ``buffer_size`` rows, and at the latest
``flush_interval_s`` seconds after its first row came, by a timer. Before the sink stops, a
request on a small stream of its own empties all buffers.

Offsets of a partition only grow, so a record at or below the highest one seen is a redelivery.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tributary.operators.decode import add_change_fields, decode_envelopes, to_change_rows
from tributary.schemas import CHANGE_SCHEMA, RAW_SCHEMA
from tributary.sinks import history as H
from tributary.sources.tables import SinkTask
from tributary.sources.topics import ensure_folder, topic_stream
from tributary.streaming.sink import StoreRef, ensure_sink_tables

WRITES_TABLE = "buffer_writes"
WRITES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("buffer", T.StringType()),
        T.StructField("write_no", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
_WAITING = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("timestamp", T.TimestampType()), T.StructField("reject_reason", T.StringType())])
_WRITTEN = T.StructType([*_WAITING.fields, *(f for f in WRITES_SCHEMA.fields if f.name in ("buffer", "write_no", "reason"))])
_DUE = Row(*_WRITTEN.names)
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Buffer(StatefulProcessor):
    """Holds the rows of one topic partition until they are due; rejected records pass through."""

    def __init__(self, size: int, seconds: int, stored: dict[str, int]) -> None:
        self.size, self.seconds, self.stored = size, seconds, stored

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", _WAITING)
        self.facts = handle.getValueState("facts", "held int, top long, write_no long")

    def _facts(self, buffer: str) -> tuple[int, int, int]:
        return tuple(self.facts.get()) if self.facts.exists() else (0, self.stored.get(buffer, -1), 0)

    def _emit(self, buffer: str, rows: list, number: int | None, reason: str | None) -> Iterator[Row]:
        for row in rows:
            yield _DUE(*row, buffer, number, reason)

    def _set_timer(self, due: int | None) -> None:
        for old in list(self.handle.listTimers()):
            self.handle.deleteTimer(old)
        if due is not None:
            self.handle.registerTimer(due)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        (buffer,) = key
        held, top, number = self._facts(buffer)
        fresh, stop = [], False
        for row in sorted(rows, key=lambda r: (r["stop"], r["_offset"] or 0)):
            stop = row["stop"]
            if stop or row["_offset"] <= top:
                continue
            top, values = row["_offset"], tuple(row[name] for name in _WAITING.names)
            if row["reject_reason"] is None:
                fresh.append(values)
            else:
                yield from self._emit(buffer, [values], None, None)
        full = held + len(fresh) >= self.size
        if full or stop:
            rows_now = [*(tuple(r) for r in self.waiting.get()), *fresh] if held else fresh
            while len(rows_now) >= self.size:
                number += 1
                yield from self._emit(buffer, rows_now[: self.size], number, "size")
                rows_now = rows_now[self.size :]
            if stop and rows_now:
                number += 1
                yield from self._emit(buffer, rows_now, number, "stop")
                rows_now = []
            self.waiting.clear()
            held, fresh = 0, rows_now
            self._set_timer(None)
        if fresh:
            self.waiting.appendList(fresh)
            if not held:
                self._set_timer(timerValues.getCurrentProcessingTimeInMs() + 1000 * self.seconds)
        self.facts.update((held + len(fresh), top, number))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        (buffer,) = key
        held, top, number = self._facts(buffer)
        if held:
            yield from self._emit(buffer, [tuple(r) for r in self.waiting.get()], number + 1, "time")
            self.waiting.clear()
            self.facts.update((0, top, number + 1))

    def close(self) -> None:
        pass


def _writer(task: SinkTask, store: StoreRef):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{task.task_name}-{query_id}-{epoch_id:012d}"

        def put(rows: DataFrame, table: str) -> None:
            # A retried batch finds the state as it was and replaces its own rows.
            H.put_batch(spark, rows, store.database, table, batch_key, H.table_location(spark, store.database, table))

        due = batch.persist()
        try:
            writes = due.groupBy("buffer", "write_no", "reason").agg(F.count(F.lit(1)).alias("rows")).collect()
            if any(w["write_no"] is None for w in writes):
                bad = due.filter("write_no is null").withColumnsRenamed(
                    {"_topic": "topic", "_partition": "partition", "_offset": "offset", "_raw_message": "value"}
                )
                put(bad, H.QUARANTINE_TABLE)
            listed = [(task.table_name, w["buffer"], w["write_no"], w["rows"], w["reason"]) for w in writes if w["write_no"]]
            if listed:
                # One file for each write of a buffer.
                put(due.filter("write_no is not null").repartition(len(listed), "buffer", "write_no"), task.table_name)
                put(spark.createDataFrame(listed, WRITES_SCHEMA).coalesce(1), WRITES_TABLE)
        finally:
            due.unpersist()

    return write


def ensure_tables(spark: SparkSession, store: StoreRef, tables: list[str]) -> None:
    ensure_sink_tables(spark, store, tables)
    H.ensure_table(spark, store.database, WRITES_TABLE, store.location, WRITES_SCHEMA)


def start_buffered_sink(
    spark: SparkSession,
    task: SinkTask,
    store: StoreRef,
    checkpoint_root: str,
    partitions: int,
    log_dir: str | None = None,
    kafka_servers: str | None = None,
    clock: Column | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the sink of one task; ``partitions`` is the number of its topic's partitions.

    The tables of :func:`ensure_tables` exist already. The list of writes is kept in
    ``buffer_writes``. :func:`stop_buffered_sink` writes what waits and stops.
    """
    root = f"{checkpoint_root.rstrip('/')}/{task.consumer_group}/{task.task_name}"
    requests = f"{root}-stop"
    ensure_folder(spark, requests)
    raw = topic_stream(spark, task.topic, log_dir, task.earliest, files_per_trigger, kafka_servers).withColumn("stop", F.lit(False))
    asked = spark.readStream.schema("asked timestamp").parquet(requests)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(partitions, 1) - 1))).alias("partition")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields if f.name not in ("topic", "partition")]
    asked = asked.select(F.lit(task.topic).alias("topic"), everywhere, *absent, F.lit(True).alias("stop"))
    decoded = add_change_fields(decode_envelopes(raw.unionByName(asked))).withColumn("table_name", F.lit(task.table_name))
    rows = to_change_rows(decoded, clock, keep=("timestamp", "reject_reason", "stop"))
    buffer = F.concat_ws("/", "_topic", "_partition")
    stored = H.read_history(spark, store.database, task.table_name).filter(F.col("_topic") == task.topic)
    tops = dict(map(tuple, stored.groupBy(buffer).agg(F.max("_offset")).collect()))
    due = rows.withColumn("_buffer", buffer).groupBy("_buffer").transformWithState(
        Buffer(task.buffer_size, task.flush_interval_s, tops), _WRITTEN, "Append", "ProcessingTime"
    )
    provider = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        writer = due.writeStream.option("checkpointLocation", root).outputMode("append").trigger(processingTime="1 second")
        return writer.foreachBatch(_writer(task, store)).start()
    finally:
        if provider is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, provider)


def _idle(query: StreamingQuery, after: int) -> int:
    """Wait until a batch later than ``after`` finds nothing to read; returns its number."""
    while True:
        if not query.isActive:
            raise query.exception() or RuntimeError("the sink has stopped")
        done = query.lastProgress
        if done and done["batchId"] > after and done["numInputRows"] == 0:
            return done["batchId"]
        time.sleep(0.2)


def stop_buffered_sink(spark: SparkSession, query: StreamingQuery, task: SinkTask, checkpoint_root: str) -> None:
    """Read the topic to its end, write what waits in the buffers, and stop."""
    drained = _idle(query, -1)
    request = spark.range(1).select(F.current_timestamp().alias("asked"))
    request.write.mode("append").parquet(f"{checkpoint_root.rstrip('/')}/{task.consumer_group}/{task.task_name}-stop")
    _idle(query, drained + 1)
    query.stop()
