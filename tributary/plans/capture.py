"""Capture-side jobs: snapshots, diffs, encoding, routing and round trips.

The source tables at two times, A and B, stand in for the source database.
A snapshot of A starts the capture; a diff from A to B publishes the
changes between them. Messages go to a file topic log below the session's
shared folder, and the round trip decodes them back into a replica.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.functions.payload import concat_text as concat_cols, round_half_away
from tributary.operators import capture as C
from tributary.operators.decode import normalize_changes
from tributary.operators.versioning import latest_version, live_rows, merge_snapshot
from tributary.plans.inputs import customers_b, history, products_b, records
from tributary.plans.reads import typed_payload
from tributary.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA
from tributary.session import new_run_dir
from tributary.sinks import versions as V
from tributary.sinks.versions import stored_changes
from tributary.sources import topics
from tributary.sources.tables import read_source_version, table_path

SOURCE_DATABASE = "inventory"
SNAPSHOT_TS_MS = 1772409600000  # 2026-03-02 00:00 UTC, start of capture
CUT_TS_MS = 1772928000000  # 2026-03-08 00:00 UTC, time of table version B
TOPIC_PARTITIONS = 6


def _source_a(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = CUSTOMER_SCHEMA if name == "customers" else PRODUCT_SCHEMA
    return read_source_version(spark, table_path(tables_dir, f"{name[:-1]}_snapshot_a"), schema)


def _source_b(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = CUSTOMER_SCHEMA if name == "customers" else PRODUCT_SCHEMA
    return read_source_version(spark, table_path(tables_dir, f"{name[:-1]}_snapshot_b"), schema)


def _routed(name: str) -> str:
    """The topic of a source table after routing drops prefix and database."""
    return name


def _events_as_published(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read published messages back into the event shape."""
    raw = topics.read_log(spark, log_dir)
    v = J.parse(F.col("value"))
    env = J.as_object(v, ["before", "after", "op", "ts_ms"])
    parsed = raw.select("topic", "key", env.alias("_env"))

    def member(name: str):
        m = F.col(f"_env.{name}")
        return F.when(~J.is_missing(m), J.canonical_json(m))

    return parsed.select(
        "topic",
        "key",
        F.get_json_object("key", "$.id").cast("long").alias("id"),
        J.string_member(F.col("_env.op")).alias("op"),
        member("before").alias("before_json"),
        member("after").alias("after_json"),
        J.integer_member(F.col("_env.ts_ms")).alias("ts_ms"),
    )


def publish_events(events: DataFrame, log_dir: str, table: str) -> None:
    """Publish events in version order, then key order."""
    messages = C.encode_messages(events, SOURCE_DATABASE, table, keep=("id", "ts_ms"))
    topics.publish(
        messages,
        log_dir,
        [F.col("ts_ms"), F.col("id")],
        F.struct("ts_ms", F.floor(F.col("id") / topics.OFFSET_BUCKET_ROWS)),
        partitions=TOPIC_PARTITIONS,
        timestamp=F.timestamp_millis("ts_ms"),
    )


def snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product at A as a snapshot-read event."""
    return C.snapshot_events(_source_a(spark, tables_dir, "products"), "products", SNAPSHOT_TS_MS)


def initial_snapshot_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot of both source tables at A, then read the messages back."""
    log_dir = new_run_dir(spark, "snapshot-topics")
    for name in ("customers", "products"):
        events = C.snapshot_events(_source_a(spark, tables_dir, name), _routed(name), SNAPSHOT_TS_MS)
        publish_events(events, log_dir, name)
    return _events_as_published(spark, log_dir)


def capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, update and delete events of customers between A and B."""
    a = _source_a(spark, tables_dir, "customers")
    b = _source_b(spark, tables_dir, "customers")
    return C.diff_events(a, b, "customers", CUT_TS_MS)


def change_capture_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the net changes of both source tables from A to B, then read them back."""
    log_dir = new_run_dir(spark, "diff-topics")
    for name in ("customers", "products"):
        events = C.diff_events(_source_a(spark, tables_dir, name), _source_b(spark, tables_dir, name), _routed(name), CUT_TS_MS)
        publish_events(events, log_dir, name)
    return _events_as_published(spark, log_dir)


def publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot of both source tables at A and then their changes up to B; all
    records on the topics afterwards."""
    log_dir = new_run_dir(spark, "published-topics")
    for name in ("customers", "products"):
        publish_events(C.snapshot_events(_source_a(spark, tables_dir, name), _routed(name), SNAPSHOT_TS_MS), log_dir, name)
    for name in ("customers", "products"):
        events = C.diff_events(_source_a(spark, tables_dir, name), _source_b(spark, tables_dir, name), _routed(name), CUT_TS_MS)
        publish_events(events, log_dir, name)
    member = J.as_object(J.parse(F.col("value")), ["op"])
    return topics.read_log(spark, log_dir).select(
        "topic", "partition", "offset", F.get_json_object("key", "$.id").cast("long").alias("id"),
        J.string_member(member["op"]).alias("op"), "key", "value",
    )


def capture_once(
    spark: SparkSession, source: DataFrame, table: str, log_dir: str, captured: str, positions: str, ts_ms: int
) -> int:
    """Publish what ``log_dir`` lacks of a source table; returns the new position.

    The folder ``positions`` tells which of the versions kept in ``captured`` was published last.
    Then only the changes since that version are published; without a position every row is, as a
    snapshot read. The position is saved after the messages, so an interrupted run is repeated
    and leaves no gap. A snapshot holds no deletes: rows deleted while the position was lost
    are found by :func:`resnapshot_recovery`.
    """
    last = V.latest_complete(spark, positions)
    version = max(last or 0, V.latest_complete(spark, captured) or 0) + 1
    # The events and the next run's comparison see the same rows, even if the source changes now.
    now = spark.read.parquet(V.publish(source, captured, version))
    if last is None:
        events = C.snapshot_events(now, _routed(table), ts_ms)
    else:
        events = C.diff_events(spark.read.parquet(V.version_path(captured, last)), now, _routed(table), ts_ms)
    publish_events(events, log_dir, table)
    V.publish(spark.range(version, version + 1), positions, version)
    V.remove_before(spark, captured, version)
    return version


def capture_when_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the same capture four times; every message published, with the run that did it.

    It first finds no position, then the one of version A. Before the third run the positions
    are lost, and before the fourth nothing has changed.
    """
    base = new_run_dir(spark, "started-capture")
    log_dir, hour = f"{base}/topics", 3_600_000
    runs = [
        (_source_a, "positions", SNAPSHOT_TS_MS),
        (_source_b, "positions", CUT_TS_MS),
        (_source_b, "positions-after-loss", CUT_TS_MS + hour),
        (_source_b, "positions-after-loss", CUT_TS_MS + 2 * hour),
    ]
    for source, positions, ts_ms in runs:
        for name in ("customers", "products"):
            capture_once(spark, source(spark, tables_dir, name), name, log_dir, f"{base}/captured/{name}", f"{base}/{positions}/{name}", ts_ms)
    run = F.array_position(F.array(*[F.lit(ts_ms) for *_, ts_ms in runs]), F.col("ts_ms")).cast("int")
    return _events_as_published(spark, log_dir).select(run.alias("run"), "topic", "id", "op", "before_json", "after_json")


def envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer change events encoded as schemaless JSON messages."""
    return C.encode_messages(capture_changes(spark, tables_dir), SOURCE_DATABASE, "customers")


def capture_replicate_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot A, diff A to B, publish, decode, collapse and read typed rows.

    The result equals the customers table at B, row for row.
    """
    log_dir = new_run_dir(spark, "round-trip-topics")
    a = _source_a(spark, tables_dir, "customers")
    b = _source_b(spark, tables_dir, "customers")
    publish_events(C.snapshot_events(a, "customers", SNAPSHOT_TS_MS), log_dir, "customers")
    publish_events(C.diff_events(a, b, "customers", CUT_TS_MS), log_dir, "customers")
    changes = normalize_changes(topics.read_log(spark, log_dir), {"customers": ["customers"]})
    return typed_payload(live_rows(changes), CUSTOMER_SCHEMA, ["id"])


def table_include(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose source is a listed database and table."""
    from tributary.plans.decoding import _changes

    changes = _changes(spark, tables_dir).filter(F.col("_src").isNotNull())
    kept = C.include_tables(
        changes,
        [SOURCE_DATABASE],
        ["inventory.customers", "inventory.products"],
        db_col="source_db",
        table_col="source_table",
    )
    return kept.select("topic", "partition", "offset", "source_db", "source_table")


def topic_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct topic name with its routed name."""
    names = records(spark, tables_dir).select("topic").distinct()
    return names.select("topic", C.route_topic(F.col("topic")).alias("routed"))


def wire_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products at B in wire form: weight as double, times as ISO-8601 UTC
    text in whole seconds, the form the change topics carry."""
    wired = C.wire_types(_source_b(spark, tables_dir, "products"), fraction=False)
    return wired.select(
        "id",
        F.col("weight").alias("weight_wire"),
        F.col("created_at").alias("created_wire"),
        F.col("updated_at").alias("updated_wire"),
    )


def concat_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and marked e-mails built with SQL CONCAT rules (NULL in, NULL out)."""
    t = customers_b(spark, tables_dir)
    return t.select(
        "id",
        concat_cols(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        concat_cols(F.lit("updated_"), F.col("email")).alias("marked_email"),
        concat_cols(F.col("first_name"), F.lit("-MOD")).alias("marked_first"),
    )


def round_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """weight × 10 / 7 rounded half away from zero to decimal(8,2)."""
    t = products_b(spark, tables_dir).filter(F.col("weight").isNotNull())
    return t.select("id", round_half_away(F.col("weight") * 10 / 7, 2).alias("new_weight"))


def resnapshot_merge(spark: SparkSession, tables_dir: str, after_ms: int = 1772668800000) -> DataFrame:
    """Merge a re-snapshot of products into the state stored before it.

    The re-snapshot is the run of ``r`` records that follows ``after_ms``;
    state is the latest version over changes before its first record.
    Newer snapshot rows supersede stored ones; keys the snapshot lacks stay.
    """
    changes = history(spark, tables_dir, dedupe=False).filter(F.col("table_name") == "products")
    snap = changes.filter((F.col("op") == "r") & (F.col("source_ts_ms") > F.lit(after_ms)))
    start = snap.groupBy("table_name").agg(F.min("source_ts_ms").alias("_snapshot_start"))
    # One row: the time at which the re-snapshot of products starts.
    stored = changes.join(F.broadcast(start), "table_name", "left").filter(
        F.col("_snapshot_start").isNull() | (F.col("source_ts_ms") < F.col("_snapshot_start"))
    ).drop("_snapshot_start")
    merged = latest_version(stored.unionByName(snap))
    return merged.select("id", "op", "is_deleted", "source_ts_ms")


def resnapshot_recovery(spark: SparkSession, tables_dir: str, prune: bool = True) -> DataFrame:
    """Recover product state from a fresh snapshot taken at the cut.

    Snapshot rows supersede older stored versions. With ``prune``, a key
    live in state but missing from the snapshot, whose stored version is
    older than the snapshot, gets a delete row at the snapshot time.
    """
    changes = history(spark, tables_dir, dedupe=False).filter(F.col("table_name") == "products")
    # The merge reads the state several times; stored, its messages are decoded once.
    state = stored_changes(latest_version(changes), new_run_dir(spark, "recovered-state"))
    snapshot = _source_b(spark, tables_dir, "products")
    merged = merge_snapshot(state, snapshot, "products", CUT_TS_MS, prune=prune)
    return merged.select("id", "op", "is_deleted", "source_ts_ms", "data")
