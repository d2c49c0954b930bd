"""Jobs over the replicated tables: current state, history and its analysis.

The replica is defined by the change history alone: current state is the
latest version per (table_name, id), and live rows drop tombstones after
that choice. Jobs that only need the latest version skip de-duplication of
redelivered records, since identical copies can't change the winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import ordered
from tributary.operators.decode import assign_tables, decode_changes, once_per_record
from tributary.operators.versioning import (
    TABLE_KEY,
    latest_version as latest_version_of,
    live_rows as live_rows_of,
    net_changes,
    state_as_of,
)
from tributary.plans.inputs import history, records, tasks
from tributary.schemas import CHANGE_COLUMNS, RECORD_KEY, VERSION_ORDER
from tributary.sources.tables import table_names, topic_tables

# Version times used by the point-in-time jobs (milliseconds since 1970, UTC).
STATE_TIME_MS = 1772668800000  # 2026-03-05 00:00
LATER_STATE_TIME_MS = 1772928000000  # 2026-03-08 00:00

# Bucket widths of the ordered per-key jobs; see tributary.operators.ordered.
MINUTE_MS = 60_000
OFFSET_BLOCK = 4096


def _version_cols():
    return [F.col(c) for c in VERSION_ORDER]


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-version change row per table and key, tombstones kept."""
    return latest_version_of(history(spark, tables_dir, dedupe=False, spread=True))


def live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current replica contents: latest version per key unless it is a delete."""
    return live_rows_of(history(spark, tables_dir, dedupe=False, spread=True))


def replica_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica as its final read sees it: live rows of every table."""
    return live_rows(spark, tables_dir)


def point_in_time_state(spark: SparkSession, tables_dir: str, version_ms: int = STATE_TIME_MS) -> DataFrame:
    """Live rows as they stood at a version time, from the history."""
    return state_as_of(history(spark, tables_dir, dedupe=False, spread=True), version_ms)


def net_changes_between(
    spark: SparkSession, tables_dir: str, t1: int = STATE_TIME_MS, t2: int = LATER_STATE_TIME_MS
) -> DataFrame:
    """Keys created, changed or removed between two version times."""
    changes = history(spark, tables_dir, dedupe=False, spread=True)
    return net_changes(state_as_of(changes, t1), state_as_of(changes, t2))


def deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose current version is a delete, with the delete's version time."""
    current = latest_version(spark, tables_dir)
    return current.filter(F.col("is_deleted") == 1).select(
        "table_name", "id", F.col("source_ts_ms").alias("deleted_ts_ms")
    )


def _task_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The task tables as a small DataFrame built from the task list."""
    names = table_names(tasks(spark, tables_dir))
    return spark.createDataFrame([(n,) for n in names], "table_name string")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows per task table, 0 for a table with none."""
    counts = live_rows(spark, tables_dir).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    return _task_tables(spark, tables_dir).join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def replica_by_commit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows with the source's commit time, not the capture time, as version clock."""
    task_topics = topic_tables(tasks(spark, tables_dir))
    decoded = decode_changes(assign_tables(records(spark, tables_dir), task_topics))
    placed = decoded.withColumnsRenamed({"topic": "_topic", "partition": "_partition", "offset": "_offset"})
    order = [F.col(c).desc() for c in ("commit_ts_ms", "_offset", "_partition", "_topic")]
    newest = placed.withColumn("_rank", F.row_number().over(Window.partitionBy(*TABLE_KEY).orderBy(*order)))
    return newest.filter("_rank = 1 and is_deleted = 0").select(
        "table_name", "id", "data", "op", "commit_ts_ms", "source_db", "source_table", "_topic", "_partition", "_offset"
    )


def replica_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record time on each table's topics against the newest version in the replica."""
    pairs = [(topic, t) for topic, names in topic_tables(tasks(spark, tables_dir)).items() for t in names]
    listed = spark.createDataFrame(pairs, "topic string, table_name string")
    arrived = records(spark, tables_dir).groupBy("topic").agg(F.unix_millis(F.max("timestamp")).alias("newest"))
    arrived = listed.join(arrived, "topic", "left").groupBy("table_name").agg(F.max("newest").alias("newest_record_ms"))
    versions = latest_version(spark, tables_dir).filter("source_ts_ms > 0")
    versions = versions.groupBy("table_name").agg(F.max("source_ts_ms").alias("newest_version_ms"))
    return arrived.join(versions, "table_name", "left").withColumn(
        "behind_ms", F.col("newest_record_ms") - F.col("newest_version_ms")
    )


def key_history(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Every change of every key, or of the given ids, in arrival order with a per-key sequence number."""
    changes = history(spark, tables_dir)
    if ids is not None:
        changes = changes.filter(F.col("id").isin(ids))
    order = [F.col("_ingestion_time"), F.col("_offset"), F.col("_partition"), F.col("_topic")]
    bucket = F.floor(F.unix_seconds("_ingestion_time") / 60)
    return ordered.sequence_numbers(changes, TABLE_KEY, order, bucket, "seq").select(*CHANGE_COLUMNS, "seq")


def _changes_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Short columns of every change row, redelivered records once."""
    return once_per_record(history(spark, tables_dir, dedupe=False), ["table_name", *columns], RECORD_KEY)


def _version_bucket() -> Column:
    """Minutes of version time. Rows without one are bucketed by offset, so that keyless
    records, which share id 0 and have no time, don't fill one bucket."""
    untimed = F.col("source_ts_ms") == 0
    block = F.when(untimed, F.floor(F.col("_offset") / OFFSET_BLOCK)).otherwise(F.lit(0))
    return F.struct((~untimed).alias("timed"), F.floor(F.col("source_ts_ms") / MINUTE_MS).alias("minute"), block.alias("block"))


def versioned_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 validity intervals: each non-delete version is valid from its
    version time to the next version's (a delete ends an interval)."""
    changes = _changes_once(spark, tables_dir, "id", "is_deleted", "source_ts_ms")
    stepped = ordered.next_value(
        changes,
        TABLE_KEY,
        _version_cols(),
        _version_bucket(),
        value="source_ts_ms",
        first_in_bucket=F.min("source_ts_ms"),
        name="valid_to",
        is_last="is_current",
    )
    return stepped.filter(F.col("is_deleted") == 0).select(
        "table_name",
        "id",
        "_topic",
        "_partition",
        "_offset",
        F.col("source_ts_ms").alias("valid_from"),
        "valid_to",
        "is_current",
    )


def reinserted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys deleted and later created again, with the number of times.

    Among a key's create and delete rows in version order, each create that
    directly follows a delete is one delete-then-create pair.
    """
    changes = _changes_once(spark, tables_dir, "id", "op", "source_ts_ms").filter(F.col("op").isin("c", "d"))
    last_op = F.max_by("op", F.struct(*_version_cols()))
    stepped = ordered.previous_value(
        changes, TABLE_KEY, _version_cols(), _version_bucket(), value="op", last_in_bucket=last_op, name="_prev_op"
    )
    return (
        stepped.filter((F.col("op") == "c") & (F.col("_prev_op") == "d"))
        .groupBy(*TABLE_KEY)
        .agg(F.count(F.lit(1)).alias("times"))
    )


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows that arrive after a higher version of the same key in the
    same topic partition, with how far behind they are."""
    changes = _changes_once(spark, tables_dir, "id", "source_ts_ms")
    keys = ["table_name", "id", "_topic", "_partition"]
    bucket = F.floor(F.col("_offset") / OFFSET_BLOCK)
    stepped = ordered.running_max_before(
        changes, keys, [F.col("_offset")], bucket, value="source_ts_ms", name="_max_before"
    )
    late = stepped.filter(F.col("_max_before") > F.col("source_ts_ms"))
    return late.select(
        "table_name",
        "id",
        "_topic",
        "_partition",
        "_offset",
        (F.col("_max_before") - F.col("source_ts_ms")).alias("lag_ms"),
    )


def key_space_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of a table written by more than one source database."""
    changes = history(spark, tables_dir, dedupe=False)
    per_key = changes.groupBy(*TABLE_KEY).agg(F.count_distinct("source_db").alias("sources"))
    return per_key.filter(F.col("sources") >= 2)


def task_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows each task table receives and how many tasks feed it."""
    task_list = tasks(spark, tables_dir)
    feeds = spark.createDataFrame(
        [(t.task_name, t.table_name) for t in task_list], "task_name string, table_name string"
    ).groupBy("table_name").agg(F.count(F.lit(1)).alias("tasks"))
    rows = _changes_once(spark, tables_dir).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    return feeds.join(rows, "table_name", "left").select(
        "table_name", "tasks", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def approx_distinct_changed_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys changed per table and UTC day of version time.

    HyperLogLog++ with relative standard deviation ``rsd``; its sketches
    merge map-side, so a hot key costs nothing extra.
    """
    changes = history(spark, tables_dir, dedupe=False).filter(F.col("source_ts_ms") > 0)
    day = F.date_from_unix_date(F.floor(F.col("source_ts_ms") / 86_400_000).cast("int"))
    return changes.groupBy("table_name", day.alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("approx_keys")
    )
