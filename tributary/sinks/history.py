"""History tables: append-only change tables, one per replicated table.

Each table is a Parquet table in the session catalog, partitioned by the
batch that wrote it. An append overwrites its batch's partition folder,
so retrying a failed batch replaces that batch's rows instead of adding
them twice. The partition is registered in the catalog after its files
are committed, which publishes it to readers.

A long-running sink leaves many small partitions. :func:`merge_pieces` puts them together
and :func:`rewrite_rows` changes stored rows. Both write a new partition and then switch
readers to it in one step, by naming in the table's properties which rewritten partitions
count and which partitions they replace. :func:`read_history` goes by that, so a reader sees
every row exactly once before, during and after a rewrite. :func:`drop_replaced` removes what
no reader needs any more.

Across batches, a record delivered again (same topic, partition and
offset) must not be stored twice. Before writing, the batch is anti-joined
with the stored rows whose offsets lie between its lowest and its highest:
the Parquet reader skips other row groups by their offset statistics.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, RAW_SCHEMA
from tributary.sinks import folders

BATCH_COLUMN = "_batch"
POSITION = ["_topic", "_partition", "_offset"]

def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def ensure_table(spark: SparkSession, database: str, table: str, location: str, schema: T.StructType = CHANGE_SCHEMA) -> DataFrame:
    """Create the database and a change table if missing; existing tables
    and their rows are left untouched. Returns the table."""
    ensure_database(spark, database, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({_ddl(schema)}, `{BATCH_COLUMN}` string) "
        f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{location}/{table}'"
    )
    return read_history(spark, database, table)


# Table of undecodable records, next to the history tables.
QUARANTINE_TABLE = "rejected_records"


def ensure_quarantine(spark: SparkSession, database: str, location: str, table: str = QUARANTINE_TABLE) -> str:
    """Create the table for undecodable records if missing."""
    schema = T.StructType(
        [f for f in RAW_SCHEMA.fields if f.name != "key"] + [T.StructField("reject_reason", T.StringType())]
    )
    ensure_table(spark, database, table, location, schema)
    return table


# Partitions written by a rewrite; they count once the table's properties name them.
REWRITTEN = "rewritten-"
# Size up to which pieces are merged, and about which merged files have.
PIECE_BYTES = 128 * 1024 * 1024
_PROPERTY = "tributary.pieces"
_PROPERTY_CHARS = 3000


def _rewrites(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """Rewritten partitions that count, and partitions that no longer do."""
    stored = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    text = "".join(stored.get(f"{_PROPERTY}.{i}", "") for i in range(int(stored.get(f"{_PROPERTY}.parts", 0))))
    return json.loads(text) if text else {"current": [], "replaced": []}


def _set_rewrites(spark: SparkSession, name: str, current: list[str], replaced: list[str]) -> None:
    """Switch readers: all properties change in one catalog operation."""
    text = json.dumps({"current": sorted(current), "replaced": sorted(replaced)})
    parts = [text[i : i + _PROPERTY_CHARS] for i in range(0, len(text), _PROPERTY_CHARS)]
    pairs = [(f"{_PROPERTY}.parts", str(len(parts))), *((f"{_PROPERTY}.{i}", p) for i, p in enumerate(parts))]
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in pairs)})")


def _visible(rewrites: dict[str, list[str]]) -> Column:
    piece = F.col(BATCH_COLUMN)
    return ~piece.isin(rewrites["replaced"]) & (~piece.startswith(REWRITTEN) | piece.isin(rewrites["current"]))


def _stored(spark: SparkSession, name: str) -> DataFrame:
    """The rows that count, with their piece."""
    return spark.table(name).filter(_visible(_rewrites(spark, name)))


def read_history(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The stored rows without the batch column."""
    return _stored(spark, qualified(database, table)).drop(BATCH_COLUMN)


def pieces(spark: SparkSession, database: str, table: str) -> list[str]:
    """The partitions that hold the table's rows now."""
    name = qualified(database, table)
    rewrites = _rewrites(spark, name)
    listed = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    return [p for p in listed if p not in rewrites["replaced"] and (not p.startswith(REWRITTEN) or p in rewrites["current"])]


def _replace_pieces(spark: SparkSession, database: str, table: str, old: list[str], rows: DataFrame) -> None:
    """Write ``rows`` as one new piece and let it take the place of the ``old`` ones."""
    name, piece = qualified(database, table), f"{REWRITTEN}{uuid.uuid4().hex[:16]}"
    folder = f"{table_location(spark, database, table)}/{BATCH_COLUMN}={piece}"
    rows.write.parquet(folders.note(folder))
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{BATCH_COLUMN}` = '{piece}')")
    before = _rewrites(spark, name)
    _set_rewrites(spark, name, [p for p in before["current"] if p not in old] + [piece], before["replaced"] + old)
    spark.sql(f"REFRESH TABLE {name}")


def merge_pieces(
    spark: SparkSession, database: str, table: str, piece_bytes: int = PIECE_BYTES, keep: tuple[str, ...] = (), at_least: int = 2
) -> int:
    """Merge all pieces smaller than ``piece_bytes`` into one; returns how many were merged.

    So the number of pieces follows from the stored size, not from the number of writes. No
    row changes. A batch that may still be retried is named in ``keep``; fewer than
    ``at_least`` small pieces stay as they are. One merge of a table runs at a time, while
    sinks go on writing.
    """
    folder = table_location(spark, database, table)
    sizes = {p: folders.size(spark, f"{folder}/{BATCH_COLUMN}={p}") for p in pieces(spark, database, table) if p not in keep}
    small = [p for p, size in sizes.items() if size < piece_bytes]
    if len(small) < at_least:
        return 0
    rows = spark.table(qualified(database, table)).filter(F.col(BATCH_COLUMN).isin(small)).drop(BATCH_COLUMN)
    files = 1 + sum(sizes[p] for p in small) // piece_bytes
    order = [c for c in POSITION if c in rows.columns]
    # In record order, so that readers skip files by their offsets.
    merged = rows.repartitionByRange(files, *order).sortWithinPartitions(*order) if order else rows.coalesce(files)
    _replace_pieces(spark, database, table, small, merged)
    return len(small)


def rewrite_rows(
    spark: SparkSession, database: str, table: str, affected: DataFrame, change: Callable[[DataFrame], DataFrame], position: list[str] = POSITION
) -> int:
    """Put ``change(rows)`` in the place of the stored rows; returns the number of pieces rewritten.

    ``affected`` holds the positions of the rows that change or go, in the columns ``position``. Only pieces with such rows
    are rewritten, and readers switch when the rewrite is complete.
    """
    name = qualified(database, table)
    held = _stored(spark, name).join(affected.select(*position), position, "left_semi").select(BATCH_COLUMN).distinct()
    old = [r[BATCH_COLUMN] for r in held.collect()]
    if old:
        rows = spark.table(name).filter(F.col(BATCH_COLUMN).isin(old)).drop(BATCH_COLUMN)
        _replace_pieces(spark, database, table, old, change(rows))
    return len(old)


def _free_name(spark: SparkSession, name: str, batch_id: str) -> None:
    """Let a batch be written again under its name although its first piece was replaced."""
    rewrites = _rewrites(spark, name)
    if batch_id in rewrites["replaced"]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{BATCH_COLUMN}` = '{batch_id}')")
        _set_rewrites(spark, name, rewrites["current"], [p for p in rewrites["replaced"] if p != batch_id])


def drop_replaced(spark: SparkSession, database: str, table: str) -> list[str]:
    """Remove pieces that a rewrite has replaced, with their files.

    Readers that began before the rewrite still need them, so call this when those are done.
    Only folders written by this process are removed; those of earlier ones are returned.
    """
    name, location = qualified(database, table), table_location(spark, database, table)
    rewrites, left = _rewrites(spark, name), []
    for piece in rewrites["replaced"]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{BATCH_COLUMN}` = '{piece}')")
        folder = f"{location}/{BATCH_COLUMN}={piece}"
        if not folders.remove(spark, folder):
            left.append(folder)
    _set_rewrites(spark, name, rewrites["current"], [])
    spark.sql(f"REFRESH TABLE {name}")
    return left


def append_batch(
    spark: SparkSession,
    rows: DataFrame,
    database: str,
    table: str,
    batch_id: str,
    position: list[str] | None = POSITION,
    location: str | None = None,
    check_stored: bool = True,
    rows_per_file: int = 0,
    copies: bool = True,
    offsets: tuple[int, int] | None = None,
    times: Observation | None = None,
) -> int:
    """Append one batch of rows to a table, idempotently; returns the rows written.

    Copies of a record inside the batch count once, records already stored
    by an earlier batch are skipped, and rerunning the same ``batch_id``
    replaces its own partition. An empty batch leaves the table as it was.
    ``position`` names the columns that identify a record; None turns the
    cross-batch check off. Callers that know that the batch holds no stored
    record pass ``check_stored=False``. ``rows_per_file`` limits the rows of
    each written file (0: no limit). ``copies=False`` tells that the batch
    holds each record once already, which saves a shuffle of whole rows.
    A caller that knows the lowest and the highest of the batch's ``offsets``
    saves the jobs that find them. ``times`` observes the newest ``timestamp``
    of the rows written, as ``newest``.
    """
    name = qualified(database, table)
    columns = [c for c in spark.table(name).columns if c != BATCH_COLUMN]
    _free_name(spark, name, batch_id)
    batch = rows.select(*columns, "timestamp") if times else rows.select(*columns)
    if copies:
        batch = batch.groupBy(*columns).agg(F.max("timestamp").alias("timestamp")) if times else batch.distinct()
    if position and check_stored:
        stored = _stored(spark, name).filter(F.col(BATCH_COLUMN) != F.lit(batch_id))
        if offsets or not stored.isEmpty():
            low, top = offsets or rows.agg(F.min(position[-1]), F.max(position[-1])).first()
            stored = stored.filter(F.col(position[-1]).between(low, top)).select(*position).distinct()
            batch = batch.join(stored, position, "left_anti")
    if times:
        batch = batch.observe(times, F.unix_millis(F.max("timestamp")).alias("newest"))
    folder = f"{location or table_location(spark, database, table)}/{BATCH_COLUMN}={batch_id}"
    # The rows are counted while they are written, so the batch is computed once.
    written = Observation(f"rows_{uuid.uuid4().hex}")
    counted = batch.select(*columns).observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(folders.note(folder))
    n = written.get["rows"]
    if n == 0:
        # Nothing to publish: drop the folder this call just wrote (with a
        # retried batch's rows, if any, which are all stored elsewhere) and
        # any partition entry an earlier attempt registered.
        folders.remove(spark, folder)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{BATCH_COLUMN}` = '{batch_id}')")
    else:
        # The batch's own partition folder is written directly; the stored
        # rows it was checked against exclude that partition, so the write
        # never overwrites anything it reads. Registering the partition
        # after the write publishes it to readers.
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{BATCH_COLUMN}` = '{batch_id}')")
    spark.sql(f"REFRESH TABLE {name}")
    return n


def put_batch(spark: SparkSession, rows: DataFrame, database: str, table: str, batch_id: str, location: str) -> None:
    """Write ``rows`` as batch ``batch_id`` of a table as they are, with no
    de-duplication or position check: for small rows that are unique by
    construction, such as one metrics row per batch. Rerunning the batch
    replaces its partition."""
    name = qualified(database, table)
    columns = [c for c in spark.table(name).columns if c != BATCH_COLUMN]
    folder = f"{location}/{BATCH_COLUMN}={batch_id}"
    _free_name(spark, name, batch_id)
    rows.select(*columns).write.mode("overwrite").parquet(folders.note(folder))
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{BATCH_COLUMN}` = '{batch_id}')")
    spark.sql(f"REFRESH TABLE {name}")


def newest_batches(names: list[str]) -> tuple[str, ...]:
    """Of pieces named ``<writer>-<number>``, the last one of each writer: it may be retried."""
    return tuple({p.rpartition("-")[0]: p for p in sorted(names) if not p.startswith(REWRITTEN)}.values())


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"].rstrip("/")
    raise ValueError(f"table {database}.{table} has no location")


def append_changes(spark: SparkSession, changes: DataFrame, database: str, tables: list[str], batch_id: str) -> None:
    """Append change rows to each task table named in their ``table_name``.

    Each table is written in its own job; a table with no rows in this batch
    is left as it is.
    """
    for table in tables:
        append_batch(spark, changes.filter(F.col("table_name") == table).select(*CHANGE_COLUMNS), database, table, batch_id)
