"""Capture: turn source tables into change events and encode them as messages.

A log-tailing connector emits one event per row change. Here that capture
is restated over table versions: a snapshot of one version emits a
snapshot read (``r``) per row, and a full comparison of two versions by key
emits creates, updates and deletes with full before and after images. A
diff gives the net change between versions and can't see steps between
them.

Events share one shape, the *event table*: topic, key, id, op, before_json,
after_json and ts_ms. ``encode_messages`` writes them as JSON records, and
the decode operators read them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import json as J

EVENT_COLUMNS = ["topic", "key", "id", "op", "before_json", "after_json", "ts_ms"]

# ISO-8601 UTC text of a timestamp in whole seconds.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# The same with microseconds; iso_utc trims trailing zeros of the fraction.
ISO_UTC_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def route_topic(topic: Column) -> Column:
    """Rename ``prefix.database.table`` to ``table``; other names stay.

    The pattern must match the whole name: three non-empty, dot-free parts.
    Unanchored, ``a.b.c.d`` would turn into ``c.d``.
    """
    return F.regexp_replace(topic, r"^([^.]+)\.([^.]+)\.([^.]+)$", "$3")


def include_tables(events: DataFrame, databases: list[str], tables: list[str], db_col: str, table_col: str) -> DataFrame:
    """Keep events whose database is listed and whose ``db.table`` is listed.

    Entries are patterns matched against the whole name, ignoring case.
    """
    def whole(patterns: list[str]) -> str:
        return "(?i)^(?:" + "|".join(patterns) + ")$"

    qualified = F.concat_ws(".", F.col(db_col), F.col(table_col))
    return events.filter(F.col(db_col).rlike(whole(databases)) & qualified.rlike(whole(tables)))


def iso_utc(col: Column, fraction: bool = True) -> Column:
    """ISO-8601 UTC text of a timestamp, whatever the session time zone.

    With ``fraction`` the sub-second digits are kept when there are any,
    as few as needed (``…:11.536Z``), and a whole second prints as
    ``…:11Z``; the text then reads back to the same instant. Without it
    the time is truncated to whole seconds.
    """
    # date_format prints wall time in the session zone; shifting the
    # instant by that zone's offset first makes it print UTC wall time.
    utc = F.to_utc_timestamp(col, F.current_timezone())
    if not fraction:
        return F.date_format(utc, ISO_UTC_FORMAT)
    return F.regexp_replace(F.date_format(utc, ISO_UTC_MICROS_FORMAT), r"\.?0+Z$", "Z")


def wire_value(col: Column, data_type: T.DataType, fraction: bool = True) -> Column:
    """A source column in its wire form: decimals as doubles, timestamps
    as ISO-8601 UTC strings (see :func:`iso_utc`), unsigned 64-bit integers
    as signed longs."""
    if isinstance(data_type, T.DecimalType):
        if data_type.scale == 0 and data_type.precision == 20:
            return col.cast("long")
        return col.cast("double")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return iso_utc(col, fraction)
    return col


def wire_types(table: DataFrame, fraction: bool = True) -> DataFrame:
    """The table with every column converted to its wire form."""
    return table.select(
        *[wire_value(F.col(f.name), f.dataType, fraction).alias(f.name) for f in table.schema.fields]
    )


def row_image(table: DataFrame, within: str = "") -> Column:
    """Each row as a compact JSON object of all its columns in wire form,
    keys sorted and nulls kept. ``within`` names a struct column that holds the row."""
    fields = sorted(table.schema.fields, key=lambda f: f.name)
    members = [wire_value(F.col(f"{within}.{f.name}" if within else f.name), f.dataType).alias(f.name) for f in fields]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def message_key(key: Column) -> Column:
    """The message key: ``{"id":N}``."""
    return F.to_json(F.struct(key.alias("id")))


def snapshot_events(table: DataFrame, topic: str, ts_ms: int, key: str = "id") -> DataFrame:
    """One snapshot read (``r``) per source row: no before image, the row as after."""
    return table.select(
        F.lit(topic).alias("topic"),
        message_key(F.col(key)).alias("key"),
        F.col(key).cast("long").alias("id"),
        F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before_json"),
        row_image(table).alias("after_json"),
        F.lit(ts_ms).cast("long").alias("ts_ms"),
    )


def change_events(rows: DataFrame, op: str, before: Column | None, after: Column | None, key: Column, topic: str, ts_ms: int) -> DataFrame:
    """One event of the same operation per row, with the given images."""
    none = F.lit(None).cast("string")
    return rows.select(
        F.lit(topic).alias("topic"),
        message_key(key).alias("key"),
        key.cast("long").alias("id"),
        F.lit(op).alias("op"),
        (none if before is None else before).alias("before_json"),
        (none if after is None else after).alias("after_json"),
        F.lit(ts_ms).cast("long").alias("ts_ms"),
    )


def diff_events(old: DataFrame, new: DataFrame, topic: str, ts_ms: int, key: str = "id") -> DataFrame:
    """Create, update and delete events between two versions of a table.

    A full outer join on the key: a key only in ``new`` is a create, only
    in ``old`` a delete, and in both with any column different an update
    (NULL equals NULL, text compared exactly). A column missing from one
    version counts as NULL there. Unchanged rows give nothing. One shuffle
    on the key for each side.
    """
    columns = sorted({f.name for f in old.schema.fields} | {f.name for f in new.schema.fields} - {key})
    a = old.select(
        F.col(key).alias("_key"),
        F.struct(*[F.col(c) if c in old.columns else F.lit(None).alias(c) for c in columns]).alias("_old_row"),
        row_image(old).alias("_old_image"),
    )
    b = new.select(
        F.col(key).alias("_key"),
        F.struct(*[F.col(c) if c in new.columns else F.lit(None).alias(c) for c in columns]).alias("_new_row"),
        row_image(new).alias("_new_image"),
    )
    joined = a.join(b, "_key", "full_outer")
    in_old = F.col("_old_image").isNotNull()
    in_new = F.col("_new_image").isNotNull()
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"_old_row.{c}").eqNullSafe(F.col(f"_new_row.{c}"))
    op = F.when(in_new & ~in_old, "c").when(in_old & ~in_new, "d").when(differs, "u")
    return joined.select(
        F.lit(topic).alias("topic"),
        message_key(F.col("_key")).alias("key"),
        F.col("_key").cast("long").alias("id"),
        op.alias("op"),
        F.when(op.isin("u", "d"), F.col("_old_image")).alias("before_json"),
        F.when(op.isin("c", "u"), F.col("_new_image")).alias("after_json"),
        F.lit(ts_ms).cast("long").alias("ts_ms"),
    ).filter(F.col("op").isNotNull())


def encode_messages(events: DataFrame, database: str, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Schemaless JSON messages, one per event: topic, key and value.

    The value holds before, after, source (database and table), op and
    ts_ms; null members are written as null, not omitted. A delete is one
    message, with no extra null message after it. Columns named in
    ``keep`` are passed through.
    """
    source = F.struct(F.lit(database).alias("db"), F.lit(table).alias("table"))
    value = F.to_json(
        F.struct(
            J.parse(F.col("before_json")).alias("before"),
            J.parse(F.col("after_json")).alias("after"),
            source.alias("source"),
            F.col("op").alias("op"),
            F.col("ts_ms").alias("ts_ms"),
        ),
        {"ignoreNullFields": "false"},
    )
    return events.select("topic", "key", value.alias("value"), *keep)
