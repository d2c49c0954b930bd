"""Decode raw topic records into change rows.

The decode is one narrow Spark stage: parse the value once, test the
envelope's member types, and project the fixed change-row columns. It is
the same plan for a batch DataFrame and for a streaming one.

Parsing is the costly step, so it runs exactly once per record. Each parsed
value is put through a one-element ``explode``. A filter can't be pushed
below a generator when it reads the generator's output, so the accept/reject
filters don't copy the parse into each of their predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import envelope as E
from tributary.functions import json as J
from tributary.schemas import CHANGE_COLUMNS, RECORD_KEY

RAW_POSITION = ["topic", "partition", "offset"]


def spread_records(records: DataFrame) -> DataFrame:
    """The same records, dealt over tasks by their position.

    A part of a compressed file holds many times its size in message text. Dealt out first,
    no task decodes and sorts more of it than one shuffle partition, however the files are cut.
    """
    return records.repartition(*RAW_POSITION)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset).

    Redelivered copies of a record are identical in every column, so a
    plain ``distinct`` over the decode inputs removes them. The records are
    dealt out by position first: copies then meet in one task without a
    further shuffle, and no task keeps the text of a whole file part in
    memory. Positions are nearly unique, so the shuffle is never skewed.
    """
    columns = [c for c in ("topic", "partition", "offset", "timestamp", "key", "value") if c in records.columns]
    return spread_records(records.select(*columns)).distinct()


def once_per_record(rows: DataFrame, columns: list[str | Column], position: list[str] = RAW_POSITION) -> DataFrame:
    """The given columns with the record position, each record once.

    For jobs that return little of a record: copies are removed after the
    projection, so the shuffle carries a few short columns, not the message.
    """
    return rows.select(*position, *columns).distinct()


def once_per_row(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Materialise ``column`` once per row as ``name``; see the module notes."""
    return df.select("*", F.explode(F.array(column)).alias(name))


def decode_envelopes(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed envelope and the rejection reason to each record.

    Added columns: ``_v`` (the parsed value), ``_env`` (struct of the
    envelope members as Variants, NULL unless the value is an object),
    ``_src`` (struct of source members, NULL unless source is an object)
    and ``reject_reason`` (NULL for accepted records). Text after the JSON
    value makes it invalid; of a repeated member the last one counts.
    """
    J.keep_last_of_repeated(records.sparkSession)
    sealed = once_per_row(records, J.parse(J.sealed_text(F.col(value_col))), "_sealed")
    parsed = once_per_row(sealed, J.unsealed(F.col(value_col), F.col("_sealed")), "_v").drop("_sealed")
    env = J.as_object(F.col("_v"), E.ENVELOPE_FIELDS)
    with_env = once_per_row(parsed, env, "_env")
    with_src = with_env.withColumn("_src", J.as_object(F.col("_env.source"), E.SOURCE_FIELDS))
    reason = E.reject_reason(F.col(value_col), F.col("_v"), F.col("_env"), F.col("_src"))
    return once_per_row(with_src, reason, "reject_reason")


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNotNull())


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) views of the same decode; together they hold
    every input record exactly once. Rejects keep topic, partition, offset,
    value and reason so they can be counted and replayed."""
    decoded = decode_envelopes(records)
    bad = rejected(decoded).select(*RAW_POSITION, "value", "reject_reason")
    return accepted(decoded), bad


def add_change_fields(decoded: DataFrame) -> DataFrame:
    """Derive the change-row fields from accepted, decoded records.

    Adds image_side, _image (Variant), id, data, op, is_deleted,
    source_ts_ms, commit_ts_ms, source_db and source_table.
    """
    env = F.col("_env")
    sides = decoded.select(
        "*",
        J.as_object(env["after"], ["id"]).alias("_after_obj"),
        J.as_object(env["before"], ["id"]).alias("_before_obj"),
    )
    side = E.image_side(F.col("_after_obj"), F.col("_before_obj"))
    chosen = sides.select(
        "*",
        side.alias("image_side"),
    ).select(
        "*",
        E.choose(F.col("image_side"), env["after"], env["before"]).alias("_image"),
        E.choose(F.col("image_side"), F.col("_after_obj.id"), F.col("_before_obj.id")).alias("_image_id"),
    )
    op = E.op_code(env["op"])
    return chosen.select(
        "*",
        E.row_key(F.col("_image_id")).alias("id"),
        E.row_json(F.col("_image")).alias("data"),
        op.alias("op"),
        E.version_stamp(env["ts_ms"]).alias("source_ts_ms"),
        E.version_stamp(F.col("_src.ts_ms")).alias("commit_ts_ms"),
        E.source_text(F.col("_src.db")).alias("source_db"),
        E.source_text(F.col("_src.table")).alias("source_table"),
    ).withColumn("is_deleted", E.delete_flag(F.col("op")))


def keyless_reason() -> Column:
    """Why a decoded change has no key, or NULL when it has one.

    'no_image' without a row image, 'no_id' when the image's ``id`` is absent or null and
    'bad_id' when it is anything but a number. Such changes all get key 0, like a row whose
    key really is 0.
    """
    return (
        F.when(F.col("image_side") == "none", F.lit("no_image"))
        .when(J.is_missing(F.col("_image_id")), F.lit("no_id"))
        .when(~J.is_number(F.col("_image_id")), F.lit("bad_id"))
    )


def decode_changes(records: DataFrame) -> DataFrame:
    """Accepted records with all change-row fields (and the record position)."""
    return add_change_fields(accepted(decode_envelopes(records)))


def assign_tables(records: DataFrame, topic_tables: dict[str, list[str]], topic_col: str = "topic") -> DataFrame:
    """Keep records of task topics and add ``table_name``.

    ``topic_tables`` maps each task topic to the tables fed from it (two
    tasks may read one topic). The topic filter is a literal ``IN`` list so
    that it reaches the Parquet scan; the lookup is a literal map, so no
    join and no shuffle are needed.
    """
    if not topic_tables:
        return records.filter(F.lit(False)).withColumn("table_name", F.lit(None).cast("string"))
    lookup = F.create_map(
        *[x for topic, tables in sorted(topic_tables.items()) for x in (F.lit(topic), F.array(*[F.lit(t) for t in tables]))]
    )
    kept = records.filter(F.col(topic_col).isin(sorted(topic_tables)))
    return kept.withColumn("table_name", F.explode(F.element_at(lookup, F.col(topic_col))))


def to_change_rows(changes: DataFrame, clock: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project decoded changes (with table_name) onto the change-row columns.

    ``clock`` is the insert time to stamp; by default the write time. Columns named in
    ``keep`` are passed through.
    """
    return changes.select(
        "table_name",
        "id",
        "data",
        "op",
        "is_deleted",
        "source_ts_ms",
        "source_db",
        "source_table",
        F.col("value").alias("_raw_message"),
        E.ingestion_time(clock).alias("_ingestion_time"),
        F.col("topic").alias(RECORD_KEY[0]),
        F.col("partition").alias(RECORD_KEY[1]),
        F.col("offset").alias(RECORD_KEY[2]),
        *keep,
    ).select(*CHANGE_COLUMNS, *keep)


def normalize_changes(
    records: DataFrame,
    topic_tables: dict[str, list[str]],
    clock: Column | None = None,
    dedupe: bool = True,
    keyless: str = "keep",
) -> DataFrame:
    """One change row per accepted record of a task topic.

    Records without a numeric key get key 0, or are left out with ``keyless="reject"``.

    ``records`` has the raw columns (topic, partition, offset, timestamp,
    value). With ``dedupe`` a redelivered record counts once. Callers that
    only need the latest version per key may pass ``dedupe=False``: copies
    are identical rows, so they can't change which version wins, and the
    shuffle on the record position is saved.
    """
    kept = records.filter(F.col("topic").isin(sorted(topic_tables)))
    if dedupe:
        kept = distinct_records(kept)
    changes = decode_changes(assign_tables(kept, topic_tables))
    if keyless == "reject":
        changes = changes.filter(keyless_reason().isNull())
    return to_change_rows(changes, clock)


def record_time_clock() -> Column:
    """Use the record's own timestamp as the insert time.

    Replays of a batch then stamp the same time, which keeps reruns
    reproducible.
    """
    return F.col("timestamp")
