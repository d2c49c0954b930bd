"""Repair records that the sink has set aside, and store those that become usable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import RAW_POSITION, add_change_fields, assign_tables, decode_envelopes, keyless_reason, to_change_rows
from tributary.operators.repair import repair_envelopes
from tributary.plans.inputs import records, tasks
from tributary.plans.sink import KEYLESS_TABLE, Store, run_batch_sink
from tributary.schemas import CHANGE_COLUMNS
from tributary.session import new_run_dir
from tributary.sinks import history as H
from tributary.sources.tables import SinkTask, table_names, topic_tables

CHANGE_FIELDS = ["id", "op", "is_deleted", "source_ts_ms", "data"]


def repair_set_aside(store: Store, task_list: list[SinkTask], batch_id: str) -> DataFrame:
    """Try to repair every record in the two quarantines; one row per record and its table.

    Repaired records are appended to the history with their original text, under their own
    position and capture time, so they never override a newer version of their key. Then they
    leave the quarantine. If a run stops in between, the next one finds them stored already.
    """
    spark = store.spark
    asides = [H.QUARANTINE_TABLE, KEYLESS_TABLE]
    aside = store.read(asides[0]).select(*RAW_POSITION, "value").union(store.read(asides[1]).select(*RAW_POSITION, "value"))
    placed = assign_tables(aside.distinct(), topic_tables(task_list))
    changes = add_change_fields(repair_envelopes(decode_envelopes(placed)))
    usable = F.col("reject_reason").isNull() & keyless_reason().isNull()
    judged = to_change_rows(changes.withColumn("repaired", usable), keep=("repaired",))
    # Kept, since the quarantine that it was read from is rewritten below.
    path = new_run_dir(spark, "repairs")
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)

    mended = judged.filter("repaired")
    H.append_changes(spark, mended.select(*CHANGE_COLUMNS), store.database, table_names(task_list), batch_id)
    gone = mended.select(*[F.col(f"_{c}").alias(c) for c in RAW_POSITION]).distinct()
    for table in asides:
        H.rewrite_rows(
            spark, store.database, table, gone,
            lambda rows: rows.join(gone, RAW_POSITION, "left_anti").select(*rows.columns), position=RAW_POSITION,
        )
        H.drop_replaced(spark, store.database, table)
    return judged.select(
        *[F.col(f"_{c}").alias(c) for c in RAW_POSITION], "table_name", "repaired",
        *[F.when(F.col("repaired"), F.col(c)).alias(c) for c in CHANGE_FIELDS],
    )


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sink, repair what it set aside and tell for each such record what became of it."""
    task_list, store = tasks(spark, tables_dir), Store(spark, "repaired")
    run_batch_sink(spark, records(spark, tables_dir), task_list, store, batch_id="full", keyless="reject")
    return repair_set_aside(store, task_list, batch_id="repair")
