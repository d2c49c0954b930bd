"""Jobs that change what a history table has stored: erasure of personal data and expiry.

The history is append-only for its sinks. These jobs write the pieces that hold affected rows
anew, switch readers to the complete rewrite and then remove the old pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.versioning import TABLE_KEY, latest_version
from tributary.plans.inputs import records, tasks
from tributary.plans.sink import SPLIT_TIME_MS, Store, run_batch_sink
from tributary.schemas import CHANGE_COLUMNS, VERSION_ORDER
from tributary.sinks import history as H
from tributary.sources.tables import table_names

PERSONAL_TABLE = "customers"
CONTENTS = ["data", "_raw_message"]


def _written(rows: DataFrame, store: Store, label: str) -> DataFrame:
    """Rows chosen from a table that is about to be rewritten."""
    path = f"{store.location}/{label}"
    rows.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(rows.schema).parquet(path)


def erase_deleted(store: Store, table: str) -> int:
    """Blank the contents of every row whose id is deleted now; returns the pieces rewritten.

    Old versions and the delete itself lose their contents too, and keep all else. An id that
    was created again isn't deleted.
    """
    history = store.read(table)
    gone = _written(latest_version(history).filter("is_deleted = 1").select("id"), store, f"{table}-gone")
    held = F.greatest(*[F.length(c) for c in CONTENTS]) > 0
    affected = _written(history.filter(held).join(gone, "id", "left_semi").select(*H.POSITION), store, f"{table}-erased")

    def blank(rows: DataFrame) -> DataFrame:
        marked = rows.join(gone.withColumn("_gone", F.lit(True)), "id", "left")
        blanked = {c: F.when(F.col("_gone"), F.lit("")).otherwise(F.col(c)) for c in CONTENTS}
        return marked.withColumns(blanked).select(*rows.columns)

    rewritten = H.rewrite_rows(store.spark, store.database, table, affected, blank)
    H.drop_replaced(store.spark, store.database, table)
    return rewritten


def expire_versions(store: Store, table: str, border_ms: int) -> int:
    """Remove versions that were superseded before ``border_ms``; returns the pieces rewritten.

    Per key all versions from the border on stay, and the newest one before it, also if it is a
    delete: a late record can then not bring an older version back.
    """
    older = store.read(table).filter(F.col("source_ts_ms") < border_ms).select(*TABLE_KEY, *VERSION_ORDER)
    newest = latest_version(older).select(*H.POSITION)
    expired = _written(older.join(newest, H.POSITION, "left_anti").select(*H.POSITION), store, f"{table}-expired")
    rewritten = H.rewrite_rows(
        store.spark, store.database, table, expired, lambda rows: rows.join(expired, H.POSITION, "left_anti").select(*rows.columns)
    )
    H.drop_replaced(store.spark, store.database, table)
    return rewritten


def _sunk(spark: SparkSession, tables_dir: str, label: str) -> tuple[Store, list[str]]:
    task_list, store = tasks(spark, tables_dir), Store(spark, label)
    run_batch_sink(spark, records(spark, tables_dir), task_list, store, batch_id="full")
    return store, table_names(task_list)


def history_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history after the contents of deleted customers were erased from it."""
    store, names = _sunk(spark, tables_dir, "erasure")
    if PERSONAL_TABLE in names:
        erase_deleted(store, PERSONAL_TABLE)
    return store.read_all(names).select(*CHANGE_COLUMNS)


def history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after versions superseded before 2026-03-05 have expired."""
    store, names = _sunk(spark, tables_dir, "retention")
    for table in names:
        expire_versions(store, table, SPLIT_TIME_MS)
    return store.read_all(names).select(*CHANGE_COLUMNS)
