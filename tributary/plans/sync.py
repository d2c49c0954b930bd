"""The sync check: does the replica built from changes equal the source?

The source tables at the cut (version B, 2026-03-08 00:00 UTC) are compared
with the replica built from every change row with a version time up to the
cut. Other databases that feed the customers table reuse its ids. Where one of
them has overwritten a row, the source's row is missing from the replica. A difference points at
lost, duplicated or misordered changes. Change images carry times in whole
seconds, so times are compared without their fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.capture import row_image
from tributary.operators.reconcile import compare_by_key
from tributary.operators.versioning import state_as_of
from tributary.plans.inputs import customers_b, history, products_b, records, tasks
from tributary.plans.reads import typed_payload
from tributary.plans.replica import key_history
from tributary.plans.sink import Store, run_batch_sink
from tributary.schemas import CHANGE_COLUMNS, SOURCE_SCHEMAS
from tributary.sinks import history as H
from tributary.sinks.versions import stored_changes

CUT_TS_MS = 1772928000000  # 2026-03-08 00:00 UTC, time of source version B
SOURCE_DATABASE = "inventory"
# Corrections have a topic of their own and offsets above those of any topic.
CORRECTION_TOPIC = "sync-repair"
FIRST_CORRECTION = 1 << 62


def live_at_cut(changes: DataFrame, table_name: str, cut_ms: int = CUT_TS_MS) -> DataFrame:
    """Live rows of one replicated table as of the cut.

    Of the customers only rows of the main source database count. They are chosen after
    the latest version, so a row that another database has overwritten doesn't come back.
    """
    live = state_as_of(changes.filter(F.col("table_name") == table_name), cut_ms)
    return live.filter(F.col("source_db") == SOURCE_DATABASE) if table_name == "customers" else live


def replica_at_cut(changes: DataFrame, table_name: str) -> DataFrame:
    """The same rows as the source's typed columns."""
    return typed_payload(live_at_cut(changes, table_name), SOURCE_SCHEMAS[table_name], ["id"])


def _in_whole_seconds(table: DataFrame) -> DataFrame:
    times = [f.name for f in table.schema.fields if isinstance(f.dataType, T.TimestampType)]
    return table.withColumns({c: F.date_trunc("second", c) for c in times})


def table_diff(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Keys on which a source table and its typed replica disagree in any source column."""
    columns = [c for c in source.columns if c != "id"]
    return compare_by_key(_in_whole_seconds(source), _in_whole_seconds(replica), ["id"], columns)


def customer_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_diff(customers_b(spark, tables_dir), replica_at_cut(history(spark, tables_dir, dedupe=False), "customers"))


def product_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_diff(products_b(spark, tables_dir), replica_at_cut(history(spark, tables_dir, dedupe=False), "products"))


def replica_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys missing from, extra in or different in the replica."""
    return customer_diff(spark, tables_dir)


def replica_sync_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing keys of both replicated tables, with the table name."""
    customers = customer_diff(spark, tables_dir).select(F.lit("customers").alias("table_name"), "id", "status")
    products = product_diff(spark, tables_dir).select(F.lit("products").alias("table_name"), "id", "status")
    return customers.unionByName(products)


def sync_difference_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of each key on which source and replica disagree, in order of arrival.

    A key that no change ever named gives one row with ``seq`` 0.
    """
    columns = ["op", "data", "source_ts_ms", "source_db", "_topic", "_partition", "_offset"]
    differing = replica_sync_check(spark, tables_dir)
    trail = key_history(spark, tables_dir).select("table_name", "id", "seq", *columns)
    # The trail is the whole history, far larger than Spark estimates it, so it must not be broadcast.
    return differing.join(trail.hint("merge"), ["table_name", "id"], "left").select(
        "table_name", "id", "status", F.coalesce("seq", F.lit(0)).cast("long").alias("seq"), *columns
    )


def corrections(source: DataFrame, changes: DataFrame, table_name: str) -> DataFrame:
    """The change rows that make one replicated table equal its source again, as of the cut.

    Rows that are missing or different get the source's contents, and extra rows a delete. A
    correction comes after all stored changes of the same millisecond, and before later ones.
    """
    differing = table_diff(source, replica_at_cut(changes, table_name))
    right = source.select("id", row_image(source).alias("_right"))
    wrong = live_at_cut(changes, table_name).select("id", F.col("data").alias("_wrong"))
    extra = F.col("status") == "extra"
    values = {
        "table_name": F.lit(table_name),
        "id": F.col("id"),
        "data": F.when(extra, F.col("_wrong")).otherwise(F.col("_right")),
        "op": F.when(extra, "d").otherwise("r"),
        "is_deleted": extra.cast("int"),
        "source_ts_ms": F.lit(CUT_TS_MS).cast("long"),
        "source_db": F.lit(SOURCE_DATABASE),
        "source_table": F.lit(table_name),
        "_raw_message": F.lit(""),
        "_ingestion_time": F.date_trunc("second", F.current_timestamp()),
        "_topic": F.lit(CORRECTION_TOPIC),
        "_partition": F.lit(0),
        "_offset": F.lit(FIRST_CORRECTION) + F.col("id"),
    }
    joined = differing.join(right, "id", "left").join(wrong, "id", "left")
    return joined.select(*[values[c].alias(c) for c in CHANGE_COLUMNS])


def repair(spark: SparkSession, tables_dir: str, store: Store, batch_id: str) -> DataFrame:
    """Append the corrections of both tables to their stored history; returns them."""
    written = None
    for name, source in (("customers", customers_b(spark, tables_dir)), ("products", products_b(spark, tables_dir))):
        fixed = stored_changes(corrections(source, store.read(name), name), f"{store.location}/{batch_id}-{name}")
        H.append_batch(spark, fixed, store.database, name, batch_id)
        written = fixed if written is None else written.unionByName(fixed)
    return written


def sync_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history, correct every key on which source and replica disagree, and list the corrections."""
    store = Store(spark, "repair")
    run_batch_sink(spark, records(spark, tables_dir), tasks(spark, tables_dir), store, batch_id="full")
    fixed = repair(spark, tables_dir, store, "repair-1")
    return fixed.select("table_name", "id", "op", "is_deleted", "source_ts_ms", "source_db", "source_table", "data")
