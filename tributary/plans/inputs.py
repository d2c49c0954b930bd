"""Shared inputs of the named jobs: records, tasks and the decoded history.

Every job reads its tables from a folder given as an argument, so the same
job runs on any copy of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import normalize_changes, record_time_clock, spread_records
from tributary.sources.tables import (
    load_tasks,
    read_customers,
    read_products,
    read_records,
    table_path,
    topic_tables,
)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic records."""
    return read_records(spark, table_path(tables_dir, "change_messages"))


def tasks(spark: SparkSession, tables_dir: str):
    return load_tasks(spark, table_path(tables_dir, "sink_tasks"))


def customers_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customers(spark, table_path(tables_dir, "customer_snapshot_a"))


def customers_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customers(spark, table_path(tables_dir, "customer_snapshot_b"))


def products_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_products(spark, table_path(tables_dir, "product_snapshot_a"))


def products_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_products(spark, table_path(tables_dir, "product_snapshot_b"))


def history(spark: SparkSession, tables_dir: str, dedupe: bool = True, spread: bool = False) -> DataFrame:
    """Change rows of every task topic, stamped with the record time.

    ``dedupe=False`` suits jobs that only need the latest version per key
    (redelivered copies can't change it) and saves a shuffle. Those that sort whole
    rows ask for ``spread``, which bounds the text that one task sorts.
    """
    mapping = topic_tables(tasks(spark, tables_dir))
    raw = records(spark, tables_dir)
    if spread:
        raw = spread_records(raw.filter(F.col("topic").isin(sorted(mapping))))
    return normalize_changes(raw, mapping, clock=record_time_clock(), dedupe=dedupe)
