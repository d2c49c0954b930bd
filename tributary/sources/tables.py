"""Batch readers for the input tables, always with explicit schemas.

Schemas are declared rather than inferred so that a missing or extra file
column can't silently change a job's types. A source column that a table
version lacks (such as ``sku`` before it was added) reads as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, RAW_SCHEMA, TASK_SCHEMA

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic records: topic, partition, offset, timestamp, key, value."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_source_version(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """One version of a source table with the declared types, limited to the
    columns that version has.

    A column added later (such as ``sku``) is absent from older versions;
    keeping it absent, rather than NULL, keeps row images true to the
    version. Only the file footer is read to find the columns.
    """
    present = set(spark.read.parquet(path).columns)
    fields = [f for f in declared.fields if f.name in present]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_SCHEMA).parquet(path)


@dataclass(frozen=True)
class SinkTask:
    """One topic-to-table replication task."""

    task_name: str
    topic: str
    consumer_group: str
    earliest: bool
    table_name: str
    buffer_size: int
    flush_interval_s: int


def read_task_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TASK_SCHEMA).parquet(path)


def load_tasks(spark: SparkSession, path: str) -> list[SinkTask]:
    """The task list as Python values.

    Tasks are configuration: each one becomes its own sink (and its own
    streaming query), so the driver needs them.
    """
    tasks = read_task_table(spark, path)
    return [SinkTask(**row.asDict()) for row in tasks.orderBy("task_name").collect()]


def topic_tables(tasks: list[SinkTask]) -> dict[str, list[str]]:
    """Map each task topic to the tables it feeds."""
    out: dict[str, list[str]] = {}
    for task in tasks:
        tables = out.setdefault(task.topic, [])
        if task.table_name not in tables:
            tables.append(task.table_name)
    return out


def table_names(tasks: list[SinkTask]) -> list[str]:
    return sorted({t.table_name for t in tasks})
