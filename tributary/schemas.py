"""Schemas shared by every stage of the change-data-capture flow.

Three shapes move through the system:

* RAW: a record as a topic reader returns it (topic, partition, offset,
  record time, key, value).
* ENVELOPE: the JSON change event inside a record value (before, after,
  source, op, ts_ms).
* CHANGE: one fixed-shape row per accepted record. Every replicated table
  stores the same columns; the source row itself travels as JSON text in
  ``data`` so that new source columns need no migration.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Column order of a change row, as stored in every history table.
CHANGE_COLUMNS = [
    "table_name",
    "id",
    "data",
    "op",
    "is_deleted",
    "source_ts_ms",
    "source_db",
    "source_table",
    "_raw_message",
    "_ingestion_time",
    "_topic",
    "_partition",
    "_offset",
]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("is_deleted", T.IntegerType()),
        T.StructField("source_ts_ms", T.LongType()),
        T.StructField("source_db", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("_raw_message", T.StringType()),
        T.StructField("_ingestion_time", T.TimestampType()),
        T.StructField("_topic", T.StringType()),
        T.StructField("_partition", T.IntegerType()),
        T.StructField("_offset", T.LongType()),
    ]
)

# The version order of change rows: the greatest tuple is the current
# version of a key. The record position breaks ties between changes that
# share a millisecond, so the later record wins.
VERSION_ORDER = ["source_ts_ms", "_offset", "_partition", "_topic"]

# Position of a record within its topic; copies of a redelivered record
# share it.
RECORD_KEY = ["_topic", "_partition", "_offset"]

TASK_SCHEMA = T.StructType(
    [
        T.StructField("task_name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("consumer_group", T.StringType()),
        T.StructField("earliest", T.BooleanType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("buffer_size", T.IntegerType()),
        T.StructField("flush_interval_s", T.IntegerType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("weight", T.DecimalType(8, 2)),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("sku", T.StringType()),
    ]
)

# Source-table schemas by replicated table name; typed reads of the JSON
# payload use them.
SOURCE_SCHEMAS = {"customers": CUSTOMER_SCHEMA, "products": PRODUCT_SCHEMA}
