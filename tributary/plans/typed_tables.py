"""Typed tables of the replica's live rows, with columns found in the rows themselves.

A column that the source adds later appears with the next refresh; no schema is written by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.operators.decode import normalize_changes, record_time_clock
from tributary.operators.versioning import live_rows
from tributary.plans.inputs import records, tasks
from tributary.session import new_run_dir
from tributary.sinks import versions as V
from tributary.sources.tables import topic_tables

#: UTC times that a timestamp column holds exactly: up to microseconds.
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6}0*)?Z\z"


def _as_time(v: Column) -> Column:
    text = J.string_member(v)
    return F.when(text.rlike(_TIME), text.try_cast("timestamp"))


def column_types(live: DataFrame) -> DataFrame:
    """The type that holds all values of each top-level member of ``data``, per table.

    One row per ``table_name`` and ``column_name``: ``type``, ``filled`` (rows with a non-null
    value) and ``only_text`` (all of these are strings). Members are reduced to a few counts
    before the shuffle.
    """
    member = live.select("table_name", F.explode(J.members(J.parse("data"))).alias("column_name", "_v"))
    v = F.col("_v")
    kind, number = J.json_type(v), J.is_number(v)
    # Whole numbers count as such however they are written; 64 bits must hold them.
    whole = number & (F.try_variant_get(v, "$", "decimal(38,18)") == F.try_variant_get(v, "$", "long"))
    counted = member.groupBy("table_name", "column_name").agg(
        F.count_if(~J.is_missing(v)).alias("filled"),
        F.count_if(kind == "BOOLEAN").alias("booleans"),
        F.count_if(number).alias("numbers"),
        F.count_if(kind.isin(*J.INTEGER_TYPES) | whole).alias("longs"),
        F.count_if(kind == "STRING").alias("texts"),
        F.count_if(_as_time(v).isNotNull()).alias("times"),
    )
    filled = F.col("filled")
    found = (
        F.when(filled == 0, "string")
        .when(F.col("booleans") == filled, "boolean")
        .when(F.col("longs") == filled, "bigint")
        .when(F.col("numbers") == filled, "double")
        .when(F.col("times") == filled, "timestamp")
        .otherwise("string")
    )
    return counted.select("table_name", "column_name", found.alias("type"), "filled", (F.col("texts") == filled).alias("only_text"))


def _typed(v: Column, type_name: str, only_text: bool) -> Column:
    if type_name == "timestamp":
        return _as_time(v)
    if type_name == "string" and not only_text:
        # As JSON, the text "1" and the number 1 stay different.
        return F.when(~J.is_missing(v), F.to_json(v))
    return F.variant_get(v, "$", type_name)


def write_typed_tables(live: DataFrame, base: str) -> DataFrame:
    """Publish a typed table per replicated table below ``base``; describes the columns.

    Each live row is there once, and absent members are null. Columns of mixed or nested values
    hold JSON text. The newest complete version under ``<base>/<table_name>`` is the table. Names
    that differ only in case are columns of their own; read those tables with
    ``spark.sql.caseSensitive``.
    """
    spark = live.sparkSession
    sizes = live.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    # As many rows as the tables have columns.
    described = column_types(live).join(sizes, "table_name").orderBy("table_name", "column_name").collect()
    for table in sorted({r["table_name"] for r in described}):
        members = live.filter(F.col("table_name") == table).select(J.members(J.parse("data")).alias("_members"))
        columns = [
            _typed(F.try_element_at("_members", F.lit(r["column_name"])), r["type"], r["only_text"]).alias(r["column_name"])
            for r in described
            if r["table_name"] == table
        ]
        folder = f"{base}/{table}"
        V.publish(members.select(*columns), folder, (V.latest_complete(spark, folder) or 0) + 1)
    columns = ["table_name", "column_name", "type", "rows", "filled"]
    return spark.createDataFrame(
        [tuple(r[c] for c in columns) for r in described],
        "table_name string, column_name string, type string, rows bigint, filled bigint",
    )


def auto_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the live rows of every replicated table with typed columns; the columns found."""
    base = new_run_dir(spark, "typed")
    changes = normalize_changes(
        records(spark, tables_dir), topic_tables(tasks(spark, tables_dir)), clock=record_time_clock(), dedupe=False, keyless="reject"
    )
    path = f"{base}/live"
    live_rows(changes).select("table_name", "data").write.parquet(path)
    # Column names may differ only in case, which other sessions take for one column.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    described = write_typed_tables(exact.read.schema("table_name string, data string").parquet(path), f"{base}/tables")
    return spark.createDataFrame(described.collect(), described.schema)
