"""Read-side jobs: the queries people run against the replica and its topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.functions.payload import concat_text, typed_columns
from tributary.operators.decode import accepted, add_change_fields, decode_envelopes, once_per_record, once_per_row
from tributary.plans.inputs import history, records
from tributary.plans.replica import live_rows
from tributary.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, RECORD_KEY


def typed_payload(rows: DataFrame, schema, keep: list[str]) -> DataFrame:
    """Rows with their JSON ``data`` read back as the source's typed columns.

    The payload is parsed once per row; members absent from older rows, or
    of the wrong JSON type, are NULL.
    """
    fields = [f.name for f in schema.fields]
    parsed = once_per_row(rows, J.as_object(J.parse(F.col("data")), fields), "_payload")
    return parsed.select(*keep, *typed_columns(F.col("_payload"), schema))


def live_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return live_rows(spark, tables_dir).filter(F.col("table_name") == table_name)


def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live products as typed columns; ``sku`` is NULL for rows written before it existed."""
    return typed_payload(live_table(spark, tables_dir, "products"), PRODUCT_SCHEMA, ["id"])


def live_products_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_rows(spark, tables_dir)


def live_customers_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers as typed columns, with the source database, since
    sources that share the customers table share its ids."""
    return typed_payload(live_table(spark, tables_dir, "customers"), CUSTOMER_SCHEMA, ["id", "source_db"])


def json_extract_string(spark: SparkSession, tables_dir: str, field: str = "email") -> DataFrame:
    """One string member of each live customer's payload, '' when absent or not a string."""
    rows = live_table(spark, tables_dir, "customers")
    return rows.select("id", J.string_field(F.col("data"), field).alias(field))


def latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full name of the live customer with the highest id."""
    rows = live_table(spark, tables_dir, "customers")
    top = rows.orderBy(F.col("id").desc()).limit(1)
    payload = once_per_row(top, J.as_object(J.parse(F.col("data")), ["first_name", "last_name"]), "_p")
    full_name = concat_text(
        J.string_member(F.col("_p.first_name")), F.lit(" "), J.string_member(F.col("_p.last_name"))
    )
    return payload.select("id", full_name.alias("full_name"))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` live products, in no particular order."""
    return live_table(spark, tables_dir, "products").select("id", "data", "op").limit(n)


def recent_changes(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest ``n`` customer changes from the history, versions not collapsed."""
    changes = history(spark, tables_dir, dedupe=False).filter(F.col("table_name") == "customers")
    first_name = J.string_field(F.col("data"), "first_name").alias("first_name")
    newest = once_per_record(changes, ["id", first_name, "op", "_ingestion_time"], RECORD_KEY).orderBy(
        F.col("_ingestion_time").desc(), F.col("_offset").desc(), F.col("_partition").desc(), F.col("_topic").desc()
    ).limit(n)
    return newest.select("id", "first_name", "op", "_ingestion_time")


def _accepted_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records as delivered, redelivered copies included."""
    return add_change_fields(accepted(decode_envelopes(records(spark, tables_dir))))


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most change records per topic (ties to the smaller id).

    Counting is a hash aggregate with a map-side partial step, so a key
    holding a large share of all records is pre-counted before the shuffle;
    the top-k per topic is limited on both sides of its shuffle too.
    """
    counts = once_per_record(_accepted_changes(spark, tables_dir), ["id"]).groupBy("topic", "id").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("topic", F.col("rank").cast("int"), "id", "records")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered records (one position seen more than once) and replayed
    envelopes (one value of a topic at more than one offset).

    Replays are grouped by a SHA-256 digest of the value with its length
    rather than the value itself, so the shuffle carries 40 bytes per
    record instead of the whole envelope.
    """
    raw = records(spark, tables_dir)
    redelivered = (
        raw.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit("redelivered").alias("kind"), "topic", "partition", "offset", "copies")
    )
    positions = raw.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.sha2("value", 256).alias("_digest"), F.length("value").alias("_len")
    )
    replayed = (
        positions.groupBy("topic", "_digest", "_len")
        .agg(
            F.count_distinct("offset").alias("copies"),
            F.min(F.struct("offset", "partition")).alias("_first"),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.lit("replayed").alias("kind"),
            "topic",
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "copies",
        )
    )
    return redelivered.unionByName(replayed)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source table, which top-level members its row images carry and
    the first and last positive capture time each was seen."""
    changes = _accepted_changes(spark, tables_dir).filter(
        (F.col("image_side") != "none") & (J.json_type(F.col("_src.table")) == "STRING")
    )
    seen = F.when(F.col("source_ts_ms") > 0, F.col("source_ts_ms")).alias("_ts")
    images = once_per_record(changes, ["source_table", F.json_object_keys("data").alias("_fields"), seen])
    fields = images.select("source_table", F.explode("_fields").alias("field"), "_ts")
    return fields.groupBy("source_table", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("_ts").alias("first_ts_ms"),
        F.max("_ts").alias("last_ts_ms"),
    )


def _capture_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = _accepted_changes(spark, tables_dir)
    capture = J.integer_member(F.col("_env.ts_ms"))
    commit = J.integer_member(F.col("_src.ts_ms"))
    timed = changes.filter(
        F.col("op").isin("c", "u", "d")
        & capture.isNotNull()
        & commit.isNotNull()
        & (J.json_type(F.col("_src.table")) == "STRING")
    )
    return once_per_record(timed, ["source_table", "op", (capture - commit).alias("lag_ms")])


def capture_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from source commit to capture, per source table and operation."""
    return _capture_lags(spark, tables_dir).groupBy("source_table", "op").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
    )


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of capture lag per table.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    about 1/``accuracy``.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        _capture_lags(spark, tables_dir)
        .groupBy("source_table")
        .agg(q.alias("_q"))
        .select(
            "source_table",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p95_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )
