"""Member-level image comparison, key-level reconciliation, time text and
input spreading, on small rows built here (all made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators.capture import iso_utc
from tributary.operators.reconcile import compare_by_key


def _records(spark, values):
    rows = [("products", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    )


def test_compare_by_key_statuses(spark):
    source = spark.createDataFrame(
        [(1, "a", None), (2, "b", 1.0), (3, "c", 2.0), (4, " d", None)], "id long, name string, w double"
    )
    replica = spark.createDataFrame(
        [(1, "a", None), (2, "B", 1.0), (4, "d", None), (5, "e", 3.0)], "id long, name string, w double"
    )
    got = {r["id"]: r["status"] for r in compare_by_key(source, replica, ["id"], ["name", "w"]).collect()}
    assert got == {2: "different", 3: "missing", 4: "different", 5: "extra"}


def test_iso_utc_keeps_only_needed_fraction_digits(spark):
    times = [
        dt.datetime(2025, 3, 6, 22, 11, 11, 536000),
        dt.datetime(2025, 3, 6, 22, 11, 10),
        dt.datetime(2025, 3, 6, 22, 11, 0, 500000),
        dt.datetime(2025, 3, 6, 22, 0, 0, 120),
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r[0] for r in df.select(iso_utc(F.col("t"))).collect()]
    assert got == [
        "2025-03-06T22:11:11.536Z",
        "2025-03-06T22:11:10Z",
        "2025-03-06T22:11:00.5Z",
        "2025-03-06T22:00:00.00012Z",
    ]
    back = df.select(iso_utc(F.col("t")).cast("timestamp").alias("b"), "t").filter(F.col("b") != F.col("t"))
    assert back.count() == 0
    whole = [r[0] for r in df.select(iso_utc(F.col("t"), fraction=False)).collect()]
    assert whole[0] == "2025-03-06T22:11:11Z"


def test_iso_utc_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 6, 22, 11, 11, 536000, tzinfo=dt.timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = df.select(iso_utc(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2025-03-06T22:11:11.536Z"
