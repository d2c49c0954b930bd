"""Typed tables whose columns come from the rows. The rows are made up for the test."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from tributary.plans import typed_tables
from tributary.plans.inputs import tasks
from tributary.plans.replica import live_rows
from tributary.session import new_run_dir
from tributary.sinks import versions as V

ROWS = [
    {"id": 1, "ok": True, "w": 1, "at": "2026-03-02T00:00:00Z", "big": 2**63, "mix": "1", "Name": "a", "name": "b", "none": None, "a.b c": 1},
    {"id": 2, "ok": None, "w": 0.25, "at": "2026-03-02T01:02:03.123456Z", "big": 1, "mix": 1, "nest": {"x": [1]}, "day": "2026-02-30T00:00:00Z"},
    {"id": 3.0, "ok": False, "w": None, "fine": "2026-03-02T00:00:00.1234567Z", "line": "2026-03-02T00:00:00Z\n"},
]
TYPES = {
    "id": ("bigint", 3), "ok": ("boolean", 2), "w": ("double", 2), "at": ("timestamp", 2), "big": ("double", 2), "mix": ("string", 2),
    "Name": ("string", 1), "name": ("string", 1), "none": ("string", 0), "a.b c": ("bigint", 1), "nest": ("string", 1),
    "day": ("string", 1), "fine": ("string", 1), "line": ("string", 1),
}


def test_types_hold_every_value(spark):
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    live = exact.createDataFrame([("items", json.dumps(r)) for r in ROWS] + [("other", '{"id":7}')], "table_name string, data string")
    base = new_run_dir(spark, "typed-test")
    for _ in range(2):
        got = typed_tables.write_typed_tables(live, base).collect()
    assert {r["column_name"]: (r["type"], r["filled"]) for r in got if r["table_name"] == "items"} == TYPES
    assert {(r["table_name"], r["rows"]) for r in got} == {("items", 3), ("other", 1)}
    table = V.read_current(exact, f"{base}/items")
    assert sorted(table.columns) == sorted(TYPES)
    utc = table.withColumn("at", F.unix_micros("at"))
    first, second, third = sorted((r.asDict() for r in utc.collect()), key=lambda r: r["id"])
    midnight = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    assert (first["at"], second["at"], third["at"]) == (midnight, midnight + 3723123456, None)
    assert (first["mix"], second["mix"]) == ('"1"', "1") and json.loads(second["nest"]) == {"x": [1]}
    assert (first["Name"], first["name"], first["a.b c"], first["none"]) == ("a", "b", 1, None)
    assert (first["w"], second["w"], third["w"], third["ok"]) == (1.0, 0.25, None, False)


def test_no_live_rows_give_no_table(spark):
    live = spark.createDataFrame([], "table_name string, data string")
    assert typed_tables.write_typed_tables(live, f"{new_run_dir(spark, 'typed-test')}/{uuid.uuid4().hex}").count() == 0


def test_replicated_tables_get_their_columns(spark, small):
    got = typed_tables.auto_typed_tables(spark, small).collect()
    types = {(r["table_name"], r["column_name"]): r["type"] for r in got}
    assert types["products", "sku"] == "string" and types["products", "id"] == types["customers", "id"] == "bigint"
    live = {r["table_name"]: r["count"] for r in live_rows(spark, small).filter("id != 0").groupBy("table_name").count().collect()}
    assert {r["table_name"]: r["rows"] for r in got} == live
    assert set(live) <= {t.table_name for t in tasks(spark, small)}
