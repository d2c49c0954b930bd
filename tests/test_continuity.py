"""Lost changes, keyless records and the sync check, on records made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators.continuity import lost_changes
from tributary.operators.decode import normalize_changes
from tributary.operators.versioning import latest_version
from tributary.plans import sink, sync
from tributary.plans.inputs import history, records, tasks
from tributary.schemas import CHANGE_COLUMNS, RAW_SCHEMA
from tributary.sources.tables import topic_tables


def _change(op, before, after, ts, row=0, **source):
    place = {"db": "shop", "table": "items", "file": "log.1", "ts_ms": ts, "pos": ts * 10, "row": row, **source}
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts, "source": place})


def _records(spark, values):
    return spark.createDataFrame([("items", 0, i, None, None, v) for i, v in enumerate(values)], RAW_SCHEMA)


def _gaps(spark, values):
    found = lost_changes(_records(spark, values)).collect()
    return {(r["id"], r["offset"], r["op"], r["lost_after_ms"], r["lost_before_ms"]) for r in found}


def test_removed_changes_are_found_exactly(spark):
    rows = {i: {"id": i, "n": 0} for i in range(20)}
    values = [_change("r", None, row, 1000 + i) for i, row in rows.items()]
    for step in range(1, 9):
        for i, row in rows.items():
            new = {"id": i, "n": step}
            # Steps are more than a minute apart for half of the rows.
            values.append(_change("u", row, new, 1000 + step * (100_000 if i % 2 else 50) + i))
            rows[i] = new
    values += [_change("d", row, None, 2_000_000 + i) for i, row in rows.items()]
    assert _gaps(spark, values) == set()

    def removed(place):
        step, i = divmod(place, 20)
        return step in (3, 4) and i in (5, 6) or (step, i) == (8, 7)

    kept = [v for place, v in enumerate(values) if not removed(place)]
    found = {(i, after, before) for i, _, _, after, before in _gaps(spark, kept)}
    assert found == {(5, 201_005, 501_005), (6, 1106, 1256), (7, 701_007, 2_000_007)}


def test_equal_rows_and_repeated_changes_are_no_gap(spark):
    values = [
        _change("r", None, {"id": 1, "w": 2.50, "sku": None}, 10),
        _change("u", {"id": 1.0, "w": 25e-1}, {"id": 1, "w": 3}, 20),
        _change("u", {"id": 1.0, "w": 25e-1}, {"id": 1, "w": 3}, 20),
        _change("r", None, {"w": 3.0, "id": 1}, 30),
        _change("d", {"id": 1, "w": 3}, None, 40),
        _change("c", None, {"id": 1, "w": "3"}, 50),
        _change("u", {"id": 1, "w": 3}, {"id": 1}, 60),
        _change("u", {"id": 2}, {"id": 2, "a": 1}, 10),
        _change("u", {"id": "3"}, {"id": "3", "a": 1}, 10),
        _change("u", {"id": 4}, {"id": 4, "a": 1}, 10, pos="text"),
        None,
        "{",
    ]
    assert _gaps(spark, values) == {(1, 6, "u", 50, 60), (2, 7, "u", None, 10)}


def test_keyless_records_and_history_are_all_changes(spark, small):
    apart = sink.keyless_reject(spark, small)
    kept = history(spark, small)
    keyed = normalize_changes(
        records(spark, small), topic_tables(tasks(spark, small)), clock=F.col("timestamp"), keyless="reject"
    )
    places = [tuple(r) for r in apart.select("topic", "partition", "offset").collect()]
    stored = [tuple(r) for r in keyed.select("_topic", "_partition", "_offset").collect()]
    assert places and len(set(places)) == len(places) and not set(places) & set(stored)
    assert sorted(places + stored) == sorted(tuple(r) for r in kept.select("_topic", "_partition", "_offset").collect())
    assert {r[0] for r in apart.select("reason").distinct().collect()} <= {"no_image", "no_id", "bad_id"}


def test_sync_check_ignores_fractions_and_lists_overwritten_rows(spark, tmp_path):
    second = dt.datetime(2026, 3, 3, 10, 20, 30, tzinfo=dt.timezone.utc)
    rows = [(i, "Ann", "Lee", f"{i}@example.test", second + dt.timedelta(milliseconds=700), second) for i in range(1, 6)]

    def image(i, **changed):
        row = {"id": i, "first_name": "Ann", "last_name": "Lee", "email": f"{i}@example.test"}
        return row | {"created_at": "2026-03-03T10:20:30Z", "updated_at": "2026-03-03T10:20:30Z"} | changed

    def message(i, db="inventory", ts=1_772_500_000_000, **changed):
        source = {"db": db, "table": "customers"}
        return json.dumps({"before": None, "after": image(i, **changed), "op": "c", "ts_ms": ts, "source": source})

    values = [
        message(1),
        message(2),
        message(2, db="inventory_legacy", ts=1_772_500_000_001, first_name="Bo"),
        message(3, created_at="2026-03-03T10:20:31Z"),
        message(4),
        message(4, ts=1_772_928_000_001, first_name="After the cut"),
        message(6),
        message(7, db="inventory_legacy"),
    ]
    records = [("customers", 0, i, second, None, v) for i, v in enumerate(values)]
    tables = {"change_messages": spark.createDataFrame(records, RAW_SCHEMA)}
    tables["sink_tasks"] = spark.createDataFrame([("sink-customers", "customers", "g", True, "customers", 10, 5)], sink_task_columns())
    tables["customer_snapshot_b"] = spark.createDataFrame(rows, "id long, first_name string, last_name string, email string, created_at timestamp, updated_at timestamp")
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {tuple(r) for r in sync.replica_diff(spark, str(tmp_path)).collect()}
    assert got == {(2, "missing"), (3, "different"), (5, "missing"), (6, "extra")}


def sink_task_columns():
    return "task_name string, topic string, consumer_group string, earliest boolean, table_name string, buffer_size int, flush_interval_s int"


def test_difference_history_holds_all_changes_of_the_listed_keys_only(spark, small):
    listed = {tuple(r) for r in sync.replica_sync_check(spark, small).collect()}
    got = sync.sync_difference_history(spark, small).collect()
    assert {(r["table_name"], r["id"], r["status"]) for r in got} == listed
    changes = [r for r in history(spark, small).select(*CHANGE_COLUMNS).collect() if (r["table_name"], r["id"]) in {x[:2] for x in listed}]
    assert sorted(r["_offset"] for r in got if r["seq"]) == sorted(r["_offset"] for r in changes)
    unnamed = listed - {(r["table_name"], r["id"], r["status"]) for r in got if r["seq"]}
    assert len([r for r in got if r["seq"] == 0]) == len(unnamed)


def test_repaired_history_equals_the_source_and_later_changes_stay(spark, small):
    store = sink.Store(spark, "repaired")
    sink.run_batch_sink(spark, records(spark, small), tasks(spark, small), store, "full")
    later = store.read_all(["customers", "products"]).filter(F.col("source_ts_ms") > sync.CUT_TS_MS)
    newest = sorted(map(tuple, latest_version(later).collect()))
    listed = {tuple(r) for r in sync.replica_sync_check(spark, small).collect()}
    fixed = {(r["table_name"], r["id"], r["op"]) for r in sync.repair(spark, small, store, "first").collect()}
    assert fixed == {(t, i, "d" if status == "extra" else "r") for t, i, status in listed} and fixed
    assert sync.repair(spark, small, store, "second").isEmpty()
    after = latest_version(store.read_all(["customers", "products"])).filter(F.col("source_ts_ms") > sync.CUT_TS_MS)
    assert sorted(map(tuple, after.collect())) == newest
