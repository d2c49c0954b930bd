"""Repair of records set aside by the sink. All records are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators.versioning import latest_version
from tributary.plans import repair, sink
from tributary.schemas import RAW_SCHEMA
from tributary.sinks import history as H
from tributary.sources.tables import SinkTask

TASKS = [SinkTask("items", "items", "g", True, "items", 1000, 5)]
NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _event(after, ts_ms=5, op="c", **more):
    return {"before": None, "after": after, "source": {"db": "d", "table": "items"}, "op": op, "ts_ms": ts_ms, **more}


VALUES = [
    (json.dumps(_event({"id": 1, "n": "newest"}, 9)), None),
    (json.dumps({"schema": {}, "payload": _event({"id": 1, "n": "old"})}), (1, 5, {"id": 1, "n": "old"})),
    (json.dumps({"payload": _event({"id": "2", "n": None}, "7")}), (2, 7, {"id": 2, "n": None})),
    (json.dumps(_event({"id": "0012"})), (12, 5, {"id": 12})),
    (json.dumps(_event({"id": 3, "w": 1.5}, "6")), (3, 6, {"id": 3, "w": 1.5})),
    (json.dumps({**_event(None), "before": {"id": "4"}, "op": "d"}), (4, 5, {"id": 4})),
    # Not to be guessed at.
    (json.dumps({"before": None, "payload": _event({"id": 5})}), False),
    (json.dumps({"payload": {"payload": _event({"id": 5})}}), False),
    (json.dumps({"payload": "text"}), False),
    (json.dumps(_event({"id": "5 "})), False),
    (json.dumps(_event({"id": "5\n"})), False),
    (json.dumps(_event({"id": "٥"})), False),
    (json.dumps(_event({"id": "-5"})), False),
    (json.dumps(_event({"id": str(2**63)})), False),
    (json.dumps(_event({"id": 5}, 1000.0)), False),
    (json.dumps(_event({"id": 5}, "1e3")), False),
    (json.dumps(_event({})), False),
    ("[1]", False),
    ("null", False),
    ("{'id': 5}", False),
    ("", False),
    (None, False),
]


def _stored(store):
    return sorted((r["_offset"], r["id"], r["_raw_message"]) for r in store.read("items").collect())


def test_known_faults_are_mended_and_everything_else_stays_aside(spark):
    rows = [("items", 0, i, NOW, "{}", value) for i, (value, _) in enumerate(VALUES)]
    store = sink.Store(spark, "mended")
    sink.run_batch_sink(spark, spark.createDataFrame(rows + rows[1:4], RAW_SCHEMA), TASKS, store, "all", keyless="reject")
    assert [r[0] for r in _stored(store)] == [0]
    got = {r["offset"]: r for r in repair.repair_set_aside(store, TASKS, "repair-1").collect()}
    assert sorted(got) == list(range(1, len(VALUES)))
    for offset, row in got.items():
        want = VALUES[offset][1]
        assert row["table_name"] == "items" and row["repaired"] == bool(want), VALUES[offset]
        if want:
            assert (row["id"], row["source_ts_ms"], json.loads(row["data"])) == want
            assert row["is_deleted"] == (row["op"] == "d")
        else:
            assert [row[c] for c in repair.CHANGE_FIELDS] == [None] * 5
    mended = [i for i, (_, want) in enumerate(VALUES) if want]
    stored = _stored(store)
    assert [(o, text) for o, _, text in stored] == [(o, VALUES[o][0]) for o in [0, *mended]]
    newest = latest_version(store.read("items")).filter(F.col("id") == 1).first()
    assert "newest" in newest["data"]
    left = {r["offset"] for t in (H.QUARANTINE_TABLE, sink.KEYLESS_TABLE) for r in store.read(t).collect()}
    assert left == set(range(1, len(VALUES))) - set(mended)

    again = repair.repair_set_aside(store, TASKS, "repair-2")
    assert again.filter("repaired").count() == 0 and again.count() == len(left)
    assert _stored(store) == stored
