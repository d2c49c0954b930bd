"""Capture and table changes checked by exact round trips on the small tables."""

import pytest
from pyspark.sql import functions as F

from tributary.operators import mutations as M
from tributary.operators.capture import snapshot_events
from tributary.operators.decode import normalize_changes
from tributary.operators.versioning import live_rows
from tributary.plans import capture, source_changes
from tributary.plans.inputs import customers_a, customers_b, products_b
from tributary.plans.reads import typed_payload
from tributary.schemas import CUSTOMER_SCHEMA
from tributary.session import new_run_dir
from tributary.sources.topics import read_log


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_plus_diff_decodes_back_to_the_later_table(spark, small):
    got = capture.capture_replicate_round_trip(spark, small)
    want = customers_b(spark, small).select(*got.columns)
    assert _same(got, want)


def test_diff_has_one_event_per_changed_key(spark, small):
    a, b = customers_a(spark, small), customers_b(spark, small)
    events = capture.capture_changes(spark, small)
    ops = {r["op"]: r["n"] for r in events.groupBy("op").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert ops.get("c", 0) == b.join(a, "id", "left_anti").count()
    assert ops.get("d", 0) == a.join(b, "id", "left_anti").count()
    unchanged = a.join(b, [a[c].eqNullSafe(b[c]) for c in a.columns], "left_semi").count()
    assert ops.get("u", 0) == a.join(b, "id", "left_semi").count() - unchanged
    assert events.filter(F.col("op") == "c").filter(F.col("before_json").isNotNull()).count() == 0
    assert events.filter(F.col("op") == "d").filter(F.col("after_json").isNotNull()).count() == 0


@pytest.mark.parametrize(("change", "op"), [("insert_rows", "c"), ("update_rows", "u"), ("delete_rows", "d")])
def test_replaying_the_events_of_a_change_gives_the_new_table(spark, small, tmp_path, caplog, change, op):
    a, topic_log = customers_a(spark, small), str(tmp_path / "topics")
    capture.publish_events(snapshot_events(a, "customers", capture.SNAPSHOT_TS_MS), topic_log, "customers")
    with caplog.at_level("INFO"):
        table = getattr(source_changes, change)(spark, small, topic_log)
    changes = normalize_changes(read_log(spark, topic_log), {"customers": ["customers"]})
    replayed = typed_payload(live_rows(changes), CUSTOMER_SCHEMA, ["id"])
    assert _same(replayed.select(*table.columns), table)

    events = changes.filter("op <> 'r'")
    before, after = a.select(*table.columns), table
    touched = before.exceptAll(after).select("id").union(after.exceptAll(before).select("id")).distinct()
    assert touched.count() > 0
    assert _same(events.select("id"), touched)
    assert {r["op"] for r in events.select("op").distinct().collect()} == {op}
    if op == "d":
        assert touched.filter("id % 10 <> 2 or id <= 100").count() == 0
        assert f"deleted {touched.count()} customers" in caplog.text


def test_constraint_check_lists_every_broken_rule(spark):
    # Rows made up for the test: a repeated key, a missing e-mail, a name
    # over 50 characters and e-mails equal ignoring case, accents and
    # trailing blanks.
    rows = [
        (1, "Ana", "Ruiz", "ana@example.test"),
        (1, "Ana", "Ruiz", "ana2@example.test"),
        (2, "B" * 51, "Lee", "lee@example.test"),
        (3, "Cy", "Ng", None),
        (4, "Dé", "Ot", "Dé@Example.test"),
        (5, "De", "Ot", "de@example.test  "),
        (6, "Ed", "Po", "ed@example.test"),
    ]
    table = spark.createDataFrame(rows, "id long, first_name string, last_name string, email string")
    got = sorted(
        (r["id"], r["rule"])
        for r in M.check_constraints(table, "customers", source_changes.CUSTOMER_RULES).collect()
    )
    # One row per (key, rule): both rows of key 1 report it once.
    assert got == [
        (1, "id_unique"),
        (2, "first_name_length"),
        (3, "email_not_null"),
        (4, "email_unique"),
        (5, "email_unique"),
    ]


def test_published_changes_continue_the_snapshot_offsets(spark, small):
    records = capture.publish_changes(spark, small).cache()
    positions = records.select("topic", "partition", "offset")
    assert positions.distinct().count() == records.count()
    later = records.filter("op <> 'r'").withColumnsRenamed({"offset": "later", "partition": "at"})
    pairs = records.filter("op = 'r'").join(later.select("topic", "id", "at", "later"), ["topic", "id"])
    assert pairs.count() > 0
    assert pairs.filter("later <= offset or at <> partition").count() == 0


def test_capture_goes_on_where_it_stopped_or_starts_anew(spark, small):
    got = capture.capture_when_needed(spark, small)
    columns = ["topic", "id", "op", "before_json", "after_json"]

    def published(df):
        return sorted(map(str, df.select(*columns).collect()))

    runs = {n: got.filter(f"run = {n}") for n in (1, 2, 3, 4)}
    assert published(runs[1]) == published(capture.initial_snapshot_capture(spark, small))
    assert published(runs[2]) == published(capture.change_capture_diff(spark, small))
    source = {("customers", r["id"]) for r in customers_b(spark, small).collect()}
    source |= {("products", r["id"]) for r in products_b(spark, small).collect()}
    again = runs[3].collect()
    assert {(r["topic"], r["id"]) for r in again} == source and len(again) == len(source)
    assert {(r["op"], r["before_json"]) for r in again} == {("r", None)}
    assert runs[4].count() == 0 and got.count() == sum(df.count() for df in runs.values())


def test_interrupted_capture_is_repeated_without_a_gap(spark, small, monkeypatch):
    base = new_run_dir(spark, "interrupted")
    old, new = customers_a(spark, small), customers_b(spark, small)
    where = ("customers", f"{base}/topics", f"{base}/captured", f"{base}/positions")
    capture.capture_once(spark, old, *where, 1)
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("made up for the test")

        broken.setattr(capture, "publish_events", fail)
        with pytest.raises(OSError):
            capture.capture_once(spark, new, *where, 2)
    capture.capture_once(spark, new, *where, 3)
    live = live_rows(normalize_changes(read_log(spark, where[1]), {"customers": ["customers"]}))
    assert sorted(r["id"] for r in live.collect()) == sorted(r["id"] for r in new.collect())
