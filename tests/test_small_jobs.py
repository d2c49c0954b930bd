"""Jobs over the source tables and topics, against plain statements of their results."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tributary.operators import mutations as M
from tributary.plans import capture, reads, replica, sink, source_changes
from tributary.plans.inputs import customers_b, products_b, tasks


def test_table_include_keeps_the_main_database_only(spark, small):
    got = capture.table_include(spark, small).collect()
    assert {(r["source_db"], r["source_table"]) for r in got} == {("inventory", "customers"), ("inventory", "products")}
    lineage = sink.sink_changes_batch(spark, small).filter("source_db = 'inventory' and source_table in ('customers', 'products')")
    assert len(got) >= lineage.count() > 0


def test_ensure_table_creates_one_empty_table_per_task_table(spark, small):
    store = sink.Store(spark, "twice")
    for _ in range(2):
        assert store.ensure("customers").count() == 0
    got = dict(map(tuple, sink.ensure_table(spark, small).collect()))
    assert got == {t.table_name: 0 for t in tasks(spark, small)}


def test_preview_shows_ten_live_rows(spark, small):
    shown = reads.preview(spark, small)
    key = [c for c in ("table_name", "id") if c in shown.columns]
    live = {tuple(r) for r in replica.live_rows(spark, small).select(*key).collect()}
    rows = [tuple(r) for r in shown.select(*key).collect()]
    assert len(rows) == len(set(rows)) == 10 and set(rows) <= live


def test_random_rows_are_repeatable_and_within_the_guard(spark, small):
    drawn = [{tuple(r) for r in source_changes.random_rows(spark, small, 5, seed).collect()} for seed in (1, 1, 2, 3)]
    assert drawn[0] == drawn[1] and len({frozenset(d) for d in drawn}) > 1
    source = {(r["id"], r["first_name"], r["email"]) for r in customers_b(spark, small).collect() if r["id"] > 100}
    assert all(len(d) == min(5, len(source)) and d <= source for d in drawn)


def test_concatenation_and_rounding_follow_the_source(spark, small):
    names = {r["id"]: r for r in customers_b(spark, small).collect()}
    for r in capture.concat_text(spark, small).collect():
        row = names[r["id"]]
        assert r["full_name"] == row["first_name"] + " " + row["last_name"]
        assert (r["marked_email"], r["marked_first"]) == ("updated_" + row["email"], row["first_name"] + "-MOD")
    weights = {r["id"]: r["weight"] for r in products_b(spark, small).collect() if r["weight"] is not None}
    rounded = {r["id"]: r["new_weight"] for r in capture.round_decimal(spark, small).collect()}
    assert rounded == {i: (w * 10 / 7).quantize(Decimal("0.01"), ROUND_HALF_UP) for i, w in weights.items()}


def test_changes_of_a_table_need_no_shuffle(spark, small):
    customers = customers_b(spark, small)
    update = M.update_rows(customers, {"email": (F.col("id") % 2 == 0, F.lit("x"))}, source_changes.CUT_TIME, "customers", 1)
    deletion = M.delete_rows(customers, F.col("id") % 2 == 0, F.col("id") > 100, "customers", 1)
    for df in (update.table, update.events, deletion.table, deletion.events):
        assert "Exchange" not in df._jdf.queryExecution().toString()
