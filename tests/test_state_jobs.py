"""Jobs that store and merge current state, on the small tables."""

from pyspark.sql import functions as F

from tributary.plans import capture, replica, sink
from tributary.plans.inputs import history, products_b
from tributary.schemas import CHANGE_COLUMNS


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CHANGE_COLUMNS).collect())


def test_upsert_and_compaction_equal_the_latest_version(spark, small):
    expected = _rows(replica.latest_version(spark, small))
    assert _rows(sink.apply_changes(spark, small)) == expected
    assert _rows(sink.compact(spark, small)) == expected


def test_resnapshot_rows_supersede_older_versions_and_other_keys_stay(spark, small):
    merged = {r["id"]: r["source_ts_ms"] for r in capture.resnapshot_merge(spark, small).collect()}
    versions = history(spark, small).filter("table_name = 'products'").select("id", "op", "source_ts_ms").collect()
    snapshot = [r for r in versions if r["op"] == "r" and r["source_ts_ms"] > sink.SPLIT_TIME_MS]
    start = min(r["source_ts_ms"] for r in snapshot)
    expected = {}
    for r in sorted([r for r in versions if r["source_ts_ms"] < start] + snapshot, key=lambda r: r["source_ts_ms"]):
        expected[r["id"]] = r["source_ts_ms"]
    assert merged == expected


def test_recovery_leaves_no_product_that_the_snapshot_lacks(spark, small):
    recovered = capture.resnapshot_recovery(spark, small)
    assert recovered.count() == recovered.select("id").distinct().count()
    by_cut = recovered.filter(F.col("source_ts_ms") <= capture.CUT_TS_MS)
    live = {r["id"] for r in by_cut.filter("is_deleted = 0").collect()}
    later = {r["id"] for r in recovered.filter(F.col("source_ts_ms") > capture.CUT_TS_MS).collect()}
    source = {r["id"] for r in products_b(spark, small).select("id").collect()}
    assert live == source - later
    assert by_cut.filter("is_deleted = 1").count() > 0
