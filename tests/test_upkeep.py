"""Rewrites of stored history: readers see every row once, and removed text is in no file.

Records are made up where the tests write them themselves.
"""

import subprocess
import uuid

from pyspark.sql import functions as F

from tributary.operators.versioning import latest_version, live_rows, state_as_of
from tributary.plans import sink, upkeep
from tributary.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA
from tributary.sinks import history as H

STORED = [c for c in CHANGE_COLUMNS if c != "_ingestion_time"]


def _rows(df, columns=CHANGE_COLUMNS):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _changes(spark, offsets, text="x"):
    rows = [("items", o % 7, f'{{"t":"{text}{o}"}}', "u", 0, o, "", "", text, None, "items", 0, o) for o in offsets]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_many_small_writes_leave_few_pieces_and_reruns_add_nothing(spark):
    store = sink.Store(spark, "pieces")
    store.ensure("items")

    def write(number):
        return H.append_batch(spark, _changes(spark, range(number * 3, number * 3 + 3)), store.database, "items", f"w-{number:04d}")

    for number in range(40):
        assert write(number) == 3
        if number % 10 == 9:
            held = store.read("items")
            before = _rows(held)
            H.drop_replaced(spark, store.database, "items")
            newest = H.newest_batches(H.pieces(spark, store.database, "items"))
            assert newest == (f"w-{number:04d}",)
            assert H.merge_pieces(spark, store.database, "items", keep=newest) > 1
            assert len(H.pieces(spark, store.database, "items")) == 2
            # A reader from before the merge and a new one see the same rows.
            assert _rows(held) == before == _rows(store.read("items"))
    assert H.drop_replaced(spark, store.database, "items") == []
    # A batch whose piece is gone, one that is still there, and old records with a new one.
    assert write(3) == write(39) - 3 == 0
    assert H.append_batch(spark, _changes(spark, [5, 6, 200]), store.database, "items", "w-0003") == 1
    assert sorted(r["_offset"] for r in store.read("items").collect()) == [*range(120), 200]


def test_large_pieces_are_left_alone(spark):
    store = sink.Store(spark, "large")
    store.ensure("items")
    for number in range(3):
        H.append_batch(spark, _changes(spark, range(number * 50, number * 50 + 50)), store.database, "items", f"w-{number}")
    assert H.merge_pieces(spark, store.database, "items", piece_bytes=10) == 0
    assert H.merge_pieces(spark, store.database, "items", at_least=4) == 0


def test_erased_text_is_in_no_file_and_all_else_stays(spark, small):
    store, names = upkeep._sunk(spark, small, "erased")
    before = store.read_all(names).select(*CHANGE_COLUMNS)
    live, current = _rows(live_rows(before)), _rows(latest_version(before), ["table_name", "id", "source_ts_ms", "is_deleted"])
    count = before.count()
    gone = latest_version(before).filter("table_name = 'customers' and is_deleted = 1").select("id")
    emails = [r[0] for r in before.filter("table_name = 'customers'").join(gone, "id", "left_semi")
              .select(F.get_json_object("data", "$.email")).distinct().collect() if r[0]]
    assert emails and upkeep.erase_deleted(store, "customers") == 1
    after = store.read_all(names).select(*CHANGE_COLUMNS)
    assert after.count() == count and _rows(live_rows(after)) == live
    assert _rows(latest_version(after), ["table_name", "id", "source_ts_ms", "is_deleted"]) == current
    assert after.filter("table_name = 'customers'").join(gone, "id", "left_semi").filter("data <> '' or _raw_message <> ''").isEmpty()
    folder = H.table_location(spark, store.database, "customers").removeprefix("file:")
    # Records without a key keep their text: nothing says whose row they hold.
    keyed = spark.read.parquet(folder).filter("id <> 0")
    text = "\n".join(r["value"] for r in keyed.select(F.concat("data", "_raw_message").alias("value")).collect())
    live_emails = {e for e in emails if any(f'"{e}"' in row[2] for row in live)}
    assert not [e for e in emails if e not in live_emails and f'"{e}"' in text]
    assert subprocess.run(["ls", folder], capture_output=True, text=True).stdout.count("_batch=") == 1
    assert upkeep.erase_deleted(store, "customers") == 0


def test_expiry_keeps_every_state_from_the_border_on(spark, small):
    store, names = upkeep._sunk(spark, small, "expired")
    before = spark.createDataFrame(store.read_all(names).select(*CHANGE_COLUMNS).collect(), CHANGE_SCHEMA)
    for table in names:
        upkeep.expire_versions(store, table, sink.SPLIT_TIME_MS)
    after = store.read_all(names).select(*CHANGE_COLUMNS)
    assert after.count() < before.count()
    assert _rows(latest_version(after)) == _rows(latest_version(before))
    for time in (sink.SPLIT_TIME_MS, sink.SPLIT_TIME_MS + 86_400_000):
        assert _rows(state_as_of(after, time)) == _rows(state_as_of(before, time))
    assert [upkeep.expire_versions(store, table, sink.SPLIT_TIME_MS) for table in names] == [0] * len(names)
