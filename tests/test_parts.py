"""Merges into state that is stored in parts, with rows made up for the test."""

from tributary.plans import replica, sink
from tributary.schemas import CHANGE_SCHEMA
from tributary.session import new_run_dir
from tributary.sinks import folders
from tributary.sinks.parts import merge_batch, read_parts

COLUMNS = ["table_name", "id", "op", "is_deleted", "source_ts_ms", "data", "_topic", "_partition", "_offset"]


def _changes(spark, rows):
    full = [("items", i, "{}", op, int(op == "d"), ts, "", "", "", None, "items", 0, ts) for i, ts, op in rows]
    return spark.createDataFrame(full, CHANGE_SCHEMA)


def _state(spark, base):
    return {r["id"]: (r["source_ts_ms"], r["op"], r["part"], r["written"]) for r in read_parts(spark, base).collect()}


def test_only_changed_parts_are_written_anew(spark):
    base = new_run_dir(spark, "parts-test")
    assert read_parts(spark, base).count() == 0
    assert merge_batch(spark, base, _changes(spark, []), 10) is None
    assert merge_batch(spark, base, _changes(spark, [(i, 100, "c") for i in range(-5, 50)]), 10) == 1
    batch = _changes(spark, [(3, 200, "u"), (3, 150, "u"), (14, 50, "u"), (25, 101, "d"), (77, 1, "c")])
    assert merge_batch(spark, base, batch, 10) == 2
    state = _state(spark, base)
    assert len(state) == 56 and len({part for *_, part, _ in state.values()}) == 7
    assert (state[3][:2], state[14][:2], state[25][:2], state[77][:2]) == ((200, "u"), (100, "c"), (101, "d"), (1, "c"))
    assert {i // 10 for i, row in state.items() if row[3] == 2} == {0, 2, 7}
    assert all((row[3] == 2) == (i // 10 in (0, 2, 7)) for i, row in state.items())
    assert merge_batch(spark, base, batch, 10) is None and _state(spark, base) == state
    for step in (3, 4):
        assert merge_batch(spark, base, _changes(spark, [(3, 200 + step, "u")]), 10) == step
    # The part that the second merge wrote is needed by no reader any more; its neighbour is.
    assert folders.size(spark, f"{base}/data/2/_part=items-0") == 0
    assert folders.size(spark, f"{base}/data/2/_part=items-2") > 0


def test_merged_state_is_the_latest_version(spark, small):
    merged = sink.state_partial_merge(spark, small, ids_per_part=20).cache()
    expected = replica.latest_version(spark, small).select(*COLUMNS)
    assert sorted(map(tuple, merged.select(*COLUMNS).collect())) == sorted(map(tuple, expected.collect()))
    per_part = merged.groupBy("part").agg({"id": "count", "table_name": "min"}).collect()
    assert len(per_part) > 5 and max(r["count(id)"] for r in per_part) <= 20
    assert merged.select("part", "rewritten").distinct().count() == len(per_part)
