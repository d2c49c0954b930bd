"""Latest-version semantics on a made-up key lifecycle, plus properties."""

import random

from pyspark.sql import functions as F

from tributary.operators import ordered
from tributary.operators.decode import normalize_changes
from tributary.operators.versioning import apply_changes, latest_version, live_rows, state_as_of

# Topic customers, partition 0, offsets 0 to 9 (made up for the test).
LIFECYCLE = [
    '{"before":null,"after":{"id":1,"first_name":"Ada"},"op":"r","ts_ms":1000}',
    '{"before":null,"after":{"id":2,"first_name":"John"},"op":"c","ts_ms":2000}',
    '{"before":{"id":2,"first_name":"John"},"after":{"id":2,"first_name":"Jon"},"op":"u","ts_ms":3000}',
    '{"before":{"id":2,"first_name":"Jon"},"after":{"id":2,"first_name":"Jon-MOD"},"op":"u","ts_ms":3000}',
    '{"before":null,"after":{"id":3,"first_name":"Eve"},"op":"c","ts_ms":4000}',
    '{"before":{"id":3,"first_name":"Eva"},"after":null,"op":"d","ts_ms":5000}',
    '{"before":{"id":3,"first_name":"Eve"},"after":{"id":3,"first_name":"Eva"},"op":"u","ts_ms":4500}',
    '{"before":{"id":1,"first_name":"Ada"},"after":null,"op":"d","ts_ms":6000}',
    '{"before":null,"after":{"id":1,"first_name":"Ida"},"op":"c","ts_ms":7000}',
    '{"before":null,"after":{"id":2,"first_name":"John"},"op":"c","ts_ms":2000}',
]
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def lifecycle(spark, rows=None):
    rows = rows if rows is not None else [("customers", 0, i, None, None, v) for i, v in enumerate(LIFECYCLE)]
    raw = spark.createDataFrame(rows, SCHEMA)
    return normalize_changes(raw, {"customers": ["customers"]}, clock=F.lit(None).cast("timestamp"))


def winners(df):
    return sorted((r["id"], r["_offset"], r["is_deleted"]) for r in df.select("id", "_offset", "is_deleted").collect())


def test_latest_version_keeps_tombstones_and_breaks_ties_by_position(spark):
    changes = lifecycle(spark)
    assert changes.count() == 10
    assert winners(latest_version(changes)) == [(1, 8, 0), (2, 3, 0), (3, 5, 1)]
    assert winners(live_rows(changes)) == [(1, 8, 0), (2, 3, 0)]


def test_shuffled_and_repeated_input_gives_the_same_state(spark):
    rows = [("customers", 0, i, None, None, v) for i, v in enumerate(LIFECYCLE)]
    rng = random.Random(7)
    for _ in range(3):
        mixed = rows + rng.sample(rows, 4)
        rng.shuffle(mixed)
        assert winners(latest_version(lifecycle(spark, mixed))) == [(1, 8, 0), (2, 3, 0), (3, 5, 1)]


def test_latest_version_is_idempotent(spark):
    once = latest_version(lifecycle(spark))
    assert winners(latest_version(once)) == winners(once)


def test_folding_any_split_through_the_upsert_equals_the_whole(spark):
    changes = lifecycle(spark)
    whole = winners(latest_version(changes))
    for split in range(0, 11, 3):
        state = latest_version(changes.filter(F.col("_offset") < split))
        merged = apply_changes(state, changes.filter(F.col("_offset") >= split))
        assert winners(merged) == whole, split


def test_state_as_of_a_version_time(spark):
    changes = lifecycle(spark)
    assert winners(state_as_of(changes, 4600)) == [(1, 0, 0), (2, 3, 0), (3, 6, 0)]


def brute_sequence(rows):
    out, seen = {}, {}
    for key, order, rid in sorted(rows, key=lambda r: (r[0], r[1])):
        seen[key] = seen.get(key, 0) + 1
        out[rid] = seen[key]
    return out


def test_bucketed_sequence_numbers_match_a_plain_count(spark):
    rng = random.Random(3)
    # One hot key with most rows, spread over many buckets, plus cold keys.
    rows = [(0 if rng.random() < 0.6 else rng.randrange(1, 20), rng.randrange(0, 5000), i) for i in range(3000)]
    rows = [(k, o * 10000 + i, i) for k, o, i in rows]
    df = spark.createDataFrame(rows, "k long, o long, rid long")
    got = ordered.sequence_numbers(df, ["k"], [F.col("o")], F.floor(F.col("o") / 1_000_000), "seq")
    assert {r["rid"]: r["seq"] for r in got.collect()} == brute_sequence(rows)


def test_bucketed_next_previous_and_running_max_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(0, 4), i * 7 + rng.randrange(0, 3), rng.randrange(0, 100), i) for i in range(800)]
    df = spark.createDataFrame(rows, "k long, o long, v long, rid long")
    bucket = F.floor(F.col("o") / 500)
    nxt = ordered.next_value(df, ["k"], [F.col("o")], bucket, "v", F.min_by("v", "o"), "next_v", is_last="last")
    prv = ordered.previous_value(df, ["k"], [F.col("o")], bucket, "v", F.max_by("v", "o"), "prev_v")
    run = ordered.running_max_before(df, ["k"], [F.col("o")], bucket, "v", "max_before")
    by_key = {}
    for k, o, v, rid in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((rid, v))
    expect_next, expect_prev, expect_max, expect_last = {}, {}, {}, {}
    for seq in by_key.values():
        best = None
        for i, (rid, v) in enumerate(seq):
            expect_next[rid] = seq[i + 1][1] if i + 1 < len(seq) else None
            expect_last[rid] = i + 1 == len(seq)
            expect_prev[rid] = seq[i - 1][1] if i > 0 else None
            expect_max[rid] = best
            best = v if best is None else max(best, v)
    assert {r["rid"]: r["next_v"] for r in nxt.collect()} == expect_next
    assert {r["rid"]: r["last"] for r in nxt.collect()} == expect_last
    assert {r["rid"]: r["prev_v"] for r in prv.collect()} == expect_prev
    assert {r["rid"]: r["max_before"] for r in run.collect()} == expect_max
