"""Reports over the change records, on records made up for the test and in other time zones."""

from tributary.plans.reads import duplicate_deliveries
from tributary.plans.replica import approx_distinct_changed_keys

RECORDS = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def test_replays_count_distinct_offsets(spark, tmp_path):
    places = [
        (0, 5, "same offset in two partitions"), (1, 5, "same offset in two partitions"),
        (1, 7, "replayed"), (0, 6, "replayed"), (0, 7, "replayed"),
        (0, 8, "redelivered"), (0, 8, "redelivered"),
        (0, 9, None), (0, 10, None),
    ]
    rows = [("customers", partition, offset, None, None, value) for partition, offset, value in places]
    spark.createDataFrame(rows, RECORDS).write.parquet(str(tmp_path / "change_messages.parquet"))
    got = {tuple(r) for r in duplicate_deliveries(spark, str(tmp_path)).collect()}
    assert got == {("redelivered", "customers", 0, 8, 2), ("replayed", "customers", 0, 6, 2)}


def test_days_are_utc_in_every_session_time_zone(spark, small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    days = {}
    try:
        for name in ("UTC", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", name)
            days[name] = sorted(map(tuple, approx_distinct_changed_keys(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days["UTC"] and days["UTC"] == days["Pacific/Kiritimati"]
