"""Golden cases for decoding change records (all records are made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F

from tributary.operators.decode import decode_envelopes, decode_changes, normalize_changes
from tributary.operators.capture import route_topic


def records_df(spark, values, topic="customers"):
    rows = [(topic, 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    )


ACCEPTED = [
    # value, id, data, op, is_deleted, source_ts_ms, source_db, source_table
    ('{"after":{"w":2.50,"id":1,"a":null,"z":1.0},"source":{"db":"inventory","table":"products","ts_ms":4},"op":"c","ts_ms":5}',
     1, {"a": None, "id": 1, "w": 2.5, "z": 1}, "c", 0, 5, "inventory", "products"),
    ('{"before":{"id":2},"after":null,"op":"d","ts_ms":5}', 2, {"id": 2}, "d", 1, 5, "", ""),
    ('{"before":{"id":2},"after":{"id":3},"op":"d"}', 3, {"id": 3}, "d", 1, 0, "", ""),
    ('{"before":{"id":2},"after":"text","op":"u"}', 2, {"id": 2}, "u", 0, 0, "", ""),
    ('{"before":{"id":2},"after":{},"op":"u"}', 0, {}, "u", 0, 0, "", ""),
    ('{"after":{"id":7.9},"op":"c","ts_ms":-1}', 7, {"id": 7.9}, "c", 0, 0, "", ""),
    ('{"after":{"id":"7"},"op":"c"}', 0, {"id": "7"}, "c", 0, 0, "", ""),
    ('{"after":{"id":true},"op":"D"}', 0, {"id": True}, "D", 0, 0, "", ""),
    ('{"after":{"id":4294967295},"op":"r"}', 4294967295, {"id": 4294967295}, "r", 0, 0, "", ""),
    ('{"after":{"id":12.0},"op":"u"}', 12, {"id": 12}, "u", 0, 0, "", ""),
    ('{"after":{"id":8,"o":{"y":[1],"x":2}},"op":null,"ts_ms":null}', 8, {"id": 8, "o": {"x": 2, "y": [1]}}, "", 0, 0, "", ""),
    ('{"source":{"db":5,"table":"t"},"op":"t"}', 0, "", "t", 0, 0, "", "t"),
    ('{"schema":{},"payload":{"after":{"id":9},"op":"c"}}', 0, "", "", 0, 0, "", ""),
    ("null", 0, "", "", 0, 0, "", ""),
    ('{"after":{"id":4,"id":5},"op":"c","op":"u"}', 5, {"id": 5}, "u", 0, 0, "", ""),
]

REJECTED = [
    (None, "null"),
    ("", "empty"),
    ('{"op":"c"', "invalid_json"),
    ("{'op':'c'}", "invalid_json"),
    ('{"op":"c"} trailing', "invalid_json"),
    ('{"op":"c"}{"op":"d"}', "invalid_json"),
    ('{"op":"c"},1', "invalid_json"),
    ('{"op":"c"}] trailing', "invalid_json"),
    ('[{"op":"c"}]', "not_object"),
    ("42", "not_object"),
    ('{"op":5}', "bad_op"),
    ('{"ts_ms":"5"}', "bad_ts_ms"),
    ('{"ts_ms":1.0}', "bad_ts_ms"),
    ('{"ts_ms":1e3}', "bad_ts_ms"),
    ('{"source":"x"}', "bad_source"),
]


def test_accepted_records_decode_to_change_fields(spark):
    values = [case[0] for case in ACCEPTED]
    got = {r["offset"]: r for r in decode_changes(records_df(spark, values)).collect()}
    assert len(got) == len(ACCEPTED)
    for i, (value, id_, data, op, deleted, ts, db, table) in enumerate(ACCEPTED):
        row = got[i]
        assert row["id"] == id_, value
        parsed = json.loads(row["data"]) if row["data"] else ""
        assert parsed == data, value
        assert (row["op"], row["is_deleted"], row["source_ts_ms"]) == (op, deleted, ts), value
        assert (row["source_db"], row["source_table"]) == (db, table), value


def test_rejected_records_carry_their_first_failing_rule(spark):
    values = [v for v, _ in REJECTED]
    decoded = decode_envelopes(records_df(spark, values))
    got = {r["offset"]: r["reject_reason"] for r in decoded.select("offset", "reject_reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REJECTED)}


def test_data_is_canonical_with_html_escapes(spark):
    value = '{"after":{"z":"<a&b>","a":"é ","id":1},"op":"c"}'
    row = decode_changes(records_df(spark, [value])).collect()[0]
    assert row["data"] == '{"a":"é ","id":1,"z":"\\u003ca\\u0026b\\u003e"}'


def test_same_image_gives_same_data_whatever_the_spelling(spark):
    values = ['{"after":{"b":2.50,"id":1}}', '{"after":{"id":1, "b":2.5}}']
    data = {r["data"] for r in decode_changes(records_df(spark, values)).collect()}
    assert len(data) == 1


def test_equal_numbers_give_equal_data_at_every_depth(spark):
    spellings = [
        ("1e2", "100", "100.0"), ("1e-7", "0.0000001", "10e-8"), ("1e21", "1000000000000000000000"), ("25e-1", "2.50"),
        ("-0.0", "0", "0e5"), ("123456.5e-3", "123.4565"), ("1e10", "10000000000"), ("-12e-1", "-1.2"), ("1e300", "10e299"),
    ]
    for same in spellings:
        images = [f'{{"after":{{"id":1,"n":{n},"o":[{n},{{"x":[{n}]}}],"t":"1e2, 5.0]"}},"op":"c"}}' for n in same]
        data = {r["data"] for r in decode_changes(records_df(spark, images)).select("data").collect()}
        assert len(data) == 1, same
        parsed = json.loads(data.pop())
        assert parsed["t"] == "1e2, 5.0]" and parsed["n"] == parsed["o"][0] == parsed["o"][1]["x"][0] == float(same[0])


def test_long_and_escaped_texts_beside_a_number_with_an_exponent_stay_whole(spark):
    text = 'a\\"b 1.0E5, \\\\ é' * 3000
    value = '{"after":{"id":1e0,"text":"%s"},"op":"c"}' % text
    row = decode_changes(records_df(spark, [value])).collect()[0]
    assert json.loads(row["data"]) == {"id": 1, "text": json.loads(f'"{text}"')}


def test_redelivered_records_count_once_and_other_topics_are_ignored(spark):
    value = '{"after":{"id":1},"op":"c","ts_ms":1}'
    rows = [
        ("customers", 0, 1, None, None, value),
        ("customers", 0, 1, None, None, value),
        ("customers", 0, 2, None, None, value),
        ("other", 0, 1, None, None, value),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    out = normalize_changes(df, {"customers": ["customers"]}, clock=F.lit("2026-03-02 00:00:00.7").cast("timestamp"))
    got = out.select("table_name", "_offset", "_ingestion_time").collect()
    assert sorted(r["_offset"] for r in got) == [1, 2]
    assert {r["table_name"] for r in got} == {"customers"}
    assert {str(r["_ingestion_time"]) for r in got} == {"2026-03-02 00:00:00"}


@pytest.mark.parametrize(
    "topic,routed",
    [
        ("mysql.inventory.customers", "customers"),
        ("mysql.inventory.products", "products"),
        ("mysql", "mysql"),
        ("a.b.c.d", "a.b.c.d"),
        ("shopdb.Inventory.Products", "Products"),
        ("a..c", "a..c"),
    ],
)
def test_topic_routing_matches_the_whole_name(spark, topic, routed):
    df = spark.createDataFrame([(topic,)], "topic string")
    assert df.select(route_topic(F.col("topic"))).first()[0] == routed
