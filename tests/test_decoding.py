"""Message decoding against a plain-Python model of the rules, on the stored
messages and on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duck
from message_model import decode as model_decode
from message_model import status as model_status

from tidemark.functions import times
from tidemark.operators import decode
from tidemark.plans import decoding
from tidemark.specs import CUSTOMERS, MESSAGE_SCHEMA, ORDER_ITEMS, ORDERS, PRODUCTS

NOW = dt.datetime(2027, 1, 1)


def _messages(folder):
    return pq.read_table(f"{folder}/change_messages.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_dead_letters_match_model(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = decoding.split_dead_letters(spark, data_dir).collect()
    expected = []
    for m in _messages(data_dir):
        s, _ = model_status(m["topic"], m["value"])
        if s not in ("accepted", "tombstone"):
            expected.append((m["key"], m["value"], m["topic"], m["partition"], m["offset"], s))
    assert_same_rows(got, expected)


JOBS = [
    (ORDERS, decoding.decode_order_messages),
    (CUSTOMERS, decoding.decode_customer_messages),
    (PRODUCTS, decoding.decode_product_messages),
    (ORDER_ITEMS, decoding.decode_order_item_messages),
]


@pytest.mark.parametrize("spec,job", JOBS, ids=[s.name for s, _ in JOBS])
@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_decoded_rows_match_model(spark, data_root, spec, job, folder):
    data_dir = str(data_root / folder)
    got = job(spark, data_dir, now=NOW).collect()
    expected = []
    for m in _messages(data_dir):
        if m["topic"] != spec.topic:
            continue
        s, obj = model_status(m["topic"], m["value"])
        if s == "accepted":
            expected.append([m["topic"], m["partition"], m["offset"]] + model_decode(spec, obj, NOW))
    assert_same_rows(got, expected)


def test_every_message_is_accounted_for(spark, sf_mid):
    messages = spark.read.parquet(f"{sf_mid}/change_messages.parquet")
    counts = {r["_status"]: r["count"] for r in decode.classify(messages).groupBy("_status").count().collect()}
    assert sum(counts.values()) == messages.count()
    assert counts["tombstone"] == messages.where("value IS NULL AND topic IN ('shop.public.orders', "
        "'shop.public.customers', 'shop.public.products', 'shop.public.order_items')").count()


# Edge cases made up for the test: one message per decoding rule.
EDGE = [
    ("shop.public.orders", b'{"id":1,"created_at":"2024-01-01T05:30:00+05:30","__op":"c"}', "accepted"),
    ("shop.public.orders", b'{"id":1,"created_at":"2024-01-01T00:00:00Z"}', "accepted"),
    ("shop.public.orders", b'{"id":1,"created_at":"2024-01-01T00:00:00"}', "accepted"),
    ("shop.public.orders", b'{"id":1,"created_at":1704067200000000}', "accepted"),
    ("shop.public.orders", b'{"id":1,"created_at":"junk"}', "bad_timestamp"),
    ("shop.public.orders", b'{"id":1,"created_at":"2024-02-30T00:00:00"}', "bad_timestamp"),
    ("shop.public.orders", b'{"id":1,"__ts_ms":"12"}', "bad_timestamp"),
    ("shop.public.orders", b"{}", "accepted"),
    ("shop.public.orders", b'{"id":1,"extra":[1,2]}', "accepted"),
    ("shop.public.orders", b'{"id":1,"__source_lsn":"12"}', "accepted"),
    ("shop.public.orders", b'{"id":1,"__source_lsn":"x"}', "bad_lsn"),
    ("shop.public.orders", b'{"id":1,"__deleted":"true","__op":"u"}', "accepted"),
    ("shop.public.orders", b'{"id":1,"__deleted":true,"__op":"u"}', "accepted"),
    ("shop.public.orders", None, "tombstone"),
    ("shop.public.orders", b"", "bad_json"),
    ("shop.public.orders", b"{bad", "bad_json"),
    ("shop.public.orders", b"null", "bad_json"),
    ("shop.public.orders", b"[1]", "bad_json"),
    ("shop.public.orders", b'"text"', "bad_json"),
    ("shop.public.orders", b"\xff\xfe{}", "bad_json"),
    ("shop.public.refunds", None, "unmapped_topic"),
    ("shop.public.refunds", b'{"id":1}', "unmapped_topic"),
    ("Shop.public.orders", b'{"id":1}', "unmapped_topic"),
    ("shop.public.orders", b'{"id":1,"total_cents":"x"}', "bad_type"),
    ("shop.public.orders", b'{"id":1.5}', "bad_type"),
    ("shop.public.orders", b'{"id":1,"status":5}', "bad_type"),
    ("shop.public.orders", b'{"id":1,"__op":true}', "bad_type"),
    ("shop.public.orders", b'{"id":1,"status":"\\u00d8resby"}', "accepted"),
]


def _edge_frame(spark):
    rows = [(b'{"id":1}', v, t, 0, i, dt.datetime(2024, 1, 1)) for i, (t, v, _) in enumerate(EDGE)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_edge_case_statuses(spark):
    got = {r["offset"]: r["_status"] for r in decode.classify(_edge_frame(spark)).collect()}
    for i, (_, value, expected) in enumerate(EDGE):
        assert got[i] == expected, (i, value)
        assert model_status(EDGE[i][0], value)[0] == expected, (i, value)


def test_edge_case_values(spark):
    rows = {r["offset"]: r for r in decode.decode_messages(_edge_frame(spark), ORDERS, NOW).collect()}
    midnight = dt.datetime(2024, 1, 1)
    assert [rows[i]["created_at"] for i in range(4)] == [midnight] * 4
    assert rows[7]["_source_ts"] == NOW and rows[7]["_deleted"] is False
    assert rows[9]["_source_lsn"] == 12
    assert rows[11]["_deleted"] is True and rows[12]["_deleted"] is False
    assert rows[27]["status"] == "Øresby"


def test_unwrap_matches_sql(spark, sf_mid):
    assert_same_rows(
        decoding.unwrap_order_envelopes(spark, sf_mid).collect(),
        duck(decoding.UNWRAP_ORDER_ENVELOPES_SQL, sf_mid),
    )


@pytest.mark.parametrize("job,sql", [(decoding.route_by_topic, decoding.ROUTE_BY_TOPIC_SQL),
                                     (decoding.drop_tombstones, decoding.DROP_TOMBSTONES_SQL)])
def test_routing_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck(sql, odd_dir))


def test_json_objects_are_whole_values(spark):
    # Made-up values around the limits of the JSON rule.
    cases = {
        '{"id":1}': '{"id":1}', ' {"id":1}\n': '{"id":1}', '{"id":1,"id":2}': '{"id":2}',
        '{"id":1} {"id":2}': None, '{"id":1},{"id":2}': None, '{"id":1} x}': None, "[1]": None, "": None,
        '{"id":1}, "end of message", {"b":2}': None, '{"id":1}, "x"] {"id":2}': None,
    }
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    found = df.select("t", decode.parse_object(df["t"].cast("binary")).cast("string").alias("v")).collect()
    assert {r["t"]: r["v"] for r in found} == cases


def test_short_iso_times(spark):
    cases = {
        "2024-01-01": dt.datetime(2024, 1, 1), "2024-01-01T10:00": dt.datetime(2024, 1, 1, 10),
        "2024-01-01T10:00Z": dt.datetime(2024, 1, 1, 10), "2024-01-01 10:00-07:00": dt.datetime(2024, 1, 1, 17),
        "2024-01-01+05:30": dt.datetime(2023, 12, 31, 18, 30), "2024-01-01\n": None, "2024-01-01T10": None,
    }
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    found = df.select("t", times.iso_to_utc(df["t"]).alias("v")).collect()
    assert {r["t"]: r["v"] for r in found} == cases


def test_dead_letter_summary_counts_per_topic_and_reason(spark, odd_dir):
    expected = {}
    for m in _messages(odd_dir):
        s, _ = model_status(m["topic"], m["value"])
        if s not in ("accepted", "tombstone"):
            expected.setdefault((m["topic"], s), []).append(m["timestamp"].replace(tzinfo=None))
    got = decoding.dead_letter_summary(spark, odd_dir).collect()
    assert {(r["topic"], r["reason"]): r["messages"] for r in got} == {k: len(v) for k, v in expected.items()}
