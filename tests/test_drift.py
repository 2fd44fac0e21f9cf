"""The schema drift report against a plain count of the same messages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators import drift
from tidemark.plans import monitoring
from tidemark.plans.common import load
from tidemark.session import ensure_session
from tidemark.specs import MESSAGE_SCHEMA, SHOP_TABLES

DECLARED = {s.topic: [*s.column_names, "__op", "__ts_ms", "__source_ts_ms", "__source_lsn", "__deleted"] for s in SHOP_TABLES}


class Whole(str):
    """A number without point or exponent, as written."""


class Broken(str):
    """Any other number, as written."""


KINDS = {Whole: "integer", Broken: "decimal", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def refuse(name):
    raise ValueError(name)


def expected(rows):
    found = {}
    for row in {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values():
        try:
            value = json.loads(bytes(row["value"] or b"").decode(), parse_int=Whole, parse_float=Broken, parse_constant=refuse)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        declared = DECLARED.get(row["topic"], [])
        kinds = dict.fromkeys(declared, "missing") | {name: KINDS[type(v)] for name, v in value.items()}
        for name, kind in kinds.items():
            times = found.setdefault((row["topic"], name, kind, name in declared), [])
            times.append(row["timestamp"])
    return sorted((*key, len(times), min(times), max(times)) for key, times in found.items())


def test_kinds_of_odd_values(spark):
    # Made-up messages: large and broken numbers, repeated names, copies and no objects.
    values = [
        '{"id":1,"x":12345678901234567890,"y":1.0,"z":1e5,"w":100.00}', '{"id":"1","id":2.5,"":null,"a.b":[1],"A":{}}',
        '{"n":' + "9" * 45 + ',"n2":-7,"n3":12345678901234567890.0,"__op":true}', "{}", "[1]", "null", "", None,
        '{"d":1.5,"d":99999999999999999999}', '{"id":1} x', ' {"id" : 3}\n',
    ]
    day = dt.datetime(2026, 1, 1)
    rows = [
        (None, v if v is None else v.encode(), topic, 0, n, day + dt.timedelta(hours=n))
        for topic in ("shop.public.orders", "shop.public.refunds") for n, v in enumerate(values)
    ]
    ensure_session(spark)
    messages = spark.createDataFrame(rows + rows[:3], MESSAGE_SCHEMA)
    assert sorted(map(tuple, drift.schema_drift(messages).collect())) == expected(messages.collect())
    assert drift.schema_drift(messages.limit(0)).count() == 0


def test_report_over_stored_messages(spark, sf_small):
    report = monitoring.schema_drift_report(spark, sf_small)
    messages = load(spark, sf_small, "change_messages")
    assert sorted(map(tuple, report.collect())) == expected(messages.collect())
    sums = report.where("declared").groupBy("topic", "field").agg(F.sum("messages").alias("n"))
    assert sums.groupBy("topic").agg(F.count_distinct("n").alias("sizes")).where("sizes > 1").count() == 0
