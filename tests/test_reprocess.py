"""Dead letters landed by a lenient decoder: values by a plain-Python model, and exactly
once whatever happens between two runs."""

from __future__ import annotations

import datetime as dt
import re
import shutil

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from message_model import TOPICS, is_int, lsn, source_time, status

from tidemark.plans import decoding
from tidemark.specs import ORDERS
from tidemark.streaming import reprocess
from tidemark.streaming.ingest import DEAD_LETTER_SCHEMA, IngestLayout, read_landed


def whole_number(x):
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+(\\.0+)?", x):
        x = int(x.split(".")[0])
    return x if is_int(x) else None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recovered_rows_match_model(spark, data_root, folder):
    expected = {}
    for m in pq.read_table(str(data_root / folder / "change_messages.parquet")).to_pylist():
        reason, obj = status(m["topic"], m["value"])
        if reason in ("bad_timestamp", "bad_lsn", "bad_type"):
            spec = TOPICS[m["topic"]]
            op = obj.get("__op") if isinstance(obj.get("__op"), str) else None
            total = whole_number(obj.get("total_cents")) if spec is ORDERS else None
            created = source_time(obj.get("created_at")) if "created_at" in spec.column_names else None
            expected[m["topic"], m["partition"], m["offset"]] = (
                spec.raw_table, m["topic"], m["partition"], m["offset"], whole_number(obj.get("id")), created, total,
                op, lsn(obj.get("__source_lsn")), obj.get("__deleted") == "true" or op == "d",
            )
    assert expected
    assert_same_rows(decoding.dead_letter_reprocess(spark, str(data_root / folder)).collect(), expected.values())


@pytest.fixture()
def layout(spark, tmp_path):
    # Made-up orders whose total is text; two of them are stored twice.
    found = IngestLayout(str(tmp_path / "shop"))
    rows = [(None, b'{"id": %d, "total_cents": "%d.00", "__source_ts_ms": %d}' % (i, i, i * 86_400_000), ORDERS.topic, 0, i, dt.datetime(2026, 1, 1), "bad_type")
            for i in [*range(40), 5, 6]]
    rows.append((None, b"no json", ORDERS.topic, 0, 99, dt.datetime(2026, 1, 1), "bad_json"))
    spark.createDataFrame(rows, DEAD_LETTER_SCHEMA).repartition(4).write.parquet(found.dead_letters)
    spark.createDataFrame([], ORDERS.partitioned_schema()).write.parquet(found.raw(ORDERS.raw_table))
    return found


def landed(spark, layout):
    return sorted((r["_offset"], r["total_cents"]) for r in read_landed(spark, layout, ORDERS.raw_table).collect())


def test_a_second_run_lands_nothing(spark, layout):
    for _ in range(2):
        reprocess.land_dead_letters(spark, layout, (ORDERS,))
        assert landed(spark, layout) == [(i, i) for i in range(40)]
    assert [r["reason"] for r in reprocess.open_letters(spark, layout, (ORDERS,)).collect()] == ["bad_json"]


def test_a_run_that_broke_off_is_completed(spark, layout, tmp_path):
    reprocess.land_dead_letters(spark, layout, (ORDERS,))
    # As after a crash while files were moved into place: some are there, no success mark.
    broken = IngestLayout(str(tmp_path / "broken"))
    shutil.copytree(layout.dead_letters, broken.dead_letters)
    shutil.copytree(layout.raw(ORDERS.raw_table), broken.raw(ORDERS.raw_table))
    files = sorted((tmp_path / "shop/recovered/orders_raw").rglob("part-*.parquet"))
    assert len(files) > 1
    target = tmp_path / "broken/recovered/orders_raw" / files[0].parent.name
    target.mkdir(parents=True)
    shutil.copy(files[0], target)
    assert 0 < len(landed(spark, broken)) < 40
    reprocess.land_dead_letters(spark, broken, (ORDERS,))
    assert landed(spark, broken) == [(i, i) for i in range(40)]
