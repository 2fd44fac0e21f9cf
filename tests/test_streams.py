"""Streaming jobs: stream equals batch, across micro-batches and restarts;
the build job; the snapshot seeder's round trip."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from tidemark.operators import decode, feed, metrics, state
from tidemark.plans import build, current_state, decoding, monitoring, streams
from tidemark.session import new_run_dir
from tidemark.sources.messages import MessageSource, table_stream
from tidemark.specs import MESSAGE_SCHEMA, ORDERS, PRODUCTS, SHOP_TABLES
from tidemark.streaming import continuous, ingest
from tidemark.streaming.state_store import StateStore

DRAIN = {"availableNow": True}


def _split_copy(src_file, dest_dir, parts):
    """Write a stored table as several files, to drive several micro-batches."""
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest_dir}/part-{i:03d}.parquet")


def test_ingest_equals_batch_decode_across_restart(spark, odd_dir, tmp_path):
    folder = tmp_path / "messages"
    folder.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    _split_copy(f"{odd_dir}/change_messages.parquet", staged, 3)
    for name in ["part-000.parquet", "part-001.parquet"]:
        (staged / name).rename(folder / name)
    layout = ingest.IngestLayout(new_run_dir(spark, "ingest-test"))
    source = MessageSource(str(folder))
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN, max_files_per_trigger=1))
    (staged / "part-002.parquet").rename(folder / "part-002.parquet")
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN, max_files_per_trigger=1))
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN))

    messages = spark.read.parquet(f"{odd_dir}/change_messages.parquet")
    classified = decode.classify(messages)
    expected = None
    for spec in SHOP_TABLES:
        part = decode.decode_changes(classified, spec).select(
            F.lit(spec.raw_table).alias("raw_table"), "topic", "partition", "offset",
            "id", "_op", "_source_lsn", "_deleted")
        expected = part if expected is None else expected.unionByName(part)
    got = ingest.landed_summary(spark, layout).drop("_source_ts")
    assert_same_rows(got.collect(), expected.collect())
    dead = ingest.read_dead_letters(spark, layout).drop("timestamp")
    assert_same_rows(dead.collect(), decode.split_dead_letters(messages).collect())
    commits = spark.read.parquet(layout.raw("orders_raw")).select("_ingested_at").distinct().count()
    assert commits >= 2


def test_ingest_job_lands_every_accepted_message(spark, sf_small):
    got = streams.ingest_change_stream(spark, sf_small)
    accepted = decode.classify(spark.read.parquet(f"{sf_small}/change_messages.parquet")).where(
        F.col("_status") == decode.ACCEPTED)
    assert got.count() == accepted.count()
    assert got.where(F.col("_source_ts").isNull()).count() == 0


@pytest.mark.parametrize("deletes", [state.IGNORE, state.APPLY])
def test_order_state_stream_equals_rebuild(spark, odd_dir, tmp_path, deletes):
    _split_copy(f"{odd_dir}/orders_raw.parquet", tmp_path, 4)
    root = new_run_dir(spark, "order-stream-test")
    store = StateStore(spark, f"{root}/state", deletes=deletes, keep_seconds=0)
    job = continuous.OrderStateStream(store, f"{root}/ck")
    changes = table_stream(spark, str(tmp_path), ORDERS.raw_schema(), max_files_per_trigger=1)
    job.start(changes, DRAIN).awaitTermination()
    assert job.store.versions() == [1, 2, 3]  # four batches ran; the oldest version was dropped
    raw = spark.read.parquet(f"{odd_dir}/orders_raw.parquet")
    assert_same_rows(job.current_orders().collect(), state.cleaned_orders(raw, deletes=deletes).collect())


def test_order_state_stream_resumes_after_stop(spark, odd_dir, tmp_path):
    src, staged = tmp_path / "src", tmp_path / "staged"
    src.mkdir()
    staged.mkdir()
    _split_copy(f"{odd_dir}/orders_raw.parquet", staged, 3)
    (staged / "part-002.parquet").rename(src / "part-002.parquet")
    root = new_run_dir(spark, "order-stream-restart")
    store = StateStore(spark, f"{root}/state")
    job = continuous.OrderStateStream(store, f"{root}/ck")
    job.start(table_stream(spark, str(src), ORDERS.raw_schema(), 1), DRAIN).awaitTermination()
    for name in ["part-000.parquet", "part-001.parquet"]:
        (staged / name).rename(src / name)
    job.start(table_stream(spark, str(src), ORDERS.raw_schema(), 1), DRAIN).awaitTermination()
    raw = spark.read.parquet(f"{odd_dir}/orders_raw.parquet")
    assert_same_rows(job.current_orders().collect(), state.cleaned_orders(raw).collect())


def test_retried_batch_is_harmless(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/orders_raw.parquet")
    store = StateStore.create(spark, "retry-test")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    store.merge(0, first)
    store.merge(1, second)
    store.merge(1, second)
    assert_same_rows(state.orders_view(store.current()).collect(), state.cleaned_orders(raw).collect())


def test_daily_revenue_stream_equals_batch(spark, odd_dir, tmp_path):
    _split_copy(f"{odd_dir}/orders_raw.parquet", tmp_path, 4)
    root = new_run_dir(spark, "daily-stream-test")
    job = continuous.DailyRevenueStream(
        StateStore(spark, f"{root}/orders"), StateStore(spark, f"{root}/daily"), f"{root}/ck")
    job.start(table_stream(spark, str(tmp_path), ORDERS.raw_schema(), 1), DRAIN).awaitTermination()
    raw = spark.read.parquet(f"{odd_dir}/orders_raw.parquet")
    expected = metrics.daily_revenue(state.cleaned_orders(raw))
    assert_same_rows(job.current().collect(), expected.collect(), ordered=True)


def test_counter_stream_equals_batch(spark, odd_dir, tmp_path):
    _split_copy(f"{odd_dir}/change_messages.parquet", tmp_path, 3)
    root = new_run_dir(spark, "counter-stream-test")
    job = continuous.DailyCounterStream(StateStore(spark, f"{root}/out"), f"{root}/ck")
    messages = MessageSource(str(tmp_path)).stream(spark, pattern=".*", max_files_per_trigger=1)
    job.start(messages, DRAIN).awaitTermination()
    job.start(MessageSource(str(tmp_path)).stream(spark, pattern=".*"), DRAIN).awaitTermination()
    stored = spark.read.parquet(f"{odd_dir}/change_messages.parquet")
    assert_same_rows(job.current().collect(), feed.events_per_day(feed.event_feed(stored)).collect())


def test_feed_stream_matches_feed(spark, odd_dir):
    got = streams.event_feed_stream(spark, odd_dir)
    stamp = got.select("received_ms").distinct().count()
    assert stamp >= 1
    assert got.where(F.col("latency_ms") != F.col("received_ms") - F.col("source_ts_ms")).count() == 0
    cols = ["table", "op", "topic", "partition", "offset", "source_ts_ms", "data"]
    expected = monitoring.event_feed(spark, odd_dir).select(*cols)
    assert_same_rows(got.select(*cols).collect(), expected.collect())


def test_snapshot_round_trip(spark, odd_dir):
    messages = decoding.snapshot_products_as_messages(spark, odd_dir)
    as_broker = messages.select(
        "key", "value", "topic", "partition", F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = decode.decode_messages(as_broker, PRODUCTS).select(*PRODUCTS.column_names)
    source = state.latest_by_key(spark.read.parquet(f"{odd_dir}/products_raw.parquet")).where(
        F.col("id").isNotNull()).select(*PRODUCTS.column_names)
    assert_same_rows(back.collect(), source.collect())
    row = messages.first()
    assert set(__import__("json").loads(row["value"])) == {
        "id", "sku", "name", "category", "price_cents", "created_at",
        "__op", "__ts_ms", "__source_ts_ms", "__source_lsn", "__deleted"}


def test_build_layers_is_repeatable(spark, sf_small):
    first = build.run_build(spark, sf_small)
    second = build.run_build(spark, sf_small)
    report = {r["step"]: r for r in first.summary().collect()}
    assert len(report) == 7 + 14 + 1
    assert all(report[m]["status"] == "success" for m, _ in build.MODELS)
    for name, _ in build.MODELS:
        a = spark.read.parquet(f"{first.target}/{name}").collect()
        b = spark.read.parquet(f"{second.target}/{name}").collect()
        assert_same_rows(a, b)
    health = monitoring.health_stats(spark, sf_small, report=first.report).first()
    assert health["last_build_status"] == report["run"]["status"]


def test_build_reports_failing_checks(spark, odd_dir):
    report = {r["step"]: r for r in build.build_layers(spark, odd_dir).collect()}
    assert report["not_null_orders_id"]["status"] == "fail"
    assert report["relationships_orders_customer_id"]["status"] == "fail"
    assert report["run"]["status"] == "error"


def test_raw_day_range_scan(spark, sf_mid):
    assert_same_rows(current_state.raw_day_range_scan(spark, sf_mid).collect(),
                     duck(current_state.RAW_DAY_RANGE_SCAN_SQL, sf_mid))


def test_graceful_stop_keeps_everything_processed(spark, sf_small):
    layout = ingest.IngestLayout(new_run_dir(spark, "ingest-live"))
    source = MessageSource(f"{sf_small}/change_messages.parquet")
    queries = ingest.start_ingest(spark, source, layout, trigger={"processingTime": "1 second"})
    for q in queries:
        q.processAllAvailable()
    ingest.stop_gracefully(queries)
    assert all(not q.isActive for q in queries)
    messages = spark.read.parquet(f"{sf_small}/change_messages.parquet")
    accepted = decode.classify(messages).where(F.col("_status") == decode.ACCEPTED).count()
    assert ingest.landed_summary(spark, layout).count() == accepted
    assert ingest.read_dead_letters(spark, layout).count() == decode.split_dead_letters(messages).count()


def test_abrupt_stop_then_restart_neither_loses_nor_doubles(spark, odd_dir, tmp_path):
    import time

    folder = tmp_path / "messages"
    folder.mkdir()
    _split_copy(f"{odd_dir}/change_messages.parquet", folder, 4)
    layout = ingest.IngestLayout(new_run_dir(spark, "ingest-abrupt"))
    source = MessageSource(str(folder))
    queries = ingest.start_ingest(spark, source, layout, trigger={"processingTime": "0 seconds"},
                                  max_files_per_trigger=1)
    deadline = time.time() + 120
    while time.time() < deadline and not all(q.lastProgress for q in queries):
        time.sleep(0.2)
    for q in queries:
        q.stop()
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN))
    messages = spark.read.parquet(f"{odd_dir}/change_messages.parquet")
    expected = decode.classify(messages).where(F.col("_status") == decode.ACCEPTED).count()
    landed = ingest.landed_summary(spark, layout)
    assert landed.count() == expected
    key = ["raw_table", "topic", "partition", "offset"]
    copies = messages.groupBy("topic", "partition", "offset").count()
    per_key = landed.groupBy(*key).count().withColumnRenamed("count", "landed")
    doubled = per_key.join(copies, ["topic", "partition", "offset"]).where("landed > count")
    assert doubled.count() == 0
    assert ingest.read_dead_letters(spark, layout).count() == decode.split_dead_letters(messages).count()


def test_build_report_is_in_step_order(spark, sf_small):
    steps = [r["step"] for r in build.build_layers(spark, sf_small).collect()]
    assert steps[:7] == [m for m, _ in build.MODELS]
    assert steps[-1] == "run" and len(steps) == 22


def test_failed_model_skips_its_dependents(spark, sf_small, monkeypatch):
    def broken(name, *args):
        if name == "orders":
            raise RuntimeError("made-up failure for the test")
        return original(name, *args)

    original = build.model_frame
    monkeypatch.setattr(build, "model_frame", broken)
    report = {r["step"]: r["status"] for r in build.build_layers(spark, sf_small).collect()}
    assert report["orders"] == "error" and report["customers"] == "success"
    assert all(report[m] == "skipped" for m in ("daily_revenue", "customer_ltv", "order_funnel", "revenue_by_city"))
    assert report["top_products"] == "success" and report["run"] == "error"


def test_old_files_are_not_skipped(spark, odd_dir, tmp_path):
    folder = tmp_path / "messages"
    folder.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    _split_copy(f"{odd_dir}/change_messages.parquet", staged, 2)
    (staged / "part-000.parquet").rename(folder / "part-000.parquet")
    layout = ingest.IngestLayout(new_run_dir(spark, "old-files"))
    source = MessageSource(str(folder))
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN))
    late = staged / "part-001.parquet"
    month_ago = time.time() - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    late.rename(folder / late.name)
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN))
    accepted = decode.classify(spark.read.parquet(f"{odd_dir}/change_messages.parquet")).where(
        F.col("_status") == decode.ACCEPTED)
    assert ingest.landed_summary(spark, layout).count() == accepted.count()


def test_backfill_writes_one_file_per_day(spark, sf_small, tmp_path):
    layout = ingest.IngestLayout(new_run_dir(spark, "files-per-day"))
    source = MessageSource(f"{sf_small}/change_messages.parquet")
    ingest.await_all(ingest.start_ingest(spark, source, layout, trigger=DRAIN))
    days = list(Path(layout.raw("orders_raw")).glob("_source_ts_day=*"))
    assert days and all(len(list(day.glob("part-*.parquet"))) == 1 for day in days)


def test_daily_revenue_stream_follows_orders_without_id(spark, tmp_path):
    # Made-up changes: the order without id moves to another day in the second batch.
    raw = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/orders_raw.parquet").schema
    def change(key, lsn, day):
        at = dt.datetime(2026, 1, day)
        values = {"id": key, "customer_id": 1, "status": "pending", "total_cents": 500, "created_at": at,
                  "updated_at": at, "_op": "c", "_event_ts": at, "_source_ts": at, "_source_lsn": lsn,
                  "_deleted": False, "_ingested_at": at}
        return tuple(values[f.name] for f in raw.fields)
    batches = [[change(None, 1, 3), change(5, 2, 5)], [change(None, 3, 1), change(6, 4, 5)]]
    root = new_run_dir(spark, "null-ids")
    job = continuous.DailyRevenueStream(
        StateStore(spark, f"{root}/orders"), StateStore(spark, f"{root}/daily"), f"{root}/ck")
    seen = []
    for number, rows in enumerate(batches):
        seen += rows
        job.on_batch(spark.createDataFrame(rows, raw), number)
        whole = metrics.daily_revenue(state.cleaned_orders(spark.createDataFrame(seen, raw)))
        assert_same_rows(job.current().collect(), whole.collect())


def test_state_versions_outlive_their_readers(spark):
    rows = spark.range(3)
    store = StateStore(spark, new_run_dir(spark, "versions"))
    store.write_version(0, rows)
    reader = store.current()
    for version in range(1, 8):
        store.write_version(version, rows)
    assert reader.count() == 3
    brief = StateStore(spark, new_run_dir(spark, "versions"), keep_seconds=0)
    for version in range(6):
        brief.write_version(version, rows)
    assert brief.versions() == [3, 4, 5]


def test_build_replaces_its_target(spark, sf_small):
    target = new_run_dir(spark, "layers")
    build.run_build(spark, sf_small, target)
    orders = spark.read.parquet(f"{target}/orders").collect()
    second = build.run_build(spark, sf_small, target).summary().collect()
    assert_same_rows(spark.read.parquet(f"{target}/orders").collect(), orders)
    times = [r["execution_time"] for r in second if r["kind"] == "test"]
    assert len(second) == 22
    assert len(set(times)) > 7


def test_live_feed_reads_shop_topics_without_waiting(spark, monkeypatch):
    asked = {}
    def stream(self, spark, **options):
        asked.update(options)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.location)
    monkeypatch.setattr(MessageSource, "stream", stream)
    continuous.live_feed(spark, MessageSource(f"{os.environ['TEST_DATA_DIR']}/sf0.001/change_messages.parquet"))
    assert asked == {"starting": "latest", "flush": False}


def test_a_busy_day_has_many_writers_and_quiet_days_one_file_each(spark):
    busy = spark.range(4000).select(F.lit("2026-01-01").cast("date").alias("_source_ts_day"), F.col("id").alias("_offset"))
    quiet = busy.where("_offset < 90").withColumn("_source_ts_day", F.expr("date_add(_source_ts_day, int(_offset % 9))"))

    def parts(rows):
        placed = ingest.by_day(rows, 100).groupBy("_source_ts_day", F.spark_partition_id().alias("part")).count()
        return placed.groupBy("_source_ts_day").count().collect()

    # Adaptive execution would join parts as small as these.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert parts(busy)[0]["count"] >= 4
        assert [r["count"] for r in parts(quiet)] == [1] * 9
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
