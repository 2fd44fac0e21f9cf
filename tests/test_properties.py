"""Properties of current state over random change logs, against a brute-force
ranking written in plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import decode, metrics, state
from tidemark.specs import ORDERS
from tidemark.streaming.state_store import StateStore

T0 = dt.datetime(2026, 1, 1)
# Random change rows made up for the test.
change = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),                 # id, sometimes NULL
    st.sampled_from(["pending", "shipped", "delivered", None]),
    st.one_of(st.none(), st.integers(1, 9)),                 # lsn, sometimes NULL
    st.sampled_from(["c", "u", "r", "d", None]),             # op, sometimes NULL
    st.integers(0, 3),                                       # event time, minutes
)


def _frame(spark, rows):
    data = [(i, 1, s, 100 * (lsn or 0), T0, T0, op, T0 + dt.timedelta(minutes=m), T0, lsn, op == "d", T0)
            for i, s, lsn, op, m in rows]
    return spark.createDataFrame(data, ORDERS.raw_schema())


def _brute_force(rows, deletes):
    groups = {}
    for i, s, lsn, op, m in rows:
        if op is None or (deletes == "ignore" and op == "d"):
            continue
        groups.setdefault(i, []).append((i, s, lsn, op, m))

    def rank(r):
        lsn_key = (0, 0) if r[2] is None else (1, r[2])
        lone_delete = 0 if (r[2] is None and r[3] == "d") else 1
        tie = (0 if r[1] is None else 1, r[1] or "", r[3])
        return (lsn_key, lone_delete if deletes == "apply" else 0, r[4], tie)

    out = {}
    for i, rs in groups.items():
        best = max(rs, key=rank)
        if deletes == "apply" and best[3] == "d":
            continue
        out[i] = (best[1], best[2])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=0, max_size=25), st.sampled_from(["ignore", "apply"]), st.randoms())
def test_state_equals_brute_force_under_replay_and_shuffle(spark, rows, deletes, rnd):
    replayed = rows + rnd.sample(rows, k=len(rows) // 2)
    rnd.shuffle(replayed)
    got = state.cleaned_orders(_frame(spark, replayed), deletes=deletes).collect()
    assert {r["id"]: (r["status"], r["_source_lsn"]) for r in got} == _brute_force(rows, deletes)
    assert len(got) == len(_brute_force(rows, deletes))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=25), st.sampled_from(["ignore", "apply"]),
       st.integers(1, 3), st.randoms())
def test_merge_over_any_split_equals_rebuild(spark, rows, deletes, parts, rnd):
    order = list(rows)
    rnd.shuffle(order)
    cuts = sorted(rnd.sample(range(len(order) + 1), k=min(parts, len(order) + 1)))
    store = StateStore.create(spark, "prop-merge", deletes=deletes)
    version = 0
    for a, b in zip([0] + cuts, cuts + [len(order)]):
        store.merge(version, _frame(spark, order[a:b]))
        version += 1
    got = state.orders_view(store.current()).collect()
    assert {r["id"]: (r["status"], r["_source_lsn"]) for r in got} == _brute_force(rows, deletes)


def test_funnel_and_daily_totals_agree(spark, sf_mid):
    orders = state.cleaned_orders(spark.read.parquet(f"{sf_mid}/orders_raw.parquet"))
    daily = metrics.daily_revenue(orders).agg(F.sum("order_count"), F.sum("revenue_usd")).first()
    funnel = metrics.order_funnel(orders).agg(F.sum("order_count"), F.sum("revenue_usd")).first()
    assert daily[0] == funnel[0] == orders.count()
    assert abs(daily[1] - funnel[1]) < 1e-6 * max(1.0, abs(daily[1]))


def test_accepted_rejected_and_tombstones_cover_input(spark, sf_mid):
    messages = spark.read.parquet(f"{sf_mid}/change_messages.parquet")
    classified = decode.classify(messages)
    accepted = classified.where(F.col("_status") == decode.ACCEPTED).count()
    tombstones = classified.where(F.col("_status") == decode.TOMBSTONE).count()
    rejected = decode.split_dead_letters(messages).count()
    assert accepted + tombstones + rejected == messages.count()


def test_envelopes_become_raw_rows(spark, sf_mid):
    envelopes = spark.read.parquet(f"{sf_mid}/order_envelopes.parquet")
    raw = decode.envelopes_to_raw(envelopes, ORDERS, now=dt.datetime(2027, 1, 1))
    assert raw.count() == envelopes.count()
    assert raw.where(F.col("_source_ts").isNull()).count() == 0
    flat = decode.unwrap_envelope(envelopes).where(F.col("created_at").isNotNull())
    assert raw.where(F.col("created_at").isNotNull()).count() == flat.count()
    current = state.cleaned_orders(raw)
    assert current.count() == raw.where("_op <> 'd'").select("id").distinct().count()


def test_envelope_messages_decode_like_direct_path(spark, sf_mid):
    envelopes = spark.read.parquet(f"{sf_mid}/order_envelopes.parquet")
    now = dt.datetime(2027, 1, 1)
    flat = decode.unwrap_envelope(envelopes)
    messages = decode.flat_to_message(flat, ORDERS).select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    via_messages = decode.decode_messages(messages, ORDERS, now).drop("topic", "partition", "offset")
    direct = decode.envelopes_to_raw(envelopes, ORDERS, now).drop("_source_ts_day")
    cols = [c for c in direct.columns]
    assert sorted(map(tuple, via_messages.select(*cols).collect()), key=repr) == sorted(
        map(tuple, direct.collect()), key=repr)


def test_value_as_of_with_a_hot_key_matches_brute_force(spark):
    from tidemark.operators import asof

    rnd = __import__("random").Random(11)
    # Made-up timeline: customer 7 holds most orders and many city changes.
    versions = []
    for cust in range(1, 9):
        n = 60 if cust == 7 else 2
        for j in range(n):
            versions.append((cust, T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20)),
                             rnd.choice(["Veldt", "Larkmoor", None])))
    versions = list({(c, t): (c, t, v) for c, t, v in versions}.values())
    orders = [(i, 7 if rnd.random() < 0.7 else rnd.randint(1, 9),
               T0 + dt.timedelta(hours=rnd.randint(-48, 24 * 21))) for i in range(2000)]
    got = {r["id"]: r["city"] for r in asof.value_as_of(
        spark.createDataFrame(orders, "id long, customer_id long, created_at timestamp_ntz"),
        spark.createDataFrame(versions, "customer_id long, _valid_from timestamp_ntz, city string"),
        "customer_id", "created_at", "city").collect()}
    by_customer = {}
    for c, t, v in sorted(versions, key=lambda x: x[1]):
        by_customer.setdefault(c, []).append((t, v))
    for i, c, t in orders:
        vs = by_customer.get(c, [])
        before = [v for vt, v in vs if vt <= t]
        expected = before[-1] if before else (vs[0][1] if vs else None)
        assert got[i] == expected, (i, c, t)


def test_value_history_with_a_hot_key_matches_brute_force(spark):
    from tidemark.operators import asof

    rnd = __import__("random").Random(5)
    # Made-up versions: key 7 changes often, with repeats and NULL values.
    rows = {}
    for key in range(1, 6):
        for _ in range(300 if key == 7 - 2 else 4):
            t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 15))
            rows[(key, t)] = (key, t, rnd.choice(["A", "B", None]))
    versions = spark.createDataFrame(list(rows.values()), "id long, _valid_from timestamp_ntz, city string")
    got = sorted((tuple(r) for r in asof.value_history(versions, "id", "city").collect()), key=repr)
    expected = []
    for key in sorted({k for k, _ in rows}):
        seq = sorted((t, v) for (k, t), (_, _, v) in rows.items() if k == key)
        runs = [seq[0]] + [b for a, b in zip(seq, seq[1:]) if a[1] != b[1]]
        for i, (t, v) in enumerate(runs):
            expected.append((key, v, t, runs[i + 1][0] if i + 1 < len(runs) else None, i + 1))
    assert got == sorted(expected, key=repr)
