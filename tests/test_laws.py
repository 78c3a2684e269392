"""Laws of the merge, history, approximate and layout jobs, checked on the test tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import lakeshop.plans.jobs as jobs
from lakeshop.operators import merge as M
from lakeshop.sources.readers import read_source
from lakeshop.sources.schemas import MARKET_ORDERS
from tests import brute


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("latest", [False, True])
def test_document_merges_ignore_batch_cuts_and_replays(spark, sf001, latest):
    docs = read_source(spark, sf001, "market_orders")
    merge = M.merge_upsert if latest else M.merge_insert_new
    whole = merge(spark.createDataFrame([], MARKET_ORDERS), docs, ["mp_order_id"], "synced_at")
    cut = docs.where(F.col("synced_at") < F.lit("2024-07-01").cast("timestamp"))
    rest = docs.where(F.col("synced_at") >= F.lit("2024-07-01").cast("timestamp"))
    state = merge(spark.createDataFrame([], MARKET_ORDERS), cut, ["mp_order_id"], "synced_at")
    state = merge(state, rest, ["mp_order_id"], "synced_at")
    state = merge(state, rest, ["mp_order_id"], "synced_at")
    assert rows(state) == rows(whole)
    assert whole.count() == docs.select("mp_order_id").distinct().count()


def test_upsert_equals_as_of_after_every_sync(spark, sf001):
    docs = read_source(spark, sf001, "market_orders")
    late = M.as_of(docs, ["mp_order_id"], "synced_at", "2100-01-01")
    assert rows(late) == rows(jobs.market_orders_upsert_latest(spark, sf001))


def test_users_as_of_after_every_change_is_current_state(spark, sf001):
    late = jobs.users_as_of(spark, sf001, "2100-01-01")
    assert rows(late) == rows(jobs.apply_user_changes(spark, sf001))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_user_dimension_versions_never_overlap(spark, request, which):
    d = request.getfixturevalue(which)
    dim = jobs.gold_dim_users(spark, d).collect()
    keys = [r.user_key for r in dim]
    assert len(keys) == len(set(keys))
    by_user: dict = {}
    for r in dim:
        by_user.setdefault(r.user_id, []).append(r)
    for versions in by_user.values():
        assert sum(v.is_current for v in versions) <= 1
        versions.sort(key=lambda v: v.effective_date)
        for a, b in zip(versions, versions[1:]):
            assert a.end_date is not None and a.end_date <= b.effective_date
            assert a.effective_date < b.effective_date


def test_order_fact_conserves_revenue(spark, sf001):
    fact = jobs.gold_fact_orders(spark, sf001).agg(F.sum("total_amount"), F.count(F.lit(1))).first()
    unified = jobs.silver_orders_unified(spark, sf001).agg(F.sum("total_amount"), F.count(F.lit(1))).first()
    assert tuple(fact) == tuple(unified)


def test_order_fact_user_key_is_valid_version(spark, sf001):
    fact = jobs.gold_fact_orders(spark, sf001).where(~F.col("source_channel").startswith("marketplace_"))
    dim = jobs.gold_dim_users(spark, sf001).select("user_key")
    missing = fact.where(F.col("user_key") != -1).join(dim, "user_key", "left_anti").count()
    assert missing == 0


def test_unified_orders_are_unique_per_channel_and_id(spark, sf001):
    u = jobs.silver_orders_unified(spark, sf001)
    assert u.count() == u.select("source_channel", "order_id").distinct().count()
    assert u.where(F.col("master_user_id").isNull() & F.col("source_channel").startswith("marketplace_")).where(
        F.get_json_object("raw_payload", "$.user_email").isNotNull()
    ).count() == 0


def test_quantiles_are_input_values_within_rank_error(spark, sf001):
    unified: dict = {}
    orders = brute.table(sf001, "shop_orders")
    docs = brute.latest_docs(brute.table(sf001, "market_orders"))
    for o in orders:
        if o["total_amount"] is not None:
            unified.setdefault(brute.strip(o["source"]).lower(), []).append(float(o["total_amount"]))
    for d in docs.values():
        if d["amount"] is not None:
            unified.setdefault("marketplace_" + brute.strip(d["platform"]).lower(), []).append(round(d["amount"], 2))
    for r in jobs.order_value_quantiles(spark, sf001).collect():
        vals = unified[r.source_channel]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            le = sum(x <= v for x in vals) / len(vals)
            lt = sum(x < v for x in vals) / len(vals)
            assert le >= q - 0.01 and lt <= q + 0.01


def test_daily_active_users_within_five_percent(spark, sf001):
    events = jobs._events(spark, sf001)
    exact = {
        r.d: (r.events, r.users)
        for r in events.groupBy(F.to_date("event_ts").alias("d")).agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
        ).collect()
    }
    got = jobs.daily_active_users_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, users = exact[r.event_date]
        assert r.events == n
        assert abs(r.active_users - users) <= 0.05 * users


def test_compacted_layout_round_trips(spark, sf001):
    out = jobs.compact_event_layout(spark, sf001)
    assert rows(out.drop("day")) == rows(read_source(spark, sf001, "event_feed"))
    assert out.where(F.col("day") != F.to_date("kafka_timestamp")).count() == 0


def test_raw_payload_parses_back_to_the_source_row(spark, sf001):
    src = {(d["mp_order_id"], d["synced_at"].replace(tzinfo=None)): d for d in brute.table(sf001, "market_orders")}
    for r in jobs.orders_raw_payload(spark, sf001).collect():
        doc = json.loads(r.raw_payload)
        s = src[(r.mp_order_id, r.synced_at)]
        assert set(doc) == set(s)
        for k in ("mp_order_id", "user_email", "platform", "product_name", "buyer_name", "shipping_address", "variants", "amount"):
            assert doc[k] == s[k]


def test_variants_flatten_to_one_row_per_attribute(spark, odd_dir):
    want = set()
    for mid, d in brute.latest_docs(brute.table(odd_dir, "market_orders")).items():
        try:
            arr = json.loads(d["variants"]) if d["variants"] is not None else None
        except ValueError:
            arr = None
        found = False
        if isinstance(arr, list) and all(isinstance(v, dict) for v in arr):
            for i, v in enumerate(arr):
                for k, val in v.items():
                    if k != "sku":
                        text = None if val is None else (val if isinstance(val, str) else json.dumps(val))
                        want.add((mid, i, v.get("sku"), k, text))
                        found = True
        if not found:
            want.add((mid, None, None, None, None))
    got = {tuple(r) for r in jobs.market_order_variants(spark, odd_dir).collect()}
    assert got == want
