"""Identity stitching, graph and matching checked against plain-Python references."""

from __future__ import annotations

import pytest

import lakeshop.plans.jobs as jobs
from lakeshop.operators import identity as I
from tests import brute

DIRS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_components_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    comp, _, _ = brute.components(brute.table(d, "shop_users"), brute.table(d, "market_orders"))
    got = {(r.source, r.record_id): (r.component_id, r.component_size) for r in jobs.identity_components(spark, d).collect()}
    assert got == comp


@pytest.mark.parametrize("which", DIRS)
def test_identity_graph_matches_reference(spark, request, which):
    d = request.getfixturevalue(which)
    users, docs = brute.table(d, "shop_users"), brute.table(d, "market_orders")
    comp, ids, kept = brute.components(users, docs)
    best: dict = {}
    seen: dict = {}
    for s, rid, t, v, rank, at in ids:
        if (t, v) not in kept:
            continue
        c = comp[(s, rid)][0]
        cand = (rank, v, t)
        best[c] = min(best.get(c, cand), cand)
        seen[(t, v)] = max(seen.get((t, v), at), at)
        seen.setdefault(("_comp", t, v), c)
    want = {}
    for (t, v) in kept:
        c = seen[("_comp", t, v)]
        r = best[c]
        want[(t, v)] = (brute.salted("s3cret", r[2], r[1]), seen[(t, v)].replace(tzinfo=None))
    got = {
        (r.identifier_type, r.identifier_value): (r.master_user_id, r.last_seen_timestamp)
        for r in jobs.silver_identity_graph(spark, d, salt="s3cret").collect()
    }
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_fuzzy_identity_match_is_nearest_within_two(spark, request, which):
    d = request.getfixturevalue(which)
    users, docs = brute.table(d, "shop_users"), brute.table(d, "market_orders")
    account_emails = {brute.clean_email(u["email"]) for u in users} - {None}
    cands = [(u["user_id"], brute.name_address(u["name"], u["address"])) for u in users]
    cands = [(uid, k) for uid, k in cands if k]
    want = {}
    for mid, doc in brute.latest_docs(docs).items():
        if brute.clean_email(doc["user_email"]) in account_emails:
            continue
        key = brute.name_address(doc["buyer_name"], doc["shipping_address"])
        best = None
        if key:
            for uid, k in cands:
                if abs(len(k) - len(key)) > 2:
                    continue
                dist = brute.levenshtein(key, k)
                if dist <= 2 and (best is None or (dist, uid) < best):
                    best = (dist, uid)
        want[mid] = (best[1], best[0]) if best else (None, None)
    got = {r.mp_order_id: (r.user_id, r.distance) for r in jobs.fuzzy_identity_match(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_product_matching_exact_then_nearest(spark, request, which):
    d = request.getfixturevalue(which)
    docs, products = brute.table(d, "market_orders"), brute.table(d, "shop_products")
    latest = {}
    for p in products:
        if p["product_id"] not in latest or p["updated_at"] > latest[p["product_id"]]["updated_at"]:
            latest[p["product_id"]] = p
    cat = [(pid, brute.match_text(p["product_name"])) for pid, p in latest.items()]
    want = {}
    for name in {brute.match_text(x["product_name"]) for x in docs} - {None}:
        exact = sorted(pid for pid, n in cat if n == name)
        if exact:
            want[name] = (exact[0], "exact", 0)
            continue
        best = min(((brute.levenshtein(name, n), pid) for pid, n in cat if n is not None), default=None)
        want[name] = (best[1], "fuzzy", best[0]) if best and best[0] <= 3 else (None, "none", None)
    got = {r.product_name: (r.product_id, r.match_type, r.distance) for r in jobs.market_product_matching(spark, d).collect()}
    assert got == want


def _user_graph(users):
    comp, ids, kept = brute.components(users, [])
    best = {}
    for s, rid, t, v, rank, _ in ids:
        if (t, v) in kept:
            c = comp[(s, rid)][0]
            best[c] = min(best.get(c, (rank, v, t)), (rank, v, t))
    graph = {}
    for s, rid, t, v, _, _ in ids:
        if (t, v) in kept:
            b = best[comp[(s, rid)][0]]
            graph[(t, v)] = brute.salted("k", b[2], b[1])
    return graph


def test_match_known_identifiers(spark, sf001):
    users, docs = brute.table(sf001, "shop_users"), brute.table(sf001, "market_orders")
    graph = _user_graph(users)
    want = {}
    for mid, doc in brute.latest_docs(docs).items():
        e = brute.clean_email(doc["user_email"])
        want[mid] = (e, graph.get(("email", e)) if e else None)
    got = {r.mp_order_id: (r.email, r.master_user_id) for r in jobs.match_known_identifiers(spark, sf001, salt="k").collect()}
    assert got == want


def test_identity_conflicts(spark, sf001):
    users, changes = brute.table(sf001, "shop_users"), brute.table(sf001, "user_changes")
    graph = _user_graph(users)
    seen = set()
    want = {}
    for c in changes:
        if c["change_id"] in seen or c["op"] not in ("c", "u"):
            continue
        seen.add(c["change_id"])
        hits = [graph.get(k) for k in (
            ("loyalty_id", brute.clean_loyalty(c["loyalty_id"])),
            ("email", brute.clean_email(c["email"])),
            ("phone", brute.clean_phone(c["phone_number"])),
        ) if k[1] is not None and k in graph]
        if len(set(hits)) >= 2:
            want[c["change_id"]] = (c["user_id"], sorted(set(hits)), len(hits))
    got = {r.change_id: (r.user_id, list(r.masters), r.hits) for r in jobs.identity_conflicts(spark, sf001, salt="k").collect()}
    assert got == want


def test_graph_refresh_keeps_masters_and_is_idempotent(spark, sf001):
    from lakeshop.operators import identity as I
    from lakeshop.sources.readers import read_source

    docs = read_source(spark, sf001, "market_orders")
    base = jobs._user_graph(spark, sf001, "k")
    once = I.refresh_identity_graph(base, docs, "k")
    twice = I.refresh_identity_graph(once, docs, "k")
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    old = {(r.identifier_type, r.identifier_value): r.master_user_id for r in base.collect()}
    new = {(r[0], r[1]): r[2] for r in a}
    assert all(new[k] == v for k, v in old.items())


def test_cascade_gives_every_batch_record_one_master(spark, sf001):
    from pyspark.sql import functions as F

    from lakeshop.operators import identity as I
    from lakeshop.sources.readers import read_source
    from lakeshop.sources.schemas import MARKET_ORDERS

    out = jobs.assign_master_ids(spark, sf001, salt="k")
    docs = brute.latest_docs(brute.table(sf001, "market_orders"))
    assert out.where(F.col("source") == "market").count() == len(docs)
    assert out.count() == out.select("source", "record_id").distinct().count()
    graph_masters = {r.master_user_id for r in jobs._user_graph(spark, sf001, "k").collect()}
    known = [r.master_user_id for r in out.where(F.col("method") == "known").collect()]
    assert known and all(m in graph_masters for m in known)
    fuzzy = [r.master_user_id for r in out.where(F.col("method") == "fuzzy").collect()]
    _, masters = I.identity_graph(read_source(spark, sf001, "shop_users"), spark.createDataFrame([], MARKET_ORDERS), "k")
    account_masters = {r.master_user_id for r in masters.collect()}  # an account without usable identifiers is not in the graph
    assert fuzzy and all(m in account_masters for m in fuzzy)


@pytest.mark.parametrize("which", DIRS)
def test_repeat_purchase_rate_matches_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    users = [r.asDict() for r in jobs.apply_user_changes(spark, d).collect()]
    docs = brute.table(d, "market_orders")
    comp, _, _ = brute.components(users, docs)
    orders: dict = {}
    for o in brute.table(d, "shop_orders"):
        if o["user_id"] is not None:
            customer = comp.get(("users", str(o["user_id"])), (("account", o["user_id"]),))[0]
            orders.setdefault(customer, []).append((o["created_at"], brute.strip(o["source"]).lower(), str(o["order_id"])))
    for k, doc in brute.latest_docs(docs).items():
        email = brute.clean_email(doc["user_email"])
        if email is not None:
            component, size = comp[("market", k)]
            customer = component if size > 1 else ("email", email)
            orders.setdefault(customer, []).append((doc["order_time"], "marketplace_" + brute.strip(doc["platform"]).lower(), k))
    want: dict = {}
    for placed in orders.values():
        first, *later = sorted(placed)
        count = want.setdefault((first[0].strftime("%Y-%m"), first[1]), [0, 0])
        count[0] += 1
        count[1] += bool(later) and (later[0][0] - first[0]).total_seconds() <= 30 * 86400
    got = {(r.month, r.source_channel): [r.customers, r.repeat_customers] for r in jobs.repeat_purchase_rate(spark, d).collect()}
    assert got == want


def test_stitching_leaves_out_identifiers_of_one_record(spark, monkeypatch):
    rows = [("users", "1", "email", "a@x.de", 2), ("users", "2", "email", "a@x.de", 2), ("users", "2", "phone", "1", 3), ("users", "3", "phone", "2", 3)]
    seen, stitch = [], I.connected_components
    monkeypatch.setattr(I, "connected_components", lambda links, rounds: seen.append(links.count()) or stitch(links, rounds))
    ids = spark.createDataFrame(rows, "source string, record_id string, identifier_type string, identifier_value string, trust_rank int")
    got = {r.record_id: (r.component_id, r.component_size) for r in I.record_components(ids).collect()}
    assert got == {"1": ("u:1", 2), "2": ("u:1", 2), "3": ("u:3", 1)} and seen == [2]
