"""The type-2 user dimension and cleansed users against a plain-Python replay of the rules."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

import lakeshop.plans.jobs as jobs
from tests import brute

ATTRS = ["email", "phone_number", "name", "loyalty_id", "address"]


def clean(row):
    return (
        brute.clean_email(row["email"]),
        brute.clean_phone(row["phone_number"]),
        brute.nullif_empty(None if row["name"] is None else brute.strip(__import__("re").sub(r"\s+", " ", row["name"]))),
        brute.clean_loyalty(row["loyalty_id"]),
        brute.nullif_empty(None if row["address"] is None else brute.strip(__import__("re").sub(r"\s+", " ", row["address"]))),
    )


def user_key(uid, eff):
    text = f"{uid}|{eff.strftime('%Y-%m-%d %H:%M:%S.%f')}"
    return int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)


def replay(users, changes):
    """Versions per the rules: open on a cleaned difference, floor at the current start, last at an instant wins."""
    seen, per_user = set(), {}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        per_user.setdefault(c["user_id"], []).append(c)
    base = {u["user_id"]: u for u in users}
    out = []
    for uid in set(base) | set(per_user):
        versions = []  # [eff, attrs, created, end]
        state, created, floor = None, None, None
        steps = []
        if uid in base:
            steps.append(("base", base[uid], base[uid]["last_updated_at"]))
        steps += [(c["op"], c, c["changed_at"]) for c in per_user.get(uid, [])]
        for op, row, at in steps:
            at = at.replace(tzinfo=None)
            if op == "d":
                if state is not None:
                    end = max(at, floor)
                    versions[-1][3] = end
                    floor = end
                    state = None
                continue
            attrs = clean(row)
            if state is not None and attrs == state:
                continue
            if state is None:
                created = row["created_at"].replace(tzinfo=None) if op == "base" else at
            eff = at if floor is None else max(at, floor)
            if versions and versions[-1][3] is None and versions[-1][0] == eff:
                versions[-1][1] = attrs
            else:
                if versions and versions[-1][3] is None:
                    versions[-1][3] = eff
                versions.append([eff, attrs, created, None])
            floor, state = eff, attrs
        for eff, attrs, cr, end in versions:
            out.append((user_key(uid, eff), uid, attrs[2], attrs[0], attrs[1], attrs[3], cr, end is None, eff, end))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_user_dimension_matches_replay(spark, request, which):
    d = request.getfixturevalue(which)
    want = sorted(replay(brute.table(d, "shop_users"), brute.table(d, "user_changes")), key=lambda r: (r[1], r[8]))
    got = sorted(
        (
            (r.user_key, r.user_id, r.name, r.email, r.phone_number, r.loyalty_id, r.created_date, r.is_current, r.effective_date, r.end_date)
            for r in jobs.gold_dim_users(spark, d).collect()
        ),
        key=lambda r: (r[1], r[8]),
    )
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def test_cleansed_users_take_latest_non_null_values(spark, sf001):
    users = brute.table(sf001, "shop_users")
    comp, _, _ = brute.components(users, brute.table(sf001, "market_orders"))
    groups = {}
    for u in users:
        groups.setdefault(comp[("users", str(u["user_id"]))][0], []).append(u)
    want = {}
    for members in groups.values():
        ids = sorted(u["user_id"] for u in members)
        vals = []
        for i, a in enumerate(ATTRS):
            cands = [(u["last_updated_at"], u["user_id"], clean(u)[i]) for u in members if clean(u)[i] is not None]
            vals.append(max(cands)[2] if cands else None)
        want[tuple(ids)] = tuple(vals)
    got = {
        tuple(r.user_ids): (r.email, r.phone_number, r.name, r.loyalty_id, r.address)
        for r in jobs.silver_users_cleansed(spark, sf001).collect()
    }
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_subject_export_gathers_every_source(spark, request, which):
    import json

    d = request.getfixturevalue(which)
    users = brute.table(d, "shop_users")
    emails = {u["user_id"]: brute.clean_email(u["email"]) for u in users}
    targets = set()
    for r in brute.table(d, "erasure_requests"):
        if brute.strip(r["request_type"]).lower() != "export":
            continue
        if r["user_id"] is not None:
            if r["user_id"] in emails:
                targets.add((r["request_id"], r["user_id"]))
        else:
            e = brute.clean_email(r["email"])
            targets |= {(r["request_id"], uid) for uid, ue in emails.items() if e is not None and ue == e}
    want = set()
    orders = brute.table(d, "shop_orders")
    docs = brute.latest_docs(brute.table(d, "market_orders"))
    events = {r.event_id: r.user_id for r in jobs._events(spark, d).select("event_id", "user_id").collect()}
    for rid, uid in targets:
        want.add((rid, uid, "shop_users", str(uid)))
        want |= {(rid, uid, "shop_orders", str(o["order_id"])) for o in orders if o["user_id"] == uid}
        if emails[uid] is not None:
            want |= {(rid, uid, "market_orders", k) for k, doc in docs.items() if brute.clean_email(doc["user_email"]) == emails[uid]}
        want |= {(rid, uid, "event_feed", e) for e, u in events.items() if u == uid}
    got = jobs.subject_data_export(spark, d).collect()
    assert {(r.request_id, r.user_id, r.source_table, r.record_key) for r in got} == want
    by_id = {u["user_id"]: u for u in users}
    for r in got:
        rec = json.loads(r.record)
        if r.source_table == "shop_users":
            src = by_id[r.user_id]
            assert rec["email"] == src["email"] and rec["user_id"] == src["user_id"]
            assert dt.datetime.fromisoformat(rec["created_at"]) == src["created_at"]
