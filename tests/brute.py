"""Plain-Python reference implementations used to check queries on small tables."""

from __future__ import annotations

import hashlib
import json
import os
import re

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def strip(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s)


def nullif_empty(s):
    return None if s is None or s == "" else s


def clean_email(s):
    return nullif_empty(None if s is None else strip(s).lower())


def clean_loyalty(s):
    return nullif_empty(None if s is None else strip(s).upper())


def clean_phone(s, cc="62"):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    if not d:
        return None
    return "+" + (cc + d[1:] if d.startswith("0") else d)


def match_text(s):
    if s is None:
        return None
    return nullif_empty(strip(re.sub(r"\s+", " ", s)).lower())


def name_address(n, a):
    n, a = match_text(n), match_text(a)
    return f"{n}|{a}" if n and a else None


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def latest_docs(docs: list[dict]) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for d in docs:
        k = d["mp_order_id"]
        if k not in out or d["synced_at"] > out[k]["synced_at"]:
            out[k] = d
    return out


def linking_identifiers(users: list[dict], docs: list[dict]) -> list[tuple]:
    """(source, record_id, type, value, rank, seen_at) for loyalty, e-mail and phone."""
    rows = []
    for u in users:
        rid = str(u["user_id"])
        for t, v, r in (
            ("loyalty_id", clean_loyalty(u["loyalty_id"]), 1),
            ("email", clean_email(u["email"]), 2),
            ("phone", clean_phone(u["phone_number"]), 3),
        ):
            if v is not None:
                rows.append(("users", rid, t, v, r, u["last_updated_at"]))
    for k, d in latest_docs(docs).items():
        v = clean_email(d["user_email"])
        if v is not None:
            rows.append(("market", k, "email", v, 4, d["synced_at"]))
    return rows


def components(users: list[dict], docs: list[dict], max_holders: int = 20):
    """Union-find over records sharing an identifier held by at most `max_holders` records."""
    ids = linking_identifiers(users, docs)
    holders: dict[tuple, set] = {}
    for s, rid, t, v, _, _ in ids:
        holders.setdefault((t, v), set()).add((s, rid))
    records = {("users", str(u["user_id"])) for u in users} | {("market", k) for k in latest_docs(docs)}
    parent = {r: r for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = {k for k, h in holders.items() if len(h) <= max_holders}
    for k in kept:
        hs = sorted(holders[k])
        for other in hs[1:]:
            ra, rb = find(hs[0]), find(other)
            if ra != rb:
                parent[ra] = rb
    groups: dict = {}
    for r in records:
        groups.setdefault(find(r), []).append(r)
    label = {r: ("u:" if r[0] == "users" else "m:") + r[1] for r in records}
    comp = {}
    for members in groups.values():
        cid = min(label[m] for m in members)
        for m in members:
            comp[m] = (cid, len(members))
    return comp, ids, kept


def salted(salt: str, t: str, v: str) -> str:
    return hashlib.sha256((salt + t + ":" + v).encode()).hexdigest()


def json_loads(s):
    return None if s is None else json.loads(s)
