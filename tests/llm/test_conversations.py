"""Conversation repair against a search of all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from lakeshop.llm.conversations import FAULTY, cheapest_edits, repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, step string, edit int"
# Invented chat turns, some of them blank, cut off or repeated.
TEXTS = ["Hello.", "Hello.", "What is it?", "No", " \n", "", None, "Go on!  \t", "one two"]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]


def search(initials: str, faulty: list[bool], cut: list[bool]) -> tuple[int, str]:
    """Cheapest edits, first in letter order, found by trying all of them from the cheapest on."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, out = heapq.heappop(queue)
        tail = out if len(out) < 3 else out[-1] + "x" * 3  # longer outputs differ by their last role only
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        if (i, tail) in done:
            continue
        done.add((i, tail))
        options = [("I", 3, i, r) for r in "ua"]
        if i < len(initials):
            options.append(("D", 4, i + 1, ""))
            if not faulty[i]:
                options += [("K", 3 * cut[i], i + 1, initials[i]), *(("R", 3 + 3 * cut[i], i + 1, r) for r in "ua")]
        for letter, price, at, role in options:
            if re.fullmatch("(s?(ua)*u?)?", out + role):
                heapq.heappush(queue, (cost + price, audit + letter, at, out + role))
    raise AssertionError


def test_edits_equal_a_full_search():
    draw = random.Random(4)
    for n in [0, 1, 2, 3, 4, 5, 7, 8, 9, 12] * 40:
        initials = "".join(draw.choices("suaatx", k=n))
        faulty, cut = [draw.random() < 0.15 for _ in range(n)], [draw.random() < 0.3 for _ in range(n)]
        symbols = [FAULTY if f else "sua".find(r) % 4 + 4 * c for r, f, c in zip(initials, faulty, cut)]
        cost, letters = cheapest_edits(np.array(symbols, int))
        assert (cost, "".join(letters)) == search(initials, faulty, cut)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(8)
    rows = []
    for conv in range(60):
        rows += [(conv, None if draw.random() < 0.05 else draw.randint(-2, 14), draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randint(1, 12))]
    rows += [(99, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(3001)]  # one very long conversation
    return rows


def expected(rows) -> dict:
    by = defaultdict(list)
    for conv, turn, role, text in rows:
        by[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in by.items():
        turns.sort()
        faults = []
        for i, (_, _, role, text) in enumerate(turns):
            seen = any(t[2:] == (role, text) for t in turns[max(0, i - 50) : i])
            end = text.rstrip(" \t\n\r\x0b\x0c")
            faults.append("blank" if not end else "duplicate" if seen else "truncated" if end[-1] not in ".!?" else None)
        initials = [t[2][:1] for t in turns]
        numbers = {t[1] for t in turns if t[0]}
        cost, audit = search("".join(r or "x" for r in initials), [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
        lines, left, state = [], iter(turns), "a"
        for letter in audit:
            _, _, role, text = (0, 0, "", "") if letter == "I" else next(left)
            if letter != "D":
                state = "s" if letter == "K" and role[:1] == "s" else "a" if state == "u" else "u"
                lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    return out


def test_reports_equal_a_full_search(spark, conversations):
    table = spark.createDataFrame([(*r, "clash", 1) for r in conversations], TURNS).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repair_reports(table).collect()}
    assert got == expected(conversations)


def test_repaired_turns_keep_every_row(spark, conversations):
    table = spark.createDataFrame([(*r, "clash", 1) for r in conversations], TURNS)
    out = repaired_turns(table).collect()
    assert sum(r.edit != "I" for r in out) == len(conversations)
    assert all((r.role is None) == (r.edit == "D") == (r.text is None) for r in out)


def test_empty_table(spark):
    assert repair_reports(spark.createDataFrame([], TURNS)).collect() == []
