"""Repair the structure of conversations at least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn.  Turns are kept, given another role,
deleted or inserted, each at a cost, and the cheapest edits are found by
dynamic programming over four states: nothing yet, after the system turn, after
a user's turn, after an assistant's turn.

What matters of a turn is one of nine symbols, and the costs of the four states
differ by one of a few patterns once their minimum is taken off.  So the step
over every possible block of four symbols is worked out beforehand for every
pattern, and a conversation is processed block by block by looking the next
pattern up.  To trace the edits, a block is expanded again from its end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4
SYMBOLS = 9
#: The symbol of a turn that must go: it is blank or repeats an earlier one.
FAULTY = 8
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
SPACE = " \t\n\x0b\x0c\r"
#: Turns in one batch of results.
BATCH_ROWS = 5_000


def symbol(role: str, truncated: bool) -> int:
    """The symbol of a turn that may stay: its role's initial and whether its text breaks off."""
    return "sua".find(role[:1] or "-") % 4 + 4 * truncated


def _next(state: int) -> int:
    """The state after a user's or assistant's turn, whichever may come next."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _choices(sym: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn in `state`, in the order of their letters: letter, cost, next state."""
    yield "D", DELETE, state
    if sym == FAULTY:
        return
    role, extra = sym % 4, TRUNCATED * (sym // 4)
    if (role == 0 and state == START) or (role == 1 and state != AFTER_USER) or (role == 2 and state == AFTER_USER):
        yield "K", extra, AFTER_SYSTEM if role == 0 else _next(state)
    yield "R", REROLE + extra, _next(state)


@dataclass
class Tables:
    """Cost patterns, and for each pattern after a block of turns the one before it, the cost added and the edits."""

    patterns: list[tuple[int, ...]]
    before: np.ndarray  # by pattern and block
    added: np.ndarray
    single_before: np.ndarray  # by pattern and symbol
    single_added: np.ndarray
    edits: dict[tuple[int, int, int], tuple[str, int]]  # by pattern after a turn, its symbol and the state before


@cache
def tables() -> Tables:
    """Work out all steps; a few tenths of a second, once per worker."""
    patterns = [(0, 2 * INSERT, INSERT, 0)]  # after the last turn: what it costs to complete the pair
    before, added, edits = [], [], {}
    for p in patterns:  # grows while new patterns are met
        rows = []
        for sym in range(SYMBOLS):
            cost = [min(c + p[to] for _, c, to in _choices(sym, q)) for q in range(4)]
            for _ in range(2):
                cost = [min(cost[q], INSERT + cost[_next(q)]) for q in range(4)]
            for q in range(4):
                edits[patterns.index(p), sym, q] = _cheapest(sym, q, cost, p)
            new = tuple(c - min(cost) for c in cost)
            if new not in patterns:
                patterns.append(new)
            rows.append((patterns.index(new), min(cost)))
        before.append([r[0] for r in rows])
        added.append([r[1] for r in rows])
    one, plus = np.array(before), np.array(added)
    block, cost = one, plus
    for _ in range(BLOCK - 1):  # put one more symbol in front
        cost = (cost[:, None, :] + plus[block].transpose(0, 2, 1)).reshape(len(patterns), -1)
        block = one[block].transpose(0, 2, 1).reshape(len(patterns), -1)
    return Tables(patterns, block, cost, one, plus, edits)


def _cheapest(sym: int, state: int, cost: list[int], after: tuple[int, ...]) -> tuple[str, int]:
    """The first in letter order of the cheapest edits up to and including one turn, and the state they lead to."""
    letters = ""
    while True:
        found = {letter: to for letter, c, to in _choices(sym, state) if c + after[to] == cost[state]}
        if INSERT + cost[_next(state)] == cost[state]:
            found["I"] = _next(state)
        letter = min(found)
        letters, state = letters + letter, found[letter]
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: np.ndarray) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits at each turn, with those after the last one.

    Of several cheapest repairs, the one whose letters come first in order.
    """
    if not len(symbols):
        return 0, [""]
    t = tables()
    head, blocks = symbols[: len(symbols) % BLOCK], symbols[len(symbols) % BLOCK :].reshape(-1, BLOCK)
    codes = (blocks @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    ends, cost = [0], 0  # the pattern after each block, from the last one
    for code in reversed(codes):
        cost += int(t.added[ends[-1], code])
        ends.append(int(t.before[ends[-1], code]))
    pattern = ends[-1]
    for sym in reversed(head.tolist()):
        cost += int(t.single_added[pattern, sym])
        pattern = int(t.single_before[pattern, sym])
    cost += t.patterns[pattern][START]
    state, letters = START, []
    for turns in [head.tolist(), *blocks.tolist()]:
        inner = [ends.pop()]
        for sym in reversed(turns):
            inner.append(int(t.single_before[inner[-1], sym]))
        for sym, pattern in zip(turns, inner[-2::-1]):
            found, state = t.edits[pattern, sym, state]
            letters.append(found)
    return cost, [*letters, "I" * (t.patterns[0][state] // INSERT)]


def _fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn."""
    plain = text.rstrip(SPACE)
    return "blank" if not plain else "duplicate" if seen else None if plain[-1] in ".!?" else "truncated"


NAMES = ["conv_id", "step", "edit", "turn", "fault", "was", "role", "text"]
REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
#: Initials of neighbouring roles that may follow each other.
LEGAL = {"su", "ua", "au"}


def _batch(rows: list[tuple], names: list[str], key: pa.DataType, longs: set[str]) -> pa.RecordBatch:
    types = [key if n == "conv_id" else pa.int64() if n in longs else pa.string() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation, whose turns come twice: first to decide, then to be written out."""
    out: list[tuple] = []
    key = pa.null()

    def turns() -> Iterator[tuple]:
        nonlocal key
        for batch in batches:
            key = batch.column(0).type
            yield from zip(*(c.to_pylist() for c in batch.columns))

    faults: list[str | None] = []
    edits: list[str] = []
    for (conv_id, second), rows in groupby(turns(), key=lambda row: row[:2]):
        if not second:
            seen: set[bytes] = set()
            symbols, faults = bytearray(), []
            for _, _, _, role, text in rows:
                digest = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}")
                fault = _fault(text, digest in seen)
                seen.add(digest)
                faults.append(fault)
                symbols.append(FAULTY if fault in ("blank", "duplicate") else symbol(role, fault == "truncated"))
            edits = cheapest_edits(np.frombuffer(symbols, "u1").astype(int))[1]
            continue
        state, step = START, 0
        for letters, fault, row in zip_longest(edits, faults, rows):
            for letter in letters:
                if letter == "I":
                    state = _next(state)
                    out.append((conv_id, step, "I", None, None, None, ROLES[state], ""))
                else:
                    _, _, turn, role, text = row
                    if letter != "D":
                        state = AFTER_SYSTEM if letter == "K" and role[:1] == "s" else _next(state)
                    new = {"D": None, "K": role, "R": ROLES.get(state)}[letter]
                    out.append((conv_id, step, letter, turn, fault, role, new, None if letter == "D" else text))
                step += 1
            if len(out) >= BATCH_ROWS:
                yield _batch(out, NAMES, key, {"step", "turn"})
                out = []
    if out:
        yield _batch(out, NAMES, key, {"step", "turn"})


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are
    ignored.  Null roles and texts count as one space, null turns come first,
    and rows of one turn go by role and text.  Returns `conv_id`, `step` (from
    0), `edit` (Keep, Rerole, Delete or Insert, by initial), the `turn`, its
    first `fault` (blank, duplicate, truncated) and the role it had (`was`),
    and the repaired `role` and `text`, which are null for deleted turns.

    A conversation's rows are sorted by Spark and streamed through one task,
    which holds some hundred bytes for each, never the texts.
    """
    plain = turns.select(
        "conv_id",
        F.explode(F.array(F.lit(False), F.lit(True))).alias("second"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "second", "turn", "role", "text")
    long, string = T.LongType(), T.StringType()
    types = [turns.schema["conv_id"].dataType, long, string, long, string, string, string, string]
    return ordered.mapInArrow(_repaired, T.StructType([T.StructField(n, t) for n, t in zip(NAMES, types)]))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    key = pa.null()

    def edits() -> Iterator[tuple]:
        nonlocal key
        for batch in batches:
            key = batch.column(0).type
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for conv_id, rows in groupby(edits(), key=lambda row: row[0]):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        distinct = illegal = cost = 0
        first = last = before = None
        audit, digest, divider = [], hashlib.sha256(), ""
        for _, _, edit, turn, fault, was, role, text in rows:
            audit.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(f"{divider}{role}:{text}".encode())
                divider = "\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + was[:1] not in LEGAL
            before = was[:1]
        gaps = 0 if first is None else last - first + 1 - distinct
        out.append((conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()))
        if len(out) >= BATCH_ROWS:
            yield _batch(out, REPORT, key, set(REPORT[1:7]))
            out = []
    if out:
        yield _batch(out, REPORT, key, set(REPORT[1:7]))


def repair_reports(turns: DataFrame) -> DataFrame:
    """What `repaired_turns` found and did, one row per conversation.

    `gaps` (turn numbers missing between the least and the greatest), turns by
    first fault, `illegal` neighbours of roles, the least `cost`, the edits'
    initials in order (`audit`), and a digest of the repaired turns, written
    `role:text` and joined by line feeds.
    """
    conv_id = turns.schema["conv_id"].dataType
    types = [conv_id, *[T.LongType()] * 6, T.StringType(), T.StringType()]
    return repaired_turns(turns).mapInArrow(_reports, T.StructType([T.StructField(n, t) for n, t in zip(REPORT, types)]))
