"""Spelling variants against a comparison of all pairs, on small made-up words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeshop.llm import spelling
from lakeshop.llm.spelling import letter_runs, near_words, spelling_forms, word_counts


def distance_one(a: str, b: str) -> bool:
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return a != b and any(a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :] for i in range(len(a)))
    return b in edits or a in {b[:i] + b[i + 1 :] for i in range(len(b))}


def made_up(n: int) -> dict[str, int]:
    draw = random.Random(9)
    words = {"".join(draw.choices("aqré", k=draw.randint(6, 7))): draw.choice([5, 6, 30, 200, 5000]) for _ in range(n)}
    return words | {"aaaaaa" + "a" * i: 5 * 6**i for i in range(12)} | {"z" * 300: 9, "z" * 301: 9}  # a long chain of forms, and very long words


def brute_force(words: dict[str, int]) -> dict:
    near = {w: [o for o in words if abs(len(o) - len(w)) < 2 and distance_one(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best is not None and words[best] >= 5 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_forms_equal_brute_force(spark):
    words = made_up(700)
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(table).collect()}
    assert got == brute_force(words)
    assert got["aaaaaa"][1] == "a" * 17


def test_blocks_lose_and_repeat_no_pair(spark, monkeypatch):
    words = made_up(300)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    whole = sorted(map(tuple, near_words(table).collect()))
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    monkeypatch.setattr(spelling, "BLOCK_VISITORS", 11)
    assert sorted(map(tuple, near_words(table).collect())) == whole
    assert len(set(whole)) == len(whole) > 100


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Straße STRASSE, straße2Straße"), (1, "Straße"), (None, "strasse Éclair éclair ab ÷×÷×÷×"), (2, None), (3, ""), (4, "5 !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = {r.word: r.n for r in word_counts(letter_runs(docs), min_count=1).collect()}
    assert got == {"straße": 4, "strasse": 2, "Éclair": 1, "éclair": 1, "÷×÷×÷×": 1}


def test_empty_table(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
