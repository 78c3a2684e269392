"""Every stage of the corpus pipeline on made-up rows with null and repeated ids and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import distinct_documents, distinct_lines, known_language, packed, weighted_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, decided int, kept_id int, copy int, key string, row int, decided_key int"
LINE = "This line of more than forty characters stands in many documents."


def text(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    made = [(i, text(draw, 60), "xx", f"s{i % 3}") for i in range(60)]
    made += [(None, text(draw, 60), "xx", None) for _ in range(5)] + [(7, text(draw, 60), "xx", "s1") for _ in range(3)]
    return [(i, t, lang, source, len(t), "f", 1, 2, 3, "k", 4, 5) for i, t, lang, source in made]


def stored(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_stages_keep_clean_documents_whatever_their_ids(spark, rows, tmp_path):
    docs = stored(spark, rows, str(tmp_path / "docs"))
    for stage in (known_language, distinct_lines, distinct_documents):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert Counter(map(tuple, out.collect())) == Counter(rows), stage.__name__
    taken = Counter(map(tuple, weighted_sources(spark, docs, "").collect()))
    assert taken.keys() <= set(rows) and max(taken.values()) <= 3 and any(r[0] is None for r in taken)
    pieces = packed(spark, docs, "").collect()
    assert Counter(r.doc_id for r in pieces if r.piece == 0) == Counter(r[0] for r in rows)


def test_copies_and_repeated_lines_go_once(spark, rows, tmp_path):
    copies = [(i, rows[0][1], *rows[0][2:]) for i in (None, None, 7, 7, 500)]
    docs = stored(spark, rows + copies, str(tmp_path / "copies"))
    assert distinct_documents(spark, docs, "").count() == len(rows)
    lined = [(*r[:1], f"{r[1]}\n{LINE}", *r[2:]) for r in rows]
    out = distinct_lines(spark, stored(spark, lined, str(tmp_path / "lines")), "").collect()
    assert len(out) == len(rows) and sum(LINE in r.text for r in out) == 1
    assert all(r.n_chars == len(r.text) for r in out)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
