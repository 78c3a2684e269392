"""Byte-level BPE against the tokenizer library, and exact round trips, on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from lakeshop.llm.byte_pairs import WORDS, decoded, encoded, merges, read_ranks

SIGNS = [" ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", "　", "'s", "'ll", "the", " and", "tion", "É", "ß", "я", "語", "😀", "é", "12", "…", "--", "<|endoftext|>", "aaaa", "×"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choices(SIGNS, k=draw.randint(1, 40))) for _ in range(400)]
    long = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(1, 12))) for _ in range(30_000))
    return [None, "", " ", "x", *made, made[0], made[0], long, "ab" * 700, "a" * 999]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, texts):
    library = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    rows = [(i if i % 50 else None, t, "other", 7) for i, t in enumerate(texts)]  # null ids, columns named like the operator's own
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, places int").repartition(3)
    out = encoded(docs, ranks, listed_words=300).select("doc_id", "ids", "packed", decoded("ids", ranks).alias("bytes")).collect()
    assert len(out) == len(texts)
    assert all(np.frombuffer(r.packed, "<u4").tolist() == r.ids for r in out)
    expected = sorted((i if i % 50 else -1, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids, bytes(r.bytes)) for r in out) == expected


def test_empty_table(spark, ranks):
    out = encoded(spark.createDataFrame([], "doc_id string, text string"), ranks)
    assert out.collect() == [] and out.schema["doc_id"].dataType.simpleString() == "string"


def test_vocabulary_that_merges_cannot_reach_is_refused():
    with pytest.raises(ValueError, match="cannot be merged"):
        merges({b"a": 0, b"b": 1, b"c": 2, b"abc": 3})
