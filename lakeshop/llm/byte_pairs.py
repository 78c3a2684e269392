"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is split into words, and a word's ids depend on nothing but its bytes.
Every task therefore lists the distinct words of its documents, Spark folds the
ranked merges over their bytes once per word, and the documents are put
together from the results.  The three steps share one stage: nothing is
shuffled, and a lost executor costs only its running tasks.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.llm.words import small_batches

#: How texts are split into words: English endings, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of the rank map.  Spark searches a map key by key, so a small part is chosen first.
PARTS = 65_521
#: Distinct words that a task remembers before it starts a new list.
LISTED_WORDS = 400_000
#: Words in one row of the list.
ROW_WORDS = 500



def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file of lines `<base64 of the token's bytes> <rank>`."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merges(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """The two tokens that each longer token is merged from, as `(left, right) -> token`.

    They are what is left of the token's bytes after all merges of lower rank.
    """
    found = {}
    for token, rank in ranks.items():
        if len(token) == 1:
            continue
        pieces = [token[i : i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            unions = [ranks.get(a + b, rank) for a, b in zip(pieces, pieces[1:])]
            lowest = min(unions)
            if lowest == rank:
                raise ValueError(f"token {token!r} of rank {rank} cannot be merged from tokens of lower rank")
            at = unions.index(lowest)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        found[ranks[pieces[0]], ranks[pieces[1]]] = rank
    return found


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _character(token: int) -> str:
    """Texts of tokens hold one character for each; ids above 55,000 would meet the surrogates."""
    return chr(token + 1)


def merged_ids(word: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a word's bytes (a binary column).

    Each run of bytes within the word that is a token itself is looked up in a
    map of merges, which stands in the plan as a literal.  The merges found are
    folded over the word in the order of their ranks: each replaces two
    neighbouring tokens by one, from the left.  One pass is enough, because a
    merge never makes room for one of lower rank: every token is what is left
    of its own bytes after the merges of lower rank (`merges` checks that).  For
    the same reason a word that is a token itself needs no other look-up.
    """
    by_rank = {rank: token for token, rank in ranks.items()}
    parts: list[dict[str, str]] = [{} for _ in range(PARTS)]
    for (left, right), token in merges(ranks).items():
        text = by_rank[token].decode("latin-1")
        parts[zlib.crc32(text.encode()) % PARTS][text] = _character(token) + _character(left) + _character(right)
    literal = F.from_json(F.lit(json.dumps(parts)), "array<map<string,string>>")
    longest = max(map(len, ranks))
    single = "".join(_character(ranks[bytes([i])]) for i in range(256))
    latin = bytes(range(256)).decode("latin-1")

    def merge_of(run: Column) -> Column:
        return F.get(literal, (F.crc32(run.cast("binary")) % PARTS).cast("int"))[run]

    def folded(text: Column) -> Column:
        size = F.length(text)
        runs = lambda start: F.transform(F.sequence(F.lit(2), F.least(size - start + 1, F.lit(longest))), lambda n: merge_of(F.substring(text, start, n)))
        found = F.array_sort(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(1), size - 1), runs))))
        tokens = F.translate(text, latin, single)
        merged = F.aggregate(found, tokens, lambda state, m: F.replace(state, F.substring(m, 2, 2), F.substring(m, 1, 1)))
        return F.coalesce(F.substring(merge_of(text), 1, 1), merged)

    return F.transform(F.split(_let(F.decode(word, "ISO-8859-1"), folded), ""), lambda token: F.ascii(token) - 1)


def _listed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rows of new words, each followed by the documents that use them as places in the list so far.

    `first` is the place of a row's first word; 0 starts a new list.
    """
    words = regex.compile(WORDS)
    place: defaultdict[str, int] = defaultdict()
    for whole in batches:
        for batch in small_batches(whole):
            if len(place) > most or not place:
                place.clear()
                place.default_factory = place.__len__
            known = len(place)
            texts = [np.fromiter(map(place.__getitem__, words.findall(t or "")), "<i4") for t in batch.column(1).to_pylist()]
            new = [w.encode() for w in list(place)[known:]]
            starts = range(0, len(new), ROW_WORDS)
            yield _rows(batch.column(0).type, first=[known + i for i in starts], words=[new[i : i + ROW_WORDS] for i in starts])
            yield _rows(batch.column(0).type, doc_id=batch.column(0), places=[t.tobytes() for t in texts])


def _rows(key: pa.DataType, **columns) -> pa.RecordBatch:
    types = {"first": pa.int32(), "words": pa.list_(pa.binary()), "doc_id": key, "places": pa.binary()}
    n = len(next(iter(columns.values())))
    arrays = [pa.nulls(n, t) if c not in columns else columns[c] if isinstance(columns[c], pa.Array) else pa.array(columns[c], t) for c, t in types.items()]
    return pa.RecordBatch.from_arrays(arrays, list(types))


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's ids, put together from those of its words."""
    pool, ends = np.zeros(0, "i4"), np.zeros(1, "i8")
    for batch in batches:
        listed = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(listed)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(listed)]):
            rows = batch.slice(start, end - start)
            if start == end:
                continue
            if listed[start]:
                firsts = rows.column(0).to_numpy()
                if 0 in firsts:
                    rows, pool, ends = rows.slice(int(np.flatnonzero(firsts == 0)[-1])), pool[:0], ends[:1]
                ids = rows.column(1).flatten()
                pool = np.concatenate([pool, ids.flatten().to_numpy()])
                ends = np.concatenate([ends, ends[-1] + np.cumsum(ids.value_lengths().to_numpy())])
                continue
            used = [np.frombuffer(p, "<i4") for p in rows.column(3).to_pylist()]
            places = np.concatenate(used)
            sizes = ends[places + 1] - ends[places]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(ends[places] - upto[:-1], sizes) + np.arange(upto[-1])
            bounds = upto[np.concatenate([[0], np.cumsum([len(u) for u in used])])]
            found = pool[at]
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(used), [None, pa.py_buffer((4 * bounds).astype("i4")), pa.py_buffer(found.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([rows.column(2), ids, packed], ["doc_id", "ids", "packed"])


def encoded(docs: DataFrame, ranks: dict[bytes, int], listed_words: int = LISTED_WORDS) -> DataFrame:
    """The token ids of each document's whole text: `doc_id`, `ids array<int>`, and the same
    ids `packed` as little-endian unsigned 32-bit integers.

    One row per input row, also for repeated or null `doc_id`s.  A null or
    empty text has no tokens.  Other columns of `docs` are ignored.  A task starts a
    new list of words when it knows more than `listed_words`.
    """
    doc_id = docs.schema["doc_id"]
    schema = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("words", T.ArrayType(T.BinaryType())), doc_id, T.StructField("places", T.BinaryType())])
    listed = docs.select("doc_id", "text").mapInArrow(lambda batches: _listed(batches, listed_words), schema)
    ids = listed.select("first", F.transform("words", lambda w: merged_ids(w, ranks)).alias("words"), "doc_id", "places")
    return ids.mapInArrow(_assembled, T.StructType([doc_id, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("packed", T.BinaryType())]))


def decoded(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null for null, empty for none.  Ids beyond the vocabulary stand for nothing."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    literal = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(literal, i)), ""))
