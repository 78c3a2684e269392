"""Token counts and token ids of whole texts.

Subword tokenizers never merge across the start of a run of white space, so a
text may be cut there without changing a token.  The encoder cuts every text
at these boundaries, encodes each distinct piece once per batch and looks the
others up, which is many times cheaper than encoding running text.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_BYTES = 8 << 20
#: Pieces of one generation; the one before is kept too.
REMEMBERED_PIECES = 200_000
#: Pieces encoded in one call to the tokenizer, with a special token between them.
JOINED_PIECES = 100
_BOUNDARY_PY = re.compile(r"(?<=[\w.,;:!?])[ \n]")


@cache
def _closing() -> np.ndarray:
    """For each code point below 65,536 whether a token may end there: all but spaces, controls and unassigned ones."""
    return np.array([unicodedata.category(chr(c))[0] not in "ZC" for c in range(1 << 16)])


def cut_at_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in a row, and how many each text has.

    A piece begins at a space or line feed that follows neither a space nor a
    control character.  The pieces are views of the same bytes.
    """
    bounds = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[: bounds[-1]]
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[at >= max(3, bounds[0])]  # nothing is lost by leaving a text's first bytes together
    last, second, third = (data[at - i].astype("i4") for i in (1, 2, 3))
    point = np.where(last < 0x80, last, np.where(second >= 0xC0, (second & 31) << 6 | last & 63, (third & 15) << 12 | (second & 63) << 6 | last & 63))
    beyond = (last >= 0x80) & (second < 0xC0) & (third < 0xE0)  # characters of four bytes
    starts = np.zeros(len(data) + 1, bool)
    starts[at[_closing()[point] & ~beyond]] = True
    starts[bounds] = False
    inner = np.flatnonzero(starts)
    cuts = np.sort(np.concatenate([bounds, inner]).astype("i4"), kind="stable")
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2] or pa.py_buffer(b""))
    return pieces, np.diff(np.searchsorted(inner, bounds)) + 1


class PieceEncoder:
    """Encodes distinct pieces of text with a tokenizer and remembers them between batches."""

    def __init__(self, tokenizer_json: str, keep_ids: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.keep_ids = keep_ids
        self.known: dict[str, int | bytes] = {}
        self.older: dict[str, int | bytes] = {}  # the generation before; what is still in use moves on
        self.divider_id, self.divider = next(
            ((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)),
            (-1, None),
        )

    def _values(self, pieces: list[str], joined: int) -> Iterator[int | bytes]:
        """The number of tokens or the ids of each piece, encoding `joined` pieces at a time.

        Tokenizers treat the text on either side of a special token apart, so
        a row of pieces with one between them costs a single call.
        """
        groups = [pieces[i : i + joined] for i in range(0, len(pieces), joined)]
        texts = pieces if joined == 1 else [self.divider.join(g) for g in groups]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.divider_id) if joined > 1 else [], len(ids)).astype("i8")
            if len(ends) != len(group):  # a piece itself holds the special token
                yield from self._values(group, joined=1)
                continue
            starts = np.append(0, ends[:-1] + 1)
            if self.keep_ids:
                raw = ids.tobytes()
                yield from (raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist()))
            else:
                yield from (ends - starts).tolist()

    def look_up(self, pieces: list[str]) -> list:
        """For each distinct piece its number of tokens, or its ids as little-endian 32-bit bytes."""
        if len(self.known) > REMEMBERED_PIECES:
            self.older, self.known = self.known, {}
        self.known.update((p, self.older[p]) for p in pieces if p in self.older)
        new = [p for p in pieces if p not in self.known]
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            self.known.update(zip(part, self._values(part, JOINED_PIECES if self.divider else 1)))
        return [self.known[p] for p in pieces]

    def _pieces(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Looked-up values of the distinct pieces, each piece's place among them, and the pieces per text."""
        pieces, per_text = cut_at_words(texts)
        coded = pieces.dictionary_encode()
        return self.look_up(coded.dictionary.to_pylist()), coded.indices.to_numpy(), per_text

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        values, place, per_text = self._pieces(texts)
        total = np.concatenate(([0], np.cumsum(np.array(values, "i8")[place])))
        ends = np.cumsum(per_text)
        return total[ends] - total[ends - per_text]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text ends among them."""
        values, place, per_text = self._pieces(texts)
        sizes = np.fromiter((len(v) // 4 for v in values), "i8", len(values))
        pool, first = np.frombuffer(b"".join(values), "<u4"), np.cumsum(sizes) - sizes
        size = sizes[place]
        ends = np.cumsum(size)
        at = np.repeat((first[place] - (ends - size)).astype("i4"), size)
        at += np.arange(len(at), dtype="i4")
        piece_end = np.concatenate(([0], ends))
        return pool[at], piece_end[np.cumsum(per_text)]


_ENCODERS: dict[tuple[int, bool], PieceEncoder] = {}


def _encoder(tokenizer_json: str, keep_ids: bool) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task."""
    key = (zlib.crc32(tokenizer_json.encode()), keep_ids)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(tokenizer_json, keep_ids)
    return _ENCODERS[key]


def balanced(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Cut an array of texts into batches of about `limit` bytes: the row of each part, and the parts.

    A text above the limit is itself cut at safe boundaries and spread over
    several batches.  A run without any boundary stays whole.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = 0
    while start < len(sizes):
        if sizes[start] > limit:
            text, at = texts[start].as_py(), 0
            while at < len(text):
                found = _BOUNDARY_PY.search(text, at + limit // 4)
                end = found.start() if found else len(text)
                yield np.array([start]), pa.array([text[at:end]], pa.string())
                at = end
            start += 1
            continue
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), limit, "right")))
        yield np.arange(start, end), texts.slice(start, end - start)
        start = end


def _texts(column: pa.Array) -> pa.Array:
    return pc.fill_null(column.cast(pa.string()), "")


def broadcast_tokenizer(spark: SparkSession, path: str):
    """The tokenizer's definition file (a few MB), sent once to every executor."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of each document's whole text: `doc_id`, `n_bytes`, `n_tokens`.

    One row per input row, repeated ones included.  A null text counts as
    empty.  Special tokens are not added; their strings inside a text count as
    the tokenizer treats them by default.  No shuffle: every task encodes the
    rows that it reads.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, keep_ids=False)
        for batch in batches:
            texts = _texts(batch.column(1))
            tokens = np.zeros(len(texts), "i8")
            for rows, part in balanced(texts):
                np.add.at(tokens, rows, encoder.counts(part))
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def _ids_by_row(encoder: PieceEncoder, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and token ids of each text, those of a long text joined from its parts."""
    row, parts = 0, []
    for rows, part in balanced(texts):
        ids, ends = encoder.ids(part)
        start = 0
        for r, end in zip(rows.tolist(), ends.tolist()):
            if r != row:
                yield row, np.concatenate(parts)
                row, parts = r, []
            parts.append(ids[start:end])
            start = end
    if parts:
        yield row, np.concatenate(parts)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's token ids, closed by `end_id` and cut into pieces of at most `capacity`.

    Returns `doc_id`, `piece` (from 0), `start`, `length` and `ids_crc32` (of the
    little-endian unsigned 32-bit ids).  Every row has at least one piece: a
    null or empty text is `end_id` alone.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, keep_ids=True)
        end = np.array([end_id], "<u4")
        for batch in batches:
            out = []
            for row, ids in _ids_by_row(encoder, _texts(batch.column(1))):
                ids = np.concatenate([ids, end])
                for n, at in enumerate(range(0, len(ids), capacity)):
                    piece = ids[at : at + capacity]
                    out.append((row, n, at, len(piece), zlib.crc32(piece)))
            columns = np.array(out, "i8").reshape(-1, 5)
            arrays = [batch.column(0).take(pa.array(columns[:, 0])), pa.array(columns[:, 1].astype("i4")), *(pa.array(columns[:, i]) for i in (2, 3, 4))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)
