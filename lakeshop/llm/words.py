"""Hashes of words and of runs of words, computed for a whole batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a splittable generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and the number of words of each text.

    Words are runs of letters, marks and digits, compared without case, so
    punctuation and spacing do not matter.  Null texts have no words.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), r"[^\pL\pM\pN]+", " ")
    lists = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    coded = lists.flatten().dictionary_encode()
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), "u8", len(coded.dictionary))
    hashes = own[coded.indices.to_numpy()]
    counts = pc.list_value_length(lists).to_numpy()
    empty = pc.equal(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False) | pc.equal(plain, " ").to_numpy(zero_copy_only=False)
    if empty.any():  # splitting an empty text gives one empty word
        keep = np.ones(len(hashes), bool)
        keep[(np.cumsum(counts) - counts)[empty]] = False
        hashes, counts = hashes[keep], np.where(empty, 0, counts)
    return hashes, counts


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of `size` words that starts at each word; the last `size - 1` starts have none."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, "u8")
    for i in range(size):
        total = total * _MIX + words[i : i + n]
    return mixed(total)


def run_hashes_at(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words at the given starts only."""
    total = np.zeros(len(starts), "u8")
    for i in range(size):
        total = total * _MIX + words[starts + i]
    return mixed(total)


def small_batches(batch: pa.RecordBatch, limit: int = 8 << 20, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `limit` bytes of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype("i8"))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end
