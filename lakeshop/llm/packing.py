"""Packing of token pieces into sequences of a fixed capacity.

How many pieces of each length there are decides how well they pack, and that
histogram has at most `capacity` entries however large the corpus is.  So the
packing is planned on the histogram: length patterns that fill a sequence
exactly are repeated as often as a non-negative least-squares fit says, and
what rounding leaves over is packed by best fit.  Spark then numbers the pieces
of each length and puts each at its planned place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.llm.tables import kept
from lakeshop.llm.tokens import token_pieces

LARGEST_PATTERN = 6


def exact_patterns(histogram: np.ndarray, seed: int = 7) -> np.ndarray:
    """Patterns of one to six lengths that fill a sequence exactly, as rows padded with zeros.

    Every length that occurs opens patterns of each size.  The middle lengths
    are drawn as often as they occur, and the last one is the exact remainder.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return np.zeros((0, LARGEST_PATTERN), "i8")
    rng, share = np.random.default_rng(seed), histogram[lengths] / histogram.sum()
    found = []
    for size in range(2, LARGEST_PATTERN + 1):
        rows = np.zeros((len(lengths), LARGEST_PATTERN), "i8")
        rows[:, 0] = lengths
        rows[:, 1 : size - 1] = rng.choice(lengths, (len(lengths), size - 2), p=share)
        rest = capacity - rows.sum(1)
        rows[:, size - 1] = rest
        found.append(rows[(rest > 0) & (histogram[np.clip(rest, 0, capacity)] > 0)])
    full = np.zeros((int(histogram[capacity] > 0), LARGEST_PATTERN), "i8")
    full[:, 0] = capacity
    return np.unique(-np.sort(-np.concatenate([full, *found]), axis=1), axis=0)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeats x >= 0 that minimise |A x - histogram|^2, where A counts each pattern's lengths.

    Accelerated projected gradient descent; A is only ever applied through the
    patterns themselves.
    """
    if not len(patterns):
        return np.zeros(0)
    used = patterns > 0
    column = np.broadcast_to(np.arange(len(patterns))[:, None], patterns.shape)[used]
    row = patterns[used]
    wanted = histogram.astype(float).copy()
    wanted[0] = 0

    def apply(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, x[column], len(histogram))

    def back(r: np.ndarray) -> np.ndarray:
        return np.bincount(column, r[row], len(patterns))

    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue of A'A bounds the step
        probe = back(apply(probe))
        largest = np.linalg.norm(probe)
        probe /= largest
    step = 1 / (1.05 * largest)
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * back(apply(ahead) - wanted))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: (lengths of a sequence, repeats).

    Equal sequences are handled together, so the work grows with the number
    of distinct lengths, not of pieces.
    """
    capacity = len(histogram) - 1
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    spaces: list[int] = []
    closed: list[tuple[tuple[int, ...], int]] = []

    def put(pattern: tuple[int, ...], repeats: int, space: int) -> None:
        if not space:
            closed.append((pattern, repeats))
            return
        if not open_[space]:
            insort(spaces, space)
        open_[space].append((pattern, repeats))

    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = capacity // length
                if left >= each:
                    put((length,) * each, left // each, capacity - each * length)
                if left % each:
                    put((length,) * (left % each), 1, capacity - left % each * length)
                break
            space = spaces[at]
            pattern, repeats = open_[space].pop()
            if not open_[space]:
                spaces.pop(at)
            taken = min(left, repeats)
            if repeats > taken:
                put(pattern, repeats - taken, space)
            put((*pattern, length), taken, space - length)
            left -= taken
    return closed + [x for group in open_.values() for x in group]


@dataclass
class Plan:
    """Places for the pieces, ordered by length: place i serves the pieces numbered from `first[i]` on."""

    base: np.ndarray  # number of the first piece of each length
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def packing_plan(histogram: np.ndarray) -> Plan:
    """Plan the packing of `histogram[n]` pieces of each length n."""
    left = histogram.astype("i8").copy()
    left[0] = 0
    patterns = exact_patterns(left)
    repeats = np.floor(fitted_repeats(patterns, left) + 1e-9).astype("i8")
    chosen: list[tuple[tuple[int, ...], int]] = []
    for i in np.argsort(-repeats, kind="stable"):
        lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = int(min(repeats[i], (left[lengths] // each).min()))
        if n:
            left[lengths] -= n * each
            chosen.append((tuple(patterns[i][patterns[i] > 0].tolist()), n))
    places, sequence = [], 0
    for pattern, n in chosen + best_fit(left):
        offset = 0
        for length in pattern:
            places.append((length, sequence, offset, n))
            offset += length
        sequence += n
    table = np.array(places, "i8").reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    first = np.cumsum(table[:, 3]) - table[:, 3]
    return Plan(np.cumsum(histogram) - histogram, first, table[:, 1], table[:, 2], sequence)


def numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Add `number`, counting the pieces of each length from 0.

    A single length can hold most pieces, so they are dealt into about
    sqrt(total) hashed groups, numbered within each, and shifted by the sizes
    of the groups before.
    """
    groups = max(1, int(total**0.5))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "deal").agg(F.count("*").alias("size"))
    shifts = sizes.select("length", "deal", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "start", "ids_crc32")
    return dealt.join(shifts, ["length", "deal"]).withColumn("number", F.col("shift") + F.row_number().over(own) - 1)


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents' token ids into as few sequences of `capacity` as possible.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`,
    `ids_crc32`, `sequence_id` and `offset`.  Only documents longer than the
    capacity are cut.  Pieces fill a sequence from 0 without gaps.  A null
    text counts as empty; repeated rows are packed once each; an empty table
    gives no sequences.
    """
    spark = docs.sparkSession
    pieces = kept(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    histogram = np.zeros(capacity + 1, "i8")
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        histogram[length] = n
    plan = spark.sparkContext.broadcast(packing_plan(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = plan.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            overall = p.base[length] + number
            at = np.searchsorted(p.first, overall, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(p.sequence[at] + overall - p.first[at]), pa.array(p.offset[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = pieces.select(columns).schema.add("sequence_id", "long").add("offset", "long")
    return numbered(pieces, int(histogram.sum())).select(*columns, "number").mapInArrow(place, schema)
