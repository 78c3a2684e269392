"""Mixing sources to target weights by balanced sampling.

Each source is taken some whole number of times plus a fraction.  The fraction
is a sample drawn by the cube method: inclusion probabilities move at random
through the null space of the constraints, which keeps both the expected number
of documents and the expected number of words, until nearly all have become 0
or 1.  The few that remain are rounded so that the words come out closest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.tables import kept

#: Documents that one task balances at a time.
BLOCK = 500


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], most_repeats: float) -> dict[str | None, float]:
    """Share the total size among sources by weight, none above `most_repeats` times its own size.

    Sources take the weights in turn, in order of their names (by code point, null last).
    """
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), list(names)
    while free:
        scale = left / sum(weight[s] for s in free)
        above = [s for s in free if weight[s] * scale > most_repeats * sizes[s]]
        if not above:
            return target | {s: weight[s] * scale for s in free}
        target |= {s: float(most_repeats * sizes[s]) for s in above}
        left -= sum(target[s] for s in above)
        free = [s for s in free if s not in target]
    return target


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and the sum of `chance * size`; at most two stay between.

    Every step follows the projection of one document onto the null space, so
    mostly that document moves.  The largest go first, while many others can
    make up for them.
    """
    out = chance.copy()
    open_ = np.lexsort((np.arange(len(size)), -size))
    while True:
        open_ = open_[(out[open_] > 0) & (out[open_] < 1)]
        if len(open_) < 3:
            return out
        p, spread = out[open_], size[open_] - size[open_].mean()
        step = -1 / len(open_) - spread[0] * spread / max(spread @ spread, 1e-300)
        step[0] += 1
        moving = np.abs(step) > 1e-12
        if not moving.any():  # the first document alone balances nothing: move it against one of equal size
            step[:2], moving[:2] = (1, -1), True
        p, step, at = p[moving], step[moving], open_[moving]
        up = np.where(step > 0, (1 - p) / step, -p / step).min()
        down = np.where(step > 0, p / step, (p - 1) / step).min()
        p = p + step * (up if rng.random() * (up + down) < down else -down)
        out[at] = np.where(p < 1e-9, 0, np.where(p > 1 - 1e-9, 1, p))


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last few probabilities so that the sum of `chance * size` changes least."""
    out, open_ = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    choices = np.array(list(product((0.0, 1.0), repeat=len(open_))))
    out[open_] = choices[np.abs((choices - chance[open_]) @ size[open_]).argmin()]
    return out


def _balance(seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Balance one block of documents; in the last level also round what stays open."""

    def balance(group: pa.Table) -> pa.Table:
        group = group.take(pa.array(np.lexsort((group["turn"].to_numpy(), -group["size"].to_numpy()))))  # what stays open is small
        chance, size = group["chance"].to_numpy(), group["size"].to_numpy().astype("f8")
        name = f"{seed} {group['source'][0].as_py()!r} {group['block'][0].as_py()}"
        chance = flight(chance, size, np.random.default_rng(zlib.crc32(name.encode())))
        return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(landing(chance, size) if last else chance))

    return balance


def balanced_copies(units: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Settle every unit's `chance` (equal for all of a source) to 0 or 1.

    `units` has `source`, `doc_id`, `size`, `block` and `chance`.  Blocks are
    balanced on their own; what stays open in each, two units at most, goes on
    to the next level with fewer blocks, until one per source is left.
    """
    settled = []
    while True:
        last = blocks == 1
        done = kept(units.groupBy("source", "block").applyInArrow(_balance(seed, last), units.schema), "mixing-level")
        settled.append(done.where("chance = 0 or chance = 1"))
        if last:
            break
        blocks = max(1, 2 * blocks // BLOCK)
        units = done.where("chance > 0 and chance < 1").withColumn("block", F.pmod(F.hash("turn"), F.lit(blocks)))
    result = settled[0]
    for level in settled[1:]:
        result = result.union(level)
    return result


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 1) -> DataFrame:
    """How often a mix takes each document: `doc_id`, `source`, `size`, `source_size`, `target`, `copies`.

    The mix has as many words as the corpus.  Sources share them by weight, in
    order of their names, but none is taken more than `most_repeats` times.
    Words are runs without ASCII white space; a null text has none.  The taken
    words of a source come within about one document of its target.

    The result depends on the documents alone, so reruns agree.  Rows without a
    source form a source of their own.  Repeated rows are sampled separately.
    Totals per source, a short list, pass through the driver.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = kept(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id").alias("turn")), "mixing-sizes")
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sizes = {r.source: r["size"] for r in rows}
    target = targets(sizes, weights, most_repeats)
    plan = [(r.source, r["size"], target[r.source], float(min(most_repeats, target[r.source] / r["size"])) if r["size"] else 0.0, -(-r.documents // BLOCK)) for r in rows]
    per_source = docs.sparkSession.createDataFrame(plan, f"name {docs.schema['source'].dataType.simpleString()}, source_size long, target double, times double, blocks int")
    blocks = max((p[-1] for p in plan), default=1)
    planned = sized.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name")))
    units = planned.select("doc_id", "source", "size", "source_size", "target", "turn", F.floor("times").alias("whole"), (F.col("times") - F.floor("times")).alias("chance"), F.pmod(F.hash("turn"), F.col("blocks")).alias("block"))
    return balanced_copies(units, blocks, seed).select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
