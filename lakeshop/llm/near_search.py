"""Approximate search for the nearest vectors, on randomly rotated one-bit codes.

Each vector, less the common mean, is turned by a random rotation into a longer
one, of which only the signs are kept, packed into bits, with two numbers: its
length and how well the signs point its way.  From these the distance to a
query can be estimated with a known error.  Only candidates whose distance may
be among the smallest are read in full and ranked by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.llm.tables import kept
from lakeshop.llm.vectors import distinct_vectors, tiles

QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192
#: Standard errors that an estimated distance may be off before a near vector is missed.
ERRORS = 1.9


def rotation(width: int, bits: int, seed: int) -> np.ndarray:
    """A random map from `width` to `bits` dimensions that keeps lengths and angles."""
    normal = np.random.default_rng(seed).standard_normal((max(bits, width), width))
    return np.linalg.qr(normal)[0]


def coded(points: DataFrame, centre: np.ndarray, turn: np.ndarray) -> DataFrame:
    """`vec_id`, `same` (a hash of the vector), `bits`, `length` and `aim` (the cosine of vector and signs)."""
    sent = points.sparkSession.sparkContext.broadcast((centre, turn))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle, rotate = sent.value
        for batch in batches:
            flat = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype("f8")
            turned = (flat.reshape(batch.num_rows, -1) - middle) @ rotate.T if batch.num_rows else np.zeros((0, len(rotate)))
            length = np.linalg.norm(turned, axis=1)
            aim = np.abs(turned).sum(1) / np.sqrt(turned.shape[1]) / np.where(length == 0, 1, length)
            bits = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits, pa.binary()), pa.array(length), pa.array(aim)], ["vec_id", "same", "bits", "length", "aim"])

    schema = T.StructType([points.schema["vec_id"], T.StructField("same", T.LongType()), T.StructField("bits", T.BinaryType()), *(T.StructField(c, T.DoubleType()) for c in ("length", "aim"))])
    return points.select("vec_id", F.xxhash64("vector").alias("same"), "vector").mapInArrow(encode, schema)


def distance_bounds(queries: np.ndarray, signs: np.ndarray, length: np.ndarray, aim: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likely lowest and highest squared distance of every query (turned, in full) to every code."""
    dims = signs.shape[1]
    aim = np.where(length == 0, 1, aim)
    own = np.linalg.norm(queries, axis=1)[:, None]
    along = queries @ signs.T / np.sqrt(dims) / aim
    error = ERRORS * own * np.sqrt(np.maximum(0, 1 - aim**2)) / aim / np.sqrt(max(1, dims - 1))
    middle = own**2 + length**2
    return middle - 2 * length * (along + error), middle - 2 * length * (along - error)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, bits: int = 1024, seed: int = 3) -> DataFrame:
    """Each query's `k` nearest vectors found, by Euclidean distance: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has `vec_id` and `embedding`.  Queries are the rows where
    `is_query` holds; every other row, queries included, is a candidate.  The
    score is the exact distance in double precision; ties go to the smaller
    vec_id.  With fewer than `k` candidates all are returned.  All vectors are
    indexed; more `bits` mean fewer full reads.

    Vectors that are null, empty, zero or hold a null or non-finite component
    take no part, nor do rows without vec_id.  A repeated vec_id counts once.
    Vectors of different lengths have no distance; each length is searched by
    itself.
    """
    points = distinct_vectors(vectors).withColumn("vector", F.transform("vector", lambda x: x.cast("double")))
    points = kept(points.where(F.exists("vector", lambda x: x != 0)), "search-vectors")
    widths = [r.width for r in points.select(F.size("vector").alias("width")).distinct().collect()] or [1]  # one row per length
    return reduce(DataFrame.union, (_nearest_of_width(points.where(F.size("vector") == width), width, is_query, k, bits, seed) for width in sorted(widths)))


def _nearest_of_width(points: DataFrame, width: int, is_query: Column, k: int, bits: int, seed: int) -> DataFrame:
    """`nearest_vectors` among vectors with the same number of components."""
    means = points.agg(F.array(*(F.avg(F.get("vector", i)) for i in range(width)))).first()[0]
    centre, turn = np.array([m or 0.0 for m in means]), rotation(width, bits, seed)
    asked = points.where(is_query)
    codes = coded(points, centre, turn).withColumn("vector", F.lit(None).cast("array<double>"))
    questions = coded(asked, centre, turn).select(F.col("vec_id").alias("asked_id"), "same", "bits", "length", "aim").join(asked, F.col("asked_id") == F.col("vec_id")).select(codes.columns)
    dealt, _ = tiles(questions, codes, QUERY_ROWS, CANDIDATE_ROWS)
    sent = points.sparkSession.sparkContext.broadcast((centre, turn))

    def search(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        middle, rotate = sent.value
        asks, ids, same = (tile[c].to_numpy() for c in ("is_query", "vec_id", "same"))
        order = np.lexsort((ids, same))
        order = order[~asks[order]]
        first = np.flatnonzero(np.concatenate([[True], same[order][1:] != same[order][:-1]]))  # of equal vectors only the smallest ids can rank
        turn_of = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order)))) if len(order) else order
        shown, question = order[turn_of <= k], np.flatnonzero(asks)
        asked_ids, far_lists, near_ids, near_lows = [], [], [], []
        if len(shown) and len(question):
            full = tile["vector"].combine_chunks().take(pa.array(question)).flatten().to_numpy().reshape(len(question), -1)
            packed = np.frombuffer(b"".join(tile["bits"].combine_chunks().take(pa.array(shown)).to_pylist()), "u1").reshape(len(shown), -1)
            signs = np.unpackbits(packed, axis=1, count=len(rotate)).astype("f4") * 2 - 1
            low, high = distance_bounds(((full - middle) @ rotate.T).astype("f4"), signs, tile["length"].to_numpy()[shown], tile["aim"].to_numpy()[shown])
            for i, q in enumerate(question):
                other = ids[shown] != ids[q]
                near, far, chosen = low[i, other], high[i, other], ids[shown][other]
                if len(far) > k:
                    far = np.partition(far, k - 1)[:k]
                    keep = near <= far.max()
                    near, chosen = near[keep], chosen[keep]
                asked_ids.append(ids[q]), far_lists.append(far), near_ids.append(chosen), near_lows.append(near)
        lists = [pa.array(x, pa.list_(t)) for x, t in ((far_lists, pa.float64()), (near_ids, tile.schema.field("vec_id").type), (near_lows, pa.float64()))]
        return pa.table([pa.array(asked_ids, tile.schema.field("vec_id").type), *lists], names=["query_id", "far", "vec_id", "low"])

    kind = points.schema["vec_id"].dataType.simpleString()
    found = kept(dealt.groupBy("block", "shard").applyInArrow(search, f"query_id {kind}, far array<double>, vec_id array<{kind}>, low array<double>"), "search-candidates")
    by_far = Window.partitionBy("query_id").orderBy("far")
    furthest = found.select("query_id", F.explode("far").alias("far")).withColumn("place", F.row_number().over(by_far)).where(F.col("place") <= k)
    edges = furthest.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("far")).otherwise(float("inf")).alias("edge"))
    within = F.filter(F.arrays_zip("vec_id", "low"), lambda x: x["low"] <= F.col("edge"))
    close = found.join(edges, "query_id").select("query_id", F.explode(within).alias("near")).select("query_id", F.col("near.vec_id").alias("near_id"))
    pairs = close.join(points.withColumnRenamed("vector", "near"), F.col("near_id") == F.col("vec_id")).select("query_id", "near_id", "near").join(asked, F.col("query_id") == F.col("vec_id"))
    squares = F.zip_with("vector", "near", lambda a, b: (a - b) * (a - b))
    scored = pairs.select("query_id", F.col("near_id").alias("vec_id"), F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("score"))
    by_score = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
