"""Exact search for the highest inner products.

Queries and candidates are dealt into blocks.  Each pair of blocks is one matrix
product, of which a task keeps every query's best candidates.  The lists are
then merged as a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.vectors import distinct_vectors, tiles

QUERY_ROWS, CANDIDATE_ROWS, MERGED_LISTS = 2048, 4096, 16
#: Integers up to here are exact in double precision.
EXACT = 2.0**53


def best_rows(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """For each row of scores the columns of its k highest values, ties to the smaller column."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    out = []
    for row, edge in zip(scores, least):
        above = np.flatnonzero(row > edge)
        chosen = np.concatenate([above, np.flatnonzero(row == edge)[: k - len(above)]])
        out.append(chosen[np.lexsort((chosen, -row[chosen]))])
    return out


def tile_product(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products; integers stay exact even where doubles would round."""
    if queries.dtype.kind == "f":
        return queries @ candidates.T
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    return (queries.astype("f8") @ candidates.astype("f8").T).astype("i8") if bound < EXACT else queries @ candidates.T


def highest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's `k` candidates with the highest inner product: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has `vec_id` and `embedding`, an array of integers or floating
    numbers.  Queries are the rows where `is_query` holds; every other row is a
    candidate of theirs, and so are the other queries.  Ties go to the smaller
    vec_id.  A query with fewer candidates returns all.

    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do rows without vec_id.  A repeated vec_id counts once.  Only
    vectors of equal length are compared.  Integer scores are exact below 2^63.
    """
    points = distinct_vectors(vectors)
    whole = points.schema["vector"].dataType.elementType.simpleString() in ("bigint", "int", "smallint", "tinyint")
    kind, np_kind = ("long", "i8") if whole else ("double", "f8")
    dealt, shards = tiles(points.where(is_query), points, QUERY_ROWS, CANDIDATE_ROWS)

    def search(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, asks = tile["vec_id"].to_numpy(), tile["is_query"].to_numpy()
        order = np.lexsort((ids, ~asks))
        ids, asks, data = ids[order], asks[order], tile["vector"].combine_chunks().take(pa.array(order))
        n, shard = int(asks.sum()), tile["shard"][0].as_py()
        width = int(tile["width"][0].as_py())
        matrix = data.flatten().to_numpy(zero_copy_only=False).astype(np_kind).reshape(-1, width)
        found_query, found_id, found_score = [], [], []
        if n and n < len(ids):
            scores, others = tile_product(matrix[:n], matrix[n:]), ids[n:]
            for i, best in enumerate(best_rows(scores, k + 1)):  # one more, as the query itself may be there
                best = best[others[best] != ids[i]][:k]
                found_query.append(np.full(len(best), ids[i])), found_id.append(others[best]), found_score.append(scores[i, best])
        lists = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((found_query, ids.dtype), (found_id, ids.dtype), (found_score, np_kind))]
        return pa.table({"query_id": lists[0], "shard": np.full(len(lists[0]), shard, "i4"), "score": lists[2], "vec_id": lists[1]})

    id_kind = points.schema["vec_id"].dataType.simpleString()
    found = dealt.withColumn("width", F.size("vector")).groupBy("block", "shard", "width").applyInArrow(search, f"query_id {id_kind}, shard int, score {kind}, vec_id {id_kind}")
    best = found.groupBy("query_id", "shard").agg(_first(F.collect_list(F.struct((-F.col("score")).alias("cost"), "vec_id")), k))
    while shards > 1:
        shards = -(-shards // MERGED_LISTS)
        best = best.groupBy("query_id", F.floor(F.col("shard") / MERGED_LISTS).alias("shard")).agg(_first(F.flatten(F.collect_list("best")), k))
    ranked = best.select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.cost")).alias("score"))


def _first(found: Column, k: int) -> Column:
    return F.slice(F.sort_array(found), 1, k).alias("best")
