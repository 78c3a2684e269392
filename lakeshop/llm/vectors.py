"""Shared steps of the vector searches: valid vectors, and dealing queries and candidates into tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is present, not empty, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors as `vec_id` and `vector`, one for each vec_id; of several the least in order."""
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def tiles(queries: DataFrame, candidates: DataFrame, query_rows: int, candidate_rows: int) -> tuple[DataFrame, int]:
    """Deal both sides into blocks so that each pair of blocks meets in one tile; also the number of candidate blocks.

    Both inputs start with `vec_id` and have the same columns.  The result adds
    `block`, `shard` and `is_query`.
    """
    blocks = max(1, -(-queries.count() // query_rows))
    shards = max(1, -(-candidates.count() // candidate_rows))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int, is_query: bool) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return df.select("*", own_block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("is_query", F.lit(is_query))

    return dealt(queries, "block", blocks, "shard", shards, True).unionByName(dealt(candidates, "shard", shards, "block", blocks, False)), shards
