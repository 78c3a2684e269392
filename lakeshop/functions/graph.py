"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.session import ensure_checkpoint_dir
from lakeshop.sources.sinks import kept


class ComponentsDidNotConverge(RuntimeError):
    """The graph still changed after the allowed number of rounds."""


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Component of every node of an undirected graph: `node`, `component` (its smallest node).

    `edges` has two columns, each holding a node.  Every round first links each
    node's larger neighbours to the smallest node around it, then its smaller
    ones.  Paths shorten by a constant factor each time, so the rounds grow
    with the logarithm of the longest chain, and every round keeps at most as
    many edges as before.  Each round is stored in the shared folder.
    Nodes are compared by value; null ends link nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = kept(links, "links")
    nodes = edges.select(a.alias("node")).union(edges.select(b.alias("node"))).where("node is not null").distinct()
    before = None
    for _ in range(max_rounds):
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before or mark[0] == 0:
            found = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        before = mark
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        centre = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
        larger = both.where(F.col("other") > F.col("node")).join(centre, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        centre = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(centre, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = kept(smaller.union(centre).distinct(), "links")
    raise ComponentsDidNotConverge(f"components still changed after {max_rounds} rounds")
