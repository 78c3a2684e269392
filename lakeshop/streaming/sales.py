"""Hourly sales per channel, kept current while orders and marketplace documents arrive.

A document may arrive again with other values, in any order.  Spark keeps the
latest version of each document as state; a later one takes back what the
earlier one had added.  Micro-batches thus bring changes to hourly totals,
which are merged into one small table, so reading it costs the same however
long the stream has run.

The state has one row per document.  On large inputs keep it on disk with the
RocksDB state store (see `session.scale_settings`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeshop.operators.orders import conform_documents, conform_relational
from lakeshop.session import ensure_checkpoint_dir
from lakeshop.sources.loads import LoadedTables
from lakeshop.streaming.jobs import _trigger

#: A sale, or minus one: its hour in microseconds, and its amount in cents.
CHANGE = "hour bigint, source_channel string, orders bigint, cents bigint"
VERSION = "synced bigint, hour bigint, source_channel string, cents bigint"
SALES = "hour_start timestamp, source_channel string, orders bigint, revenue decimal(28,2)"
KEYS = ["hour_start", "source_channel"]


def _sales(orders: DataFrame) -> DataFrame:
    """Conformed orders with the hour and amount that they count for; no amount counts as 0."""
    return orders.select(
        "order_id",
        F.unix_micros("synced_at").alias("synced"),
        F.unix_micros(F.date_trunc("hour", "order_timestamp")).alias("hour"),
        "source_channel",
        F.coalesce((F.col("total_amount") * 100).cast("bigint"), F.lit(0)).alias("cents"),
    )


def latest_version(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a document's new versions change: its latest counts, the one counted before no longer does."""
    counted = state.get if state.exists else None
    latest = counted
    for rows in parts:
        row = rows.iloc[int(rows["synced"].to_numpy().argmax())]
        if latest is None or row.synced > latest[0]:
            latest = (int(row.synced), int(row.hour), row.source_channel, int(row.cents))
    if latest is None or latest == counted:
        return
    state.update(latest)
    changes = [(*latest[1:3], 1, latest[3])]
    if counted is not None:
        changes.append((*counted[1:3], -1, -counted[3]))
    yield pd.DataFrame(changes, columns=["hour", "source_channel", "orders", "cents"])


def live_channel_sales(orders: DataFrame, docs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly sales under `path` current from streams of relational orders and marketplace documents.

    However late an order arrives, it counts.  A micro-batch that is replayed
    after a stop is applied once, since the table knows the last one it took.
    """
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    documents = _sales(conform_documents(docs)).groupBy("order_id").applyInPandasWithState(
        latest_version, CHANGE, VERSION, "update", GroupStateTimeout.NoTimeout
    )
    changes = _sales(conform_relational(orders)).select("hour", "source_channel", F.lit(1).cast("bigint").alias("orders"), "cents").union(documents)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = LoadedTables(batch.sparkSession, path)
        if tables.load > batch_id + 1:
            return
        totals = batch.groupBy(F.timestamp_micros("hour").alias("hour_start"), "source_channel").agg(
            F.sum("orders").alias("_orders"), (F.sum("cents").cast("decimal(28,0)") / 100).alias("_revenue")
        )
        stored = tables.read("channel_sales", SALES)
        sales = totals.join(stored, KEYS, "left").select(
            *KEYS,
            (F.coalesce("orders", F.lit(0)) + F.col("_orders")).alias("orders"),
            (F.coalesce("revenue", F.lit(0)) + F.col("_revenue")).cast("decimal(28,2)").alias("revenue"),
        )
        tables.merge("channel_sales", sales, KEYS, F.trunc("hour_start", "month"))
        tables.load = batch_id + 1
        tables.switch()

    return _trigger(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def read_channel_sales(spark: SparkSession, path: str) -> DataFrame:
    """The hourly sales as the last finished micro-batch left them."""
    return LoadedTables(spark, path).read("channel_sales", SALES).where(F.col("orders") > 0)
