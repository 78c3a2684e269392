"""Batch loads of the clickstream: only records past each broker partition's saved offset, merged into the event fact.

Every partition has a mark of its own, so one that lags behind the others
loses nothing and none is read twice.  The raw table keeps every record,
unusable ones too; the event fact has each event once, at its first delivery,
whichever load brought that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.functions.events import POSITION, valid_events
from lakeshop.session import ensure_checkpoint_dir, use_utc
from lakeshop.sources.loads import LoadedTables
from lakeshop.sources.readers import past_offsets, stamp_ingestion
from lakeshop.sources.schemas import EVENT_FEED

OFFSETS = "kafka_partition int, kafka_offset bigint"
FACT_EVENTS = (
    "event_id string, user_id bigint, event_timestamp timestamp, event_type string, metadata string, "
    "kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint, first_load int"
)


def last_offsets(rows: DataFrame) -> DataFrame:
    """The greatest offset of each broker partition."""
    return rows.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("kafka_offset"))


def event_load(spark: SparkSession, root: str, feed: DataFrame) -> int:
    """Load what `feed` has beyond the last load into the tables under `root`; returns the number of this load.

    An event that was delivered earlier than its stored record takes that
    record's place.  Months of the fact without such events keep their files,
    and a load that finds nothing new writes nothing.
    """
    ensure_checkpoint_dir(spark)
    use_utc(spark)
    tables = LoadedTables(spark, root)
    load = tables.load
    marks = last_offsets(tables.read("event_offsets", OFFSETS)).collect()  # one row per broker partition
    new = past_offsets(feed.select(EVENT_FEED.names), {r.kafka_partition: r.kafka_offset for r in marks})
    if new.isEmpty():
        return load
    # What was written is what counts: records that arrive from here on wait for the next load.
    rows = tables.append("event_feed", stamp_ingestion(new)).select(EVENT_FEED.names)
    tables.append("event_offsets", last_offsets(rows).coalesce(1))

    first_load = F.lit(load).alias("first_load")
    events = valid_events(rows).select("event_id", "user_id", F.col("event_ts").alias("event_timestamp"), "event_type", "metadata", *POSITION, first_load).checkpoint()
    stored = tables.read("fact_events", FACT_EVENTS).select("event_id", F.struct(*POSITION).alias("_stored"), F.col("first_load").alias("_first"))
    earlier = events.join(stored, "event_id", "left").where(F.col("_stored").isNull() | (F.struct(*POSITION) < F.col("_stored")))
    merged = earlier.withColumn("first_load", F.coalesce("_first", "first_load")).select(events.columns)
    tables.merge("fact_events", merged, ["event_id"], F.trunc("event_timestamp", "month"))
    tables.switch()
    return load


def event_fact(spark: SparkSession, root: str) -> DataFrame:
    """The event fact under `root`: each event's first delivery, and the load that first brought the event."""
    return LoadedTables(spark, root).read("fact_events", FACT_EVENTS)
