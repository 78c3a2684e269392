"""Parsing of clickstream records.

A record holds broker position and time plus a JSON payload.  Parsing is one
`from_json` with a declared schema; validity checks are plain expressions, so
the whole parse stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.sources.schemas import EVENT_METADATA, EVENT_PAYLOAD

# ISO date-time in UTC: date 'T' time, optional fraction, optional 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
INTEGER_PATTERN = r"^-?\d+$"

POSITION = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
EVENT_COLUMNS = ("user_id", "event_ts", "event_type", "metadata")


def is_json_object(payload: Column) -> Column:
    """True when the text is a JSON object (not an array, scalar, empty or broken text)."""
    return F.coalesce(F.json_object_keys(payload).isNotNull(), F.lit(False))


def parse_time(text: Column) -> Column:
    """UTC instant of ISO text, NULL when the text is not ISO or not a real date."""
    return F.when(text.rlike(ISO_UTC_PATTERN), text.try_cast("timestamp"))


def as_bigint(text: Column) -> Column:
    """Integer text as BIGINT; NULL for NULL, fractions and non-numeric text."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def with_parsed_payload(feed: DataFrame) -> DataFrame:
    """Add the parsed payload fields to event_feed records.

    Added: `is_object`, `event_id`, `user_text` (the id as sent, numbers as
    text), `user_id` BIGINT, `event_ts`, `event_type_raw`, `event_type`
    (trimmed, lower-cased), `metadata` (the object's JSON text) and `is_valid`
    (a JSON object with a non-empty event_id and a readable time).
    """
    p = F.from_json(F.col("payload"), EVENT_PAYLOAD)
    return (
        # Filters on an exploded column use the parsed record; on a plain one each of them would parse the payload again.
        feed.withColumn("_p", F.explode(F.array(F.when(is_json_object(F.col("payload")), p))))
        .withColumn("is_object", F.col("_p").isNotNull())
        .withColumn("event_id", F.col("_p.event_id"))
        .withColumn("user_text", F.col("_p.user_id"))
        .withColumn("user_id", as_bigint(F.col("_p.user_id")))
        .withColumn("event_ts", parse_time(F.col("_p.timestamp")))
        .withColumn("event_type_raw", F.col("_p.event_type"))
        .withColumn("event_type", F.lower(F.trim(F.col("_p.event_type"))))
        .withColumn("metadata", F.col("_p.metadata"))
        .withColumn(
            "is_valid",
            F.col("is_object")
            & F.coalesce(F.col("event_id") != F.lit(""), F.lit(False))
            & F.col("event_ts").isNotNull(),
        )
        .drop("_p")
    )


def invalid_reason(feed: DataFrame) -> Column:
    """First failing check of a parsed record: 'not_json', 'no_event_id', 'bad_timestamp' or NULL."""
    return (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit("no_event_id"))
        .when(F.col("event_ts").isNull(), F.lit("bad_timestamp"))
    )


def valid_events(feed: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Valid events, each event_id once, from its first delivery: `event_id`, broker position and time, and `columns`.

    First delivery is the smallest (kafka_timestamp, kafka_partition,
    kafka_offset).  Redeliveries collapse before the shuffle too, which
    carries only `columns`; name "payload" there to keep the record as sent.
    Late events are kept.
    """
    first = with_parsed_payload(feed).where("is_valid").groupBy("event_id").agg(F.min(F.struct(*POSITION, *columns)).alias("_r"))
    return first.select("event_id", "_r.*")


def metadata_fields(metadata: Column) -> Column:
    """The metadata object parsed into the keys analysis reads."""
    return F.from_json(metadata, EVENT_METADATA)
