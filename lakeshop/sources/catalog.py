"""Catalog tables of the three layers: namespaces, typed table definitions, scans and literal inserts.

Parquet tables cannot be partitioned by a transform of a column, so each
time-partitioned table carries a derived date column (`*_day` or `*_month`)
that writers fill with `sinks.partition_value` and queries filter for
partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")

# Table definitions: (namespace, table, columns, partition columns).
LAYER_TABLES = [
    (
        "bronze",
        "kafka_events",
        "event_id STRING, user_id STRING, `timestamp` TIMESTAMP, event_type STRING, metadata STRING, "
        "kafka_offset BIGINT, kafka_partition INT, ingestion_timestamp TIMESTAMP, ingestion_day DATE",
        ["ingestion_day", "event_type"],
    ),
    (
        "silver",
        "orders_unified",
        "order_id STRING, master_user_id STRING, product_id STRING, store_id STRING, order_timestamp TIMESTAMP, "
        "total_amount DECIMAL(18,2), quantity INT, source_channel STRING, raw_payload STRING, order_day DATE",
        ["order_day"],
    ),
    (
        "silver",
        "identity_graph",
        "identifier_type STRING, identifier_value STRING, master_user_id STRING, last_seen_timestamp TIMESTAMP",
        [],
    ),
    (
        "gold",
        "dim_users",
        "user_key BIGINT, user_id BIGINT, master_user_id STRING, name STRING, email STRING, phone_number STRING, "
        "loyalty_id STRING, created_date TIMESTAMP, is_current BOOLEAN, effective_date TIMESTAMP, end_date TIMESTAMP, "
        "last_updated TIMESTAMP, last_updated_month DATE",
        ["last_updated_month"],
    ),
    (
        "gold",
        "fact_orders",
        "order_id STRING, user_key BIGINT, product_key BIGINT, store_key BIGINT, order_date_key INT, "
        "order_timestamp TIMESTAMP, total_amount DECIMAL(18,2), quantity INT, ingestion_timestamp TIMESTAMP, "
        "order_month DATE, source_channel STRING",
        ["order_month", "source_channel"],
    ),
]


def create_layer_tables(spark: SparkSession, location: str, format: str = "parquet") -> list[str]:
    """Create the layer namespaces and their typed tables under `location`; returns the namespaces.

    Existing namespaces and tables are left as they are, so the call can be
    repeated.
    """
    for ns in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{location.rstrip('/')}/{ns}'")
    for ns, table, cols, parts in LAYER_TABLES:
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ns}.{table} ({cols}) USING {format}{partitioned} "
            f"LOCATION '{location.rstrip('/')}/{ns}/{table}'"
        )
    return [r[0] for r in spark.sql("SHOW DATABASES").collect() if r[0] in LAYERS]


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a catalog table, lazily."""
    return spark.table(name)


def insert_rows(spark: SparkSession, name: str, rows: list[tuple]) -> None:
    """Insert literal rows into a catalog table (for seeding small reference data)."""
    if rows:
        spark.createDataFrame(rows, spark.table(name).schema).write.insertInto(name)
