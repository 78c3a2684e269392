"""Declared schemas of the retail sources.

Every reader passes one of these, so a file never decides its own types and a
source column that changes type fails loudly instead of flowing downstream.
Times are UTC instants (`TimestampType`), money is `DECIMAL(18,2)`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_SIMPLE_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "date": DateType(),
}


def schema_of(*fields: tuple[str, str]) -> StructType:
    """A nullable schema from (name, simple type name) pairs, built without a running session."""
    return _schema(*[(name, _SIMPLE_TYPES[t]) for name, t in fields])


SHOP_USERS = _schema(
    ("user_id", LongType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("name", StringType()),
    ("loyalty_id", StringType()),
    ("address", StringType()),
    ("created_at", TimestampType()),
    ("last_updated_at", TimestampType()),
)

USER_CHANGES = _schema(
    ("change_id", LongType()),
    ("op", StringType()),
    ("user_id", LongType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("name", StringType()),
    ("loyalty_id", StringType()),
    ("address", StringType()),
    ("changed_at", TimestampType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("source", StringType()),
    ("created_at", TimestampType()),
    ("total_amount", MONEY),
    ("store_id", StringType()),
    ("shipping_address", StringType()),
    ("last_updated_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("item_id", StringType()),
    ("order_id", LongType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
)

MARKET_ORDERS = _schema(
    ("mp_order_id", StringType()),
    ("user_email", StringType()),
    ("platform", StringType()),
    ("product_name", StringType()),
    ("order_time", TimestampType()),
    ("amount", DoubleType()),
    ("buyer_name", StringType()),
    ("shipping_address", StringType()),
    ("variants", StringType()),
    ("synced_at", TimestampType()),
)

EVENT_FEED = _schema(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("kafka_timestamp", TimestampType()),
    ("msg_key", StringType()),
    ("payload", StringType()),
)

STOCK_SNAPSHOTS = _schema(
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("snapshot_time", TimestampType()),
    ("stock_qty", IntegerType()),
)

STOCK_RECEIPTS = _schema(
    ("receipt_id", LongType()),
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("received_at", TimestampType()),
    ("quantity", IntegerType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("list_price", MONEY),
    ("updated_at", TimestampType()),
)

SHOP_STORES = _schema(
    ("store_id", StringType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("opened_at", TimestampType()),
)

ERASURE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("user_id", LongType()),
    ("email", StringType()),
    ("requested_at", TimestampType()),
    ("request_type", StringType()),
)

FRAUD_LABELS = _schema(
    ("order_id", LongType()),
    ("is_fraud", IntegerType()),
    ("labeled_at", TimestampType()),
)

SOURCES: dict[str, StructType] = {
    "shop_users": SHOP_USERS,
    "user_changes": USER_CHANGES,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "market_orders": MARKET_ORDERS,
    "event_feed": EVENT_FEED,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "stock_receipts": STOCK_RECEIPTS,
    "shop_products": SHOP_PRODUCTS,
    "shop_stores": SHOP_STORES,
    "erasure_requests": ERASURE_REQUESTS,
    "fraud_labels": FRAUD_LABELS,
}

# The JSON object carried by each clickstream record.  Every field is read as
# text: Spark's JSON reader returns numbers and nested objects under a string
# field as their JSON text, so `user_id` 12 and "12" both arrive as "12" and
# `metadata` arrives as the object's JSON.
EVENT_PAYLOAD = _schema(
    ("event_id", StringType()),
    ("user_id", StringType()),
    ("timestamp", StringType()),
    ("event_type", StringType()),
    ("metadata", StringType()),
)

# The metadata keys that analysis reads; other keys stay in the JSON text.
EVENT_METADATA = "product_id string, quantity string, query string, ip string, utm struct<source: string, campaign: string>"
