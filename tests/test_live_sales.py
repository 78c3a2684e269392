"""Live channel sales: corrections of marketplace documents in any order of arrival, across a stop."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeshop.session import scale_settings, scratch_path
from lakeshop.sources.schemas import MARKET_ORDERS, SHOP_ORDERS
from lakeshop.streaming.sales import live_channel_sales, read_channel_sales

DAY = _dt.datetime(2024, 5, 1, tzinfo=_dt.timezone.utc)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def document(order, synced, hour, amount, platform="Bazaar"):
    """A made-up marketplace document."""
    row = dict.fromkeys(MARKET_ORDERS.names) | {"mp_order_id": order, "platform": platform, "product_name": "cup", "amount": amount}
    return tuple((row | {"order_time": DAY + _dt.timedelta(hours=hour), "synced_at": DAY + _dt.timedelta(days=synced)}).values())


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_corrections_in_any_order_leave_the_latest_totals(spark):
    one, two, three = document("a", 1, 3, 50.0), document("a", 2, 4, 20.25), document("a", 3, 4, 10.5)
    other, empty = document("b", 1, 3, 5.0), document("c", 1, 3, None)
    shop = dict.fromkeys(SHOP_ORDERS.names) | {"order_id": 1, "source": "web", "total_amount": Decimal("7.00"), "created_at": DAY, "last_updated_at": DAY}
    want = {(0, "web", 1, Decimal("7.00")), (3, "marketplace_bazaar", 2, Decimal("5.00")), (4, "marketplace_bazaar", 1, Decimal("10.50"))}
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, scale_settings(1)[STATE_STORE])
    try:
        for arrivals in ([[one, other], [three, three], [two, one, empty]], [[three, two, empty], [one], [other, other]]):
            root = scratch_path(spark, "live-sales")
            land(spark, root, "orders", [tuple(shop.values())], SHOP_ORDERS)
            for documents in arrivals:  # each is found by a stream started anew
                land(spark, root, "docs", documents, MARKET_ORDERS)
                orders, docs = (spark.readStream.schema(s).parquet(f"{root}/{n}") for n, s in (("orders", SHOP_ORDERS), ("docs", MARKET_ORDERS)))
                query = live_channel_sales(orders, docs, f"{root}/tables", f"{root}/checkpoint", {"availableNow": True})
                query.awaitTermination()
            got = read_channel_sales(spark, f"{root}/tables").select(F.hour("hour_start"), "source_channel", "orders", "revenue")
            assert {tuple(r) for r in got.collect()} == want
    finally:
        spark.conf.set(STATE_STORE, before)
