"""Marketplace documents: raw payloads, product variants and product-name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.text import match_text
from lakeshop.operators.governance import record_json
from lakeshop.operators.orders import latest_documents
from lakeshop.operators.sales import latest_products
from lakeshop.operators.similarity import similar_pairs

DOCUMENT_COLUMNS = [
    "mp_order_id",
    "user_email",
    "platform",
    "product_name",
    "order_time",
    "amount",
    "buyer_name",
    "shipping_address",
    "variants",
    "synced_at",
]


def orders_raw_payload(docs: DataFrame) -> DataFrame:
    """Each stored document with its original record as JSON text, for tracing."""
    return docs.select("mp_order_id", "synced_at", record_json(DOCUMENT_COLUMNS).alias("raw_payload"))


def flatten_variants(docs: DataFrame) -> DataFrame:
    """One row per document, variant and attribute other than sku.

    `variants` is read as a JSON array of objects with values as text; a
    document with NULL, empty or unreadable variants keeps one row of NULLs,
    so every document appears.
    """
    latest = latest_documents(docs, ["variants", "synced_at"])
    parsed = latest.withColumn("_v", F.from_json("variants", "array<map<string,string>>"))
    rows = F.flatten(
        F.transform(
            F.coalesce(F.col("_v"), F.array().cast("array<map<string,string>>")),
            lambda v, i: F.transform(
                F.map_entries(F.map_filter(v, lambda k, _: k != "sku")),
                lambda e: F.struct(
                    i.cast("int").alias("variant_pos"),
                    v["sku"].alias("sku"),
                    e["key"].alias("attribute"),
                    e["value"].alias("value"),
                ),
            ),
        )
    )
    return parsed.select("mp_order_id", F.explode_outer(rows).alias("_r")).select(
        "mp_order_id", "_r.variant_pos", "_r.sku", "_r.attribute", "_r.value"
    )


def match_product_names(docs: DataFrame, products: DataFrame, max_distance: int = 3) -> DataFrame:
    """Map each distinct normalised marketplace product name to a catalogue product.

    Exact normalised name first (smallest product_id), else the nearest name
    within `max_distance` edits (ties to the smallest product_id), else none.
    """
    names = docs.select(match_text("product_name").alias("product_name")).where(F.col("product_name").isNotNull()).distinct()
    catalogue = latest_products(products).select("product_id", match_text("product_name").alias("_cname")).where(
        F.col("_cname").isNotNull()
    )
    exact = catalogue.groupBy(F.col("_cname").alias("product_name")).agg(F.min("product_id").alias("_exact"))
    pending = names.join(exact, "product_name", "left_anti")
    near = similar_pairs(pending, "product_name", "product_name", catalogue.withColumnRenamed("product_id", "_pid"), "_pid", "_cname", max_distance)
    best = near.groupBy("product_name").agg(F.min(F.struct("distance", "_pid")).alias("_b"))
    j = names.join(exact, "product_name", "left").join(best, "product_name", "left")
    return j.select(
        "product_name",
        F.coalesce(F.col("_exact"), F.col("_b._pid")).alias("product_id"),
        F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_b").isNotNull(), "fuzzy").otherwise("none").alias("match_type"),
        F.when(F.col("_exact").isNotNull(), F.lit(0)).otherwise(F.col("_b.distance")).cast("int").alias("distance"),
    )
