"""Order operators: channel filter, candidate keys, conforming and unifying sources.

Relational orders (web, POS and a legacy marketplace channel) and marketplace
documents are conformed to one schema and unified under the key
(source_channel, order_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.keys import salted_id
from lakeshop.functions.text import channel_of_platform, channel_of_source, clean_email
from lakeshop.sources.schemas import MONEY

CONFORMED_COLUMNS = [
    "order_id",
    "source_channel",
    "order_timestamp",
    "total_amount",
    "store_id",
    "customer_email",
    "synced_at",
]


def filter_channel(orders: DataFrame, channel: str = "web") -> DataFrame:
    """Relational orders whose source equals `channel` exactly (case and spaces count; NULL dropped)."""
    return orders.where(F.col("source") == F.lit(channel))


def attach_user_emails(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add `email`, the raw e-mail of each order's account (NULL for guests and unknown users).

    A left equi-join on user_id; Catalyst broadcasts the user side only when
    its measured size is under the broadcast threshold, otherwise both sides
    are shuffled on user_id, and adaptive execution splits a hot buyer's
    partition.
    """
    accounts = users.select("user_id", F.col("email").alias("email"))
    return orders.join(accounts, "user_id", "left")


def candidate_user_key(orders_with_email: DataFrame) -> DataFrame:
    """`master_user_id_candidate`: SHA-256 hex of the cleaned e-mail, NULL without one."""
    email = clean_email("email")
    return orders_with_email.select(
        "order_id", F.when(email.isNotNull(), F.sha2(email, 256)).alias("master_user_id_candidate")
    )


def amount_to_money(amount_col: str) -> F.Column:
    """A document amount rounded half-up to cents as DECIMAL(18,2); too large gives NULL."""
    return F.round(F.col(amount_col).try_cast("decimal(38,6)"), 2).try_cast(MONEY)


def latest_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each marketplace document at its latest `synced_at`.

    An aggregate by mp_order_id with a map-side partial `max_by`, so re-syncs
    collapse before the shuffle; copies at equal (mp_order_id, synced_at) are
    identical.  `keep` limits the carried columns, so the scan reads only those.
    """
    cols = [c for c in (keep or docs.columns) if c != "mp_order_id"]
    if "synced_at" not in cols:
        cols.append("synced_at")
    return docs.groupBy("mp_order_id").agg(F.max_by(F.struct(*cols), "synced_at").alias("_d")).select(
        "mp_order_id", "_d.*"
    )


def conform_relational(orders: DataFrame) -> DataFrame:
    """Relational orders in the shared order schema."""
    return orders.select(
        F.col("order_id").cast("string").alias("order_id"),
        channel_of_source("source").alias("source_channel"),
        F.col("created_at").alias("order_timestamp"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.col("store_id"),
        F.lit(None).cast("string").alias("customer_email"),
        F.lit(None).cast("timestamp").alias("synced_at"),
    )


def conform_documents(docs: DataFrame) -> DataFrame:
    """Marketplace documents in the shared order schema."""
    return docs.select(
        F.col("mp_order_id").alias("order_id"),
        channel_of_platform("platform").alias("source_channel"),
        F.col("order_time").alias("order_timestamp"),
        amount_to_money("amount").alias("total_amount"),
        F.lit(None).cast("string").alias("store_id"),
        clean_email("user_email").alias("customer_email"),
        F.col("synced_at"),
    )


def conformed_orders(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Every relational order and every stored document in the shared schema, not de-duplicated."""
    return conform_relational(orders).unionByName(conform_documents(docs))


def orders_with_customer_email(orders: DataFrame, docs: DataFrame, users: DataFrame) -> DataFrame:
    """Unified orders (documents at their latest sync) with the buyer's cleaned e-mail.

    Relational orders take their account's e-mail, documents their own.
    """
    rel = attach_user_emails(orders, users).select(
        F.col("order_id").cast("string").alias("order_id"),
        channel_of_source("source").alias("source_channel"),
        F.col("created_at").alias("order_timestamp"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.col("store_id"),
        clean_email("email").alias("customer_email"),
        F.lit(None).cast("timestamp").alias("synced_at"),
    )
    keep = ["platform", "order_time", "amount", "user_email", "synced_at"]
    return rel.unionByName(conform_documents(latest_documents(docs, keep)))


LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "price"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact copies removed, hash-partitioned by order_id.

    Partitioning by order_id (a subset of the de-duplication key) serves the
    de-duplication, a later per-order aggregate and a join on order_id with
    a single shuffle.
    """
    return lines.select(*LINE_COLUMNS).repartition("order_id").distinct()


def line_summary(lines: DataFrame) -> DataFrame:
    """Per order: `quantity`, the sum of non-NULL quantities over distinct lines, and its single product.

    `product_id` is the order's product when all its distinct lines name one
    product, NULL otherwise.  Exact copies of a line count once.
    """
    return distinct_lines(lines).groupBy("order_id").agg(
        F.sum("quantity").cast("int").alias("quantity"),
        F.when(F.count_distinct("product_id") == 1, F.first("product_id", ignorenulls=True)).alias("product_id"),
    )


def capture_raw_payload(df: DataFrame, cols: list[str] | None = None) -> F.Column:
    """The original record as JSON text, NULL fields written as JSON null."""
    cols = cols or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def unify_orders(
    orders: DataFrame,
    docs: DataFrame,
    lines: DataFrame,
    users: DataFrame,
    user_masters: DataFrame | None = None,
    email_masters: DataFrame | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Unified order table: one row per (source_channel, order_id) across all channels.

    Documents are taken at their latest sync.  `quantity` and `product_id`
    come from the order's distinct lines.  `raw_payload` keeps the source
    record as JSON.  `user_masters` (user_id, master_user_id) and
    `email_masters` (email, master_user_id) attach the customer's master id;
    without them `master_user_id` falls back to the SHA-256 of the cleaned
    e-mail (the account's for relational orders).  With `salt`, a document
    whose e-mail the graph does not hold (a shared mailbox links nothing)
    gets the id minted from its e-mail.
    """
    if user_masters is None:
        accounts = users.select("user_id", clean_email("email").alias("_e"))
        user_masters = accounts.select("user_id", F.when(F.col("_e").isNotNull(), F.sha2("_e", 256)).alias("master_user_id"))
    # By order first: orders that come grouped by their id then stay where they are for this join.
    summed = orders.join(line_summary(lines), "order_id", "left")
    rel = summed.join(user_masters.select("user_id", F.col("master_user_id").alias("_m")), "user_id", "left").select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("_m").alias("master_user_id"),
        F.col("product_id"),
        F.col("store_id"),
        F.col("created_at").alias("order_timestamp"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.col("quantity"),
        channel_of_source("source").alias("source_channel"),
        capture_raw_payload(orders).alias("raw_payload"),
    )
    latest = latest_documents(docs)
    email = clean_email("user_email")
    doc_src = latest.withColumn("_email", email)
    if email_masters is not None:
        doc_src = doc_src.join(
            email_masters.select(F.col("email").alias("_email"), F.col("master_user_id").alias("_m")), "_email", "left"
        )
        if salt is not None:
            doc_src = doc_src.withColumn("_m", F.coalesce(F.col("_m"), salted_id(salt, F.lit("email"), F.col("_email"))))
    else:
        doc_src = doc_src.withColumn("_m", F.when(F.col("_email").isNotNull(), F.sha2(F.col("_email"), 256)))
    doc = doc_src.select(
        F.col("mp_order_id").alias("order_id"),
        F.col("_m").alias("master_user_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("store_id"),
        F.col("order_time").alias("order_timestamp"),
        amount_to_money("amount").alias("total_amount"),
        F.lit(None).cast("int").alias("quantity"),
        channel_of_platform("platform").alias("source_channel"),
        capture_raw_payload(docs).alias("raw_payload"),
    )
    return rel.unionByName(doc)


def attach_order_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders at line grain: each distinct line with its order's columns.

    Orders without lines keep one row with NULL line columns.  The line
    amount replaces the order total at this grain.
    """
    j = orders.join(distinct_lines(lines), "order_id", "left")
    return j.withColumn("line_amount", (F.col("quantity") * F.col("price")).cast("decimal(28,2)"))
