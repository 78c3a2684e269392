"""Layer runs: bronze, silver and gold as plain function composition.

Each run reads its inputs, builds every table of its layer and writes them
under one folder; the next layer reads that folder.  Dependencies follow the
data: dimensions before facts, facts before risk scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.functions.events import POSITION, valid_events
from lakeshop.functions.keys import assert_unique
from lakeshop.operators import bronze as B
from lakeshop.operators import governance as G
from lakeshop.operators import identity as I
from lakeshop.operators import inventory as V
from lakeshop.operators import orders as O
from lakeshop.operators import risk as R
from lakeshop.operators import star as ST
from lakeshop.operators import users as U
from lakeshop.session import ensure_checkpoint_dir, scratch_path
from lakeshop.functions.text import clean_email
from lakeshop.sources.readers import read_source, spread_small
from lakeshop.sources.sinks import kept, write_partitioned

DEFAULT_SALT = "lakeshop"
# Risk score from which an order is reviewed by hand.
REVIEW_THRESHOLD = 5.0

BRONZE_SOURCES = {
    # source table: its high-water column, or None for a full copy
    "shop_users": "last_updated_at",
    "shop_orders": "last_updated_at",
    "order_lines": None,
    "market_orders": "order_time",
    "stock_snapshots": "snapshot_time",
    "user_changes": "change_id",
    "event_feed": None,
    "shop_products": None,
    "shop_stores": None,
    "erasure_requests": None,
    "stock_receipts": None,
    "fraud_labels": None,
}


# Sources whose column is a sequence number: a load starts after the last one instead of at it.
SEQUENCES = {"user_changes"}
MARKS = "source string, time_mark timestamp, sequence_mark bigint"


def saved_marks(spark: SparkSession, bronze: str) -> dict:
    """The greatest mark saved for each source beside the raw tables; none before the first load."""
    try:
        saved = spark.read.schema(MARKS).parquet(f"{bronze}/load_marks")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = saved.groupBy("source").agg(F.max("time_mark").alias("time"), F.max("sequence_mark").alias("sequence")).collect()  # one row per source
    return {r.source: r.sequence if r.source in SEQUENCES else r.time for r in latest}


def build_bronze(spark: SparkSession, data_dir: str, out: str, marks: dict | None = None, run_time: _dt.datetime | None = None) -> dict:
    """Read, stamp and append each source to the raw layer under `out`; returns the new marks.

    Sources with a change time or sequence are read from the mark that the
    last load saved (or from `marks`).  The new mark is taken first and bounds
    the rows loaded, so rows arriving meanwhile wait for the next load.  Marks
    are saved last: after a failed load the next one reads the same rows again.
    """
    marks = saved_marks(spark, out) if marks is None else marks
    new_marks = {}
    for name, column in BRONZE_SOURCES.items():
        src = read_source(spark, data_dir, name)
        if column is None:
            rows = B.ingest_all(src, run_time)
        else:
            ingest = B.ingest_after_sequence if name in SEQUENCES else B.ingest_since
            rows = ingest(src, column, marks.get(name), run_time)
            new_marks[name] = mark = B.new_mark(rows, column, marks.get(name))
            if mark is not None:
                rows = rows.where(F.col(column).isNull() | (F.col(column) <= F.lit(mark)))
        rows.write.mode("append").option("compression", "zstd").parquet(f"{out}/{name}")
    saved = [(name, None, mark) if name in SEQUENCES else (name, mark, None) for name, mark in new_marks.items()]
    spark.createDataFrame(saved, MARKS).coalesce(1).write.mode("append").parquet(f"{out}/load_marks")
    return new_marks


def _latest_raw(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop the overlap of incremental loads: each key at its latest ingestion."""
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("ingestion_timestamp", *[c for c in cols if c.endswith("_at")])).alias("_r")).select(*keys, "_r.*")


def redacted_raw(spark: SparkSession, bronze: str) -> dict[str, DataFrame]:
    """The raw tables with personal data, every erase request landed beside them applied.

    Accounts, their change feed, the shipping addresses of their orders, and
    marketplace documents under any e-mail that they ever had.  The few erased
    accounts and e-mails (as hashes) are stored first: their size is then known,
    and the large tables need no shuffle to be compared with them.
    """
    users, changes = (spark.read.parquet(f"{bronze}/{name}") for name in ("shop_users", "user_changes"))
    erased = kept(G.erased_accounts(users, _raw(spark, bronze, "erasure_requests")), "erased-accounts")
    held = users.select("user_id", "email").union(changes.select("user_id", "email")).join(erased, "user_id")
    emails = kept(held.select(F.sha2(clean_email("email"), 256).alias("email_hash")).where(F.col("email_hash").isNotNull()).distinct(), "erased-emails")
    return {
        "shop_users": G.anonymize(users, erased).drop("erased"),
        "user_changes": G.anonymize(changes, erased).drop("erased"),
        "shop_orders": G.anonymize(spark.read.parquet(f"{bronze}/shop_orders"), erased, pii_cols=["shipping_address"]).drop("erased"),
        "market_orders": G.redact_documents(spark.read.parquet(f"{bronze}/market_orders"), emails),
    }


def build_silver(spark: SparkSession, bronze: str, out: str, salt: str = DEFAULT_SALT) -> None:
    """Clean, resolve identity, unify and merge the whole raw layer into the conformed layer.

    The erase requests landed in the raw layer are reapplied to everything that
    holds personal data first, so replaying an unredacted raw layer never
    restores erased data; redacted values never act as identifiers.
    """
    raw = redacted_raw(spark, bronze)
    users = _latest_raw(raw["shop_users"], ["user_id"]).drop("ingestion_timestamp")
    raw_orders = _latest_raw(raw["shop_orders"], ["order_id"]).drop("ingestion_timestamp")
    raw_docs = raw["market_orders"].drop("ingestion_timestamp")  # every use takes a document once, at its latest sync
    raw_lines = _raw(spark, bronze, "order_lines")
    graph, masters = I.identity_graph(users, raw_docs, salt)
    graph.write.parquet(f"{out}/identity_graph")
    masters.where(F.col("source") == "users").select(F.col("record_id").cast("bigint").alias("user_id"), "master_user_id").write.parquet(f"{out}/user_masters")
    # Read back, so that the tables below do not work them out again.
    graph, user_masters = (spark.read.parquet(f"{out}/{name}") for name in ("identity_graph", "user_masters"))
    own = user_masters.select(F.lit("users").alias("source"), F.col("user_id").cast("string").alias("record_id"), "master_user_id")
    I.users_cleansed(users, own).write.parquet(f"{out}/users_cleansed")
    email_masters = graph.where(F.col("identifier_type") == "email").select(F.col("identifier_value").alias("email"), "master_user_id")
    unified = O.unify_orders(raw_orders, raw_docs, raw_lines, users, user_masters, email_masters, salt)
    write_partitioned(unified, f"{out}/orders_unified", "order_timestamp", "day", part_col="order_date", mode="errorifexists")


def _raw(spark: SparkSession, bronze: str, name: str) -> DataFrame:
    """A raw table; of a source that every load copies in full, only the latest copy."""
    rows = spark.read.parquet(f"{bronze}/{name}")
    if BRONZE_SOURCES[name] is None:
        latest = rows.agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))  # one row
        rows = rows.join(F.broadcast(latest), "ingestion_timestamp", "left_semi")
    return rows.drop("ingestion_timestamp")


def build_gold(
    spark: SparkSession, bronze: str, silver: str, out: str, run_time: _dt.datetime | None = None, review_threshold: float = REVIEW_THRESHOLD
) -> None:
    """Dimensions, facts, risk scores, inventory and privacy outputs, from the raw and conformed layers.

    Orders scoring at least `review_threshold` go to the review queue.  Every
    export request gets a folder of its own, and every erase request its rows
    in the audit log.
    """
    raw = redacted_raw(spark, bronze)
    users = kept(_latest_raw(raw["shop_users"], ["user_id"]).drop("ingestion_timestamp"), "gold-users")
    orders = kept(_latest_raw(raw["shop_orders"], ["order_id"]).drop("ingestion_timestamp"), "gold-orders")
    changes = raw["user_changes"].drop("ingestion_timestamp")
    user_masters = spark.read.parquet(f"{silver}/user_masters")
    dim_users = U.scd2_versions(users, changes, user_masters)
    write_partitioned(dim_users, f"{out}/dim_users", "last_updated", "month", part_col="last_updated_month", mode="errorifexists")
    dim_products = ST.build_dim_products(_raw(spark, bronze, "shop_products"))
    dim_stores = ST.build_dim_stores(_latest_raw(spark.read.parquet(f"{bronze}/shop_stores"), ["store_id"]).drop("ingestion_timestamp"))
    assert_unique(spark.read.parquet(f"{out}/dim_users"), ["user_key"], "user dimension")
    assert_unique(dim_products, ["product_key"], "product dimension")
    assert_unique(dim_stores, ["store_key"], "store dimension")
    dim_products.write.parquet(f"{out}/dim_products")
    dim_stores.write.parquet(f"{out}/dim_stores")
    unified = spark.read.parquet(f"{silver}/orders_unified").drop("order_date")
    dim_users = spark.read.parquet(f"{out}/dim_users").drop("last_updated_month")
    facts = ST.build_fact_orders(
        unified, orders, dim_users, spark.read.parquet(f"{out}/dim_products"), spark.read.parquet(f"{out}/dim_stores"), run_time
    )
    write_partitioned(facts, f"{out}/fact_orders", "order_timestamp", "month", by=["source_channel"], part_col="order_month", mode="errorifexists")
    ensure_checkpoint_dir(spark)
    # Parsed once for the event fact and the risk features.
    feed = _raw(spark, bronze, "event_feed")
    events = kept(valid_events(spread_small(feed)), "gold-events")
    ST.build_fact_events(events, user_masters).write.parquet(f"{out}/fact_events")
    # Used for the queue and the users' scores.
    scored = R.score_orders(R.risk_features(orders, users, events)).checkpoint()
    R.user_risk_scores(scored).write.parquet(f"{out}/user_risk_scores")
    R.review_queue(scored, review_threshold).write.parquet(f"{out}/review_queue")
    requests = _raw(spark, bronze, "erasure_requests")
    documents = raw["market_orders"].drop("ingestion_timestamp")
    exported = exported_events(feed, events, requests, users)
    G.write_exports(G.export_subject_data(requests, users, orders, documents, exported), f"{out}/subject_exports")
    erasure_audit(spark, bronze, run_time).write.parquet(f"{out}/erasure_audit")
    snapshots = _raw(spark, bronze, "stock_snapshots").distinct()
    lines = _raw(spark, bronze, "order_lines")
    shrinkage = V.inventory_shrinkage(snapshots, V.pos_sales(lines, orders), _raw(spark, bronze, "stock_receipts"))
    shrinkage.write.parquet(f"{out}/inventory_shrinkage")
    V.store_loss_outliers(spark.read.parquet(f"{out}/inventory_shrinkage")).write.parquet(f"{out}/store_loss_outliers")
    V.current_stock(snapshots).write.parquet(f"{out}/current_stock")


def exported_events(feed: DataFrame, events: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """The events of all accounts with an export request, with their payload as sent.

    Only these few payloads are fetched from the feed, by broker position.
    """
    accounts = kept(G.request_targets(G.requests_of_type(requests, "export"), users).select("user_id").distinct(), "exported-accounts")
    positions = kept(events.join(accounts, "user_id", "left_semi").select(POSITION), "exported-positions")
    return valid_events(feed.join(positions, POSITION, "left_semi"), ("user_id", "payload"))


def erasure_audit(spark: SparkSession, bronze: str, at: _dt.datetime | None = None) -> DataFrame:
    """The audit rows of every erase request landed in the raw layer, counted on the unredacted accounts."""
    users = _latest_raw(spark.read.parquet(f"{bronze}/shop_users"), ["user_id"]).drop("ingestion_timestamp")
    return G.erasure_audit_log(users, _raw(spark, bronze, "erasure_requests"), at)


def redact_bronze(spark: SparkSession, bronze: str, out: str, at: _dt.datetime | None = None) -> DataFrame:
    """Write a redacted copy of the raw layer for every erase request landed in it; returns the audit rows.

    Accounts, their change feed after-images, their orders' shipping
    addresses and the marketplace documents bearing their e-mail are
    redacted; rows are kept, so sales totals hold.  Rebuilding silver and
    gold from the copy carries the redaction into the identity graph, the
    raw payloads and every version of the user dimension.  The input layer
    is never overwritten while it is read.
    """
    redacted = redacted_raw(spark, bronze)
    for name, rows in redacted.items():
        rows.write.parquet(f"{out}/{name}")
    for name in BRONZE_SOURCES:
        if name not in redacted:
            spark.read.parquet(f"{bronze}/{name}").write.parquet(f"{out}/{name}")
    return erasure_audit(spark, bronze, at)


def bronze_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly raw-layer load of every source; returns rows landed per table."""
    root = scratch_path(spark, "bronze")
    build_bronze(spark, data_dir, root)
    counts = [spark.read.parquet(f"{root}/{n}").groupBy().count().select(F.lit(n).alias("table"), F.col("count").alias("rows")) for n in BRONZE_SOURCES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def silver_layer_run(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Replay the raw layer into the conformed layer; returns the unified orders."""
    root = scratch_path(spark, "layers")
    build_bronze(spark, data_dir, f"{root}/bronze")
    build_silver(spark, f"{root}/bronze", f"{root}/silver", salt)
    return spark.read.parquet(f"{root}/silver/orders_unified").drop("order_date")


def gold_layer_run(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Build the reporting layer from conformed data; returns the order fact."""
    root = scratch_path(spark, "layers")
    build_bronze(spark, data_dir, f"{root}/bronze")
    build_silver(spark, f"{root}/bronze", f"{root}/silver", salt)
    build_gold(spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold")
    return spark.read.parquet(f"{root}/gold/fact_orders").drop("order_month")
