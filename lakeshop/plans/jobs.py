"""Runnable jobs over a folder of source tables.

Each job takes a session and the folder holding the sources as
`<name>.parquet`, and returns a lazy DataFrame.  Parameters a scheduler
would pass (salt, thresholds, as-of times, run times) are keyword arguments
with defaults, so every job also runs unattended.  Jobs that must write
(streams, layouts, layer runs) write under a new folder in the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.functions.events import EVENT_COLUMNS, valid_events
from lakeshop.functions.keys import assert_unique
from lakeshop.operators import bronze as B
from lakeshop.operators import clickstream as C
from lakeshop.operators import documents as D
from lakeshop.operators import governance as G
from lakeshop.operators import identity as I
from lakeshop.operators import inventory as V
from lakeshop.operators import merge as M
from lakeshop.operators import orders as O
from lakeshop.operators import risk as R
from lakeshop.operators import sales as S
from lakeshop.operators import star as ST
from lakeshop.operators import users as U
from lakeshop.session import scratch_path
from lakeshop.sources.readers import read_source
from lakeshop.sources.schemas import MARKET_ORDERS, SHOP_USERS
from lakeshop.sources.sinks import kept, rewrite_layout

DEFAULT_SALT = "lakeshop"
UTC = _dt.timezone.utc


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, data_dir, n) for n in names]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "event_feed", spread=True)


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return valid_events(_feed(spark, data_dir), columns or EVENT_COLUMNS)


# ----------------------------------------------------------------- orders


def monthly_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and distinct customers by sales channel."""
    orders, docs, users = _read(spark, data_dir, "shop_orders", "market_orders", "shop_users")
    return S.monthly_channel_sales(O.orders_with_customer_email(orders, docs, users))


def web_orders(spark: SparkSession, data_dir: str, channel: str = "web") -> DataFrame:
    """Relational orders placed on one channel, matched exactly as the source labels it."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return O.filter_channel(orders, channel)


def order_email_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each relational order with the hashed e-mail of its account as a candidate customer key."""
    orders, users = _read(spark, data_dir, "shop_orders", "shop_users")
    return O.candidate_user_key(O.attach_user_emails(orders, users))


def conformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order source in the shared order schema, not de-duplicated."""
    orders, docs = _read(spark, data_dir, "shop_orders", "market_orders")
    return O.conformed_orders(orders, docs)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines whose order does not exist."""
    lines, orders = _read(spark, data_dir, "order_lines", "shop_orders")
    return O.distinct_lines(lines).join(orders.select("order_id"), "order_id", "left_anti").select(*lines.columns)


def silver_orders_unified(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """All channels' orders, de-duplicated, under the customer's master id."""
    orders, docs, lines, users = _read(spark, data_dir, "shop_orders", "market_orders", "order_lines", "shop_users")
    graph, masters = I.identity_graph(users, docs, salt)
    user_masters = masters.where(F.col("source") == "users").select(F.col("record_id").cast("bigint").alias("user_id"), "master_user_id")
    email_masters = graph.where(F.col("identifier_type") == "email").select(F.col("identifier_value").alias("email"), "master_user_id")
    return O.unify_orders(orders, docs, lines, users, user_masters, email_masters, salt)


def sales_rollup_category_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue, units and orders by month, category and store with subtotals."""
    lines, orders, products = _read(spark, data_dir, "order_lines", "shop_orders", "shop_products")
    return S.sales_rollup_category_store(lines, orders, products)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order value per sales channel."""
    orders, docs, users = _read(spark, data_dir, "shop_orders", "market_orders", "shop_users")
    return S.order_value_quantiles(O.orders_with_customer_email(orders, docs, users))


def channel_overlap_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying on more than one channel in a month."""
    orders, docs, users = _read(spark, data_dir, "shop_orders", "market_orders", "shop_users")
    return S.channel_overlap_monthly(O.orders_with_customer_email(orders, docs, users))


def repeat_purchase_rate(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """Share of customers who order again soon after their first order."""
    orders, docs = _read(spark, data_dir, "shop_orders", "market_orders")
    users = apply_user_changes(spark, data_dir)
    found = I.record_components(I.extract_identifiers(users, docs, include_name_address=False), I.all_records(users, docs))
    return S.repeat_purchase_rate(S.orders_by_customer(orders, docs, found), within_days)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account across channels."""
    users, orders, docs = _read(spark, data_dir, "shop_users", "shop_orders", "market_orders")
    return S.customer_360(users, orders, docs, _events(spark, data_dir, "user_id", "event_ts"))


# ------------------------------------------------------------- documents


def market_orders_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents merged insert-only: each id at its earliest sync."""
    (docs,) = _read(spark, data_dir, "market_orders")
    empty = spark.createDataFrame([], MARKET_ORDERS)
    return M.merge_insert_new(empty, docs, ["mp_order_id"], "synced_at")


def market_orders_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents merged by upsert: each id at its latest sync."""
    (docs,) = _read(spark, data_dir, "market_orders")
    empty = spark.createDataFrame([], MARKET_ORDERS)
    return M.merge_upsert(empty, docs, ["mp_order_id"], "synced_at")


def market_orders_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = _dt.datetime(2024, 7, 1, tzinfo=UTC)) -> DataFrame:
    """Documents as known at `as_of`, from the stored sync history."""
    (docs,) = _read(spark, data_dir, "market_orders")
    return M.as_of(docs, ["mp_order_id"], "synced_at", as_of)


def market_order_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document, variant and attribute."""
    (docs,) = _read(spark, data_dir, "market_orders")
    return D.flatten_variants(docs)


def orders_raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored document's original record as JSON text."""
    (docs,) = _read(spark, data_dir, "market_orders")
    return D.orders_raw_payload(docs)


def market_product_matching(spark: SparkSession, data_dir: str, max_distance: int = 3) -> DataFrame:
    """Marketplace product names mapped to catalogue products."""
    docs, products = _read(spark, data_dir, "market_orders", "shop_products")
    return D.match_product_names(docs, products, max_distance)


# ----------------------------------------------------------------- users


def clean_user_contacts(spark: SparkSession, data_dir: str, country_code: str = "62") -> DataFrame:
    """Users with cleaned names, e-mails, phones, loyalty ids and addresses."""
    (users,) = _read(spark, data_dir, "shop_users")
    return U.clean_contacts(users.select(*U.USER_COLUMNS), country_code)


def apply_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after the change feed."""
    users, changes = _read(spark, data_dir, "shop_users", "user_changes")
    return U.apply_changes(users, changes)


def users_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = _dt.datetime(2024, 12, 1, tzinfo=UTC)) -> DataFrame:
    """The user table as it stood at `as_of`."""
    users, changes = _read(spark, data_dir, "shop_users", "user_changes")
    return U.apply_changes(users, changes, as_of)


def user_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute change with old and new value."""
    users, changes = _read(spark, data_dir, "shop_users", "user_changes")
    return U.user_change_history(users, changes)


def users_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, deleted and updated users between the extract and the current state."""
    users, changes = _read(spark, data_dir, "shop_users", "user_changes")
    return U.snapshot_diff(users, U.apply_changes(users, changes), ["user_id"], U.ATTRIBUTES)


# -------------------------------------------------------------- identity


def identifier_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned identifier of every account and marketplace buyer, with its trust rank."""
    users, docs = _read(spark, data_dir, "shop_users", "market_orders")
    return I.extract_identifiers(users, docs)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of accounts and buyers sharing identifiers."""
    users, docs = _read(spark, data_dir, "shop_users", "market_orders")
    ids = I.extract_identifiers(users, docs, include_name_address=False)
    return I.record_components(ids, I.all_records(users, docs))


def silver_identity_graph(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Every kept identifier mapped to its customer's master id."""
    users, docs = _read(spark, data_dir, "shop_users", "market_orders")
    graph, _ = I.identity_graph(users, docs, salt)
    return graph


def _user_graph(spark: SparkSession, data_dir: str, salt: str) -> DataFrame:
    """The identity graph stitched from the account extract alone."""
    (users,) = _read(spark, data_dir, "shop_users")
    no_documents = spark.createDataFrame([], MARKET_ORDERS)
    graph, _ = I.identity_graph(users, no_documents, salt)
    return graph


def match_known_identifiers(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Each marketplace buyer with the master id the account graph knows for its e-mail."""
    (docs,) = _read(spark, data_dir, "market_orders")
    return I.match_known_identifiers(docs, _user_graph(spark, data_dir, salt))


def fuzzy_identity_match(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Buyers with unknown e-mails matched to accounts by name and address."""
    users, docs = _read(spark, data_dir, "shop_users", "market_orders")
    return I.fuzzy_identity_match(users, docs, max_distance)


def identity_conflicts(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Account changes whose identifiers hit two or more existing customers."""
    (changes,) = _read(spark, data_dir, "user_changes")
    return I.identity_conflicts(changes, _user_graph(spark, data_dir, salt))


def identity_graph_refresh(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The account graph advanced with the marketplace documents."""
    (docs,) = _read(spark, data_dir, "market_orders")
    return I.refresh_identity_graph(_user_graph(spark, data_dir, salt), docs, salt)


def assign_master_ids(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The identity cascade on a new batch: changed accounts and marketplace buyers.

    The existing graph is stitched from the account extract; the batch is
    the after-images of the change feed and the marketplace documents.
    """
    users, changes, docs = _read(spark, data_dir, "shop_users", "user_changes", "market_orders")
    graph = _user_graph(spark, data_dir, salt)
    changed = U.apply_changes(spark.createDataFrame([], SHOP_USERS), changes)
    batch = kept(I.extract_identifiers(changed, docs), "identifiers")
    return I.assign_master_ids(batch, graph, users, salt, batch_records=I.all_records(changed, docs))


def silver_users_cleansed(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """One cleansed profile per customer with an account."""
    users, docs = _read(spark, data_dir, "shop_users", "market_orders")
    _, masters = I.identity_graph(users, docs, salt)
    return I.users_cleansed(users, masters)


# ----------------------------------------------------------------- star


def _user_masters(users: DataFrame, docs: DataFrame, salt: str) -> DataFrame:
    _, masters = I.identity_graph(users, docs, salt)
    return masters.where(F.col("source") == "users").select(F.col("record_id").cast("bigint").alias("user_id"), "master_user_id")


def gold_dim_users(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Type-2 user dimension."""
    users, changes, docs = _read(spark, data_dir, "shop_users", "user_changes", "market_orders")
    return assert_unique(U.scd2_versions(users, changes, _user_masters(users, docs, salt)), ["user_key"], "user dimension")


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with the unknown member."""
    (products,) = _read(spark, data_dir, "shop_products")
    return assert_unique(ST.build_dim_products(products), ["product_key"], "product dimension")


def gold_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension with the unknown member."""
    (stores,) = _read(spark, data_dir, "shop_stores")
    return assert_unique(ST.build_dim_stores(stores), ["store_key"], "store dimension")


def gold_dim_date(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Calendar dimension over the span of all orders."""
    orders, docs = _read(spark, data_dir, "shop_orders", "market_orders")
    return ST.build_dim_date(spark, ST.order_date_span(orders, docs), start, end)


def gold_fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-grain order fact."""
    lines, orders, products, stores = _read(spark, data_dir, "order_lines", "shop_orders", "shop_products", "shop_stores")
    return ST.build_fact_order_lines(lines, orders, ST.build_dim_products(products), ST.build_dim_stores(stores))


def gold_fact_orders(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Order-grain fact keyed to the user version valid at order time."""
    orders, changes, users, products, stores = _read(spark, data_dir, "shop_orders", "user_changes", "shop_users", "shop_products", "shop_stores")
    unified = silver_orders_unified(spark, data_dir, salt)
    dim_users = U.scd2_versions(users, changes)
    facts = ST.build_fact_orders(unified, orders, dim_users, ST.build_dim_products(products), ST.build_dim_stores(stores))
    empty = spark.createDataFrame([], facts.schema)
    return M.merge_insert_new(empty, facts, ["source_channel", "order_id"], "order_timestamp")


def gold_fact_events(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """De-duplicated clickstream events attributed to customers."""
    users, docs = _read(spark, data_dir, "shop_users", "market_orders")
    return ST.build_fact_events(_events(spark, data_dir), _user_masters(users, docs, salt))


# ------------------------------------------------------------ clickstream


def event_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata fields of each valid event as columns."""
    return C.event_metadata_fields(_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str, max_delay: _dt.timedelta = C.DEFAULT_MAX_DELAY) -> DataFrame:
    """Events that arrived too late for the live jobs."""
    return C.late_events(_events(spark, data_dir), max_delay)


def malformed_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable clickstream records with the reason."""
    return C.quarantine(_feed(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct active users per day."""
    return S.daily_active_users_approx(_events(spark, data_dir, "user_id", "event_ts"))


# ------------------------------------------------------------ inventory


def current_stock(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Latest count per store and product."""
    (snaps,) = _read(spark, data_dir, "stock_snapshots")
    return V.current_stock(snaps, at)


def stock_reorder_alerts(spark: SparkSession, data_dir: str, lead_time: int = 30) -> DataFrame:
    """Store-product pairs that will sell out within the lead time."""
    snaps, lines, orders = _read(spark, data_dir, "stock_snapshots", "order_lines", "shop_orders")
    return V.stock_reorder_alerts(snaps, lines, orders, lead_time)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change between consecutive counts."""
    (snaps,) = _read(spark, data_dir, "stock_snapshots")
    return V.stock_movements(snaps)


def _shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, receipts, lines, orders = _read(spark, data_dir, "stock_snapshots", "stock_receipts", "order_lines", "shop_orders")
    return V.inventory_shrinkage(snaps, V.pos_sales(lines, orders), receipts)


def inventory_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexplained stock loss per store, product and counting interval."""
    return _shrinkage(spark, data_dir)


def store_loss_outliers(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Stores whose unexplained loss rate stands out."""
    return V.store_loss_outliers(_shrinkage(spark, data_dir), threshold)


def stock_snapshot_diff(spark: SparkSession, data_dir: str, d1: str = "2024-06-30", d2: str = "2024-07-31") -> DataFrame:
    """Pairs that appeared, disappeared or changed between two days."""
    (snaps,) = _read(spark, data_dir, "stock_snapshots")
    return V.stock_snapshot_diff(snaps, d1, d2)


# ----------------------------------------------------------------- risk


def order_frequency_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the user's orders in the 24 hours up to and including it."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return R.order_frequency_24h(orders)


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the mean amount of all its user's orders."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return R.avg_order_value(orders)


def avg_order_value_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the mean amount of its user's orders up to and including it (no future data)."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return R.avg_order_value_trailing(orders)


def minutes_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying user: minutes from account creation to first order."""
    orders, users = _read(spark, data_dir, "shop_orders", "shop_users")
    return R.minutes_to_first_purchase(orders, users)


def new_shipping_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: whether its user ships to this address for the first time."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return R.is_new_shipping_address(orders)


def event_velocity_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the user's clickstream events in the 10 minutes before it."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return R.event_velocity_10m(orders, _events(spark, data_dir, "user_id", "event_ts"))


def distinct_ips_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: distinct IP addresses of the user's events in the previous 7 days."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return R.distinct_ips_7d(orders, _events(spark, data_dir))


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fraud features of every order with a known user."""
    orders, users = _read(spark, data_dir, "shop_orders", "shop_users")
    return R.risk_features(orders, users, _events(spark, data_dir, "user_id", "event_ts", "metadata"))


def order_risk_scores(spark: SparkSession, data_dir: str, weights=R.DEFAULT_WEIGHTS) -> DataFrame:
    """Weighted-sum fraud score per order."""
    return R.score_orders(risk_features(spark, data_dir), weights)


def review_queue(spark: SparkSession, data_dir: str, threshold: float = 5.0, cap: int | None = None) -> DataFrame:
    """Highest-risk orders above the threshold, ranked."""
    return R.review_queue(order_risk_scores(spark, data_dir), threshold, cap)


def gold_user_risk_scores(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Daily per-user highest order score."""
    return R.user_risk_scores(order_risk_scores(spark, data_dir), day)


def fraud_model_scores(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Fraud probability per order from a classifier trained on reviewed orders.

    The model is saved under the checkpoint folder with its evaluation area
    under the ROC curve.
    """
    from lakeshop.operators import model as ML

    orders, users, labels = _read(spark, data_dir, "shop_orders", "shop_users", "fraud_labels")
    events = _events(spark, data_dir, "user_id", "event_ts", "metadata")
    feats = ML.model_features(orders, users, events)
    result = ML.train_and_score(feats, labels, seed=seed, model_path=scratch_path(spark, "fraud-model"))
    return result.scores


# --------------------------------------------------------------- privacy


def user_erasure(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Accounts with personal data redacted per erase request."""
    users, requests = _read(spark, data_dir, "shop_users", "erasure_requests")
    return G.erase_users(users.select(*U.USER_COLUMNS), requests, as_of)


def erasure_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per erase request and account."""
    users, requests = _read(spark, data_dir, "shop_users", "erasure_requests")
    return G.erasure_audit_log(users, requests)


def subject_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of each export request's accounts."""
    requests, users, orders, docs = _read(spark, data_dir, "erasure_requests", "shop_users", "shop_orders", "market_orders")
    return G.export_subject_data(requests, users, orders, docs, _events(spark, data_dir, "user_id", "payload"))


# ---------------------------------------------------------------- bronze


def bronze_ingest_users(spark: SparkSession, data_dir: str, mark=None, run_time=None) -> DataFrame:
    """User extract rows at or past the high-water mark, stamped with the run time."""
    (users,) = _read(spark, data_dir, "shop_users")
    return B.ingest_since(users, "last_updated_at", mark, run_time)


def bronze_ingest_orders(spark: SparkSession, data_dir: str, mark=None, run_time=None) -> DataFrame:
    """Relational orders at or past the high-water mark, stamped with the run time."""
    (orders,) = _read(spark, data_dir, "shop_orders")
    return B.ingest_since(orders, "last_updated_at", mark, run_time)


def bronze_ingest_order_lines(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Every order line as received, stamped with the run time."""
    (lines,) = _read(spark, data_dir, "order_lines")
    return B.ingest_all(lines, run_time)


def bronze_ingest_market_orders(spark: SparkSession, data_dir: str, mark=None, run_time=None) -> DataFrame:
    """Marketplace documents at or past the order-time mark, as received."""
    (docs,) = _read(spark, data_dir, "market_orders")
    return B.ingest_since(docs, "order_time", mark, run_time)


def bronze_ingest_stock_snapshots(spark: SparkSession, data_dir: str, mark=None, run_time=None) -> DataFrame:
    """Stock counts at or past the snapshot-time mark, as received."""
    (snaps,) = _read(spark, data_dir, "stock_snapshots")
    return B.ingest_since(snaps, "snapshot_time", mark, run_time)


def bronze_ingest_user_changes(spark: SparkSession, data_dir: str, last_seq=None, run_time=None) -> DataFrame:
    """Change feed rows past the last loaded sequence, redeliveries kept."""
    (changes,) = _read(spark, data_dir, "user_changes")
    return B.ingest_after_sequence(changes, "change_id", last_seq, run_time)


def compact_event_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw event records into sorted files partitioned by broker day; returns the table read back."""
    (feed,) = _read(spark, data_dir, "event_feed")
    path = scratch_path(spark, "event-layout")
    rewrite_layout(
        feed.withColumn("day", F.to_date("kafka_timestamp")),
        path,
        partition_by=["day"],
        sort_by=["kafka_partition", "kafka_offset"],
    )
    schema = feed.schema.add("day", "date")
    return spark.read.schema(schema).parquet(path)
