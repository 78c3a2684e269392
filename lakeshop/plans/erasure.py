"""Erasure in stored tables: personal values of erased customers are redacted wherever the hourly load has put them.

Rows and amounts stay.  Only files that hold such values are written again,
and all tables switch together, so no reader sees a customer half erased.
What was erased is remembered (e-mails as hashes), so running the job again
after a load redacts whatever came back with replayed or later source rows.

The files that were replaced stay until the folder's expiry rule removes them;
the values are gone from storage only then.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from lakeshop.functions.text import clean_email
from lakeshop.operators import governance as G
from lakeshop.operators import identity as I
from lakeshop.operators import orders as O
from lakeshop.operators.users import ATTRIBUTES
from lakeshop.plans.incremental import ACCOUNT_MASTERS, ACCOUNTS_PER_PART, GRAPH, INCREMENTS, hourly_load, merge_cleansed_users
from lakeshop.session import ensure_checkpoint_dir, scratch_path, use_utc
from lakeshop.sources.loads import LoadedTables
from lakeshop.sources.readers import read_source
from lakeshop.sources.schemas import SOURCES
from lakeshop.sources.sinks import kept

#: Raw tables with personal data: the key of a record and the columns to redact.
PERSONAL = {
    "shop_users": ("user_id", G.PERSONAL_COLUMNS),
    "user_changes": ("change_id", G.PERSONAL_COLUMNS),
    "shop_orders": ("order_id", ["shipping_address"]),
    "market_orders": ("mp_order_id", ["user_email", "buyer_name", "shipping_address"]),
}
ERASURES = "source_table string, record_key string, redacted_columns array<string>, erased_at timestamp"


def _hashed(email: str) -> F.Column:
    return F.sha2(clean_email(email), 256).alias("email_hash")


def erased_customers(tables: LoadedTables, requests: DataFrame, users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts (`user_id`) and e-mails (`email_hash`) that erase requests cover, now or at an earlier run.

    A request without account covers every account that ever had its e-mail,
    and an erased account all e-mails that it ever had.
    """
    asked = G.requests_of_type(requests, "erase")
    mailed = asked.where(F.col("user_id").isNull()).select(_hashed("email")).where(F.col("email_hash").isNotNull())
    held = users.select("user_id", _hashed("email")).union(changes.select("user_id", _hashed("email"))).where(F.col("email_hash").isNotNull())
    named = asked.where(F.col("user_id").isNotNull()).select("user_id")
    before = tables.read("erased_accounts", "user_id bigint")
    accounts = named.union(held.join(mailed, "email_hash", "left_semi").select("user_id")).union(before).distinct()
    accounts = kept(accounts, "erased-accounts")
    own = held.join(accounts, "user_id", "left_semi").where(F.col("email_hash") != F.sha2(F.lit(G.REDACTED.lower()), 256)).select("email_hash")
    return accounts, kept(mailed.union(own).union(tables.read("erased_emails", "email_hash string")).distinct(), "erased-emails")


def _redacted(columns: list[str], key: str, keys: DataFrame):
    """A change of rows: `columns` redacted where filled, in rows with these keys."""
    return lambda rows: G.anonymize(rows, keys, key, columns).drop("erased")


def erase_stored(spark: SparkSession, root: str, requests: DataFrame, at: _dt.datetime | None = None) -> None:
    """Redact the customers that `requests` ask to erase in every table that the hourly load keeps under `root`.

    The raw rows, all versions in the user dimension, the identity graph, the
    cleansed users and the raw payloads of unified orders are covered.  Each
    redacted record is added to the erasure log.  A run that finds nothing to
    redact changes no file.
    """
    ensure_checkpoint_dir(spark)
    use_utc(spark)
    tables = LoadedTables(spark, root)
    schemas = {name: StructType([*SOURCES[name].fields, StructField("ingestion_timestamp", TimestampType())]) for name in PERSONAL}
    raw = {name: tables.read(name, schema) for name, schema in schemas.items()}
    accounts, emails = erased_customers(tables, requests, raw["shop_users"], raw["user_changes"])
    reached = {name: raw[name].join(accounts, "user_id", "left_semi") for name in ("shop_users", "user_changes", "shop_orders")}
    documents = raw["market_orders"].withColumn("email_hash", _hashed("user_email")).join(emails, "email_hash", "left_semi").select("mp_order_id").distinct()
    reached["market_orders"] = raw["market_orders"].join(documents, "mp_order_id", "left_semi")  # all versions of a document

    now = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    logs = []
    for name, (key, columns) in PERSONAL.items():
        filled = [F.when(F.max(F.coalesce(F.col(c) != G.REDACTED, F.lit(False))), F.lit(c)) for c in sorted(columns)]
        found = reached[name].groupBy(F.col(key).cast("string").alias("record_key")).agg(F.array_compact(F.array(*filled)).alias("redacted_columns"))
        logs.append(found.select(F.lit(name).alias("source_table"), "record_key", "redacted_columns", now.alias("erased_at")))
    log = kept(reduce(DataFrame.union, logs).where(F.size("redacted_columns") > 0), "redacted-records")
    if log.isEmpty():
        return
    keys = {name: log.where(F.col("source_table") == name).select(F.col("record_key").cast(SOURCES[name][key].dataType).alias(key)) for name, (key, _) in PERSONAL.items()}

    gone = _identifiers_only_of(reached, raw, accounts, documents)
    for name, (key, columns) in PERSONAL.items():
        tables.rewrite(name, schemas[name], keys[name], _redacted(columns, key, keys[name]))
    tables.merge("identity_graph", spark.createDataFrame([], GRAPH), ["identifier_type", "identifier_value"], F.substring(F.sha2("identifier_value", 256), 1, 2), gone)
    merge_cleansed_users(tables, tables.read("account_masters", ACCOUNT_MASTERS).join(accounts, "user_id", "left_semi").select("master_user_id").distinct())
    versions = _stored(tables, "dim_users")
    if versions is not None:
        redacted = _redacted(G.PERSONAL_COLUMNS, "user_id", accounts)(versions.join(accounts, "user_id", "left_semi").select(versions.columns))
        tables.merge("dim_users", redacted, ["user_key"], F.floor(F.col("user_id") / ACCOUNTS_PER_PART))
    _redact_payloads(tables, keys)

    tables.append("erasure_log", log)
    for name, erased in (("erased_accounts", accounts), ("erased_emails", emails)):
        tables.folders.pop(name, None)  # the new list has the old one's entries
        tables.append(name, erased)
    tables.switch()


def _stored(tables: LoadedTables, name: str) -> DataFrame | None:
    """A table with the columns of its files; None before the first load."""
    folders = list(tables.folders.get(name, {}).values())
    return tables.spark.read.parquet(*folders) if folders else None


def _identifiers_only_of(reached: dict[str, DataFrame], raw: dict[str, DataFrame], accounts: DataFrame, documents: DataFrame) -> DataFrame:
    """Identifiers that erased records hold and no other record does."""

    def found(users: DataFrame, changes: DataFrame, docs: DataFrame) -> DataFrame:
        states = users.select("user_id", *ATTRIBUTES, "last_updated_at").union(changes.select("user_id", *ATTRIBUTES, "changed_at"))
        return I.extract_identifiers(states, docs).select("identifier_type", "identifier_value")

    erased = found(*(reached[name] for name in ("shop_users", "user_changes", "market_orders")))
    others = found(*(raw[name].join(accounts, "user_id", "left_anti") for name in ("shop_users", "user_changes")), raw["market_orders"].join(documents, "mp_order_id", "left_anti"))
    return kept(erased.distinct().join(others, erased.columns, "left_anti"), "erased-identifiers")


def _redact_payloads(tables: LoadedTables, keys: dict[str, DataFrame]) -> None:
    """Take the raw payloads of redacted orders and documents from their redacted raw rows."""
    unified = _stored(tables, "orders_unified")
    if unified is None:
        return
    orders = tables.read("shop_orders", SOURCES["shop_orders"]).join(keys["shop_orders"], "order_id", "left_semi").select(SOURCES["shop_orders"].names)
    docs = O.latest_documents(tables.read("market_orders", SOURCES["market_orders"]).join(keys["market_orders"], "mp_order_id", "left_semi")).select(SOURCES["market_orders"].names)
    last = orders.groupBy("order_id").agg(F.max_by(O.capture_raw_payload(orders), "last_updated_at").alias("_payload"))
    payloads = last.select(F.col("order_id").cast("string").alias("order_id"), F.lit(False).alias("_document"), "_payload").union(
        docs.select("mp_order_id", F.lit(True), O.capture_raw_payload(docs))
    )
    changed = unified.withColumn("_document", F.col("source_channel").startswith("marketplace_")).join(payloads, ["order_id", "_document"])
    rows = changed.withColumn("raw_payload", F.col("_payload")).select(unified.columns)
    tables.merge("orders_unified", rows, ["source_channel", "order_id"], F.trunc("order_timestamp", "month"))


def erasure_log(spark: SparkSession, root: str) -> DataFrame:
    """Every record redacted under `root`, with the columns and time."""
    return LoadedTables(spark, root).read("erasure_log", ERASURES)


def erasure_across_tables(spark: SparkSession, data_dir: str, salt: str = "lakeshop") -> DataFrame:
    """Load the sources, honour their erase requests in every stored table, and list the records redacted."""
    root = scratch_path(spark, "erasure")
    hourly_load(spark, root, {name: read_source(spark, data_dir, name) for name in INCREMENTS}, salt)
    erase_stored(spark, root, read_source(spark, data_dir, "erasure_requests"))
    return erasure_log(spark, root).select("source_table", "record_key", "redacted_columns")
