"""Privacy: erasure (redaction that keeps every row), its audit log, and subject data export.

A request names an account by user_id, or only by e-mail, in which case it
targets every account with that e-mail (both trimmed and lower-cased).
Redaction replaces personal values with a placeholder instead of deleting
rows, so sales totals hold in every layer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.text import clean_email, strip
from lakeshop.operators.orders import latest_documents

REDACTED = "REDACTED"
PERSONAL_COLUMNS = ["name", "email", "phone_number", "address", "loyalty_id"]
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}


def record_json(cols: list[str]) -> Column:
    """A row as a JSON object keyed by column name; NULL as null, instants as ISO-8601 with microseconds."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def requests_of_type(requests: DataFrame, request_type: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Requests whose type, trimmed and lower-cased, is `request_type`, made by `as_of` if given."""
    r = requests.where(F.lower(strip("request_type")) == request_type)
    if as_of is not None:
        r = r.where(F.col("requested_at") <= F.lit(as_of).cast("timestamp"))
    return r


def request_targets(requests: DataFrame, users: DataFrame) -> DataFrame:
    """(request_id, user_id) of every existing account a request targets.

    By user_id when given, otherwise every account whose cleaned e-mail
    equals the request's.  Two equi-joins, unioned.
    """
    accounts = users.select("user_id", clean_email("email").alias("_email"))
    by_id = requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id").join(
        accounts.select("user_id"), "user_id", "left_semi"
    )
    by_email = (
        requests.where(F.col("user_id").isNull())
        .select("request_id", clean_email("email").alias("_email"))
        .where(F.col("_email").isNotNull())
        .join(accounts, "_email")
        .select("request_id", "user_id")
    )
    return by_id.unionByName(by_email).distinct()


def anonymize(df: DataFrame, erased_ids: DataFrame, key: str = "user_id", pii_cols: list[str] | None = None) -> DataFrame:
    """Replace non-NULL personal values of the listed keys with 'REDACTED'; rows are kept.

    Works on any table holding `key` and personal columns (the raw layer,
    every version of the user dimension, the cleansed users).  Adds `erased`.
    """
    pii = [c for c in (pii_cols or PERSONAL_COLUMNS) if c in df.columns]
    ids = erased_ids.select(F.col(key).alias("_erased_key")).distinct().withColumn("_hit", F.lit(True))
    j = df.join(ids, df[key] == ids["_erased_key"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = j.select(
        *[F.when(hit & F.col(c).isNotNull(), F.lit(REDACTED)).otherwise(F.col(c)).alias(c) if c in pii else F.col(c) for c in df.columns],
        hit.alias("erased"),
    )
    return out


def erase_users(users: DataFrame, requests: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The user table with every account targeted by an erase request redacted; `erased` flags them."""
    targets = request_targets(requests_of_type(requests, "erase", as_of), users)
    return anonymize(users, targets.select("user_id"))


def erasure_audit_log(users: DataFrame, requests: DataFrame, processed_at: _dt.datetime | None = None) -> DataFrame:
    """One row per erase request and targeted account, with the number of values redacted.

    A request that targets no account is still logged once, with a NULL
    user_id and 0 fields.
    """
    erase = requests_of_type(requests, "erase")
    targets = request_targets(erase, users)
    filled = sum((F.col(c).isNotNull().cast("int") for c in PERSONAL_COLUMNS), F.lit(0))
    counts = users.select("user_id", filled.alias("fields_redacted"))
    hit = targets.join(counts, "user_id")
    logged = erase.select("request_id", "requested_at").join(hit, "request_id", "left")
    at = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    return logged.select(
        "request_id",
        "user_id",
        "requested_at",
        F.coalesce(F.col("fields_redacted"), F.lit(0)).cast("int").alias("fields_redacted"),
        at.alias("processed_at"),
    )


def export_subject_data(
    requests: DataFrame, users: DataFrame, orders: DataFrame, docs: DataFrame, events: DataFrame
) -> DataFrame:
    """All records of each export request's accounts as JSON, one row per record.

    Each source table is semi-joined to the targets on its own key (user_id,
    or the cleaned e-mail for marketplace documents); `events` are valid
    first-delivery events carrying `payload`.
    """
    targets = request_targets(requests_of_type(requests, "export"), users)
    account_email = users.select("user_id", clean_email("email").alias("_email"))
    u = users.join(targets, "user_id").select(
        "request_id", "user_id", F.lit("shop_users").alias("source_table"), F.col("user_id").cast("string").alias("record_key"),
        record_json(users.columns).alias("record"),
    )
    o = orders.join(targets, "user_id").select(
        "request_id", "user_id", F.lit("shop_orders").alias("source_table"), F.col("order_id").cast("string").alias("record_key"),
        record_json(orders.columns).alias("record"),
    )
    latest = latest_documents(docs).withColumn("_email", clean_email("user_email"))
    target_emails = targets.join(account_email, "user_id").where(F.col("_email").isNotNull())
    m = latest.join(target_emails, "_email").select(
        "request_id", "user_id", F.lit("market_orders").alias("source_table"), F.col("mp_order_id").alias("record_key"),
        record_json(docs.columns).alias("record"),
    )
    e = events.where(F.col("user_id").isNotNull()).join(targets, "user_id").select(
        "request_id", "user_id", F.lit("event_feed").alias("source_table"), F.col("event_id").alias("record_key"),
        F.col("payload").alias("record"),
    )
    return u.unionByName(o).unionByName(m).unionByName(e)


def write_exports(exports: DataFrame, path: str, format: str = "json") -> None:
    """Write one export folder per request (partitioned by request_id) under a new `path`, as JSON lines or CSV.

    A request with many records is split over several files.
    """
    writer = exports.hint("rebalance", "request_id").write.partitionBy("request_id")
    if format == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.json(path)


def erased_accounts(users: DataFrame, requests: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """user_id of every account targeted by an erase request made by `as_of`."""
    return request_targets(requests_of_type(requests, "erase", as_of), users).select("user_id").distinct()


def redact_documents(docs: DataFrame, erased_emails: DataFrame) -> DataFrame:
    """Marketplace documents of erased buyers with personal fields redacted; rows kept.

    `erased_emails` has the SHA-256 of their cleaned e-mails as `email_hash`.
    """
    pii = ["user_email", "buyer_name", "shipping_address"]
    hits = erased_emails.select(F.col("email_hash").alias("_erased_email")).distinct().withColumn("_hit", F.lit(True))
    j = docs.join(hits, F.sha2(clean_email("user_email"), 256) == hits["_erased_email"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        *[F.when(hit & F.col(c).isNotNull(), F.lit(REDACTED)).otherwise(F.col(c)).alias(c) if c in pii else F.col(c) for c in docs.columns]
    )
