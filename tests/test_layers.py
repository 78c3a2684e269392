"""Layer runs end to end, and erasure carried through every layer."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshop.plans import jobs
from lakeshop.plans import layers as L
from lakeshop.sources.schemas import SOURCES


def test_erasure_leaves_no_personal_data_and_keeps_revenue(spark, sf001):
    root = tempfile.mkdtemp(prefix="lakeshop-layers-")
    L.build_bronze(spark, sf001, f"{root}/bronze")
    L.build_silver(spark, f"{root}/bronze", f"{root}/silver")
    before = spark.read.parquet(f"{root}/silver/orders_unified").agg(F.sum("total_amount"), F.count(F.lit(1))).first()
    audit = L.redact_bronze(spark, f"{root}/bronze", f"{root}/bronze2")
    erased = {r.user_id for r in audit.collect() if r.user_id is not None}
    assert erased
    L.build_silver(spark, f"{root}/bronze2", f"{root}/silver2")
    L.build_gold(spark, f"{root}/bronze2", f"{root}/silver2", f"{root}/gold2")
    after = spark.read.parquet(f"{root}/silver2/orders_unified").agg(F.sum("total_amount"), F.count(F.lit(1))).first()
    assert tuple(before) == tuple(after)
    raw_users = spark.read.parquet(f"{sf001}/shop_users.parquet").where(F.col("user_id").isin(*erased))
    secrets = {v for r in raw_users.collect() for v in (r.email, r.phone_number, r.name, r.address, r.loyalty_id) if v}
    dim = spark.read.parquet(f"{root}/gold2/dim_users").where(F.col("user_id").isin(*erased)).collect()
    assert dim and all(v in (None, "REDACTED") for r in dim for v in (r.email, r.phone_number, r.name, r.loyalty_id))
    graph_values = {r.identifier_value for r in spark.read.parquet(f"{root}/silver2/identity_graph").collect()}
    assert not ({s.strip().lower() for s in secrets} & graph_values)
    payloads = [r.raw_payload for r in spark.read.parquet(f"{root}/silver2/orders_unified").select("raw_payload").collect()]
    leaked = [s for s in secrets if len(s) > 6 and any(s in p for p in payloads)]
    assert not leaked
    assert "REDACTED" not in graph_values and "redacted" not in graph_values


def test_plain_runs_leave_no_erased_data_and_a_second_load_still_builds(spark, data_root):
    small = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="lakeshop-layers-")
    L.build_bronze(spark, small, f"{root}/bronze")
    L.build_bronze(spark, small, f"{root}/bronze")
    L.build_silver(spark, f"{root}/bronze", f"{root}/silver")
    L.build_gold(spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold")
    users, requests = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("shop_users", "erasure_requests"))
    erased = [r.user_id for r in L.G.erased_accounts(users, requests).collect()]
    assert erased
    versions = spark.read.parquet(f"{root}/gold/dim_users").where(F.col("user_id").isin(erased)).collect()
    assert versions and all(v in (None, "REDACTED") for r in versions for v in (r.email, r.phone_number, r.name, r.loyalty_id))
    emails = {r.email.strip().lower() for r in users.where(F.col("user_id").isin(erased)).collect() if r.email and r.email.strip()}
    assert emails
    assert not emails & {r.identifier_value for r in spark.read.parquet(f"{root}/silver/identity_graph").collect()}
    payloads = [r.raw_payload.lower() for r in spark.read.parquet(f"{root}/silver/orders_unified").select("raw_payload").collect()]
    assert not [e for e in emails if any(e in p for p in payloads)]

    audit = spark.read.parquet(f"{root}/gold/erasure_audit")
    assert {r.user_id for r in audit.collect() if r.user_id is not None} == set(erased)
    assert audit.agg(F.sum("fields_redacted")).first()[0] > 0
    queue = spark.read.parquet(f"{root}/gold/review_queue").orderBy("queue_rank").collect()
    assert [r.queue_rank for r in queue] == list(range(1, len(queue) + 1))
    want = jobs.review_queue(spark, small).select("order_id").collect()
    assert {r.order_id for r in queue} == {r.order_id for r in want} and queue
    exports = spark.read.json(f"{root}/gold/subject_exports")
    want = jobs.subject_data_export(spark, small)
    key = ["request_id", "user_id", "source_table", "record_key"]
    got = {tuple(r) for r in exports.withColumn("request_id", F.col("request_id").cast("long")).select(key).collect()}
    # An erased account no longer has an e-mail that leads to its marketplace documents.
    want = want.where(~(F.col("user_id").isin(erased) & (F.col("source_table") == "market_orders")))
    assert got == {tuple(r) for r in want.select(key).collect()} and got
    assert not [e for e in emails if not exports.where(F.lower("record").contains(e)).isEmpty()]


def test_loads_of_growing_sources_equal_one_load(spark, data_root):
    small = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="lakeshop-layers-")
    for name, column in L.BRONZE_SOURCES.items():
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        if column is not None:
            middle = rows.select(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {'' if column == 'change_id' else 'unix_micros'}({column}))")).first()[0]
            rows = rows.where((F.col(column) if column == "change_id" else F.unix_micros(column)) < middle)
        rows.write.parquet(f"{root}/earlier/{name}.parquet")
    first = L.build_bronze(spark, f"{root}/earlier", f"{root}/grown")
    second = L.build_bronze(spark, small, f"{root}/grown")
    assert all(second[name] > mark for name, mark in first.items())
    assert L.build_bronze(spark, small, f"{root}/grown") == second == L.saved_marks(spark, f"{root}/grown")
    assert L.build_bronze(spark, small, f"{root}/once") == second
    for name in ("user_changes", "order_lines", "event_feed", "erasure_requests"):
        grown, once = (L._raw(spark, f"{root}/{layer}", name) for layer in ("grown", "once"))
        assert grown.exceptAll(once).isEmpty() and once.exceptAll(grown).isEmpty(), name
    for layer in ("grown", "once"):
        L.build_silver(spark, f"{root}/{layer}", f"{root}/{layer}-silver")
    for name in ("orders_unified", "users_cleansed", "identity_graph"):
        grown, once = (spark.read.parquet(f"{root}/{layer}-silver/{name}") for layer in ("grown", "once"))
        assert grown.exceptAll(once).isEmpty() and once.exceptAll(grown).isEmpty(), name


def test_exported_events_keep_the_first_delivery_as_sent(spark):
    rows = [(0, 1, "a", 7), (0, 2, "a", 7), (0, 3, "b", 8), (1, 1, "c", 7)]  # made up for the test; "a" comes twice
    sent = [(p, o, f'{{"event_id": "{e}", "user_id": {u}, "timestamp": "2024-01-01T00:00:0{o}Z", "n": {o}}}') for p, o, e, u in rows]
    feed = spark.createDataFrame(sent, "kafka_partition int, kafka_offset bigint, payload string").withColumn("kafka_timestamp", F.timestamp_seconds("kafka_offset"))
    users = spark.createDataFrame([(7, None), (8, None)], "user_id bigint, email string")
    requests = spark.createDataFrame([(1, 7, "export", None)], "request_id bigint, user_id bigint, request_type string, email string")
    got = L.exported_events(feed, L.valid_events(feed), requests, users).select("event_id", "user_id", "payload").collect()
    assert sorted(tuple(r) for r in got) == [("a", 7, sent[0][2]), ("c", 7, sent[3][2])]


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_redaction_of_large_tables_needs_no_shuffle_for_few_requests(spark):
    root, at = tempfile.mkdtemp(prefix="lakeshop-layers-"), dt.datetime(2024, 5, 1)
    # All people and orders here are made up for the test.
    columns = {
        "shop_users": [(i, at, f"u{i}@example.org", None, f"L{i}", f"User {i}", f"{i} Test Street", at) for i in range(3000)],
        "user_changes": [(1, 7, "u", at, "old7@example.org", None, None, None, None)],
        "shop_orders": [(i, i, "web", at, None, None, f"{i} Test Street", at) for i in range(3000)],
        "market_orders": [(f"m{i}", f"{'OLD7' if i == 5 else i}@example.org", f"{i} Test Street") for i in range(3000)],
        "erasure_requests": [(1, 7, None, at, "erase")],
    }
    names = {"user_changes": ["change_id", "user_id", "op", "changed_at", "email", "phone_number", "loyalty_id", "name", "address"], "market_orders": ["mp_order_id", "user_email", "shipping_address"]}
    names["shop_users"] = ["user_id", "created_at", "email", "phone_number", "loyalty_id", "name", "address", "last_updated_at"]
    for name, rows in columns.items():
        schema = StructType([SOURCES[name][c] for c in names.get(name, SOURCES[name].names)])
        df = spark.createDataFrame(rows, schema).coalesce(1)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCES[name] if f.name not in df.columns]
        df.select("*", *missing, F.lit(at).alias("ingestion_timestamp")).write.parquet(f"{root}/{name}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4096")
    try:
        redacted = L.redacted_raw(spark, root)
        assert not any("SortMergeJoin" in plan(df) for df in redacted.values())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    hidden = {name: [r[0] for r in df.where("shipping_address = 'REDACTED'").select(key).collect()] for name, key, df in (("orders", "order_id", redacted["shop_orders"]), ("documents", "mp_order_id", redacted["market_orders"]))}
    assert hidden == {"orders": [7], "documents": ["m5"]}
