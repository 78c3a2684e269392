"""Sources and sinks: declared-schema readers, marks, partitioned writes and layer tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from lakeshop.operators import bronze as B
from lakeshop.operators.orders import attach_order_items
from lakeshop.sources.catalog import create_layer_tables, insert_rows, scan_table
from lakeshop.sources.readers import read_csv, read_json_events, read_source
from lakeshop.sources.schemas import SHOP_USERS, schema_of
from lakeshop.sources.sinks import write_partitioned

UTC = dt.timezone.utc


def test_incremental_load_rereads_the_mark_and_resumes(spark, sf001):
    orders = read_source(spark, sf001, "shop_orders")
    first = B.ingest_since(orders, "last_updated_at", None, dt.datetime(2025, 1, 1, tzinfo=UTC))
    mark = B.new_mark(first, "last_updated_at", None)
    again = B.ingest_since(orders, "last_updated_at", mark, dt.datetime(2025, 1, 2, tzinfo=UTC))
    assert first.count() == orders.count()
    assert again.count() == orders.where(F.col("last_updated_at") == F.lit(mark)).count() >= 1
    assert B.new_mark(again.limit(0), "last_updated_at", mark) == mark


def test_change_sequence_resume_adds_nothing_twice(spark, sf001):
    changes = read_source(spark, sf001, "user_changes")
    cut = 200
    part1 = B.ingest_after_sequence(changes.where(F.col("change_id") <= cut), "change_id", None)
    seq = B.new_mark(part1, "change_id", None)
    part2 = B.ingest_after_sequence(changes, "change_id", seq)
    assert part1.count() + part2.count() == changes.count()


def test_csv_and_json_readers_take_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="lakeshop-src-")
    with open(os.path.join(folder, "users.csv"), "w") as f:  # made-up accounts
        f.write("user_id,email,phone_number,name,loyalty_id,address,created_at,last_updated_at\n")
        f.write("1,a@x.test,+6281234,Ann,,Jl. Satu,2024-01-01 00:00:00,2024-01-01 00:00:00\n")
    users = read_csv(spark, os.path.join(folder, "users.csv"), SHOP_USERS).first()
    assert users.phone_number == "+6281234" and users.loyalty_id is None
    with open(os.path.join(folder, "events.json"), "w") as f:  # made-up events
        f.write('[{"event_id": "e1", "user_id": 7, "metadata": {"product_id": "P1"}}, {"event_id": "e2", "user_id": null}]')
    ev = read_json_events(spark, os.path.join(folder, "events.json"), schema_of(("event_id", "string"), ("user_id", "string"), ("metadata", "string")))
    got = {r.event_id: (r.user_id, r.metadata and json.loads(r.metadata)) for r in ev.collect()}
    assert got["e1"] == ("7", {"product_id": "P1"}) and got["e2"] == (None, None)


def test_partitioned_write_prunes_by_derived_day(spark, sf001):
    path = tempfile.mkdtemp(prefix="lakeshop-part-") + "/orders"
    orders = read_source(spark, sf001, "shop_orders")
    parts = write_partitioned(orders, path, "created_at", "month", by=["source"], part_col="created_month")
    assert parts == ["created_month", "source"]
    back = spark.read.parquet(path)
    assert back.count() == orders.count()
    plan = back.where(F.col("created_month") == F.lit("2024-03-01").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_month" in plan


def test_layer_tables_and_literal_inserts(spark):
    location = tempfile.mkdtemp(prefix="lakeshop-lake-")
    assert set(create_layer_tables(spark, location)) == {"bronze", "silver", "gold"}
    insert_rows(spark, "silver.identity_graph", [("email", "a@x.test", "m1", dt.datetime(2024, 1, 1, tzinfo=UTC))])
    assert scan_table(spark, "silver.identity_graph").count() == 1
    create_layer_tables(spark, location)


def test_line_grain_keeps_orders_without_lines(spark, sf001):
    orders, lines = read_source(spark, sf001, "shop_orders"), read_source(spark, sf001, "order_lines")
    grain = attach_order_items(orders, lines)
    assert grain.select("order_id").distinct().count() == orders.count()
    assert grain.where(F.col("item_id").isNotNull()).count() == lines.join(orders.select("order_id"), "order_id", "left_semi").distinct().count()


def test_land_raw_and_append_keep_every_row(spark, sf001):
    from lakeshop.sources.sinks import append_table, land_raw

    lines = read_source(spark, sf001, "order_lines")
    path = tempfile.mkdtemp(prefix="lakeshop-raw-") + "/lines"
    land_raw(lines, path)
    land_raw(lines, path)
    assert spark.read.parquet(path).count() == 2 * lines.count()
    name = "raw_lines_" + os.path.basename(os.path.dirname(path)).replace("-", "_")
    append_table(lines, name, path=tempfile.mkdtemp(prefix="lakeshop-tbl-") + "/t")
    append_table(lines, name)
    assert spark.table(name).count() == 2 * lines.count()


def test_scale_settings_grow_partitions_with_input_but_not_broadcast():
    from lakeshop.session import scale_settings

    small, huge = scale_settings(10 << 30), scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(huge["spark.sql.shuffle.partitions"]) == 100_000
    assert small["spark.sql.autoBroadcastJoinThreshold"] == huge["spark.sql.autoBroadcastJoinThreshold"]
