"""Hand-worked cases on small rows built inside the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeshop.functions.events import valid_events
from lakeshop.operators import governance as G
from lakeshop.operators import identity as I
from lakeshop.operators import inventory as V
from lakeshop.operators import orders as O
from lakeshop.sources.schemas import (
    ERASURE_REQUESTS,
    EVENT_FEED,
    MARKET_ORDERS,
    SHOP_ORDERS,
    SHOP_USERS,
    STOCK_SNAPSHOTS,
)

UTC = dt.timezone.utc


def t(day, hour, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def sample(spark):
    """Three accounts, four relational orders and three marketplace documents (people, orders and amounts are made up)."""
    users = spark.createDataFrame(
        [
            (11, "Wulan@Kotak.test ", "0857 7100", "Wulan  Pertiwi", "gold-7", "Gang Melati 4", t(8, 6, 40), t(8, 6, 40)),
            (12, "raka@kotak.test", None, "Raka", None, "Jl. Pelabuhan 31", t(9, 20, 5), t(9, 20, 5)),
            (13, None, None, "Dewi", None, None, t(10, 1), t(10, 1)),
        ],
        SHOP_USERS,
    )
    orders = spark.createDataFrame(
        [
            (7340, 11, "pos", t(12, 8, 15), Decimal("61500.00"), "ST-9", None, t(12, 8, 15)),
            (7352, 11, "web", t(13, 7, 45), Decimal("88250.00"), None, "Gang Melati 4", t(14, 2)),
            (7361, 12, "marketplace", t(17, 21, 10), Decimal("43000.00"), None, "Jl. Pelabuhan 31", t(17, 21, 10)),
            (7377, 11, "pos", t(20, 12), Decimal("12250.00"), "ST-9", None, t(20, 12)),
        ],
        SHOP_ORDERS,
    )
    docs = spark.createDataFrame(
        [
            ("doc-a", " WULAN@kotak.test", "shopee", "Payung lipat", t(15, 4, 30), 57900.0, "Wulan", "Gang Melati 4", "[]", t(15, 5)),
            ("doc-b", "raka.other@kotak.test", "tokopedia", "Senter", t(18, 17), 34600.0, "Raka", "Jl. Pelabuhan 31", None, t(18, 19)),
            ("doc-c", None, "tokopedia", "Tikar", t(22, 9), 75100.0, None, None, None, t(22, 9, 30)),
        ],
        MARKET_ORDERS,
    )
    return users, orders, docs


def test_web_filter_is_exact(spark):
    _, orders, _ = sample(spark)
    extra = spark.createDataFrame([(7400, 11, "WEB", t(24, 1), None, None, None, t(24, 1)), (7401, 11, "web ", t(24, 2), None, None, None, t(24, 2))], SHOP_ORDERS)
    assert [r.order_id for r in O.filter_channel(orders.unionByName(extra)).collect()] == [7352]


def _feed(spark, rows):
    return spark.createDataFrame(
        [(0, i, kts, str(uid) if uid is not None else None, payload) for i, (kts, uid, payload) in enumerate(rows)], EVENT_FEED
    )


def test_stock_current_and_movements(spark):
    snaps = spark.createDataFrame(
        [("S1", "P1", t(1, 23), 100), ("S1", "P1", t(2, 23), 95), ("S1", "P1", t(3, 23), 88), ("S1", "P1", t(3, 23), 88)], STOCK_SNAPSHOTS
    )
    assert V.current_stock(snaps).first().stock_qty == 88
    moves = [r.movement for r in V.stock_movements(snaps).orderBy("snapshot_time").collect()]
    assert moves == [None, -5, -7]


def test_shrinkage_counts_sales_on_interval_end(spark):
    snaps = spark.createDataFrame([("S1", "P1", t(1, 23), 100), ("S1", "P1", t(2, 23), 90)], STOCK_SNAPSHOTS)
    sales = spark.createDataFrame([("S1", "P1", t(2, 23), 3), ("S1", "P1", t(1, 23), 50)], "store_id string, product_id string, sold_at timestamp, quantity int")
    r = V.inventory_shrinkage(snaps, sales).first()
    assert (r.units_sold, r.unexplained_loss) == (3, 7)


def test_identity_chain_of_three_and_shared_phone(spark):
    users = spark.createDataFrame(
        [
            (1, "a@x.test", "0811", None, None, None, t(1, 1), t(1, 1)),
            (2, "A@X.test", "0822", None, None, None, t(1, 1), t(1, 1)),
            (3, None, "+62 822", None, None, None, t(1, 1), t(1, 1)),
            (4, None, None, None, None, None, t(1, 1), t(1, 1)),
        ]
        + [(100 + i, None, "021-555", None, None, None, t(1, 1), t(1, 1)) for i in range(25)],
        SHOP_USERS,
    )
    docs = spark.createDataFrame([], MARKET_ORDERS)
    ids = I.extract_identifiers(users, docs, include_name_address=False)
    comps = {r.record_id: (r.component_id, r.component_size) for r in I.record_components(ids, I.all_records(users, docs)).collect()}
    assert comps["1"] == comps["2"] == comps["3"] == ("u:1", 3)
    assert comps["4"] == ("u:4", 1)
    assert comps["100"] == ("u:100", 1)


def test_long_identity_chains_join(spark):
    for length in (60, 1000):  # each account shares its e-mail with the one before and its phone with the next
        rows = [(i, f"m{i // 2}@x.test", f"08{9000 + (i + 1) // 2}", None, None, None, t(1, 1), t(1, 1)) for i in range(length)]
        users, docs = spark.createDataFrame(rows, SHOP_USERS), spark.createDataFrame([], MARKET_ORDERS)
        ids = I.extract_identifiers(users, docs, include_name_address=False)
        assert {r.component_id for r in I.record_components(ids, I.all_records(users, docs)).collect()} == {"u:0"}


def test_erasure_redacts_and_keeps_rows(spark):
    users, _, _ = sample(spark)
    reqs = spark.createDataFrame(
        [(1, None, " wulan@KOTAK.test", t(25, 0), "Erase "), (2, 11, None, t(9, 1), "erase"), (3, 99, None, t(9, 2), "erase")], ERASURE_REQUESTS
    )
    out = {r.user_id: r for r in G.erase_users(users, reqs).collect()}
    assert out[11].erased and out[11].email == "REDACTED" and out[11].name == "REDACTED"
    assert not out[12].erased and out[12].email == "raka@kotak.test"
    twice = G.erase_users(G.erase_users(users, reqs).drop("erased"), reqs).drop("erased")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, G.erase_users(users, reqs).drop("erased").collect()))
    log = {(r.request_id, r.user_id): r.fields_redacted for r in G.erasure_audit_log(users, reqs).collect()}
    assert log == {(1, 11): 5, (2, 11): 5, (3, None): 0}


def test_two_level_previous_values_equal_a_plain_lag(spark, sf001):
    from pyspark.sql import Window

    from lakeshop.functions.windows import previous_values
    from lakeshop.sources.readers import read_source

    changes = read_source(spark, sf001, "user_changes").dropDuplicates(["change_id"])
    split = previous_values(changes, ["user_id"], ["change_id"], ["email", "op"], F.floor(F.col("change_id") / 7))
    plain = changes.select(
        "*", *[F.lag(c).over(Window.partitionBy("user_id").orderBy("change_id")).alias(f"_prev_{c}") for c in ("email", "op")]
    )
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_events_parse_each_payload_once_and_carry_only_named_columns(spark):
    plan = _plan(valid_events(_feed(spark, [(t(13, 7, 44), 11, '{"event_id":"e1","timestamp":"2024-01-13T07:44:00"}')]), ("user_id",)))
    assert plan.count("from_json(") == 1
    assert "payload" not in plan.split("Aggregate", 1)[1].split("\n")[0]
