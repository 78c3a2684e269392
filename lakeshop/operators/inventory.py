"""Inventory: current stock, movements, unexplained loss and outlying stores.

Counts are daily snapshots per (store_id, product_id).  Receipts and POS
sales are assigned to the counting interval (previous count, count] that
contains them through a per-pair day calendar of counts: an equi-join and an
aggregate, not a range join between every sale and every interval, and no
window over a pair's sales.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions.text import channel_of_source
from lakeshop.functions.windows import previous_values
from lakeshop.operators.orders import distinct_lines

PAIR = ["store_id", "product_id"]


def _month(c: str) -> F.Column:
    """Month number since 1970 of an instant: the block of a pair's history scanned together."""
    return F.year(c) * 12 + F.month(c)


def current_stock(snapshots: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Latest non-NULL count per store and product, optionally as of `at` (inclusive)."""
    counts = snapshots.where(F.col("stock_qty").isNotNull())
    if at is not None:
        counts = counts.where(F.col("snapshot_time") <= F.lit(at).cast("timestamp"))
    return counts.groupBy(*PAIR).agg(F.max(F.struct("snapshot_time", "stock_qty")).alias("_l")).select(
        *PAIR, F.col("_l.snapshot_time").alias("snapshot_time"), F.col("_l.stock_qty").alias("stock_qty")
    )


def stock_movements(snapshots: DataFrame) -> DataFrame:
    """Change between consecutive distinct counts of each pair; the first and any after a NULL are NULL."""
    distinct = snapshots.select(*PAIR, "snapshot_time", "stock_qty").distinct()
    prev = previous_values(distinct, PAIR, ["snapshot_time"], ["stock_qty"], _month("snapshot_time"))
    return prev.select(*PAIR, "snapshot_time", "stock_qty", F.col("_prev_stock_qty").alias("previous_qty")).withColumn(
        "movement", (F.col("stock_qty") - F.col("previous_qty")).cast("int")
    )


def pos_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per distinct POS line: store_id, product_id, sold_at, quantity (NULL as 0)."""
    pos = orders.where(channel_of_source("source") == "pos").select("order_id", "store_id", F.col("created_at").alias("sold_at"))
    return distinct_lines(lines).join(pos, "order_id").select(
        "store_id", "product_id", "sold_at", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity")
    )


def assign_to_count_interval(counts: DataFrame, moves: DataFrame) -> DataFrame:
    """Tag each movement with `period_end`, the first count of its pair at or after it.

    A per-pair calendar of days (first to last count day) holds each day's
    count times and the first count of any later day; windows run only over
    that calendar, whose size is bounded by the number of days.  Movements
    reach it by an equi-join on (pair, day), so a pair with a huge number of
    sales is spread over its days and over the join's tasks.  Movements
    outside the counted span get no interval and are dropped.
    """
    days = counts.groupBy(*PAIR, F.to_date("t").alias("day")).agg(F.array_sort(F.collect_list("t")).alias("times"))
    span = counts.groupBy(*PAIR).agg(F.min(F.to_date("t")).alias("_d0"), F.max(F.to_date("t")).alias("_d1"))
    calendar = span.select(*PAIR, F.explode(F.sequence("_d0", "_d1")).alias("day")).join(days, [*PAIR, "day"], "left")
    later = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    calendar = calendar.withColumn("_next", F.first(F.get(F.col("times"), 0), ignorenulls=True).over(later))
    tagged = moves.withColumn("day", F.to_date("t")).join(calendar, [*PAIR, "day"])
    same_day = F.get(F.filter(F.coalesce(F.col("times"), F.array().cast("array<timestamp>")), lambda x: x >= F.col("t")), 0)
    return tagged.withColumn("period_end", F.coalesce(same_day, F.col("_next"))).where(F.col("period_end").isNotNull()).drop(
        "day", "times", "_next"
    )


def inventory_shrinkage(
    snapshots: DataFrame, sales: DataFrame, receipts: DataFrame | None = None
) -> DataFrame:
    """Unexplained loss per pair and counting interval.

    unexplained_loss = opening_qty + receipts - units_sold - closing_qty over
    (period_start, period_end]; negative means unexplained gain.  Counts are
    the distinct non-NULL, non-negative snapshots.  `sales` has store_id,
    product_id, sold_at, quantity; `receipts` has receipt_id, store_id,
    product_id, received_at, quantity (each receipt_id once).
    """
    counts = (
        snapshots.where(F.col("stock_qty").isNotNull() & (F.col("stock_qty") >= 0))
        .select(*PAIR, F.col("snapshot_time").alias("t"), "stock_qty")
        .distinct()
    )
    moves = sales.select(*PAIR, F.col("sold_at").alias("t"), F.lit(0).cast("bigint").alias("_in"), F.col("quantity").cast("bigint").alias("_out"))
    if receipts is not None:
        rec = receipts.dropDuplicates(["receipt_id"]).select(
            *PAIR,
            F.col("received_at").alias("t"),
            F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("_in"),
            F.lit(0).cast("bigint").alias("_out"),
        )
        moves = moves.unionByName(rec)
    flows = assign_to_count_interval(counts, moves).groupBy(*PAIR, "period_end").agg(
        F.sum("_in").alias("receipts"), F.sum("_out").alias("units_sold")
    )
    intervals = previous_values(counts, PAIR, ["t"], ["t", "stock_qty"], _month("t")).select(
        *PAIR,
        F.col("_prev_t").alias("period_start"),
        F.col("t").alias("period_end"),
        F.col("_prev_stock_qty").alias("opening_qty"),
        F.col("stock_qty").alias("closing_qty"),
    ).where(F.col("period_start").isNotNull())
    j = intervals.join(flows, [*PAIR, "period_end"], "left")
    rec_sum = F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint")
    sold_sum = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return j.select(
        *PAIR,
        "period_start",
        "period_end",
        "opening_qty",
        rec_sum.alias("receipts"),
        sold_sum.alias("units_sold"),
        "closing_qty",
        (F.col("opening_qty") + rec_sum - sold_sum - F.col("closing_qty")).cast("bigint").alias("unexplained_loss"),
    )


def store_loss_outliers(shrinkage: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Stores whose loss rate stands out: z-score of loss per interval against all stores.

    One row per store is aggregated first; the mean and population standard
    deviation then run over that per-store table, whose size is the number
    of stores.
    """
    per_store = shrinkage.groupBy("store_id").agg(
        F.sum("unexplained_loss").cast("bigint").alias("total_loss"), F.count(F.lit(1)).alias("intervals")
    ).withColumn("loss_rate", F.col("total_loss") / F.col("intervals"))
    everyone = Window.partitionBy(F.lit(1))
    mean = F.avg("loss_rate").over(everyone)
    sd = F.stddev_pop("loss_rate").over(everyone)
    z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col("loss_rate") - mean) / sd)
    return per_store.select("store_id", "total_loss", "intervals", "loss_rate", z.alias("z_score")).withColumn(
        "flagged", F.col("z_score") > F.lit(threshold)
    )


def stock_state_on(snapshots: DataFrame, day: _dt.date | str) -> DataFrame:
    """Per pair, the latest non-NULL count within one UTC day."""
    start = F.lit(day).cast("date").cast("timestamp")
    # A half-open time range (not a date function) so the scan can skip row groups.
    on_day = snapshots.where(
        (F.col("snapshot_time") >= start) & (F.col("snapshot_time") < start + F.expr("INTERVAL 1 DAY")) & F.col("stock_qty").isNotNull()
    )
    return on_day.groupBy(*PAIR).agg(F.max_by("stock_qty", "snapshot_time").alias("qty"))


def stock_snapshot_diff(snapshots: DataFrame, d1: _dt.date | str, d2: _dt.date | str) -> DataFrame:
    """Pairs that appeared, disappeared or changed between two days."""
    old = stock_state_on(snapshots, d1).withColumnRenamed("qty", "old_qty")
    new = stock_state_on(snapshots, d2).withColumnRenamed("qty", "new_qty")
    j = old.join(new, PAIR, "full")
    change = (
        F.when(F.col("old_qty").isNull(), "insert")
        .when(F.col("new_qty").isNull(), "delete")
        .when(F.col("old_qty") != F.col("new_qty"), "update")
    )
    return j.select(*PAIR, change.alias("change_type"), "old_qty", "new_qty").where(F.col("change_type").isNotNull())


def stock_reorder_alerts(snapshots: DataFrame, lines: DataFrame, orders: DataFrame, lead_time: int = 30) -> DataFrame:
    """Store-product pairs whose current stock is below their average daily POS sales over `lead_time` days.

    The average runs over the calendar days (UTC) from the store's first to its
    last POS order, days without sales included.  The comparison is on whole
    numbers, so a stock equal to the reorder level never alerts.
    """
    pos = orders.where(channel_of_source("source") == "pos")
    day = F.to_date("created_at")
    days = pos.groupBy("store_id").agg((F.date_diff(F.max(day), F.min(day)) + 1).alias("_days"))
    units = pos_sales(lines, orders).groupBy(*PAIR).agg(F.sum("quantity").alias("_units"))
    stock = current_stock(snapshots).join(days, "store_id", "left").join(units, PAIR, "left")
    stock = stock.withColumn("units_sold", F.coalesce("_units", F.lit(0)).cast("bigint")).withColumn("_days", F.coalesce("_days", F.lit(1)))
    average = F.col("units_sold") / F.col("_days")
    return stock.where(F.col("stock_qty").cast("bigint") * F.col("_days") < F.col("units_sold") * lead_time).select(
        *PAIR, "snapshot_time", "stock_qty", "units_sold", average.alias("avg_daily_sales"), (average * lead_time).alias("reorder_level")
    )
