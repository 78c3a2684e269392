"""Running sums at probe times and global ranks, kept parallel under skew.

A trailing-window count ("the user's events in the 10 minutes before this
order") is the difference of two running counts, taken at t and at t minus
the window.  Running sums are linear in the rows, whereas a sliding range
frame re-evaluates its whole frame per row, which is quadratic in a burst.
Partitioning by user alone would also send a hot account's whole history to
one task, so the sums are taken per (user, time bucket), and a window that
crosses a bucket's bound is counted in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _sums_at(deltas: DataFrame, probes: DataFrame, by: list[str]) -> DataFrame:
    """For each probe, `value`: the sum of the deltas of its group and time bucket that come before it.

    Both have the columns `by`, `_b` (the bucket) and `_us`; deltas have `_v`,
    probes a struct `_p`.  Both have `_tie`, their order at equal times.
    """
    both = deltas.select(*by, "_b", "_us", "_tie", F.col("_v").cast("long").alias("_v"), F.lit(None).cast(probes.schema["_p"].dataType).alias("_p")).unionByName(
        probes.select(*by, "_b", "_us", "_tie", F.lit(0).cast("long").alias("_v"), "_p")
    )
    before = Window.partitionBy(*by, "_b").orderBy("_us", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("value", F.sum("_v").over(before)).where(F.col("_p").isNotNull()).select(*by, "_p.*", "value")


def counted_before(facts: DataFrame, fact_time: str, probes: DataFrame, probe_time: str, by: list[str], width_us: int, inclusive: bool) -> DataFrame:
    """For each probe at t: the facts of its group in (t - width, t], or in [t - width, t) if not `inclusive`.

    Returns the probes' other columns with `value`.  The count is the running
    count at t less that at t - width.  Buckets are at least as long as the
    width, so a window touches two at most and reads no others.
    """
    bucket = max(width_us, HOUR)
    tie_fact, tie_probe = (0, 1) if inclusive else (1, 0)
    place = lambda us: F.floor(us / F.lit(bucket))
    others = [c for c in probes.columns if c not in (*by, probe_time)]
    t = F.unix_micros(probe_time)
    first, last = place(t - width_us), place(t)
    mark = lambda b, us, sign: F.struct(b.alias("_b"), us.alias("_us"), F.lit(sign).alias("_sign"))
    marks = F.array(mark(last, t, 1), mark(first, t - width_us, -1), F.when(first < last, mark(first, last * bucket, 1)))
    marked = probes.where(F.col(probe_time).isNotNull()).select(*by, *others, F.inline(F.array_compact(marks)))
    deltas = facts.select(*by, F.unix_micros(fact_time).alias("_us"), F.lit(1).alias("_v"), F.lit(tie_fact).alias("_tie")).withColumn("_b", place(F.col("_us")))
    at = _sums_at(deltas, marked.select(*by, "_b", "_us", F.lit(tie_probe).alias("_tie"), F.struct(*others, "_sign").alias("_p")), by)
    return at.groupBy(*by, *others).agg(F.sum(F.col("_sign") * F.col("value")).alias("value"))


def ranges_around(ranges: DataFrame, probes: DataFrame, probe_time: str, by: list[str], bucket_us: int) -> DataFrame:
    """For each probe at t: how many of its group's ranges [`start`, `end`) hold t.

    Returns the probes' other columns with `value`.  A range is cut at the
    bounds of the time buckets, so every bucket is counted by itself.
    """
    start, end = F.unix_micros("start"), F.unix_micros("end")
    place = lambda us: F.floor(us / F.lit(bucket_us))
    step = lambda b, us, value: F.struct(b.alias("_b"), us.alias("_us"), F.lit(value).alias("_v"))
    opened = F.transform(F.sequence(place(start), place(end)), lambda b: step(b, F.greatest(start, b * bucket_us), 1))
    deltas = ranges.select(*by, F.inline(F.concat(opened, F.array(step(place(end), end, -1))))).withColumn("_tie", F.lit(0))
    others = [c for c in probes.columns if c not in (*by, probe_time)]
    at = probes.where(F.col(probe_time).isNotNull()).withColumn("_us", F.unix_micros(probe_time))
    return _sums_at(deltas, at.select(*by, "_us", place(F.col("_us")).alias("_b"), F.lit(1).alias("_tie"), F.struct(*others).alias("_p")), by)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank by `order` (which must be a total order) without a single-partition window.

    The rows are range-partitioned and sorted by a distributed sort; each
    partition's row count (one small row per partition, so the broadcast is
    bounded by the partition count) gives its offset, and the rank is offset
    plus position within the partition.
    """
    from lakeshop.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    # The sorted rows are checkpointed to the shared folder, so the counts
    # and the final join read the same partitioning, not two re-sorts.
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = counts.select(
        "_pid",
        "_base",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid") - F.col("_base") + 1).cast("int")
    ).drop("_pid", "_mid", "_base", "_off")


def previous_values(df: DataFrame, by: list[str], order: list[str], cols: list[str], bucket: Column | None, prefix: str = "_prev_") -> DataFrame:
    """Add each row's previous values of `cols` within its `by` group, in `order`.

    A lag split in two levels so a key with a very long history is not one
    task: rows are ordered within (group, bucket), where `bucket` is a
    coarse, order-preserving function of the order columns; the first row of
    a bucket takes the last row of the group's previous non-empty bucket (one
    small row per group and bucket).  With `bucket` None it is a plain lag
    over the whole group, for groups known to be short.
    """
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in cols])
    d = df.withColumn("_bk", bucket)
    within = Window.partitionBy(*by, "_bk").orderBy(*order)
    lagged = d.select("*", *[F.lag(c).over(within).alias(f"_lag_{c}") for c in cols], F.row_number().over(within).alias("_rn"))
    last = d.groupBy(*by, "_bk").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carry = last.select(*by, "_bk", F.lag("_last").over(Window.partitionBy(*by).orderBy("_bk")).alias("_carry"))
    j = lagged.join(carry, [*by, "_bk"])
    return j.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}") for c in cols],
    )


def next_values(df: DataFrame, by: list[str], order: list[str], cols: list[str], bucket: Column | None, prefix: str = "_next_") -> DataFrame:
    """Add each row's next values of `cols` within its `by` group, in `order`, in two levels like `previous_values`."""
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.select("*", *[F.lead(c).over(w).alias(f"{prefix}{c}") for c in cols])
    d = df.withColumn("_bk", bucket)
    within = Window.partitionBy(*by, "_bk").orderBy(*order)
    whole = Window.partitionBy(*by, "_bk")
    led = d.select(
        "*",
        *[F.lead(c).over(within).alias(f"_lead_{c}") for c in cols],
        (F.row_number().over(within) == F.count(F.lit(1)).over(whole)).alias("_is_last"),
    )
    first = d.groupBy(*by, "_bk").agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_first"))
    carry = first.select(*by, "_bk", F.lead("_first").over(Window.partitionBy(*by).orderBy("_bk")).alias("_carry"))
    j = led.join(carry, [*by, "_bk"])
    return j.select(
        *df.columns,
        *[F.when(F.col("_is_last"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"{prefix}{c}") for c in cols],
    )


def running_max(df: DataFrame, by: list[str], order: list[str], value: Column, bucket: Column | None, name: str) -> DataFrame:
    """Add `name`: the maximum of `value` over the group's rows up to this one, in two levels."""
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.max(value).over(w))
    d = df.withColumn("_bk", bucket).withColumn("_val", value)
    upto = Window.partitionBy(*by, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_inner", F.max("_val").over(upto))
    blocks = d.groupBy(*by, "_bk").agg(F.max("_val").alias("_bm"))
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*by, "_bk", F.max("_bm").over(before).alias("_carry"))
    j = d.join(carry, [*by, "_bk"])
    return j.select(*df.columns, F.greatest("_inner", "_carry").alias(name))


def last_non_null(df: DataFrame, by: list[str], order: list[str], value: Column, bucket: Column | None, name: str) -> DataFrame:
    """Add `name`: the latest non-NULL `value` among the group's rows up to this one, in two levels."""
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.last(value, ignorenulls=True).over(w))
    d = df.withColumn("_bk", bucket).withColumn("_val", value)
    upto = Window.partitionBy(*by, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_inner", F.last("_val", ignorenulls=True).over(upto))
    blocks = d.groupBy(*by, "_bk").agg(
        F.max_by("_val", F.when(F.col("_val").isNotNull(), F.struct(*order))).alias("_bl")
    )
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*by, "_bk", F.last("_bl", ignorenulls=True).over(before).alias("_carry"))
    j = d.join(carry, [*by, "_bk"])
    return j.select(*df.columns, F.coalesce("_inner", "_carry").alias(name))
