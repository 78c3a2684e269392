"""Merges for tables without MERGE INTO: each returns the target's next state as a DataFrame.

The caller writes the result to a new location (or a table swap), so a
failed run leaves the old state intact.  A batch is always de-duplicated by
key with a total order first, so the winner never depends on row order and
replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order_col: str, latest: bool) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    order = F.struct(order_col, *[F.col(c) for c in cols if c != order_col]) if cols else F.col(order_col)
    return df.groupBy(*keys).agg(pick(F.struct(*cols), order).alias("_r")).select(*keys, "_r.*")


def merge_insert_new(target: DataFrame, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Insert batch rows whose key the target lacks (each key's earliest row); ignore the rest.

    Re-running a batch, or any re-sync of a known key, changes nothing.
    """
    fresh = _pick(batch, keys, order_col, latest=False).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Insert new keys and replace existing ones when the batch row is later by `order_col`.

    Target and batch are unioned and each key keeps its latest row, so the
    result is the same for any cut of the input into batches.
    """
    return _pick(target.unionByName(batch.select(*target.columns)), keys, order_col, latest=True).select(*target.columns)


def as_of(history: DataFrame, keys: list[str], time_col: str, at) -> DataFrame:
    """The latest row per key among rows recorded by `at` (time travel over a row history)."""
    seen = history.where(F.col(time_col) <= F.lit(at).cast("timestamp"))
    return _pick(seen, keys, time_col, latest=True).select(*history.columns)
