"""Writers for lake tables: append, partitioned write, layout rewrite, schema evolution.

Partitioned writes first hash-distribute the rows on the partition columns,
so each task writes whole partitions and the table does not end up with one
small file per task and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.session import scratch_path


def land_raw(df: DataFrame, path: str, format: str = "parquet", mode: str = "append") -> None:
    """Store source rows unchanged, so they can be reprocessed later."""
    df.write.format(format).mode(mode).save(path)


def kept(rows: DataFrame, name: str) -> DataFrame:
    """Rows that several tables are built from, written once and read back instead of worked out for each."""
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_table(df: DataFrame, name: str, format: str = "parquet", path: str | None = None) -> None:
    """Append to a catalog table, creating it on first use; nothing is de-duplicated."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        df.select(*target_cols).write.insertInto(name)
    else:
        writer = df.write.format(format).mode("append")
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(name)


def partition_value(time_col: Column | str, grain: str) -> Column:
    """The derived partition column of a time: its UTC date for 'day', first day of the month for 'month'."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    if grain == "day":
        return F.to_date(c)
    if grain in ("month", "year", "hour"):
        return F.date_trunc(grain, c).cast("date" if grain != "hour" else "timestamp")
    raise ValueError(f"unknown grain {grain!r}")


def write_partitioned(
    df: DataFrame,
    path: str,
    time_col: str | None = None,
    grain: str = "day",
    by: list[str] | None = None,
    part_col: str | None = None,
    mode: str = "append",
    format: str = "parquet",
    max_records_per_file: int | None = None,
) -> list[str]:
    """Write partitioned by a derived time column and optional extra columns.

    Rows are brought together by partition value first, which keeps files few;
    a value with many rows is split over several tasks.  Queries must filter the derived
    column for Parquet partition pruning.  Returns the partition columns.
    """
    parts: list[str] = []
    if time_col is not None:
        part_col = part_col or f"{time_col}_{grain}"
        df = df.withColumn(part_col, partition_value(time_col, grain))
        parts.append(part_col)
    parts += list(by or [])
    writer_df = df.hint("rebalance", *parts) if parts else df
    writer = writer_df.write.format(format).mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    return parts


def rewrite_layout(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    max_records_per_file: int = 1_000_000,
    target_files: int | None = None,
    bloom_filter_columns: list[str] | None = None,
) -> None:
    """Compact and cluster a table into fewer, larger sorted files at a new `path`; rows are unchanged.

    Rows are range-partitioned on (partition columns, sort columns), so each
    task writes a contiguous key range, then sorted within each task.
    `maxRecordsPerFile` bounds file size.  Optional Parquet bloom filters
    speed up point lookups on the given columns.
    """
    keys = list(partition_by or []) + list(sort_by or [])
    n = target_files or max(1, df.sparkSession.sparkContext.defaultParallelism)
    laid = df.repartitionByRange(n, *keys) if keys else df.repartition(n)
    if keys:
        laid = laid.sortWithinPartitions(*keys)
    writer = laid.write.option("maxRecordsPerFile", str(max_records_per_file))
    for c in bloom_filter_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class SchemaConflict(ValueError):
    """A batch brings a column whose type differs from the table's."""


def evolve_and_append(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Append a batch to a catalog table, adding the batch's new columns first.

    New columns are added with `ALTER TABLE ... ADD COLUMNS`, so old files are
    not rewritten and old rows read NULL.  A column whose type differs from
    the table's raises `SchemaConflict` before anything is written.
    """
    target = {f.name: f.dataType for f in spark.table(table).schema.fields}
    new_cols = []
    for f in batch.schema.fields:
        if f.name in target:
            if target[f.name] != f.dataType:
                raise SchemaConflict(f"column {f.name}: table has {target[f.name].simpleString()}, batch has {f.dataType.simpleString()}")
        else:
            new_cols.append(f)
    if new_cols:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    order = spark.table(table).columns
    out = batch
    for c in order:
        if c not in batch.columns:
            out = out.withColumn(c, F.lit(None).cast(spark.table(table).schema[c].dataType))
    out.select(*order).write.insertInto(table)
