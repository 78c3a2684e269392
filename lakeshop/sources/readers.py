"""Readers for relational, document, file and lake sources.

Each reader declares its schema, so types never depend on inference and a
changed source type fails at read time.  Readers are lazy; filters and column
selections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshop.session import use_utc
from lakeshop.sources.schemas import SOURCES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one source table stored as Parquet under `data_dir`, with its declared schema.

    `spread` is for tables whose rows are expensive to process (JSON
    payloads): see `spread_small`.  Days and months derived from the times
    are UTC, so the session computes calendar fields in UTC.
    """
    use_utc(spark)
    df = spark.read.schema(SOURCES[name]).parquet(table_path(data_dir, name))
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one file with one row group is read by a single task;
    a round-robin repartition lets every core parse it.  A large table
    already has at least that many splits and is returned untouched, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a relational table, split into parallel range reads on a numeric key.

    With `partition_column`, Spark issues `num_partitions` queries over
    [lower_bound, upper_bound) so no single task pulls the whole table.
    `schema` casts the result to the declared types.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_documents(
    spark: SparkSession,
    schema: StructType,
    format: str = "json",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a document collection with a declared schema.

    `format` is the connector name (for example a document-store connector
    with its `collection` option); offline it is JSON lines.
    """
    reader = spark.read.format(format).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path is not None else reader.load()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema; an empty field reads as NULL."""
    return spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)


def read_json_events(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read a JSON array (or JSON lines) of events with a declared schema.

    Declare `metadata` as a string to keep the nested object as JSON text.
    """
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def since_mark(df: DataFrame, column: str, mark: Any | None, inclusive: bool = True) -> DataFrame:
    """Rows past a high-water mark; all rows when the mark is None.

    The comparison is a literal filter, so it reaches the scan as a pushed
    predicate.  `inclusive` re-reads rows exactly at the mark, which the later
    merge drops; a strict `>` would lose late rows sharing the mark's time.
    """
    if mark is None:
        return df
    value = F.lit(mark)
    return df.where(F.col(column) >= value) if inclusive else df.where(F.col(column) > value)


def past_offsets(feed: DataFrame, marks: dict[int, int]) -> DataFrame:
    """Records past the last loaded offset of their broker partition; all records of a partition without a mark.

    The marks are literals in the filter, so files and row groups of loaded
    records are skipped.
    """
    if not marks:
        return feed
    known = ", ".join(str(p) for p in marks)
    past = [f"(kafka_partition = {p} AND kafka_offset > {o})" for p, o in marks.items()]
    return feed.where(F.expr(" OR ".join([f"kafka_partition NOT IN ({known})", *past])))


def next_mark(df: DataFrame, column: str, mark: Any | None) -> Any | None:
    """The greatest value of `column` in `df`, or the old mark when `df` is empty.

    One global aggregate; only a single value reaches the driver.
    """
    found = df.agg(F.max(column).alias("m")).collect()[0]["m"]
    if found is None:
        return mark
    if mark is None:
        return found
    return max(found, mark)


def stamp_ingestion(df: DataFrame, at: _dt.datetime | Column | None = None) -> DataFrame:
    """Add `ingestion_timestamp`: the run time `at`, or the query's current time."""
    if at is None:
        value = F.current_timestamp()
    elif isinstance(at, Column):
        value = at
    else:
        value = F.lit(at).cast("timestamp")
    return df.withColumn("ingestion_timestamp", value)
