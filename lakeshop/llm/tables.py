"""Shared steps of the corpus operators: reading tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshop.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, read from `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from stored files: nothing is computed twice, and a
    lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
