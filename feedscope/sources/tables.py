"""Reading the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Per-row work on payloads (JSON parsing, regular expressions, Arrow UDFs)
    runs in the scan's tasks; a table stored as one unsplittable file would
    otherwise be parsed by a single task. Large inputs already have at least
    as many splits as cores and are left as they are (no extra shuffle).
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``read_table`` followed by ``spread``: for tables whose rows carry heavy per-row work."""
    return spread(read_table(spark, tables_dir, name))
