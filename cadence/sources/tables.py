"""Input tables stored as Parquet under one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """``<root>/<name>.parquet``; filters and projections reach the scan.

    A Parquet row group is the smallest unit a scan can split, so a small table
    written as one row group is read by a single task.  With ``spread``, such a
    scan (fewer splits than the cluster has cores) is fanned out round-robin
    over all cores before any per-row work; a large table already has more
    splits than cores and is left as it is.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
    return df
