"""Session-level locations used by jobs that write or checkpoint."""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when that is unset does it fall back to a folder under the session's
    warehouse, which is shared storage on a cluster.  The path is stable across
    restarts, so streaming queries can resume from it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the context's folder if it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Stable checkpoint location of a named streaming query."""
    return f"{checkpoint_root(spark)}/streams/{name}"
