"""Object-store manifests: which data files a load reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_PREFIXES = ("log_data/", "song_data/")


def list_source_files(
    store_objects: DataFrame, prefixes: tuple[str, ...] = DATA_PREFIXES, suffix: str = ".json"
) -> DataFrame:
    """(object_key, size_bytes) of objects under ``prefixes`` ending in ``suffix``.

    Case-sensitive; folder markers, ``.crc``, ``_SUCCESS`` and notes are left out
    and empty files are kept.
    """
    under = None
    for p in prefixes:
        cond = F.col("object_key").startswith(p)
        under = cond if under is None else under | cond
    return store_objects.where(under & F.col("object_key").endswith(suffix)).select("object_key", "size_bytes")


def list_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """(path, length) of every file under ``root`` matching ``glob``, searched recursively.

    The binary-file source lists and filters files in parallel; the content
    column is never selected, so no file is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length")
    )


def read_json_lines(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every JSON-lines file under ``root`` with an inferred schema, as one scan."""
    return (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).json(root)
    )
