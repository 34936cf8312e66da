"""JSON-lines files under a folder or prefix, read in place as numbered lines."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_root
from cadence.sources.json_lines import parse_json_lines
from cadence.specs import TableSpec

#: JSON files up to so many bytes are read whole, which takes a quarter of the time of reading them by lines.
_SMALL = 1 << 20
#: What opening a file counts for when files are dealt to tasks: about a thousand small ones go to each.
_OPEN_COST = "128k"

_JSON_PATH = re.compile(r"^\$(?:\['([^']+)'\]|\.([A-Za-z_][A-Za-z0-9_]*))$")


def relative_key(path: Column, root: str) -> Column:
    """The part of a file's URL below ``root`` (its object key), without URL escapes."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    base = root.rstrip("/").split("://", 1)[-1].removeprefix("file:")
    return F.regexp_replace(plain, "^.*?" + re.escape(f"{base}/"), "")


def split_lines(files: DataFrame, root: str) -> DataFrame:
    """(source_file, line_no, line) from (path, value) rows holding whole files, as a stream reads small ones."""
    return files.select(
        relative_key(F.col("path"), root).alias("source_file"), F.posexplode(F.split("value", "\n")).alias("pos", "line")
    ).select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def number_lines(text: DataFrame) -> DataFrame:
    """(path, line_no, line) from stored (path, split, at, line) rows.

    ``at`` counts up without gaps within the part of a file that begins at byte
    ``split``, so a line's number is its place there plus the lines of all earlier
    parts.  Only one row per part is grouped and joined.
    """
    parts = text.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines"), F.min("at").alias("first"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("split")) - F.col("lines")
    shifts = parts.select("path", "split", (before - F.col("first") + 1).alias("shift"))
    return text.join(shifts, ["path", "split"]).select("path", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


def _whole_lines(content: Column) -> Column:
    """The lines of a file's bytes, one character per byte, as a text reader finds them: without a byte order mark or a last line break."""
    return F.split(F.regexp_replace(F.decode(content, "ISO-8859-1"), "^\u00ef\u00bb\u00bf|\n\\z", ""), "\n")


def read_lines(spark: SparkSession, root: str, glob: str = "*.json", prefix: str = "") -> DataFrame:
    """(source_file, line_no, line) for every line of every matching file below ``root``.

    With ``prefix``, only files under that folder of ``root`` are read.  Files are
    found recursively; small ones are read whole, many to a task, and large ones are
    split over tasks.  ``source_file`` is the path below ``root``.  The lines are
    written to shared storage once, since a second scan of the files could split
    them elsewhere.
    """
    session = spark.newSession()  # with a setting of its own, so the caller's stays
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST)
    folder = f"{root.rstrip('/')}/{prefix}".rstrip("/")
    reader = lambda: session.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    small = (F.col("_metadata.file_size") <= _SMALL) & F.col("_metadata.file_name").endswith(".json")
    path = F.col("_metadata.file_path").alias("path")
    whole = (
        reader().format("binaryFile").load(folder).where(small & (F.col("_metadata.file_size") > 0))
        .select(path, F.lit(0).cast("long").alias("split"), F.posexplode(_whole_lines(F.col("content"))).alias("at", "line"))
        .select("path", "split", F.col("at").cast("long").alias("at"), F.encode("line", "ISO-8859-1").cast("string").alias("line"))
    )
    large = (
        reader().option("lineSep", "\n").text(folder).where(~small)
        .select(path, F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    )
    stored = f"{checkpoint_root(spark)}/lines-{uuid4()}"
    whole.union(large).write.parquet(stored)
    numbered = number_lines(spark.read.parquet(stored))
    return numbered.select(relative_key(F.col("path"), root).alias("source_file"), "line_no", "line")


def read_json_paths(spark: SparkSession, path: str) -> list[str]:
    """The JSON paths listed in a path-mapping file: ``{"jsonpaths": ["$['artist']", ...]}``."""
    return json.loads(spark.read.option("wholetext", "true").text(path).first()[0])["jsonpaths"]


def with_json_paths(spec: TableSpec, paths: list[str]) -> TableSpec:
    """The spec with its n-th column fed by the n-th JSON path (``$['key']`` or ``$.key``).

    This is the by-position mapping of a JSONPaths file: the path list must have
    one entry per column.
    """
    if len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name}: {len(paths)} paths for {len(spec.columns)} columns")
    cols = []
    for col, path in zip(spec.columns, paths):
        m = _JSON_PATH.match(path.strip())
        if not m:
            raise ValueError(f"unsupported JSON path {path!r}")
        cols.append(replace(col, source_key=m.group(1) or m.group(2)))
    return replace(spec, columns=tuple(cols))


def load_json_files(
    spark: SparkSession, root: str, spec: TableSpec, paths: list[str] | None = None, glob: str = "*.json"
) -> DataFrame:
    """Parse every JSON-lines file under ``root`` into ``spec``'s typed columns with reject reasons.

    Keys match column names, or, with ``paths``, the n-th JSON path fills the
    n-th column.  See :func:`cadence.sources.json_lines.parse_json_lines`.
    """
    target = with_json_paths(spec, paths) if paths else spec
    return parse_json_lines(read_lines(spark, root, glob), target)
