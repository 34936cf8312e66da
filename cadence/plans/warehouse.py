"""Catalog tables of the warehouse: create, drop, write clustered, read.

Tables are Parquet datasource tables in one database of the session catalog.
Every write lands in a fresh snapshot folder and the catalog entry is then
pointed at it, so a re-run replaces a table instead of appending to it and
readers of the previous snapshot are never disturbed.  Older snapshots stay until
``remove_replaced`` deletes those of the same run.
A table with a distribution key is bucketed on it and sorted within buckets by
its sort keys, so joins on equal bucket counts (songplays and songs on
``song_id``) need no exchange and sort keys give Parquet min/max skipping.
"""

from __future__ import annotations

import hashlib
import operator
import re
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from cadence.session import warehouse_dir
from cadence.specs import CREATE_ORDER, DROP_ORDER, TableSpec

DEFAULT_DATABASE = "listening"


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        buckets: int | None = None,
        root: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = (root or f"{warehouse_dir(spark)}/{database}_snapshots").rstrip("/")
        self._written: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_source(cls, spark: SparkSession, root: str, buckets: int | None = None, purpose: str = "") -> "Warehouse":
        """The warehouse fed from one input folder: its own database, named after the folder.

        Keeping one database per source keeps merges and appends from one
        source out of another's tables.  Jobs whose tables have another layout or
        content than usual name their ``purpose`` and so get a database of their own.
        """
        tail = re.sub(r"[^a-z0-9]+", "_", root.rstrip("/").rsplit("/", 1)[-1].lower()).strip("_")
        digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:8]
        return cls(spark, "_".join(filter(None, (DEFAULT_DATABASE, tail, digest, purpose))), buckets=buckets)

    def location(self, table: str) -> str:
        """The folder of the table's current snapshot."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def read_snapshot(self, table: str) -> DataFrame:
        """The current snapshot read by path: safe to read while writing the table's next snapshot."""
        return self.spark.read.schema(self.table(table).schema).parquet(self.location(table))

    def snapshot_path(self, table: str) -> str:
        """A new, unused folder for the next version of ``table``."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def drop(self, specs: Iterable[TableSpec] = DROP_ORDER) -> None:
        for spec in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def forget(self, table: str) -> None:
        """Drop a table's catalog entry; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def _replace(self, writer: DataFrameWriter, table: str, accept: Callable[[], bool] = lambda: True) -> bool:
        """Write a new snapshot under a name of its own, then let ``table`` mean it if ``accept`` says so.

        A failed write leaves the earlier table as it was; so does a refused one,
        whose files are removed again.
        """
        fresh, folder = f"{table}__next", self.snapshot_path(table)
        self.forget(fresh)
        writer.option("path", folder).saveAsTable(self.name(fresh))
        accepted = accept()
        if accepted:
            self.forget(table)
            self.spark.sql(f"ALTER TABLE {self.name(fresh)} RENAME TO {self.name(table)}")
            self._written.setdefault(table, []).append(folder)
        else:
            self.forget(fresh)
            self._remove(folder)
        return accepted

    def _remove(self, folder: str) -> None:
        """Delete a snapshot folder that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def remove_replaced(self, table: str) -> None:
        """Delete the snapshots of ``table`` that this object wrote and later replaced; no other files are touched."""
        *replaced, current = self._written.get(table, [None])
        for folder in replaced:
            self._remove(folder)
        self._written[table] = [current] if current else []

    def other_snapshots(self, table: str) -> list[str]:
        """Snapshot folders of ``table`` that are not its current one, such as those of earlier runs."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        current = self.location(table).rstrip("/").rsplit("/", 1)[-1] if self.exists(table) else None
        return sorted(f"{self.root}/{table}/{name}" for name in found if name != current)

    def loads(self, table: str) -> set[str]:
        """The loads that a table written by :meth:`add_load` holds."""
        if not self.exists(table):
            return set()
        return {r.partition.removeprefix("load=") for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}

    def add_load(self, df: DataFrame, table: str, load: str) -> None:
        """Append ``df`` to a table that is kept as one partition per load.

        The rows are written to a folder of their own, which the catalog then adds
        in one step: readers see all rows of a load or none, and a stopped load
        leaves the table as it was.
        """
        if not self.exists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({columns}, `load` STRING) USING parquet "
                f"PARTITIONED BY (`load`) LOCATION '{self.snapshot_path(table)}'"
            )
        folder = self.snapshot_path(table)
        df.write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD PARTITION (`load` = '{load}') LOCATION '{folder}'")

    def drop_load(self, table: str, load: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (`load` = '{load}')")

    def _layout(self, spec: TableSpec) -> str:
        if not spec.distribution_key:
            return ""
        sort = f" SORTED BY ({', '.join(f'`{k}`' for k in spec.sort_keys)})" if spec.sort_keys else ""
        return f" CLUSTERED BY (`{spec.distribution_key}`){sort} INTO {self.buckets} BUCKETS"

    def create(self, specs: Iterable[TableSpec] = CREATE_ORDER) -> None:
        """Create empty typed tables if missing; running it again changes nothing."""
        for spec in specs:
            if self.exists(spec.name):
                continue
            self.spark.sql(
                f"CREATE TABLE {self.name(spec.name)} ({spec.ddl_columns()}) "
                f"USING parquet{self._layout(spec)} LOCATION '{self.snapshot_path(spec.name)}'"
            )

    def reset(self, specs: Iterable[TableSpec] = CREATE_ORDER) -> None:
        specs = list(specs)
        self.drop([s for s in DROP_ORDER if s in specs] + [s for s in specs if s not in DROP_ORDER])
        self.create(specs)

    def conform(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Columns of the spec, in order and declared types; strings are never cut."""
        return df.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns])

    def _clustered(self, df: DataFrame, spec: TableSpec) -> DataFrameWriter:
        writer = df.write.format("parquet")
        if spec.distribution_key:
            writer = writer.bucketBy(self.buckets, spec.distribution_key)
            if spec.sort_keys:
                writer = writer.sortBy(*spec.sort_keys)
        return writer

    def write_if_clean(self, df: DataFrame, spec: TableSpec) -> dict[str, int]:
        """Store ``df`` as the spec's table only if no row breaks a declared NOT NULL column or text width.

        Rows are checked while they are written, and the table is replaced only
        after that.  Returns ``row_count``, ``bad_rows`` and, per column, its faults.
        """
        out = self.conform(df, spec)
        if spec.distribution_key:
            out = out.hint("rebalance", spec.distribution_key)
        faults = {c.name: F.lit(False) for c in spec.columns if c.not_null or c.width}
        for name in spec.not_null_columns:
            faults[name] |= F.col(name).isNull()
        for name, width in spec.widths.items():
            faults[name] |= F.coalesce(F.char_length(name) > width, F.lit(False))
        counts = Observation()
        any_fault = reduce(operator.or_, faults.values(), F.lit(False))
        # In the writing stage itself, where a repeated task is counted once.
        out = out.observe(
            counts, F.count(F.lit(1)).alias("row_count"), F.count_if(any_fault).alias("bad_rows"), *[F.count_if(f).alias(c) for c, f in faults.items()]
        )
        self._replace(self._clustered(out, spec), spec.name, lambda: counts.get["bad_rows"] == 0)
        return counts.get

    def write(self, df: DataFrame, spec: TableSpec, mode: str = "overwrite") -> DataFrame:
        """Store ``df`` as the spec's table, clustered by its distribution key.

        Rows are rebalanced on the distribution key first: adaptive execution
        splits a key that holds a large share of the rows over several writers
        (several files in its bucket) instead of one task writing it all.
        Overwrite writes a new snapshot and repoints the table, so a re-run
        never appends twice; append adds files to the current snapshot.
        """
        out = self.conform(df, spec)
        writer_df = out.hint("rebalance", spec.distribution_key) if spec.distribution_key else out
        if mode == "append" and self.exists(spec.name):
            writer_df.write.insertInto(self.name(spec.name))
        else:
            self._replace(self._clustered(writer_df, spec), spec.name)
        return self.table(spec.name)

    def write_plain(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        """Store a table with no declared layout (quarantine, manifests, histories)."""
        if mode == "append" and self.exists(name):
            df.write.insertInto(self.name(name))
        else:
            self._replace(df.write.format("parquet"), name)
        return self.table(name)
