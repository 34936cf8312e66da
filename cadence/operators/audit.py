"""Constraint audits driven by table specs.

Spark's Parquet tables keep NOT NULL, width and key declarations as
documentation only, so each audit is a query that returns the violations;
rows are reported, never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.specs import TableSpec


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, violations) for each declared NOT NULL column, zeros included."""
    cols = spec.not_null_columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(spec.name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("bigint").alias("violations"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def check_widths(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """(table_name, column_name, width, violations, max_chars); code points, nothing trimmed."""
    cols = list(widths)
    agg = df.agg(
        *[F.count_if(F.char_length(c) > widths[c]).alias(f"_v{i}") for i, c in enumerate(cols)],
        *[F.max(F.char_length(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.lit(widths[c]).cast("int").alias("width"),
                        F.col(f"_v{i}").cast("bigint").alias("violations"),
                        F.col(f"_m{i}").cast("int").alias("max_chars"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def key_text(df: DataFrame, key: str) -> Column:
    """A key value as text: integers in decimal, timestamps with milliseconds."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(F.col(key), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.col(key).cast("string")


def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_value, n) for each non-NULL key value held by two or more rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table_name).alias("table_name"), key_text(df, key).alias("key_value"), "n")
    )


def check_foreign_keys(fact: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(column_name, orphans, null_values) for each foreign key column of ``fact``.

    The fact is first grouped on the key column (one row per value with its
    count), so the anti-join runs between two key-sized tables and a hot value
    is one row rather than a skewed join key.
    """
    parts = []
    for col, (dim, dim_col) in references.items():
        per_value = fact.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        keys = dim.select(F.col(dim_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        flagged = per_value.join(keys, per_value[col] == keys["_ref"], "left")
        parts.append(
            flagged.agg(
                F.coalesce(F.sum(F.when(F.col(col).isNotNull() & F.col("_ref").isNull(), F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("orphans"),
                F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_values"),
            ).select(F.lit(col).alias("column_name"), "orphans", "null_values")
        )
    return union_all(parts)
