"""Key generation and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def surrogate_key(
    df: DataFrame,
    id_col: str,
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Append ``id_col`` numbering the rows ``start .. start + n - 1`` with no gaps.

    Rows are spread over ``buckets`` hash buckets of their full value, numbered
    within their bucket (ordered by every column, so a re-run gives the same
    ids), and shifted by the row count of all earlier buckets.  Every bucket is
    one task of similar size, so there is no single-task global window, and the
    offsets table has exactly ``buckets`` rows, which bounds its broadcast.
    ``start`` may be a literal or a scalar column expression (e.g. the current
    maximum plus one, for appends).
    """
    cols = df.columns
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_bucket", F.coalesce(F.pmod(F.xxhash64(*cols), F.lit(n)), F.lit(0).cast("bigint")))
    order = [F.col(c).asc_nulls_first() for c in cols]
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        (start_col - 1 + F.col("_offset") + F.col("_rn")).cast("bigint").alias(id_col), *cols
    )


def fill_nulls(df: DataFrame, value: str = "", cols: list[str] | None = None) -> DataFrame:
    """Every listed column as text with NULL replaced by ``value``, whatever its type.

    ``na.fill`` only touches columns of the fill value's type; this covers all.
    """
    cols = cols or df.columns
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(value)).alias(c) for c in cols])


def composite_key(cols: list[str], sep: str = "-") -> Column:
    """Values joined by ``sep`` with NULL as empty text (``concat_ws`` would skip them).

    Two different rows can give the same key (``a-b``,``c`` vs ``a``,``b-c``), so
    use it for display and group on the columns themselves.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
