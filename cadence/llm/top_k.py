"""Exact top-k search by inner product with the threshold algorithm over sorted lists.

Candidates lie in blocks of bounded size.  In a block, every dimension has its
list of candidates sorted by component.  A query reads all lists from their best
end; what it meets is scored in full, and it stops once the best score that an
unseen candidate could still reach cannot beat the kth result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LARGEST = 2**53  # up to here, sums of whole doubles are exact
_LONG = 2**63  # scores are 64-bit numbers


def usable(vector: Column) -> Column:
    """True if the vector is neither null nor empty and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _scores(items: np.ndarray, query: np.ndarray) -> np.ndarray:
    products = items @ query
    return np.clip(products, -_LONG, _LONG - 1) if products.dtype == object else products


def threshold_search(items: np.ndarray, order: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> np.ndarray:
    """Indexes of the k best rows of ``items`` (ties: smaller id), without rows whose id is ``own``.

    ``order[:, d]`` lists the rows by ascending component d.
    """
    n = len(items)
    used = np.flatnonzero(query)
    seen = ids == own
    found, scores = np.flatnonzero(seen)[:0], np.zeros(0, items.dtype)
    depth, step = 0, max(8, k)
    # Rows in the order in which each list is read: from its largest product down.
    lists = np.where(query[used] > 0, order[::-1, used], order[:, used])
    while not seen.all():
        upto = min(n, depth + step) if len(used) else n
        met = np.unique(lists[depth:upto]) if len(used) else np.arange(n)
        met = met[~seen[met]]
        seen[met] = True
        found = np.concatenate([found, met])
        scores = np.concatenate([scores, _scores(items[met], query)])
        if len(found) > k:
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
        if upto == n:
            break
        bound = (items[lists[upto - 1], used] * query[used]).sum()
        if len(found) >= k and scores.min() > bound:
            break
        depth, step = upto, step * 2
    return found[np.lexsort((ids[found], -scores))[:k]]


def top_k(queries: DataFrame, items: DataFrame, k: int = 10, block: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best items by integer inner product.

    Both tables have ``vec_id`` and ``values`` (array of long).  Ties go to the
    smaller vec_id; an item with the query's own id is left out.  Only vectors of
    equal length are compared; null and empty ones and null ids take no part, and
    repeated rows count once.  Scores beyond 64 bits count as the largest or smallest
    number of 64 bits.  Other columns are ignored.

    Items are dealt into blocks of about ``block``, queries into groups of 256,
    and every group meets every block once; k rows per query leave a block.
    """
    keep = lambda df: df.where(F.col("vec_id").isNotNull() & (F.size("values") > 0)).select("vec_id", "values", F.size("values").alias("dims"))
    items, queries = keep(items), keep(queries)
    sizes = items.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    pack = F.collect_set(F.struct("vec_id", "values"))
    deal = lambda into, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), into).cast("int")
    blocks = (
        items.join(sizes, "dims").groupBy("dims", deal(F.col("blocks"), "item").alias("block")).agg(pack.alias("items"))
    )
    groups = queries.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / 256).cast("int").alias("groups"))
    asked = (
        queries.join(groups, "dims").groupBy("dims", deal(F.col("groups"), "query").alias("group")).agg(pack.alias("queries"))
        .join(sizes, "dims")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def unpack(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.field("vec_id").to_numpy(zero_copy_only=False)
        return ids, rows.field("values").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asks, query = unpack(batch.column("queries")[i].values)
                ids, matrix = unpack(batch.column("items")[i].values)
                largest = float(np.abs(matrix).max(initial=0)) * float(np.abs(query).max(initial=0)) * matrix.shape[1]
                exact = np.float64 if largest < _LARGEST else object
                matrix, query = matrix.astype(exact), query.astype(exact)
                order = np.argsort(matrix, axis=0, kind="stable")
                out = []
                for own, vector in zip(asks, query, strict=True):
                    best = threshold_search(matrix, order, ids, vector, own, k)
                    out += [(own, ids[j], int(score)) for j, score in zip(best, _scores(matrix[best], vector), strict=True)]
                columns = list(zip(*out, strict=True)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = asked.join(blocks, ["dims", "block"]).select("queries", "items").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
