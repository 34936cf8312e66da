"""Group linked items: connected components, and verified links among items that share a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Labels move along links and then jump to their own label, so the rounds grow
    with the logarithm of the longest chain.  Every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where(F.col("a") != F.col("b")).select("a", "b")
    both = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        targets = moved.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = (
            moved.join(targets, "component", "left")
            .select("id", "old", F.least("component", F.coalesce("further", "component")).alias("component"))
            .checkpoint()
        )
        labels = moved.select("id", "component")
        if moved.where(F.col("component") != F.col("old")).isEmpty():
            return labels


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _reaches(common: np.ndarray | int, x: int, y: np.ndarray | int, similarity: float) -> np.ndarray | bool:
    return common >= similarity * (x + y - common) - 1e-9


def similar_pairs(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of items (id, elements) whose Jaccard similarity reaches ``similarity``.

    ``elements`` holds sorted, distinct 64-bit numbers.
    """
    left = items.select(F.col("id").alias("a"), F.col("elements").alias("x"))
    right = items.select(F.col("id").alias("b"), F.col("elements").alias("y"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(_numbers(batch.column("x")), _numbers(batch.column("y")), strict=True):
                both = np.sort(np.concatenate([x, y])) if _reaches(min(len(x), len(y)), len(x), len(y), similarity) else x[:0]
                good.append(len(both) > 0 and bool(_reaches(int((both[1:] == both[:-1]).sum()), len(x), len(y), similarity)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def similar_in_blocks(asking: DataFrame, members: DataFrame, items: DataFrame, similarity: float, block: int = 512) -> DataFrame:
    """Links (a, b) from each item in ``asking`` to ``members`` of its bucket in other components.

    Both have (bucket, id, component).  They meet as blocks, and two blocks return
    only links that connect components not yet connected between them, so neither
    rows nor tasks grow with the pairs.
    """

    def blocks(df: DataFrame, name: str) -> DataFrame:
        cuts = df.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block).alias("cuts"))
        part = F.pmod(F.xxhash64("id", F.lit(name)), F.col("cuts")).alias("part")
        return df.join(cuts, "bucket").join(items, "id").groupBy("bucket", part).agg(F.collect_list(F.struct("id", "component", "elements")).alias(name)).drop("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for xs, ys in zip(batch.column("xs"), batch.column("ys"), strict=True):
                xs, ys = xs.values, ys.values
                ids, groups = (ys.field(f).to_numpy() for f in ("id", "component"))
                theirs = _numbers(ys.field("elements"))
                sizes = np.array([len(y) for y in theirs])
                everything, starts = np.concatenate(theirs), np.cumsum(sizes) - sizes
                links, root = [], {}

                def top(group: int) -> int:
                    while group in root:
                        group = root[group]
                    return group

                for own, group, x in zip(xs.field("id").to_pylist(), xs.field("component").to_pylist(), _numbers(xs.field("elements")), strict=True):
                    at = np.minimum(np.searchsorted(x, everything), len(x) - 1)
                    common = np.add.reduceat(x[at] == everything, starts, dtype=np.int64)
                    hits = np.flatnonzero(_reaches(common, len(x), sizes, similarity) & (groups != group))
                    for other, first in zip(*(part.tolist() for part in np.unique(groups[hits], return_index=True)), strict=True):
                        mine, theirs_ = top(group), top(other)
                        if mine != theirs_:
                            root[max(mine, theirs_)] = min(mine, theirs_)
                            links.append((own, int(ids[hits[first]])))
                a, b = zip(*links, strict=True) if links else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return blocks(asking, "xs").join(blocks(members, "ys"), "bucket").select("xs", "ys").mapInArrow(compare, "a long, b long")


def linked_components(buckets: DataFrame, fetch: Callable[[DataFrame], DataFrame], similarity: float, small: int = 16) -> DataFrame:
    """Components (id, component) of items that share a bucket and are similar enough.

    ``buckets`` has (bucket, id, source).  ``fetch`` gets the distinct (id,
    source) of items that share a bucket and returns their non-empty (id,
    elements).  Buckets of up to ``small`` items are compared pair by pair.  In a
    larger one, all items are compared with its first and last, and those that
    are then still apart from the first with the whole bucket, in blocks.  So no
    link between components is lost, while a bucket of many alike costs little
    more than one comparison for each.
    """
    ensure_checkpoint_dir(buckets.sparkSession)
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first"), F.max("id").alias("last"))
    shared = buckets.join(sizes.where(F.col("first") < F.col("last")), "bucket").dropDuplicates(["bucket", "id"]).checkpoint()
    items = fetch(shared.groupBy("id").agg(F.min("source").alias("source"))).checkpoint()

    few, many = shared.where(F.col("size") <= small), shared.where(F.col("size") > small)
    pairs = few.select("bucket", F.col("id").alias("a")).join(few.select("bucket", F.col("id").alias("b")), "bucket").select("a", "b")
    ends = many.select(F.col("first").alias("a"), F.col("id").alias("b")).union(many.select(F.col("id").alias("a"), F.col("last").alias("b")))
    links = similar_pairs(pairs.union(ends).where(F.col("a") < F.col("b")).distinct(), items, similarity).checkpoint()
    found = components(links)
    if many.isEmpty():
        return found

    labelled = many.join(found, "id", "left").select("bucket", "id", "first", F.coalesce("component", "id").alias("component"))
    heads = labelled.where(F.col("id") == F.col("first")).select("bucket", F.col("component").alias("head"))
    labelled = labelled.join(heads, "bucket").select("bucket", "id", "component", "head").checkpoint()
    apart = labelled.where(F.col("component") != F.col("head")).drop("head")
    more = similar_in_blocks(apart, labelled.drop("head"), items, similarity).checkpoint()
    return found if more.isEmpty() else components(links.union(more))
