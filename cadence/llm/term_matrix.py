"""The document-term matrix of a corpus, as shards of compressed sparse rows.

Each task splits its texts into words and numbers the words of a shard as they
come.  Only the distinct words of each shard are then shuffled, to get numbers that
hold for the whole corpus, and every shard takes these over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_root

_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def segments(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Parts of a text of about ``size`` bytes, cut between words."""
    start = 0
    while len(text) - start > size and (space := _SPACE.search(text, start + size)):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def pack(terms: np.ndarray, counts: np.ndarray) -> bytes:
    """Terms, as steps from one to the next, and counts: compressed, with bytes of equal weight together."""
    numbers = np.concatenate([np.diff(terms, prepend=0), counts]).astype("<i4")
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, cells: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, 8 * cells, "zstd"), np.uint8).reshape(4, -1)
    steps, counts = np.ascontiguousarray(planes.T).view("<i4").reshape(2, -1)
    return np.cumsum(steps, dtype=np.int64), counts


class Shard:
    """Texts as rows of word counts, and what else is known of each of them."""

    def __init__(self) -> None:
        self.numbers, self.words, self.sizes, self.about = Numbers(), [], [], []

    def add(self, text: bytes) -> int:
        size = 0
        for part in segments(text):
            found = part.split()  # at the same characters as the pattern above
            self.words.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
            size += len(found)
        self.sizes.append(size)
        return size

    def columns(self) -> tuple[pa.Array, ...]:
        """(rows, bounds, cells, words) of the whole shard, each as one value."""
        width = max(1, len(self.numbers))
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        cells, counts = np.unique(owner * width + np.concatenate(self.words), return_counts=True)
        bounds = np.searchsorted(cells, np.arange(len(self.sizes) + 1) * width)
        lists = pa.concat_arrays(self.about), pa.array(bounds.astype(np.int32)), pa.array(list(self.numbers), pa.string())
        rows, bounds, words = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)
        return rows, bounds, pa.array([pack(cells % width, counts)]), words


def document_term_matrix(docs: DataFrame, text: str = "text", most_words: int = 2_000_000) -> DataFrame:
    """Shards (rows, bounds, terms, counts) of the word counts of ``text``, with corpus-wide term numbers.

    Row i of a shard holds ``counts[j]`` times the word ``terms[j]`` for each j in
    ``bounds[i]:bounds[i + 1]``.  ``rows[i]`` has the other columns of the document.
    Words are what stands between spaces, tabs and line ends, compared exactly; a
    null text has none.  A shard ends with the document that brings it to
    ``most_words``.  Repeated rows are rows of their own.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c != text]
    about = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    given = docs.select(about.alias("row"), F.col(text).alias("text"))
    row = given.schema["row"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        names = ["shard", "rows", "bounds", "cells", "words"]
        shard, held = Shard(), 0
        for batch in batches:
            start = 0
            for i, value in enumerate(batch.column(1)):
                held += shard.add(value.as_buffer().to_pybytes() if value.is_valid else b"")
                if held >= most_words or i + 1 == batch.num_rows:
                    shard.about.append(batch.column(0).slice(start, i + 1 - start))
                    start = i + 1
                if held >= most_words:
                    yield pa.RecordBatch.from_arrays([pa.array([number]), *shard.columns()], names)
                    shard, held, number = Shard(), 0, number + 1
        if shard.sizes:
            yield pa.RecordBatch.from_arrays([pa.array([number]), *shard.columns()], names)

    # Numbers within a shard must not change between the two uses, so shards are written down.
    folder = f"{checkpoint_root(spark)}/terms-{uuid4()}"
    given.mapInArrow(build, f"shard long, rows array<{row}>, bounds array<int>, cells binary, words array<string>").write.parquet(folder)
    shards = spark.read.parquet(folder)

    # Every bucket numbers its own words; as many numbers lie between them as there are buckets.
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = shards.select("shard", F.posexplode("words").alias("code", "word"))
    words = words.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
    nth = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word")).cast("long") - 1
    numbered = words.select("shard", "code", (nth * buckets + F.col("bucket")).alias("term"))

    def take_over(local: pa.Table, numbers: pa.Table) -> pa.Table:
        codes, terms = (numbers.column(c).to_numpy() for c in ("code", "term"))
        known = np.zeros(len(codes), np.int64)
        known[codes] = terms
        terms, counts = unpack(local.column("cells")[0].as_py(), local.column("bounds")[0][-1].as_py())
        lists = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (known[terms], counts))
        return pa.table([local.column("rows"), local.column("bounds"), *lists], ["rows", "bounds", "terms", "counts"])

    return (
        shards.drop("words").groupBy("shard").cogroup(numbered.groupBy("shard"))
        .applyInArrow(take_over, f"rows array<{row}>, bounds array<int>, terms array<long>, counts array<int>")
    )


def row_totals(matrix: DataFrame) -> DataFrame:
    """One row per document: its other columns, its words (sum of its row) and its distinct words (entries of its row)."""
    given = matrix.select("rows", "bounds", "counts")
    row = given.schema["rows"].dataType.elementType.simpleString()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, bounds, counts in zip(*batch.columns, strict=True):
                bounds = bounds.values.to_numpy()
                sums = np.append(0, np.cumsum(counts.values.to_numpy(), dtype=np.int64))[bounds]
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(np.diff(sums)), pa.array(np.diff(bounds).astype(np.int64))], ["row", "words", "distinct"])

    return given.mapInArrow(total, f"row {row}, words long, distinct long").select("row.*", "words", "distinct")
