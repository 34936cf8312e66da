"""Near-duplicate documents by DartMinHash signatures, banded joining and an exact check.

A document is the multiset of its five-word shingles.  Hashed darts are thrown
into the region of each shingle, as wide as its count; per signature coordinate
the earliest dart stays.  Two signatures agree in a coordinate with a chance
equal to the weighted Jaccard similarity of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.linking import linked_components
from cadence.llm.words import Words, mix, shingles, slices
from cadence.session import ensure_checkpoint_dir

SIMILARITY = 0.8
#: At a similarity of 0.8, 24 bands of 6 coordinates join 99.9 % of pairs; at 0.3, 2 %.
BANDS, ROWS = 24, 6
_ELEMENT_BITS = 44


def counted(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(element, count, owner) of the distinct elements of each group, in order of owner and element."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    shift = np.uint64(_ELEMENT_BITS)
    keys = np.sort((owner << shift) | (elements >> np.uint64(64 - _ELEMENT_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return keys & ((np.uint64(1) << shift) - np.uint64(1)), counts, (keys >> shift).astype(np.int64)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((mix(x) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def dart_signatures(elements: np.ndarray, counts: np.ndarray, owner: np.ndarray, documents: int, size: int) -> np.ndarray:
    """Per document, the rank of the earliest dart in each of ``size`` coordinates (inf without elements).

    The strip of weights [2^v - 1, 2^(v+1) - 1) of an element receives darts at a
    rate equal to its width.  Darts beyond the element's weight miss.  Darts are
    thrown up to a rank at which nearly every coordinate has one, and further for
    documents where one is still empty.
    """
    signature = np.full(documents * size, np.inf)
    total = np.bincount(owner, counts, documents)
    strips = np.frexp(counts.astype(np.float64))[1]  # floor(log2(count)) + 1
    of = np.repeat(np.arange(len(elements)), strips)
    level = np.arange(len(of)) - np.repeat(np.cumsum(strips) - strips, strips)
    width, low = np.exp2(level), np.exp2(level) - 1
    seed = mix(elements[of] * np.uint64(64) + level.astype(np.uint64))
    doc, weight = owner[of], counts[of]
    with np.errstate(divide="ignore"):
        reach = size * (log(size) + 3) / total
    rank = np.zeros(len(of))
    thrown, alive = np.zeros(1, np.uint64), np.arange(len(of))
    while len(alive):
        # Each strip throws its next dart; strips whose dart is beyond reach rest.
        waiting = alive
        while len(waiting):
            dart = mix(seed[waiting] + (thrown + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            later = rank[waiting] - np.log(_uniform(dart)) / width[waiting]
            near = later < reach[doc[waiting]]
            waiting, dart, later = waiting[near], dart[near], later[near]
            rank[waiting] = later
            hits = low[waiting] + _uniform(dart ^ np.uint64(0x5851F42D4C957F2D)) * width[waiting] <= weight[waiting]
            slot = doc[waiting[hits]] * size + (mix(dart[hits] + np.uint64(77)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(signature, slot, later[hits])
            thrown += np.uint64(1)
        short = np.isinf(signature.reshape(-1, size)).any(1) & (total > 0)
        if not short.any():
            break
        # Start those documents anew with twice the reach; the same darts fall again.
        reach = np.where(short, reach * 2, 0)
        alive = np.flatnonzero(short[doc])
        rank[alive], thrown[:] = 0, 0
    return signature.reshape(-1, size)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per document and band."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, rows)
    keys = np.zeros((len(signature), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for r in range(rows):
        keys = mix(keys ^ parts[:, :, r]) + np.uint64(r)
    return keys.view(np.int64)


def document_elements(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(texts)
    return counted(*shingles(words.hashes, words.bounds))


def sketch(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, print, bands): a fingerprint of each document's shingles and its band keys, from (id, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts):
                elements, counts, owner = document_elements(texts[a:b])
                total = np.zeros(b - a, np.uint64)
                np.add.at(total, owner, mix(elements * np.uint64(3) + counts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                keys = band_keys(dart_signatures(elements, counts, owner, b - a, bands * rows), bands, rows)
                empty = np.bincount(owner, minlength=b - a) == 0
                lists = pa.ListArray.from_arrays(np.arange(0, (b - a + 1) * bands, bands, dtype=np.int32), pa.array(keys.reshape(-1)))
                prints = pa.array(total.view(np.int64), mask=empty)
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), prints, lists], ["id", "print", "bands"])

    return docs.mapInArrow(work, "id long, print long, bands array<long>")


def pack_elements(elements: np.ndarray, counts: np.ndarray, owner: np.ndarray, documents: int) -> list[bytes]:
    """Per document, its elements with every repeat numbered, as sorted 64-bit numbers."""
    of = np.repeat(np.arange(len(elements)), counts)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    numbered = np.where(nth > 0, mix(elements[of] + mix(nth.astype(np.uint64))), elements[of])
    parts = np.split(numbered, np.searchsorted(owner[of], np.arange(1, documents)))
    return [np.sort(part).tobytes() for part in parts]


def with_elements(docs: DataFrame) -> DataFrame:
    """(id, elements) from (id, text): the packed elements of each document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                packed = pack_elements(*document_elements(texts[a:b]), b - a)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(packed, pa.binary())], ["id", "elements"])

    return docs.mapInArrow(work, "id long, elements binary")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, class_id, kept) per row of ``docs`` with an id.

    Documents are linked if the weighted Jaccard similarity of their five-word
    shingles reaches ``similarity``, and the classes are the components; class_id
    is the smallest id and the document that has it is kept.  Documents with the
    same words are one document up to the last step, so thousands of copies cost
    one.  Texts without words are linked if they are equal.  A null text stands
    alone.  Rows that repeat an id share a class; rows without one are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = sketch(texts, bands, rows).checkpoint()
    wordless = (
        texts.join(sketched.where(F.col("print").isNull()).select("id").distinct(), "id", "left_semi")
        .where(F.col("text").isNotNull() & ~F.col("text").rlike(r"\w"))
        .select("id", F.sha2("text", 256).alias("same"))
    )
    same = sketched.where(F.col("print").isNotNull()).select("id", F.col("print").cast("string").alias("same")).union(wordless)
    leaders = same.groupBy("same").agg(F.min("id").alias("leader"))
    members = same.join(leaders, "same").select("id", "leader").checkpoint()

    alone = members.where(F.col("id") == F.col("leader")).select("id").distinct()
    buckets = (
        sketched.where(F.col("print").isNotNull())
        .join(alone, "id", "left_semi")
        .select("id", F.col("id").alias("source"), F.explode("bands").alias("bucket"))
    )

    def fetch(asked: DataFrame) -> DataFrame:
        return with_elements(texts.join(asked, "id", "left_semi").dropDuplicates(["id"]))

    groups = linked_components(buckets, fetch, similarity)
    links = members.select(F.col("leader").alias("id"), F.col("id").alias("member"))
    classed = links.join(groups, "id", "left").groupBy(F.col("member").alias("id")).agg(F.min(F.coalesce("component", "id")).alias("class_id"))
    return (
        sketched.select("id")
        .join(classed, "id", "left")
        .select(
            F.col("id").alias(doc_id),
            F.coalesce("class_id", "id").alias("class_id"),
            (F.coalesce("class_id", "id") == F.col("id")).alias("kept"),
        )
    )
