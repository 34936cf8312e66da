"""Remove every byte that lies in a long string occurring earlier in the corpus.

A string of ``length`` bytes holds at least one anchor: a short string whose hash
is smallest in its surroundings, and so is chosen wherever the string occurs.
Strings can only repeat around anchors that repeat.  Where all surroundings of an
anchor are equal, all but the first occurrence repeat in full.  Where they differ,
their bytes meet in one task, which sorts their suffixes and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.suffixes import SEPARATOR, shares_prefix, suffix_array
from cadence.llm.words import mix
from cadence.session import ensure_checkpoint_dir

LENGTH = 100
ANCHOR = 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any ranges of some bytes, from one pass of running sums."""

    def __init__(self, text: np.ndarray):
        codes = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))[text]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(text)), dtype=np.uint64)])
        self.back = _powers(_INVERSE, len(text) + 1)

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin] + (end - begin).astype(np.uint64))

    def everywhere(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size] + np.uint64(size))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values."""
    held, out = 1, values
    while held * 2 <= width:
        out = pick(out[:-held], out[held:])
        held *= 2
    return pick(out[: len(out) - (width - held)], out[width - held :]) if held < width else out


def batches_of(texts: list[bytes], size: int = 100_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bytes, bounds) of consecutive texts of about ``size`` bytes together, so that sums over them fit into the cache."""
    start, held = 0, 0
    for i in range(len(texts) + 1):
        if i == len(texts) or (i > start and held + len(texts[i]) > size):
            if i > start:
                part = texts[start:i]
                yield start, i, np.frombuffer(b"".join(part), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in part])])
            start, held = i, 0
        if i < len(texts):
            held += len(texts[i])


def anchors(text: np.ndarray, bounds: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """(text index, position, key, surroundings) of the anchors of joined texts.

    The surroundings are the bytes that can share a string of ``length`` with the
    anchor: a hash of them, cut off where the text ends.
    """
    window = length - size + 1
    none = tuple(np.zeros(0, t) for t in (int, int, np.int32, np.int64))
    if len(text) < length:
        return none
    hashes = Hashes(text)
    values = hashes.everywhere(size)
    smallest = _sliding(values, window, np.minimum)
    padded = np.concatenate([np.zeros(window - 1, np.uint64), smallest, np.zeros(window - 1, np.uint64)])
    at = np.flatnonzero(values == _sliding(padded, window, np.maximum))
    owner = np.searchsorted(bounds, at, "right") - 1
    inside = (at + size <= bounds[owner + 1]) & (bounds[owner + 1] - bounds[owner] >= length)
    at, owner = at[inside], owner[inside]
    begin, end = np.maximum(at - window + 1, bounds[owner]), np.minimum(at + length, bounds[owner + 1])
    keys = (mix(values[at]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return owner, at - bounds[owner], keys, hashes(begin, end).view(np.int64)


def repeats_in(contexts: list[bytes], docs: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, begin, end) of bytes in ``contexts`` covered by strings of ``length`` that start earlier in another one.

    Context i starts at byte ``begins[i]`` of document ``docs[i]``.
    """
    text = np.frombuffer(b"".join(c + b"\xff" for c in contexts), np.uint8)
    sizes = np.array([len(c) + 1 for c in contexts])
    starts = np.cumsum(sizes) - sizes
    whole = np.repeat(starts + sizes - 1, sizes) - np.arange(len(text)) >= length
    order = suffix_array(text, length, whole)
    order = order[whole[order]]
    same = shares_prefix(text, order, length)
    grouped = np.flatnonzero(same | np.append(same[1:], False))
    at, group = order[grouped], np.cumsum(~same)[grouped]
    owner = np.searchsorted(starts, at, "right") - 1
    doc, place = docs[owner], begins[owner] + at - starts[owner]
    order = np.lexsort((place, doc, group))
    doc, place, group = doc[order], place[order], group[order]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(group)))
    later = (doc != np.repeat(doc[first], counts)) | (place != np.repeat(place[first], counts))
    return runs(doc[later], place[later], length)


def runs(doc: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, begin, end): strings of ``length`` at the given places, joined where they touch."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    if not len(doc):
        return doc, place, place
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + length))
    last = np.append(fresh[1:], True)
    return doc[fresh], place[fresh], place[last] + length


def remove_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, crowd: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per row of ``docs`` with an id.

    ``spans`` are the maximal runs (begin, end) of bytes covered by a string of
    ``length`` bytes that also starts earlier: in a document with a smaller id,
    or before in the same one, overlaps included.  ``kept`` is the remaining
    UTF-8 text as bytes.  Anchors with more than ``crowd`` different surroundings are
    compared by 64-bit hashes, which no single task has to gather.  A null text counts as empty.  Rows that repeat an id
    must repeat the text; they are copies of one document and judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, joined, bounds in batches_of(batch.column(1).to_pylist()):
                owner, at, keys, around = anchors(joined, bounds, length, ANCHOR)
                columns = [batch.column(0).slice(a, b - a).take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(keys), pa.array(around)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "at", "key", "around"])

    found = texts.mapInArrow(locate, "doc long, at int, key int, around long")
    again = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    shared = found.join(again, "key").checkpoint()
    firsts = shared.groupBy("key", "around").agg(F.min(F.struct("doc", "at")).alias("home"))
    before = length - ANCHOR
    repeated = (
        shared.join(firsts, ["key", "around"])
        .where(F.struct("doc", "at") != F.col("home"))
        .select("doc", F.greatest(F.col("at") - before, F.lit(0)).alias("begin"), (F.col("at") + length).alias("end"))
    )

    counts = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).checkpoint()

    def places(keys: DataFrame) -> DataFrame:
        """Texts with the anchors whose surroundings differ from those of the same anchor elsewhere."""
        edges = firsts.join(keys.select("key"), "key").groupBy(F.col("home.doc").alias("doc"))
        return texts.join(edges.agg(F.collect_list(F.struct("home.at", "key")).alias("edges")), "doc").select("doc", "text", "edges")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, whole, edges in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                whole = np.frombuffer(whole.as_buffer(), np.uint8)
                at = edges.values.field("at").to_numpy()
                begins = np.unique(at[:, None] - np.arange(before + 1))
                begins = begins[(begins >= 0) & (begins + length <= len(whole))].astype(np.int64)
                print_ = Hashes(whole)(begins, begins + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(begins), doc.as_py())), pa.array(begins.astype(np.int32)), pa.array(print_)], ["doc", "begin", "print"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, whole, edges in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                whole, at = whole.as_py(), edges.values.field("at").to_numpy()
                begins = np.maximum(at - before, 0)
                parts = [whole[i : j + length] for i, j in zip(begins.tolist(), at.tolist(), strict=True)]
                columns = [edges.values.field("key"), pa.array([doc.as_py()] * len(at), pa.int64()), pa.array(begins.astype(np.int32)), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "begin", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch], together: int = 2000) -> Iterator[pa.RecordBatch]:
        def judged(rows: pa.Table) -> pa.RecordBatch:
            columns = (rows.column(name) for name in ("bytes", "doc", "begin"))
            parts, docs_, begins = next(columns).to_pylist(), next(columns).to_numpy(), next(columns).to_numpy()
            doc, begin, end = repeats_in(parts, docs_, begins, length)
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc", "begin", "end"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            keys = table.column("key").to_numpy()
            ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1  # rows arrive by key: all but the last key are complete
            start = 0
            while (nth := np.searchsorted(ends, start + together)) < len(ends):
                yield judged(table.slice(start, ends[nth] - start))
                start = int(ends[nth])
            held = table.slice(start).to_batches()
        if held:
            yield judged(pa.Table.from_batches(held))

    contexts = places(counts.where(F.col("n") <= crowd)).mapInArrow(surround, "key int, doc long, begin int, bytes binary")
    partly = contexts.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, begin int, end int")
    spans = repeated.union(partly)
    if not counts.where(F.col("n") > crowd).isEmpty():
        # An anchor with very many different surroundings doesn't fit into one task: its strings are compared by hash.
        strings = places(counts.where(F.col("n") > crowd)).mapInArrow(windows, "doc long, begin int, print long")
        origins = strings.groupBy("print").agg(F.min(F.struct("doc", "begin")).alias("home"))
        crowded = (
            strings.join(origins, "print").where(F.struct("doc", "begin") != F.col("home")).select("doc", "begin", (F.col("begin") + length).alias("end"))
        )
        spans = spans.union(crowded)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            sizes, merged, kept = [], [], []
            for whole, found_ in zip(batch.column("text"), batch.column("spans"), strict=True):
                whole, joined = whole.as_py(), []
                if found_.is_valid:
                    begins, ends = (found_.values.field(f).to_numpy() for f in ("begin", "end"))
                    order = np.argsort(begins, kind="stable")
                    begins, reach = begins[order], np.minimum(np.maximum.accumulate(ends[order]), len(whole))
                    fresh = np.append(True, begins[1:] > reach[:-1])
                    joined = list(zip(begins[fresh].tolist(), reach[np.append(fresh[1:], True)].tolist(), strict=True))
                cuts = [0, *(x for span in joined for x in span), len(whole)]
                sizes.append(len(whole))
                merged.append([{"begin": b, "end": e} for b, e in joined])
                kept.append(b"".join(whole[b:e] for b, e in zip(cuts[::2], cuts[1::2], strict=True)))
            columns = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [doc_id, "n_bytes", "spans", "kept"])

    return texts.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        remove, f"{doc_id} long, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary"
    )
