"""Passages of over 50 words that repeat across documents, wherever they stand in the text.

Texts are cut into overlapping paragraphs so that every passage holds a whole one,
the same wherever the passage stands.  MinHash banding of their five-word shingles
brings together paragraphs that are equal or similar, and each is compared with
the first document that has one like it.  From the words that the two share, the
comparison goes on in both directions, through small changes, to the edges of the
copy.  Where several documents share a place, the first one may hold no more than
that while others share a whole passage around it; these are then brought together
by the words that they have there and the first one lacks, and compared with the
first of them, until none are left.  Copies that are long and similar enough are
clustered by their links.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.linking import components
from cadence.llm.words import SHINGLE_WORDS, Words, mix, run_hashes, slices
from cadence.session import checkpoint_root, ensure_checkpoint_dir

#: The shortest passage: over 50 words.
PASSAGE_WORDS = 51
PARAGRAPH_WORDS = 25
#: One of so many neighbouring paragraphs is chosen, so a passage always holds a chosen one.
NEIGHBOURS = PASSAGE_WORDS - PARAGRAPH_WORDS + 1
SIMILARITY = 0.8
#: Besides equal paragraphs, those meet that agree in a band of one MinHash coordinate, which favours finding all.
BANDS = 1
#: Shared paragraphs further apart than this, in either document, are followed up one by one.
REACH = 60
#: After up to so many changed words, as many equal ones must follow.
STEP = 5
#: Of so many neighbouring runs of ``STEP`` words, one is chosen to bring together what a first document lacks.
CHOICE = 4
#: So many places or fewer that share words which a first document lacks are all compared with each other.
FEW = 16
#: What the items of a bucket share, in its lowest two bits: some words, a whole paragraph or a whole passage.
SIMILAR, PARAGRAPH, PASSAGE = range(3)


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def bucket(values: np.ndarray, kind: int) -> np.ndarray:
    return values & ~np.uint64(3) | np.uint64(kind)


def paragraph_starts(words: Words) -> np.ndarray:
    """Places in ``words.hashes`` where the chosen paragraphs start: where three words have the smallest hash of ``NEIGHBOURS``."""
    if len(words.hashes) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    values = run_hashes(words.hashes, 3)[: len(words.hashes) - PARAGRAPH_WORDS + 1]
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hashes))
    least = sliding(np.minimum, values, NEIGHBOURS)
    least[left[: len(least)] < PASSAGE_WORDS] = 0  # runs of words must not cross from one text into the next
    edge = np.zeros(NEIGHBOURS - 1, np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), NEIGHBOURS) == values)


def bands(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(place, bucket) for every band of every chosen paragraph: the place has five words that all items of a bucket share."""
    starts = paragraph_starts(words)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    shingles = run_hashes(words.hashes, SHINGLE_WORDS)
    width, low = PARAGRAPH_WORDS - SHINGLE_WORDS + 1, np.uint64((1 << 20) - 1)
    places, buckets = [], []
    for band in range(BANDS):
        ranked = mix(shingles + np.uint64(band)) & ~low | np.arange(len(shingles), dtype=np.uint64) & low
        least = sliding(np.minimum, ranked, width)[starts]  # its low bits tell the place
        places.append(starts + ((least & low).astype(np.int64) - starts) % (1 << 20))
        buckets.append(bucket(mix(shingles[places[-1]] + np.uint64(band)), SIMILAR))
    whole = bucket(run_hashes(words.hashes, PARAGRAPH_WORDS)[starts], PARAGRAPH)
    return np.concatenate([places[0], *places]), np.concatenate([whole, *buckets])


def _paragraphs(docs: DataFrame) -> DataFrame:
    """(bucket, doc, at) of (doc, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                words = Words(texts[a:b])
                places, buckets = bands(words)
                owner = np.searchsorted(words.bounds, places, "right") - 1
                columns = [
                    pa.array(buckets.view(np.int64)),
                    batch.column(0).slice(a, b - a).take(pa.array(owner)),
                    pa.array((places - words.bounds[owner]).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "doc", "at"])

    return docs.mapInArrow(work, "bucket long, doc long, at int")


#: How many words of each side a change may take, small changes first.
_CHANGES = sorted(((i, j) for i in range(STEP + 1) for j in range(STEP + 1) if i or j), key=lambda x: (max(x), abs(x[0] - x[1])))


class Sequence:
    """Hashes of words, and of the ``STEP`` words from each word on; a reversed one is read from its end."""

    def __init__(self, words: np.ndarray, steps: np.ndarray | None = None):
        self.words = words
        if steps is None:
            steps = np.zeros(max(0, len(words) - STEP + 1), np.uint32)
            for i in range(STEP):
                steps = steps * np.uint32(0x9E3779B1) + words[i : i + len(steps)]
        self.steps = steps

    def after(self, at: int) -> Sequence:
        return Sequence(self.words[at:], self.steps[at:])

    def before(self, at: int) -> Sequence:
        return Sequence(self.words[:at][::-1], self.steps[: max(0, at - STEP + 1)][::-1])


def agree(x: Sequence, y: Sequence, similarity: float = SIMILARITY) -> tuple[int, int]:
    """How many words of each side agree from the start on, through small changes.

    The last change counts only if the words changed so far are few enough.
    """
    i = j = changed = 0
    reached = 0, 0
    while True:
        span = 64
        while True:  # equal words, in growing strides
            n = min(len(x.words) - i, len(y.words) - j, span)
            differs = x.words[i : i + n] != y.words[j : j + n]
            same = int(differs.argmax()) if n and differs[differs.argmax()] else n
            i, j, span = i + same, j + same, span * 4
            if same < n or not n:
                break
        if changed <= (1 - similarity) * max(i, j):
            reached = i, j
        after, behind = x.steps[i : i + STEP + 1].tolist(), y.steps[j : j + STEP + 1].tolist()
        if set(after).isdisjoint(behind):
            return reached
        a, b = next((a, b) for a, b in _CHANGES if a < len(after) and b < len(behind) and after[a] == behind[b])
        i, j, changed = i + a, j + b, changed + max(a, b)


#: Places that two documents share; at a common one, a third place has the same paragraph, at a crowded one, the same words.
_PAIRS = "array<struct<b_at:int,a_at:int,common:boolean,crowded:boolean>>"


def _stretches(found: DataFrame, again: bool = False) -> DataFrame:
    """(a, b, a_from, a_to, pairs): where document b may hold a copy from an earlier document a.

    ``found`` has (bucket, doc, at).  ``pairs`` are the places (b_at, a_at, common, crowded)
    that both share; neighbouring ones are kept together, so a long copy is a single
    row.  Further places of a crowded bucket in its first document are paired with
    the first one (a = b), since others may share what is around them.  With
    ``again``, small buckets are paired in full, so nothing is left to find in them.
    """
    firsts = found.groupBy("bucket").agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("places"))
    kind = F.col("bucket").bitwiseAND(F.lit(3))
    several = {"common": (kind == PARAGRAPH) & (F.col("places") > 2), "crowded": (kind != PASSAGE) & (F.col("places") > (FEW if again else 2))}
    items = found.join(firsts.where("first.doc < last"), "bucket").withColumns(several)
    pairs = items
    if again:
        few = items.where((kind == SIMILAR) & F.col("places").between(3, FEW))
        others = few.select("bucket", F.struct("doc", "at").alias("first"))
        pairs = items.unionByName(few.drop("first").join(others, "bucket").where("first.doc < doc").select(*items.columns))
    pairs = pairs.where((F.col("doc") > F.col("first.doc")) | F.col("crowded") & (F.col("at") != F.col("first.at")))
    pairs = pairs.select(F.col("first.doc").alias("a"), F.col("doc").alias("b"), F.col("first.at").alias("a_at"), F.col("at").alias("b_at"), *several)
    order = Window.partitionBy("a", "b").orderBy("b_at", "a_at")
    steps = [F.abs(F.col(side) - F.lag(side).over(order)) for side in ("a_at", "b_at")]
    apart = F.when((steps[0] <= REACH) & (steps[1] <= REACH), 0).otherwise(1)
    return (
        pairs.withColumn("apart", apart).withColumn("nth", F.sum("apart").over(order)).groupBy("a", "b", "nth")
        .agg(F.min("a_at").alias("a_from"), F.max("a_at").alias("a_to"), F.collect_set(F.struct("b_at", "a_at", *several)).alias("pairs"))
        .drop("nth")
    )


def _by_document(rows: DataFrame, doc: str, together: int = 256) -> DataFrame:
    """(doc, rows): about ``together`` rows of one document at a time, so that no task gathers all of a popular one."""
    cuts = rows.groupBy(doc).agg(F.ceil(F.count(F.lit(1)) / together).alias("cuts"))
    part = F.pmod(F.xxhash64(*rows.columns[:4]), F.col("cuts")).alias("part")
    return rows.join(cuts, doc).groupBy(F.col(doc).alias("doc"), part).agg(F.collect_list(F.struct(*rows.columns)).alias("rows")).drop("part")


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[Words, slice, pa.Scalar, pa.StructArray]]:
    """For each row (doc, text, rows): words that hold those of its text at a slice, the document and its rows."""
    texts = batch.column("text").to_pylist()
    for a, b in slices(texts):
        words = Words(texts[a:b])
        for i in range(a, b):
            yield words, slice(*words.bounds[i - a : i - a + 2].tolist()), batch.column("doc")[i], batch.column("rows")[i].values


def _with_words(stretches: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b, start, words, pairs): the stretches with a's words in reach, the first of which is word ``start``.

    ``words`` holds their hashes, then where they begin, then where they end, as 32-bit numbers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, own, _, rows in _documents(batch):
                known = np.stack([x[own].astype(np.uint32) for x in (words.hashes, words.begins, words.ends)])
                starts = np.maximum(rows.field("a_from").to_numpy() - REACH, 0)
                ends = rows.field("a_to").to_numpy() + SHINGLE_WORDS + REACH
                found = [known[:, i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [rows.field("a"), rows.field("b"), pa.array(starts.astype(np.int32)), pa.array(found, pa.binary()), rows.field("pairs")]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "start", "words", "pairs"])

    rows = _by_document(stretches.select("a", "b", "a_from", "a_to", "pairs"), "a").join(docs, "doc").select("doc", "text", "rows")
    return rows.mapInArrow(work, f"a long, b long, start int, words binary, pairs {_PAIRS}")


def copies_in(theirs: Sequence, own: Sequence, pairs: list[tuple[int, int]], similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """(own begin, own end, their begin, their end) of passages that both hold around shared places (own, their)."""
    done, followed = -1, {}
    for j, i in sorted(pairs):
        if j < done or j < followed.get(j - i, -1):  # an earlier place led here
            continue
        after, own_after = agree(theirs.after(i), own.after(j), similarity)
        before, own_before = agree(theirs.before(i), own.before(j), similarity)
        followed[j - i] = j + own_after
        if min(before + after, own_before + own_after) >= PASSAGE_WORDS:
            done = j + own_after
            yield j - own_before, done, i - before, i + after


def other_runs(theirs: np.ndarray, own: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """Where runs of ``PASSAGE_WORDS`` words start in ``own`` that hold a shared place (own, their) and differ from theirs there."""
    if not pairs or len(own) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    offsets = np.arange(SHINGLE_WORDS - PASSAGE_WORDS, PASSAGE_WORDS)
    at, their_at = (np.array(side)[:, None] + offsets for side in zip(*pairs, strict=True))
    inside = (at >= 0) & (at < len(own)) & (their_at >= 0) & (their_at < len(theirs))
    same = inside & (own[at.clip(0, len(own) - 1)] == theirs[their_at.clip(0, len(theirs) - 1)])
    sums = np.concatenate([np.zeros((len(pairs), 1), np.int64), same.cumsum(1)], axis=1)
    starts = at[:, : PASSAGE_WORDS - SHINGLE_WORDS + 1]
    differs = sums[:, PASSAGE_WORDS:][:, : starts.shape[1]] - sums[:, : starts.shape[1]] < PASSAGE_WORDS
    return np.unique(starts[differs & (starts >= 0) & (starts <= len(own) - PASSAGE_WORDS)])


def chosen_steps(own: Sequence) -> np.ndarray:
    """Where the runs of ``STEP`` words start whose hash is the smallest of some ``CHOICE`` neighbours."""
    if len(own.steps) < CHOICE:
        return np.arange(len(own.steps))
    values, edge = mix(own.steps), np.zeros(CHOICE - 1, np.uint64)
    least = sliding(np.minimum, values, CHOICE)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), CHOICE) == values)


def lacked_steps(theirs: Sequence, own: Sequence, chosen: np.ndarray, places: list[int]) -> np.ndarray:
    """Which ``chosen`` runs of ``own``, as near to neighbouring shared places as a passage reaches, ``theirs`` lacks."""
    first, last = np.searchsorted(chosen, [min(places) - PASSAGE_WORDS + STEP, max(places) + PASSAGE_WORDS])
    near = chosen[first:last]
    if not len(theirs.steps):
        return near
    known, steps = np.sort(theirs.steps), own.steps[near]
    return near[known[np.searchsorted(known, steps).clip(max=len(known) - 1)] != steps]


def _compared(stretches: DataFrame, docs: DataFrame, similarity: float, again: bool = False) -> DataFrame:
    """(a, a_begin, a_end, a_words, b, b_begin, b_end, b_words, run): passages of b that an earlier document a holds, in code points.

    Rows with a ``run`` are no copies: b has at word ``b_begin``, around a place that
    more documents share, words which a doesn't have there; the run is their bucket.
    With ``again``, only words outside the copies are given, since these are linked already.
    """
    names = [f"{side}{part}" for side in "ab" for part in ("", "_begin", "_end", "_words")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, runs, lacked = [], [], []
            for words, place, doc, rows in _documents(batch):
                own, doc = Sequence(words.hashes[place].astype(np.uint32)), doc.as_py()
                begins, ends = words.begins[place], words.ends[place]
                others, chosen = [], None
                for a, start, known, pairs in zip(*(rows.field(c).to_pylist() for c in ("a", "start", "words", "pairs")), strict=True):
                    theirs, their_begins, their_ends = np.frombuffer(known, np.uint32).reshape(3, -1)
                    places = [(pair["b_at"], pair["a_at"] - start) for pair in pairs]
                    theirs = Sequence(theirs)
                    others.append(other_runs(theirs.words, own.words, [at for at, pair in zip(places, pairs, strict=True) if pair["common"]]))
                    copies = list(copies_in(theirs, own, places, similarity)) if a != doc else []
                    out += [(a, their_begins[i], their_ends[j - 1], j - i, doc, begins[begin], ends[end - 1], end - begin) for begin, end, i, j in copies]
                    if crowded := [at for (at, _), pair in zip(places, pairs, strict=True) if pair["crowded"]]:
                        chosen = chosen_steps(own) if chosen is None else chosen
                        at = lacked_steps(theirs, own, chosen, crowded)
                        for begin, end, _, _ in copies if again else ():
                            at = at[(at < begin) | (at + STEP > end)]
                        lacked.append((a, doc, at, own.steps[at]))
                at = np.unique(np.concatenate(others))
                if len(at):
                    runs.append((np.full(len(at), doc), at, bucket(run_hashes(words.hashes[place], PASSAGE_WORDS)[at], PASSAGE)))
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            copies = [pa.array(np.array(c, np.int64)) for c in columns]
            yield pa.RecordBatch.from_arrays([*copies, pa.nulls(len(out), pa.int64())], [*names, "run"])
            if lacked:
                first, doc, at, steps = zip(*lacked, strict=True)
                sizes, at = [len(x) for x in at], np.concatenate(at)
                run = bucket(mix(np.concatenate(steps) + mix(np.repeat(first, sizes))), SIMILAR)
                runs.append((np.repeat(doc, sizes), at, run))
            if runs:
                doc, at, run = map(np.concatenate, zip(*runs, strict=True))
                known = {"b": pa.array(doc, pa.int64()), "b_begin": pa.array(at, pa.int64()), "run": pa.array(run.view(np.int64))}
                yield pa.RecordBatch.from_arrays([known.get(name, pa.nulls(len(at), pa.int64())) for name in [*names, "run"]], [*names, "run"])

    rows = _by_document(_with_words(stretches, docs), "b").join(docs, "doc").select("doc", "text", "rows")
    return rows.mapInArrow(work, ", ".join(f"{name} long" for name in [*names, "run"]))


def _copies(docs: DataFrame, similarity: float) -> DataFrame:
    """(a, a_begin, a_end, a_words, b, b_begin, b_end, b_words): passages of b that an earlier document a holds, in code points."""
    spark, found, copies, sharing = docs.sparkSession, _paragraphs(docs), None, docs
    while True:
        stretches = _stretches(found, again=copies is not None).checkpoint()
        if copies is not None:
            if stretches.isEmpty():
                return copies.distinct()
            # Stored, so that its size is known: mostly these are few, and the other texts need not be shuffled again.
            stored = f"{checkpoint_root(spark)}/sharing-{uuid4()}"
            stretches.select(F.explode(F.array("a", "b")).alias("doc")).distinct().write.parquet(stored)
            sharing = docs.join(spark.read.parquet(stored), "doc", "left_semi")
        compared = _compared(stretches, sharing, similarity, again=copies is not None).checkpoint()
        more = compared.where(F.col("run").isNull()).drop("run")
        copies = more if copies is None else copies.union(more)
        found = compared.where(F.col("run").isNotNull()).select(F.col("run").alias("bucket"), F.col("b").alias("doc"), F.col("b_begin").cast("int").alias("at"))


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, begin, end, words, passage_id, kept_doc_id, kept) of passages of over 50 words that occur in several documents.

    A copy is reported to its edges; inside it, up to five words at a time and
    20 % in all (by ``similarity``) may be changed, added or left out.  Shorter runs,
    such as stock phrases, are not reported.  Passages that copies link have one
    ``passage_id``; of these, the document with the smallest id keeps its own, the
    others may drop theirs.  ``begin`` and ``end`` count code points of the text.
    Spans of one document may overlap where other documents hold different parts.
    Null texts, texts without words and rows without an id have no passages; rows
    that repeat an id are one document; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    copies = _copies(texts, similarity)
    node = lambda side: F.xxhash64(side, f"{side}_begin", f"{side}_end")
    copies = copies.withColumns({"a_id": node("a"), "b_id": node("b")}).checkpoint()
    sides = [copies.select(*[F.col(f"{s}{part}").alias(name) for part, name in (("", "doc"), ("_id", "id"), ("_begin", "begin"), ("_end", "end"), ("_words", "words"))]) for s in "ab"]
    spans = sides[0].union(sides[1]).dropDuplicates(["id"])
    groups = components(copies.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    placed = spans.join(groups, "id")
    keepers = placed.groupBy("component").agg(F.min("doc").alias("kept_doc_id"))
    return placed.join(keepers, "component").select(
        F.col("doc").alias(doc_id), *[F.col(c).cast("int").alias(c) for c in ("begin", "end", "words")], F.col("component").alias("passage_id"), "kept_doc_id", (F.col("doc") == F.col("kept_doc_id")).alias("kept")
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given array of (begin, end), ordered by begin; null spans change nothing."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["parts"], F.array(F.substring(text, s["at"] + 1, x["begin"] - s["at"]))).alias("parts")
    )
    finish = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
