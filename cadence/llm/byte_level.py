"""Byte-level BPE encoding and decoding of text columns.

Texts are split into words, numbers, signs and white space without a regular
expression: every character is a function from the splitter's state before it to
the state after it.  Composing functions is associative, so the states of many
texts are found at once by a scan over blocks.  Each piece is then merged by rank,
and merged pieces are remembered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.words import slices

TOKENS = "struct<ids:array<int>,offsets:array<int>>"

#: What the splitter has read: nothing yet or a whole contraction, a run of one class, or a contraction that lacks one or two letters.
FREE, LETTER, DIGIT, SIGN, SPACE, BLANK, LACKS_ONE, LACKS_TWO = range(8)
#: Characters are of the classes LETTER to BLANK, apostrophes that may start a contraction, or the end of a text.
SHORT, LONG, END = 6, 7, 8
WHITE = (SPACE, BLANK)


def _after(state: int, char: int) -> int:
    """The splitter's state after a character."""
    if char == END:
        return FREE
    if char == LETTER and state in (LACKS_ONE, LACKS_TWO):  # only letters follow in a contraction
        return FREE if state == LACKS_ONE else LACKS_ONE
    if char in (SHORT, LONG):
        return SIGN if state in (SIGN, SPACE) else LACKS_ONE if char == SHORT else LACKS_TWO
    return char


def _starts(state: int, char: int) -> bool:
    """Whether a piece starts at a character, given the state before it; a last blank before a piece is seen to elsewhere."""
    if state in (FREE, LACKS_ONE, LACKS_TWO):
        return state == FREE
    if char in WHITE:
        return state not in WHITE
    return state not in (SPACE, SIGN if char in (SHORT, LONG) else char)


@cache
def _scan_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(product of two functions, value of a function at a state, whether a piece starts at a character in a state).

    Functions are numbered: first those of the characters, then all that arise by composing them.
    """
    functions = [tuple(_after(state, char) for state in range(8)) for char in range(9)]
    known = {f: i for i, f in reversed([*enumerate(functions)])}
    for f in functions:
        for g in functions[:9]:
            both = tuple(g[state] for state in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    product = np.array([[known[tuple(g[state] for state in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_starts(state, char) for char in range(9)] for state in range(8)])
    return product, np.array(functions, np.uint8), starts


def composed(functions: np.ndarray) -> np.ndarray:
    """For each function, all functions up to and including it composed into one.

    Blocks are scanned side by side; their totals are scanned in the same way.
    """
    product, _, _ = _scan_tables()
    n = len(functions)
    if n < 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = product[out[i - 1], out[i]]
        return out
    width = int(n**0.5)
    rows = -(-n // width)
    # END resets the state, but what is filled in after the last character is cut off again.
    steps = np.ascontiguousarray(np.append(functions, np.full(rows * width - n, END, np.uint8)).reshape(rows, width).T)
    for i in range(1, width):
        steps[i] = product[steps[i - 1], steps[i]]
    steps[:, 1:] = product[composed(steps[-1])[:-1], steps[:, 1:]]
    return steps.T.reshape(-1)[:n]


@cache
def _classes() -> np.ndarray:
    """Class of every code point, by the Unicode tables that ``tiktoken`` brings along."""
    import tiktoken

    bytes_alone = {bytes([i]): i for i in range(256)}
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    classes = np.full(0x110000, SIGN, np.uint8)
    for number, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (BLANK, r"\s")):
        of_class = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=bytes_alone, special_tokens={})
        matches = bytes(of_class.encode_ordinary(everything)).decode()
        classes[np.frombuffer(matches.encode("utf-32-le"), np.uint32)] = number
    classes[ord(" ")] = SPACE
    return classes


def split(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in ``codes`` (code points) where a piece starts; ``ends`` are the places of the marks that end texts."""
    _, value, starts = _scan_tables()
    classes = _classes()[codes]
    classes[ends] = END
    at = np.flatnonzero(codes[: max(len(codes) - 2, 0)] == ord("'"))  # the last place is an end, so a contraction has two more after it
    first, second = codes[at + 1], codes[at + 2]
    classes[at[np.isin(first, [ord(x) for x in "stmd"])]] = SHORT
    pairs = (first == ord("r")) & (second == ord("e")) | (first == ord("v")) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    classes[at[pairs]] = LONG
    before = np.append(FREE, value[composed(classes), FREE][:-1])
    found = starts[before, classes]
    white = (classes == SPACE) | (classes == BLANK)
    found[1:-1] |= white[:-2] & white[1:-1] & ~white[2:] & (classes[2:] != END)  # the last blank of several goes with what follows
    found[ends] = False
    return np.flatnonzero(found)


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one piece of any length: of all neighbours, those of the lowest rank are joined first, from the left."""
    size = len(piece)
    ends = list(range(1, size + 1))  # of the part that starts at each place
    previous = list(range(-1, size))
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue  # one of the two has been joined to another part since
        ends[start], ends[middle], previous[end] = end, -1, start
        for left in (previous[start], start):
            if left >= 0 and (right := ends[left]) < size and (rank := ranks.get(piece[left : ends[right]])) is not None:
                heappush(waiting, (rank, left, ends[right]))
    parts, at = [], 0
    while at < size:
        parts.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return tuple(parts)


class Merger:
    """Merges many short pieces side by side: in each round, every piece joins its neighbours of the lowest rank."""

    NONE = np.int64(1) << 40

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.count = ranks, max(ranks.values()) + 1
        pairs = {
            ranks[token[:i]] * self.count + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.joined = np.array([pairs[pair] for pair in self.pairs.tolist()])
        self.alone = np.array([ranks[bytes([i])] for i in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.count + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.joined[at], self.NONE)

    def __call__(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        out: list = [None] * len(pieces)
        sizes = np.array([len(piece) for piece in pieces])
        ids = self.alone[np.frombuffer(b"".join(pieces), np.uint8)]
        number = np.arange(len(pieces))
        ranks = np.append(self.rank(ids[:-1], ids[1:]), self.NONE)  # of each id with the next one
        while len(number):
            lasts = np.cumsum(sizes) - 1
            firsts = lasts - sizes + 1
            ranks[lasts] = self.NONE
            places = np.arange(len(ids))
            lowest = np.minimum.reduceat(ranks * len(ids) + places, firsts)  # the first of equal ranks
            at, open_ = lowest % len(ids), lowest < self.NONE
            for i, first, last in zip(number[~open_].tolist(), firsts[~open_].tolist(), lasts[~open_].tolist(), strict=True):
                out[i] = tuple(ids[first : last + 1].tolist())
            at = at[open_]
            ids[at] = ranks[at]
            keep = np.repeat(open_, sizes)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            ids, ranks, at = ids[keep], ranks[keep], moved[at]
            number, sizes = number[open_], sizes[open_] - 1
            after, before = at[at + 1 < len(ids)], at[at > 0]
            ranks[after] = self.rank(ids[after], ids[after + 1])
            ranks[before - 1] = self.rank(ids[before - 1], ids[before])
            ranks[np.cumsum(sizes) - 1] = self.NONE
        return out


class Codec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file; merged pieces are remembered, up to ``most`` of them."""

    def __init__(self, path: str, most: int = 1 << 17):
        self.most = most
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks = ranks
        self.merged: dict[bytes, tuple[int, ...]] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(token) for token in tokens])
        self.firsts = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def merger(self) -> Merger:
        return Merger(self.ranks)

    def learn(self, pieces: set[bytes]) -> None:
        """Know the ids of all these pieces; if that gets too many, only those met before as well are kept of the others."""
        fresh = pieces - self.merged.keys()
        if len(self.merged) + len(fresh) > self.most:
            self.merged = {piece: self.merged[piece] for piece in pieces - fresh}
        short = []
        for piece in fresh:
            if piece in self.ranks:
                self.merged[piece] = (self.ranks[piece],)
            elif len(piece) > 64:
                self.merged[piece] = merge_long(piece, self.ranks)
            else:
                short.append(piece)
        self.merged.update(zip(short, self.merger(short), strict=True))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, offsets, bounds): text i has the ids ``bounds[i]:bounds[i + 1]``; offsets are in bytes from its start."""
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = split(codes, ends)
        places = np.zeros(len(codes) + 1, np.int64)  # of code points, in bytes
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=places[1:])
        # A piece ends where the next one starts or its text ends.
        stops = np.append(starts[1:], len(codes))
        stops = np.minimum(stops, ends[np.searchsorted(ends, starts)]) if len(starts) else starts
        whole = joined.encode()
        pieces = [whole[a:b] for a, b in zip(places[starts].tolist(), places[stops].tolist(), strict=True)]
        self.learn(set(pieces))
        found = list(map(self.merged.__getitem__, pieces))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, np.append(0, ends))]
        sizes = self.sizes[ids]
        offsets = np.cumsum(sizes) - sizes
        firsts = np.append(offsets, 0)[bounds[:-1]]
        return ids, (offsets - np.repeat(firsts, np.diff(bounds))).astype(np.int32), bounds

    def decode(self, ids: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, bounds) of the texts with these ids and offsets: every byte's source is its place less its id's offset."""
        sizes = self.sizes[ids]
        lengths = np.zeros(len(bounds) - 1, np.int64)
        some = np.diff(bounds) > 0
        lasts = bounds[1:][some] - 1
        lengths[some] = offsets[lasts] + sizes[lasts]
        out = np.append(0, np.cumsum(lengths))
        starts = offsets + np.repeat(out[:-1], np.diff(bounds))
        return self.bytes[np.arange(out[-1]) + np.repeat(self.firsts[ids] - starts, sizes)], out


@cache
def codec(path: str) -> Codec:
    return Codec(path)


def encode(text: Column, ranks: str) -> Column:
    """Struct (ids, offsets) of a text column by the ranks in the ``.tiktoken`` file ``ranks``, which every machine needs.

    ``offsets`` are the first bytes of the ids in the UTF-8 text.  Special tokens
    are ordinary text.  A null or empty text has no ids; rows are independent.
    """

    @F.arrow_udf(TOKENS)
    def tokens(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        parts = [pa.array([], pa.struct([(name, pa.list_(pa.int32())) for name in ("ids", "offsets")]))]
        for a, b in slices(texts, 250_000):
            ids, offsets, bounds = codec(ranks).encode([text or "" for text in texts[a:b]])
            lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x)) for x in (ids, offsets)]
            parts.append(pa.StructArray.from_arrays(lists, ["ids", "offsets"]))
        return pa.concat_arrays(parts)

    return tokens(text)


def decode(ids: Column, offsets: Column, ranks: str) -> Column:
    """The bytes of texts from their ids and offsets; null for null."""

    @F.arrow_udf("binary")
    def texts(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(ids), 200):
            some, places = ids.slice(start, 200), offsets.slice(start, 200)
            bounds = np.append(0, np.cumsum(some.value_lengths().fill_null(0).to_numpy()))
            found, out = codec(ranks).decode(some.flatten().to_numpy(), places.flatten().to_numpy(), bounds)
            whole = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(out.astype(np.int32)), pa.py_buffer(found)])
            parts.append(pc.if_else(some.is_valid(), whole, None))
        return pa.concat_arrays(parts)

    return texts(ids, offsets)


def encode_and_decode(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) per row of ``docs``: the ids of its text, and the bytes decoded from them.

    As ``encode`` followed by ``decode``, but both run in the same worker, on about
    a quarter of a million characters at a time, so memory doesn't grow with the
    texts that Spark hands over together.  A null text has no ids and no bytes.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()
            groups = np.cumsum(sizes) // 250_000
            edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(sizes)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                ids, offsets, bounds = codec(ranks).encode([text or "" for text in batch.column(1).slice(a, b - a).to_pylist()])
                found, out = codec(ranks).decode(ids, offsets, bounds)
                decoded = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(out.astype(np.int32)), pa.py_buffer(found)])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        work, "doc_id long, ids array<int>, decoded binary"
    )
