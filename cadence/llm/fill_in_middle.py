"""Rearrange documents so that models learn to fill in the middle of a text.

A text is cut twice between its lines, into prefix, middle and suffix, and the
parts are put into an order in which the middle comes last.  To find the cuts,
texts are split into chunks where a rolling hash of their own bytes says so, so
copies of a passage have equal chunks.  Where a chunk's lines end is remembered by
the chunk's content, and adding up the line counts of chunks locates a cut.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The hash sees so many bytes: one bit of its 32 leaves with each further byte.
WINDOW = 32
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def rolling_hash(text: np.ndarray) -> np.ndarray:
    """For each byte, a hash of the ``WINDOW`` bytes that end there, put together from hashes of half as many."""
    out, held = _GEAR[text], 1
    while held < WINDOW:
        out[held:] += out[:-held] << np.uint32(held)
        held *= 2
    return out


def chunk_ends(text: np.ndarray, bounds: np.ndarray, bits: int = 10) -> np.ndarray:
    """Ends of the chunks, of 2 ** ``bits`` bytes on average, of joined texts; text i is ``bounds[i]:bounds[i + 1]``."""
    ends = np.flatnonzero(rolling_hash(text) >> np.uint32(32 - bits) == 0) + 1
    inside = ends - bounds[np.searchsorted(bounds, ends) - 1] >= WINDOW  # or the hash has seen the text before
    return np.union1d(ends[inside], bounds[1:])


class Lines:
    """Where the lines of a chunk end, in bytes (``ends``) and code points (``chars``), and its code points in all."""

    __slots__ = ("chars", "ends", "length")

    def __init__(self, chunk: bytes):
        codes = np.frombuffer(chunk, np.uint8)
        ends = np.flatnonzero(codes == ord("\n")) + 1
        chars = np.append(0, np.cumsum(codes & 0xC0 != 0x80))  # all bytes but those that continue a code point
        self.ends, self.chars, self.length = ends.tolist(), chars[ends].tolist(), int(chars[-1])


class Chunks:
    """Lines of chunks, remembered by content for up to ``most`` chunks of up to ``largest`` bytes."""

    def __init__(self, most: int = 1 << 15, largest: int = 1 << 13):
        self.most, self.largest = most, largest
        self.known: dict[bytes, Lines] = {}

    def lines(self, chunk: bytes) -> Lines:
        found = self.known.get(chunk)
        if found is None:
            found = Lines(chunk)
            if len(chunk) <= self.largest:
                if len(self.known) >= self.most:
                    self.known.clear()
                self.known[chunk] = found
        return found

    def documents(self, texts: list[bytes]) -> Iterator[LineIndex]:
        joined = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        ends = chunk_ends(np.frombuffer(joined, np.uint8), bounds)
        edges = np.searchsorted(ends, bounds, "right")
        ends = ends.tolist()
        for i, start in enumerate(bounds[:-1].tolist()):
            cuts = [start, *ends[edges[i] : edges[i + 1]]]
            yield LineIndex([self.lines(joined[a:b]) for a, b in zip(cuts, cuts[1:])], [cut - start for cut in cuts])


class LineIndex:
    """Finds the lines of one text from those of its chunks, which start at ``starts``; the last start is the text's end."""

    def __init__(self, chunks: list[Lines], starts: list[int]):
        self.chunks, self.starts = chunks, starts
        self.counts = [0, *accumulate(len(chunk.ends) for chunk in chunks)]
        self.chars = [0, *accumulate(chunk.length for chunk in chunks)]
        open_end = bool(chunks) and (not chunks[-1].ends or chunks[-1].ends[-1] < starts[-1] - starts[-2])
        self.lines = self.counts[-1] + open_end

    def after(self, lines: int) -> tuple[int, int]:
        """(bytes, code points) that the first ``lines`` lines hold."""
        if not 0 < lines <= self.counts[-1]:
            return (self.starts[-1], self.chars[-1]) if lines else (0, 0)
        at = bisect_left(self.counts, lines) - 1
        nth = lines - self.counts[at] - 1
        return self.starts[at] + self.chunks[at].ends[nth], self.chars[at] + self.chunks[at].chars[nth]


def draws(key: Column, seed: int = 7) -> Column:
    """Four repeatable random numbers below 2 ** 32 per key; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)])


def fill_in_middle(text: Column, key: Column, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> Column:
    """Struct (n, form, prefix_chars, middle_chars, output) of a text column.

    ``n`` counts the text's lines, each with its line feed.  ``percent`` of the
    texts are rearranged, of those ``suffix_first`` percent as suffix, prefix,
    middle (form ``spm``), the others as prefix, suffix, middle (``psm``).  The
    rest, empty and null texts and texts that hold one of the marks keep their
    text (``plain``, lengths null).  Rows with equal ``key`` and text are cut alike.
    """
    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    kind = pa.struct(fields)
    marks = prefix_mark, suffix_mark, middle_mark = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(chunks: Chunks, texts: list[bytes], drawn: list[list[int]]) -> Iterator[tuple]:
        for whole, document, (one, other, shape, order) in zip(texts, chunks.documents(texts), drawn, strict=True):
            n = document.lines
            if not whole or shape % 100 >= percent or any(mark in whole for mark in marks):
                yield n, "plain", None, None, whole
                continue
            (a, before), (b, upto) = map(document.after, sorted((one % (n + 1), other % (n + 1))))
            prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
            if order % 100 < suffix_first:
                parts, form = (suffix_mark, suffix, prefix_mark, prefix), "spm"
            else:
                parts, form = (prefix_mark, prefix, suffix_mark, suffix), "psm"
            yield n, form, before, upto - before, b"".join((*parts, middle_mark, middle))

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chunks = Chunks()
        for column, numbers in batches:
            texts, drawn, parts = column.to_pylist(), numbers.to_pylist(), []
            for a, b in slices(texts):
                rows = arrange(chunks, [(text or "").encode() for text in texts[a:b]], drawn[a:b])
                columns = [pa.array(x, t) for x, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return rearranged(text, draws(key, seed))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given (an empty one for null)."""

    def in_order(parts: Column) -> Column:
        prefix, suffix = (F.when(form == "psm", parts[i]).otherwise(parts[j]) for i, j in ((1, 2), (2, 1)))
        return F.concat(prefix, parts[3], suffix)

    # A local name for an expression: the output is split once and handed to the lambda.
    parts = F.array(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1))
    return F.when(form == "plain", output).otherwise(F.transform(parts, in_order)[0])
