"""Pack tokenised documents into training sequences of a fixed length.

Each task packs the documents of its own input split, so no data is shuffled
and a repeated task gives the same sequences.  Placement is sum-of-squares
online packing: a level array counts the partially filled windows by how full
they are, and a document goes where the sum of the squared counts ends lowest,
which keeps every fill level supplied with partners.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_encoder(path: str):
    """A fast encoder with the vocabulary, and so the ids, of a byte-level BPE ``tokenizers`` file."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def _whole_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text; the slower library takes over where the fast one can't split a very long run of white space."""
    try:
        return byte_level_encoder(path).encode(text, allowed_special="all")
    except ValueError:
        return _whole_tokenizer(path).encode(text, add_special_tokens=False).ids


class Windows:
    """Open windows of ``size`` ids, filled online; full windows are handed out as lists of pieces.

    At most ``most_open`` windows stay open, which bounds memory: beyond it, and
    at the end, ``squeeze`` cuts pieces of the emptiest windows to fill the
    fullest ones, so that one window at most is left partly filled.
    """

    def __init__(self, size: int, most_open: int = 4096):
        self.size, self.most_open = size, most_open
        self.counts = np.zeros(size + 1, np.int64)
        self.by_level: dict[int, list[list]] = {}
        self.open = 0

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece of at most ``size`` ids into the best window; return the window if that fills it."""
        counts, room = self.counts, self.size - length
        level = 0
        if room > 0 and self.open:
            # Moving a window from level h to h + length changes the sum of squares by 2 (N[h + length] - N[h] + 1).
            change = 2 * (counts[length + 1 : self.size + 1] - counts[1 : room + 1] + 1)
            change[-1] = 1 - 2 * counts[room]  # a full window leaves the array
            change[counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * counts[length] + 1:
                level = best + 1
        window = self.by_level[level].pop() if level else []
        if level:
            counts[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.by_level.setdefault(level + length, []).append(window)
        counts[level + length] += 1
        self.open += 1
        return None

    def squeeze(self) -> Iterator[list]:
        """Close all open windows; every one but the last is full."""
        held = [window for level in sorted(self.by_level, reverse=True) for window in self.by_level[level]]
        self.by_level, self.open = {}, 0
        self.counts[:] = 0
        pieces = [piece for window in held for piece in window]
        window, room = [], self.size
        for doc, start, ids, total in pieces:
            while len(ids):
                window.append((doc, start, ids[:room], total))
                start, ids, room = start + len(window[-1][2]), ids[room:], room - len(window[-1][2])
                if not room:
                    yield window
                    window, room = [], self.size
        if window:
            yield window


def power_of_two_parts(window: list) -> Iterator[list]:
    """Cut a partly filled window into sequences whose lengths are powers of two, which need no padding."""
    total = sum(len(piece[2]) for piece in window)
    pieces = window[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            doc, start, ids, count = pieces.pop()
            part.append((doc, start, ids[:room], count))
            if len(ids) > room:
                pieces.append((doc, start + room, ids[room:], count))
            room -= len(part[-1][2])
        yield part


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces (doc_id, start, length, doc_tokens, sequence_id, offset, ids) of sequences of ``size`` ids.

    ``tokenizer`` is the path of a byte-level BPE file on every machine.  A
    document is its ids followed by ``end_id``; a null or empty text is just
    ``end_id``.  Documents longer than a sequence fill whole sequences first and
    only their rest is placed.  ``ids`` holds unsigned 32-bit little-endian ids.
    The last window of a task is cut into sequences whose lengths are powers of
    two, so nothing is padded.  Repeated rows, repeated or null ids are packed as
    documents of their own; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, rows = Windows(size), []
        next_id = TaskContext.get().partitionId() << 33

        def close(window: list) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), total, next_id, offset, ids.tobytes()))
                offset += len(ids)
            next_id += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*token_ids(value.as_py() or "", tokenizer), end_id], "<u4")
                doc, total = doc.as_py(), len(ids)
                whole = total - total % size
                for start in range(0, whole, size):
                    close([(doc, start, ids[start : start + size], total)])
                if whole < total and (full := windows.place((doc, whole, ids[whole:], total), total - whole)):
                    close(full)
                if windows.open > windows.most_open:
                    for window in windows.squeeze():
                        if sum(len(piece[2]) for piece in window) == size:
                            close(window)
                        else:
                            for doc_, start, part, count in window:
                                windows.place((doc_, start, part, count), len(part))
                if len(rows) >= 2000:
                    yield flush()
        for window in windows.squeeze():
            for part in [window] if sum(len(p[2]) for p in window) == size else power_of_two_parts(window):
                close(part)
        yield flush()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECES)
