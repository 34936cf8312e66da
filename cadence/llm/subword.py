"""SentencePiece BPE encoding with merge dropout, and its exact inverse.

Merges are taken from an agenda, best piece first.  A keyed hash decides which
merges are skipped, so the same seed always gives a document the same
segmentation, other seeds give others, and all of them decode to the text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.words import mix

SPACE = "▁"
_LITERAL = "▁\0"  # a space mark that stands in the text itself; no piece holds it
_WORD = re.compile(r" *[^ ]+| +")
_MEMO = 600_000


class Vocabulary:
    """A SentencePiece BPE model file: its pieces, ranked from 1 by score, their ids, and the bytes that an id stands for."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.bytes = {}, [b""] * model.get_piece_size()
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        self.pieces = ["", *sorted(self.ids, key=lambda piece: (-model.get_score(self.ids[piece]), self.ids[piece]))]
        self.ranks = {piece: rank for rank, piece in enumerate(self.pieces) if rank}


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Segmentation(NamedTuple):
    """Ids of one word as bytes, the number of merges that came up, the turns of those skipped, and what follows if one more is."""

    ids: bytes
    merges: int
    skipped: tuple[int, ...]
    further: dict[int, Segmentation]


class Encoder:
    """Encode texts; every merge in every word is skipped with probability ``dropout``.

    ``seed``, the document, the word's place in it and the merge's turn decide, so
    each occurrence of a word draws anew.  A word is segmented once for each set
    of skipped merges and remembered with it.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0):
        self.vocabulary = vocabulary
        self.dropout = dropout
        self.seed = seed
        self.memo: dict[str, Segmentation] = {}
        self.remembered = 0

    def kept(self, keys: np.ndarray, nth: np.ndarray | int) -> np.ndarray:
        """How many merges are taken between the skipped one before the ``nth`` and that one, for words with these keys."""
        drawn = (mix(keys + mix(np.atleast_1d(nth).astype(np.uint64) + np.uint64(1))) >> np.uint64(11)) + 0.5
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(drawn / 2**53) / np.log1p(-min(self.dropout, 1.0)), 2**40).astype(np.int64)

    def segment(self, word: str, skipped: Collection[int] = ()) -> tuple[list[int], int]:
        """Piece ids of one word with its leading spaces, without the merges whose turns are ``skipped``, and how many came up."""
        ranks, pieces, merges = self.vocabulary.ranks, self.vocabulary.pieces, 0
        symbols: list[str | None] = [SPACE if c == " " else _LITERAL if c == SPACE else c for c in word]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A candidate merge is one number, made of the rank of its piece and the places of its two parts.
        agenda = [rank << 48 | i << 24 | i + 1 for i, rank in enumerate(map(ranks.get, map(add, symbols, symbols[1:]))) if rank]
        heapify(agenda)
        while agenda:
            merge = heappop(agenda)
            left, right, rank = merge >> 24 & 0xFFFFFF, merge & 0xFFFFFF, merge >> 48
            first, second, piece = symbols[left], symbols[right], pieces[rank]
            if first is None or second is None or after[left] != right or first + second != piece:
                continue
            merges += 1
            if merges - 1 in skipped:
                continue
            symbols[left], symbols[right] = piece, None
            follows = after[left] = after[right]
            if follows < n:
                before[follows] = left
                if rank := ranks.get(piece + symbols[follows]):
                    heappush(agenda, rank << 48 | left << 24 | follows)
            if (precedes := before[left]) >= 0 and (rank := ranks.get(symbols[precedes] + piece)):
                heappush(agenda, rank << 48 | precedes << 24 | left)
        ids, known, byte_ids = [], self.vocabulary.ids, self.vocabulary.byte_ids
        for symbol in symbols:
            if symbol in known:
                ids.append(known[symbol])
            elif symbol is not None:
                ids.extend(byte_ids[b] for b in (SPACE if symbol == _LITERAL else symbol).encode("utf-8", "surrogatepass"))
        return ids, merges

    def remember(self, word: str, skipped: tuple[int, ...], among: dict) -> Segmentation:
        ids, merges = self.segment(word, skipped)
        found = among[skipped[-1] if skipped else word] = Segmentation(np.array(ids, "<i4").tobytes(), merges, skipped, {})
        self.remembered += 1
        return found

    def encode(self, text: str, document: int = 0) -> np.ndarray:
        if not text:
            return np.zeros(0, "<i4")
        if self.remembered >= _MEMO:
            self.memo, self.remembered = {}, 0
        words = _WORD.findall(" " + text)
        long = [i for i, word in enumerate(words) if len(word) >= 64]
        whole = {i: words[i] for i in long}
        for i in long:
            words[i] = ""
        memo = self.memo
        found = [memo.get(word) or self.remember(word, (), memo) for word in words]
        parts = [x.ids for x in found]
        keys = np.zeros(len(words), np.uint64)
        if self.dropout:
            start = mix(mix(np.array([document & 2**64 - 1], np.uint64)) + np.uint64(self.seed & 2**64 - 1))
            keys = mix(np.arange(len(words), dtype=np.uint64) + start)
            left, turns, nth = np.arange(len(words)), self.kept(keys, 0), 0
            merges = np.array([x.merges for x in found])
            while len(left := left[more := turns < merges]):
                turns = turns[more]
                for i, turn in zip(left.tolist(), turns.tolist(), strict=True):
                    x = found[i]
                    found[i] = x = x.further.get(turn) or self.remember(words[i], (*x.skipped, turn), x.further)
                    parts[i] = x.ids
                nth += 1
                turns = turns + 1 + self.kept(keys[left], nth)
                merges = np.array([found[i].merges for i in left.tolist()])
        for i, word in whole.items():
            # No more than three merges a character come up.
            skipped = set((np.cumsum(self.kept(keys[i], np.arange(3 * len(word))) + 1) - 1).tolist()) if self.dropout else ()
            parts[i] = np.array(self.segment(word, skipped)[0], "<i4").tobytes()
        return np.frombuffer(b"".join(parts), "<i4")


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text that any segmentation ``ids`` was made from."""
    return b"".join(map(vocabulary.bytes.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def encode_documents(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, ids, n_ids, lossless) per row of ``docs``; ``model`` is a model file on every machine.

    ``lossless`` says that decoding ``ids`` gave the text back.  A null text has
    null ids and an empty one no ids; repeated rows are encoded alike and other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        encoder = Encoder(known, dropout, seed)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                docs = part.column(0).to_pylist()
                ids = [None if t is None else encoder.encode(t, d or 0) for d, t in zip(docs, texts, strict=True)]
                back = [None if t is None else decode(known, i) == t for t, i in zip(texts, ids, strict=True)]
                sizes = [None if i is None else len(i) for i in ids]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(sizes, pa.int64()), pa.array(back, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_ids", "lossless"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, lossless boolean"
    )
