"""Words and word shingles of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of letters, digits and underscores, compared without regard to
case.  Hashes depend on the text alone, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINTS = 0x110000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _lowered_word_characters() -> np.ndarray:
    """Per code point: its lower-case code point if it belongs to words, else 0."""
    table = np.zeros(_CODE_POINTS, np.uint32)
    for code in range(_CODE_POINTS):
        char = chr(code)
        if char.isalnum() or char == "_":
            table[code] = ord(char.lower()[0])
    return table


@cache
def _powers(exponent_bits: int) -> np.ndarray:
    powers = np.full(1 << exponent_bits, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@cache
def _inverse_powers(exponent_bits: int) -> np.ndarray:
    powers = np.full(1 << exponent_bits, pow(int(_BASE), -1, 1 << 64), np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def slices(texts: list[str | None], characters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``characters`` each; a longer text stands alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and held + size > characters:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of some texts: ``hashes``, ``begins`` and ``ends`` (code points), ``bounds`` per text.

    Text i has the words ``bounds[i]:bounds[i + 1]``.  A null text has none.
    """

    def __init__(self, texts: list[str | None]):
        joined = "\n".join(text or "" for text in texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.codes = codes
        self.starts = np.concatenate([[0], np.cumsum([len(text or "") + 1 for text in texts])]).astype(np.int64)
        lowered = _lowered_word_characters()[codes]
        inside = lowered > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(begins, self.starts)
        if len(begins):
            letters = lowered[inside].astype(np.uint64)
            lengths = ends - begins
            first = np.cumsum(lengths) - lengths
            offsets = np.arange(len(letters)) - np.repeat(first, lengths)
            powers = _powers(max(6, int(lengths.max()).bit_length()))
            self.hashes = mix(np.add.reduceat(letters * powers[offsets], first))
        else:
            self.hashes = np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.begins = begins - self.starts[owner]
        self.ends = ends - self.starts[owner]


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, bounds per group) for groups of words ``bounds[i]:bounds[i + 1]``.

    A group of fewer than ``width`` words has one shingle, made of all of them;
    a group without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    at = np.arange(out[-1]) - np.repeat(out[:-1], counts) + np.repeat(bounds[:-1], counts)
    left = np.repeat(bounds[1:], counts)
    value = np.zeros(len(at), np.uint64)
    for _ in range(width):
        there = at < left
        word = np.where(there, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
        value = np.where(there, value * _BASE + word, value)
        at = at + 1
    return mix(value), out


def sequence_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per non-empty group of words ``bounds[i]:bounds[i + 1]``, of all its words in order."""
    sizes = np.diff(bounds)
    nth = np.arange(bounds[-1] - bounds[0]) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    terms = hashes[bounds[0] : bounds[-1]] * _powers(max(6, int(sizes.max(initial=0)).bit_length()))[nth]
    return mix(np.add.reduceat(terms, bounds[:-1] - bounds[0])) if len(sizes) else np.zeros(0, np.uint64)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` words from each word on, of all of them in order."""
    bits = max(6, len(hashes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(bits)[: len(hashes)], dtype=np.uint64)])
    runs = sums[width:] - sums[:-width]
    return mix(runs * _inverse_powers(bits)[: len(runs)])
