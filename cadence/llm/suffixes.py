"""Suffix arrays by two-stage sorting, with numpy working bucket by bucket."""

from __future__ import annotations

import numpy as np

#: Ends a text inside a joined one; UTF-8 never contains this byte.
SEPARATOR = 0xFF


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them; the last seven positions have none."""
    count = len(text) - 7
    words = np.zeros(count, np.uint64)
    for i in range(8):
        words <<= np.uint64(8)
        words |= text[i : i + count]
    return words


def _sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in order of their next ``depth`` bytes, refined eight bytes at a time where still equal."""
    words = _words(text)
    keys = words[at]
    order = np.argsort(keys)
    at, keys = at[order], keys[order]
    last = len(words) - 1
    same = np.concatenate([[False], keys[1:] == keys[:-1]])
    for offset in range(8, depth, 8):
        tied = np.flatnonzero(same | np.concatenate([same[1:], [False]]))
        if not len(tied):
            break
        group = np.cumsum(~same)[tied]
        keys = words[np.minimum(at[tied] + offset, last)]
        # Two plain sorts of single numbers take a fraction of one sort by two keys.
        rank = np.empty(len(tied), np.int64)
        order = np.argsort(keys)
        ordered = keys[order]
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        order = np.argsort(group * len(tied) + rank)
        at[tied], keys = at[tied][order], keys[order]
        same[tied] = np.concatenate([[False], (keys[1:] == keys[:-1]) & (group[1:] == group[:-1])])
    return at


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` (bytes, ending in a separator) in order of their next ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly.  Buckets of
    equal first bytes are then scanned in ascending order: what precedes a suffix
    and is larger than it joins the front of its own bucket, in scanning order.
    With the mask ``wanted``, only those positions and the few that their order
    depends on are sorted and returned.
    """
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    # A suffix is smaller than its successor if the next other byte is larger; the last run counts as smaller.
    rises = np.append(text[1:][changes] > text[:-1][changes], True)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], changes, [n - 1]])))
    padded = np.concatenate([text, np.full(8, SEPARATOR, np.uint8)])
    direct = np.flatnonzero(smaller)
    if wanted is not None:  # a smaller suffix matters if it is wanted or induces one that is
        direct = direct[np.diff(np.cumsum(wanted)[direct], prepend=0) > 0]
    direct = _sort_directly(padded, direct, depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]
    whole = []
    for byte in range(256):
        fresh = np.concatenate(fronts[byte]) if fronts[byte] else direct[:0]
        scanned = [fresh]
        while len(fresh):  # runs of one byte induce each other
            before = fresh[fresh > 0] - 1
            fresh = before[(text[before] == byte) & ~smaller[before]]
            scanned.append(fresh)
        bucket = np.concatenate([*scanned, direct[edges[byte] : edges[byte + 1]]])
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        firsts = text[before]
        for part in np.split(before, np.flatnonzero(firsts[1:] != firsts[:-1]) + 1):
            if len(part):
                fronts[text[part[0]]].append(part)
        whole.append(bucket)
    return np.concatenate(whole)


def shares_prefix(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares its first ``length`` bytes with the one before it."""
    padded = np.concatenate([text, np.full(length + 8, SEPARATOR, np.uint8)])
    out = np.zeros(len(suffixes), bool)
    words = _words(padded)
    pairs = np.arange(1, len(suffixes))
    for offset in [*range(0, length - 7, 8), length - 8]:
        pairs = pairs[words[suffixes[pairs] + offset] == words[suffixes[pairs - 1] + offset]]
    out[pairs] = True
    return out
