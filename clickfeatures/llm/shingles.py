"""Hashes of words and word n-grams, for whole Arrow batches at a time.

Words are runs of letters and digits; every character beyond ASCII counts as a
letter.  Callers lower the case first where case must not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes that are worked on at a time (one text may have more).
CHUNK_BYTES = 4 << 20

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def chunks(texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, where each text begins and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK_BYTES, side="right")) - 1)
        b = min(b, len(texts))
        yield a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b


@dataclass
class Words:
    """Hash, first and last byte of each word, and how many words each text has."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> Words:
        inside = _IN_WORD[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        if len(data):
            cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
            first[cuts] = inside[cuts]
            last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes, left, at = np.zeros(len(starts), np.uint64), np.arange(len(starts)), 0
        size = ends - starts
        while len(left):
            hashes[left] = hashes[left] * np.uint64(0x100000001B3) + data[starts[left] + at] + np.uint64(1)
            at += 1
            left = left[size[left] > at]
        return cls(mix(hashes), starts, ends, np.diff(np.searchsorted(starts, bounds)))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's word n-grams in order, and how many each has.

        A text of fewer than n words has one, made of all its words.
        """
        h, counts = self.hashes, self.counts
        out = np.zeros(len(h), np.uint64)
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(h))  # words from here to the text's end
        for i in range(n):
            reach = np.flatnonzero(left > i)
            out[reach] = (out[reach] + h[reach + i]) * np.uint64(0x9E3779B97F4A7C15)
        whole = left >= n
        firsts = (np.cumsum(counts) - counts)[(counts > 0) & (counts < n)]
        whole[firsts] = True
        kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        return mix(out[whole]), kept
