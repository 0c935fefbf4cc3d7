"""Static binary fuse filters over 64-bit keys.

A filter answers whether a key may be in a fixed set: always yes for members,
and yes for about one in 256 of the others, in some nine bits a key.  Each key
has one cell in each of three neighbouring segments, and the XOR of the three
equals its one-byte fingerprint.  Building peels keys that have a cell to
themselves, layer by layer, and fills the cells in the opposite order.
"""

from __future__ import annotations

import numpy as np

_HEAD = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _cells(h: np.ndarray, segment: int, starts: int) -> np.ndarray:
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of these keys (uint64; repeats count once) as bytes."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    for attempt in range(100):
        starts = segment * max(1, -(-int(n * room) // segment) - 2 + attempt // 10)
        h = _mix(keys, attempt)
        cells = _cells(h, segment, starts)
        filled = _peel(cells, starts + 2 * segment, _fingerprints(h))
        if filled is not None:
            return np.array([(attempt, segment, starts)], _HEAD).tobytes() + filled.tobytes()
    raise RuntimeError("no filter found for these keys")


def _peel(cells: np.ndarray, size: int, fingerprints: np.ndarray) -> np.ndarray | None:
    """Cell values, or None if some keys never get a cell to themselves."""
    n = cells.shape[1]
    count = np.bincount(cells.ravel(), minlength=size)
    owners = np.zeros(size, np.int64)  # sum of the numbers of a cell's keys
    for row in cells:
        np.add.at(owners, row, np.arange(n))
    layers, alone, left = [], np.flatnonzero(count == 1), n
    while len(alone):
        keys, at = np.unique(owners[alone], return_index=True)
        layers.append((keys, alone[at]))
        left -= len(keys)
        touched = cells[:, keys]
        np.subtract.at(count, touched.ravel(), 1)
        np.subtract.at(owners, touched.ravel(), np.tile(keys, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    if left:
        return None
    values = np.zeros(size, np.uint8)
    for keys, own in reversed(layers):
        a, b, c = values[cells[:, keys]]
        values[own] = fingerprints[keys] ^ a ^ b ^ c
    return values


def may_contain(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key (uint64) whether it may be in the filter's set."""
    head = np.frombuffer(blob, _HEAD, 1)[0]
    values = np.frombuffer(blob, np.uint8, offset=_HEAD.itemsize)
    h = _mix(keys, int(head["seed"]))
    a, b, c = values[_cells(h, int(head["segment"]), int(head["starts"]))]
    return (a ^ b ^ c) == _fingerprints(h)
