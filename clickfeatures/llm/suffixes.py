"""Order suffixes of a block of bytes with the ranks of a difference cover.

Sorting suffixes of repetitive text compares the same long stretches again and
again.  Here a sample of positions is ranked once.  The sample is periodic and
chosen so that any two positions reach sampled ones by the same short step, so
two suffixes are ordered by their first bytes or by two ranks.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo PERIOD is a difference of two members of COVER.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

_STEP = np.array([
    [next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER) for j in range(PERIOD)]
    for i in range(PERIOD)
])


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts as they do; the last seven positions have none."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))


def _heads(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The first PERIOD bytes from each position as numbers, the most significant one last."""
    return [words[at + i].astype(np.uint64) for i in (PERIOD - 8, 16, 8, 0)]


def _ranked(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and for each row in that order whether it differs from the one before."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, new


def cover_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each sampled position by its next ``depth`` bytes or more."""
    at = np.flatnonzero(np.isin(np.arange(len(data) - PERIOD - 7) % PERIOD, COVER))
    ranks = np.zeros(len(data) + 2 * depth + 2 * PERIOD, np.int64)
    order, new = _ranked(_heads(words_at(data), at))
    ranks[at[order]] = np.cumsum(new)
    known = PERIOD
    while known < depth:
        order, new = _ranked([ranks[at + known], ranks[at]])
        ranks[at[order]] = np.cumsum(new)
        known *= 2
    return ranks


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in an order that has those with equal next ``depth`` bytes side by side.

    ``data`` ends with at least ``depth`` + 2 * PERIOD bytes that no start needs.
    Suffixes are sorted by their first PERIOD bytes, then ties are split around
    one of them at a time, by the ranks of the cover.
    """
    ranks = cover_ranks(data, depth)
    order, new = _ranked(_heads(words_at(data), starts))
    out, group = starts[order], np.cumsum(new)
    open_ = np.arange(len(out))
    while True:
        first = np.flatnonzero(np.r_[True, group[open_][1:] != group[open_][:-1]]) if len(open_) else np.zeros(0, int)
        sizes = np.diff(np.r_[first, len(open_)])
        tied = np.repeat(sizes > 1, sizes)
        open_, sizes = open_[tied], sizes[sizes > 1]
        if not len(open_):
            return out
        middle = np.cumsum(sizes) - sizes + sizes // 2
        mine, pivot = out[open_], np.repeat(out[open_[middle]], sizes)
        step = _STEP[mine % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[mine + step] - ranks[pivot + step])
        of = np.repeat(np.arange(len(sizes)), sizes)
        by = np.lexsort((side, of))
        out[open_] = mine[by]
        side, of = side[by], of[by]
        new = np.r_[True, (side[1:] != side[:-1]) | (of[1:] != of[:-1])]
        group[open_] = np.cumsum(new)
        open_ = open_[side != 0]
