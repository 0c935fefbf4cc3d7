"""Find stretches of text that repeat one phrase again and again.

A run is a stretch of words in which each word equals the one a fixed period
before it.  All factors of 1, 2, 4, ... words get names (a dictionary of basic
factors): the name of a longer one is made of the names of its halves.  Where
a factor comes again within its own length, over and over at one distance, its
places are an arithmetic progression whose distance is the period of a run.

A run of at least three periods shows at the power of two that its period
reaches but does not pass.  There the next place of each factor in the run is
exactly one period on, so a run is found once, whole, and with its smallest
period.  Factors that a text has only once are left out of all longer ones, so
ordinary prose costs little more than its first two or three levels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfeatures.llm.shingles import chunks

#: Spark type of the column that :func:`repeated_phrases` makes.
FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[*b" \t\n\v\f\r"]] = True


def _names(*parts: np.ndarray) -> np.ndarray:
    """Equal numbers for equal rows of ``parts``, counted from 0."""
    key = parts[0].astype(np.int64)
    for part in parts[1:]:
        key = key * (int(part.max(initial=0)) + 1) + part
    return np.unique(key, return_inverse=True)[1]


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int, least_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of each run, by text, start and period.

    ``words`` holds a number for each word of some texts in order and ``text``
    the number of its text.  ``least_periods`` is at least 3.
    """
    found = [np.zeros((3, 0), np.int64)]
    at, name, size = np.arange(len(words)), _names(text, words) if len(words) else words, 1
    place = np.full(len(words) + 1, -1)
    while len(at):
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        step = np.zeros(len(at), np.int64)  # words to the next place of the same factor
        step[order[:-1][again]] = (at[order[1:]] - at[order[:-1]])[again]

        near = np.flatnonzero((step > size // 2) & (step <= size))
        new = np.flatnonzero(np.r_[True, (np.diff(at[near]) > 1) | (np.diff(step[near]) != 0)][: len(near)])
        first, last = near[new], near[np.r_[new[1:], len(near)][: len(new)] - 1]
        found.append(np.stack([at[first], at[last] - at[first] + size + step[first], step[first]]))

        # Only factors that come more than once can be halves of ones that do.
        often = step > 0
        often[order[1:][again]] = True
        at, name = at[often], name[often]
        place[:] = -1
        place[at] = np.arange(len(at))
        other = place[np.minimum(at + size, len(words))]
        whole = other >= 0
        at, name = at[whole], _names(name[whole], name[other[whole]]) if whole.any() else name[:0]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    long = length >= np.maximum(least_words, least_periods * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(data: np.ndarray, bounds: np.ndarray, least_words: int, least_periods: int) -> pa.StructArray:
    """Runs and collapsed text for each of the texts in ``data``."""
    inside = ~_SPACE[data]
    edge = np.diff(np.r_[False, inside, False].astype(np.int8))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True  # words also end where texts do
    starts = np.flatnonzero((edge == 1) | (cut & np.r_[inside, False]))
    ends = np.flatnonzero((edge == -1) | (cut & np.r_[False, inside]))
    ends = ends[ends > 0]
    letters = np.r_[0, np.cumsum(ends - starts)]
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(letters.astype(np.int64)), pa.py_buffer(data[inside])]
    )
    words = spelled.dictionary_encode().indices.to_numpy()
    counts = np.diff(np.searchsorted(starts, bounds))
    text = np.repeat(np.arange(len(counts)), counts)
    start, length, period = find_runs(words, text, least_words, least_periods)

    # A word goes if a run holds it after the run's first period.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    size = ends - starts
    out = np.zeros(len(data) + 1, bool)
    out[:-1][inside] = np.repeat(kept, size)
    # The byte after each kept word, but the last of its text, becomes the space after it.
    stays = np.flatnonzero(kept)
    spaced = ends[stays[:-1][text[stays[1:]] == text[stays[:-1]]]]
    out[spaced] = True
    spelling = data.copy()
    spelling[spaced] = ord(" ")
    offsets = np.r_[0, np.cumsum(out)][bounds]
    collapsed = pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spelling[out[:-1]]))

    firsts = np.cumsum(counts) - counts
    of = text[start] if len(start) else start
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - (firsts[of] if len(of) else 0), length, period)], fields=list(_RUN))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(counts) + 1)), pa.int32()), runs)
    return pa.StructArray.from_arrays([lists, collapsed], fields=list(_FOUND))


def repeated_phrases(text: Column, least_words: int = 24, least_periods: int = 3) -> Column:
    """A struct of the runs of a text and the text with each phrase kept once.

    ``runs`` lists start (word number from 0), length and period in words of
    every stretch that repeats its smallest period at least ``least_periods``
    times (3 or more), has at least ``least_words`` words and can't be made
    longer, by start, then period.  ``collapsed`` leaves out all words of a run
    after its first period and joins the others by one space.

    Words are what stands between spaces, tabs and line breaks, compared
    exactly.  NULL and empty texts have no runs and collapse to empty text.
    A text of any length is searched whole.  Only the text is read, so other
    columns, repeated rows and empty tables don't matter.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods aren't found")

    @F.arrow_udf(f"struct<{FOUND.replace('runs ', 'runs:', 1).replace('collapsed ', 'collapsed:')}>")
    def search(texts: pa.Array) -> pa.Array:
        parts = [_collapse(data, bounds, least_words, least_periods) for _, data, bounds in chunks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)

    return search(F.coalesce(text, F.lit("")))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then that with the shorter period. NULL without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
