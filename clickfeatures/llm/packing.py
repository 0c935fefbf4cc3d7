"""Pack tokenised documents into as few sequences of fixed length as possible.

Lengths are whole numbers up to the capacity, so the numbers of pieces of each
length describe the whole corpus in a table of fixed size.  The driver plans
on that table; pieces then find their places through their rank among the
pieces of their length.

Large pieces follow the linear grouping scheme: sorted by length, they are cut
into groups of equal cardinality and rounded up to each group's largest, which
leaves few sizes.  Each configuration of these sizes is filled as well as it
can be and used as often as the groups last.  The actual pieces take the places
of the rounded ones, and small pieces fill the remaining room by best fit.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.session import materialize

#: Groups of equal cardinality that large lengths are rounded up within.
GROUPS = 64
#: A piece of at least this share of a sequence is large.
LARGE = 1 / 8
#: Pieces of one length are numbered in at least so many parts, as most may have one length.
SALTS = 64
#: Pieces that one part numbers on average, at most; with more pieces come more parts.
PART_ROWS = 1_000_000
#: Words and parts of words whose ids a Python worker remembers: the first ones
#: that it meets, among which the frequent ones are.
KNOWN_WORDS = 200_000
KNOWN_PARTS = 800_000

#: Documents whose words are looked up together.
CHUNK = 3072
#: Parts that are encoded as one text, as each call has its cost.
TOGETHER = 64

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words that are certain to be cut where letters, digits and marks meet.  What
#: may be a contraction, a special token or a composed letter stays whole.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:;=-@\[-`{-~]+")
_PART = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")


class WordEncoder:
    """Token ids as little-endian 32-bit numbers, by a tokenizer that drops white space and case.

    Such a tokenizer ignores case and never joins what white space separates,
    nor letters with digits or marks, so words and their parts are encoded once
    and remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)  # tokens that end a part
        self._ends[[i for t, i in self._tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _codes(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts that each are one piece to the tokenizer, if it marks the ends of pieces."""
        groups = [parts[i : i + TOGETHER] for i in range(0, len(parts), TOGETHER)]
        out: dict[str, bytes] = {}
        for group, code in zip(groups, self._tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(code.ids, "<u4")
            ends = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                out |= {p: data[a:b] for p, a, b in zip(group, [0, *ends[:-1]], ends, strict=True)}
            else:
                out |= self._single(group)
        return out

    def _single(self, words: list[str]) -> dict[str, bytes]:
        codes = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(code.ids, "<u4").tobytes() for w, code in zip(words, codes, strict=True)}

    def forget(self) -> None:
        """Let go of the words seen so far."""
        self._words, self._parts = {}, {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known, parts = self._words, self._parts
        ids = {w: known.get(w) for w in {w for words in split for w in words}}
        unknown = [w for w, code in ids.items() if code is None]
        cut = {w: _PART.findall(w.lower()) for w in unknown if _PLAIN.fullmatch(w)}
        new = self._codes(list({p for of in cut.values() for p in of if p not in parts}))
        ids |= self._single([w for w in unknown if w not in cut])
        if len(parts) < KNOWN_PARTS:
            parts |= new
        for word, of in cut.items():
            ids[word] = b"".join([parts[p] if p in parts else new[p] for p in of])
        if len(known) < KNOWN_WORDS:
            known |= {w: ids[w] for w in unknown}
        for words in split:
            yield b"".join(map(ids.__getitem__, words))


@functools.cache
def _encoder(path: str) -> WordEncoder:
    """One for each Python worker, which outlives its tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of up to ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    A document is its tokens and ``end_id``; NULL text counts as empty.
    ``tokenizer`` is the path of a tokenizers file that drops white space,
    readable on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(at, CHUNK)
                    texts = [t or "" for t in part.column(1).to_pylist()]
                    rows = []
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                        ids = memoryview(ids + end)
                        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                            data = ids[start : start + 4 * capacity]
                            rows.append((doc_id, piece, start // 4, len(data) // 4, zlib.crc32(data)))
                    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])
        finally:
            encoder.forget()  # the worker goes on to other stages, which need the memory

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def _numbered(df: DataFrame, size: str, order: list[str], counts: np.ndarray) -> DataFrame:
    """Number the rows of each ``size`` from 0 in ``rank``; ``counts`` says how many each has.

    Tasks are sent a row for each part: SALTS for each size, and one for each PART_ROWS rows.
    """
    parts = F.element_at(F.lit((SALTS + counts // PART_ROWS).tolist()), (F.col(size) + 1).cast("int"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), parts))
    before = Window.partitionBy(size).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy(size, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(size, "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    nth = F.row_number().over(Window.partitionBy(size, "_salt").orderBy(*order)) - 1
    return (
        salted.withColumn("rank", nth.cast("long"))
        .join(F.broadcast(starts), [size, "_salt"])
        .withColumn("rank", F.col("rank") + F.col("_from"))
        .drop("_salt", "_from")
    )


def _counts(df: DataFrame, size: str, capacity: int) -> np.ndarray:
    """Rows of each size from 0 to ``capacity``."""
    out = np.zeros(capacity + 1, np.int64)
    for row in df.groupBy(size).count().collect():
        out[row[0]] = row[1]
    return out


@dataclass
class Places:
    """Runs of numbered pieces and the numbered places that they take."""

    first: list[int] = field(default_factory=list)
    place: list[int] = field(default_factory=list)

    def add(self, first: int, place: int) -> None:
        self.first.append(first)
        self.place.append(place)

    def column(self, number: str):
        """The place of each piece; runs have no gaps between them."""
        order = np.argsort(np.array(self.first, np.int64))
        first, place = np.array(self.first, np.int64)[order], np.array(self.place, np.int64)[order]

        @F.pandas_udf("long")
        def at(numbers: pd.Series) -> pd.Series:
            run = np.searchsorted(first, numbers, side="right") - 1
            return pd.Series(place[run] + numbers.to_numpy() - first[run])

        return at(number)


def _fill(room: int, sizes: np.ndarray, left: np.ndarray) -> list[int]:
    """Groups (repeated ones repeat) whose sizes fill ``room`` best."""
    used = np.full(room + 1, -1)  # the last group that reaches a total; -2 for the start
    used[0] = -2
    for g in np.flatnonzero(left):
        for _ in range(min(left[g], room // sizes[g])):
            reached = np.flatnonzero(used[: room + 1 - sizes[g]] != -1) + sizes[g]
            reached = reached[used[reached] == -1]
            if not len(reached):
                break
            used[reached] = g
    total, out = int(np.flatnonzero(used != -1)[-1]), []
    while total:
        out.append(int(used[total]))
        total -= int(sizes[out[-1]])
    return out


def plan_large(counts: np.ndarray, capacity: int) -> tuple[Places, int]:
    """Sequences for large pieces, numbered from the longest down, and how many there are."""
    lengths = np.arange(len(counts))[::-1]
    ends = np.cumsum(counts[::-1])
    total = int(ends[-1])
    cuts = sorted({total * g // GROUPS for g in range(GROUPS + 1)})
    starts, left = np.array(cuts[:-1], np.int64), np.diff(cuts)
    sizes = lengths[np.searchsorted(ends, starts, side="right")]
    places, sequences, after = Places(), 0, starts.copy()
    while left.any():
        g = int(np.flatnonzero(left)[0])
        others = left.copy()
        others[g] -= 1
        groups, uses = np.unique([g, *_fill(capacity - int(sizes[g]), sizes, others)], return_counts=True)
        times = int((left[groups] // uses).min())
        if not times:  # the path used a group more often than it lasts
            groups, uses, times = np.array([g]), np.array([1]), int(left[g])
        for k, n in zip(groups, uses, strict=True):
            for _ in range(n):
                places.add(int(after[k]), sequences)
                after[k] += times
            left[k] -= n * times
        sequences += times
    return places, sequences


def plan_small(counts: np.ndarray, rooms: np.ndarray, capacity: int) -> tuple[Places, int]:
    """Best fit of small pieces, longest first, into sequences numbered by their room.

    Pieces are numbered from the shortest up, sequences from the fullest up;
    sequences beyond them are new, and the second value says how many.
    """
    piece_from, room_from = np.cumsum(counts) - counts, np.cumsum(rooms) - rooms
    open_: dict[int, list[tuple[int, int]]] = {r: [(int(room_from[r]), int(n))] for r, n in enumerate(rooms) if n}
    order, last, known = sorted(open_), int(rooms.sum()), int(rooms.sum())
    places = Places()

    def leave(room: int, first: int, n: int) -> None:
        if room not in open_:
            open_[room] = []
            bisect.insort(order, room)
        open_[room].append((first, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        piece, n = int(piece_from[length]), int(counts[length])
        while n:
            i = bisect.bisect_left(order, length)
            if i == len(order):
                more = -(-n // (capacity // length))
                leave(capacity, last, more)
                last += more
                continue
            room = order[i]
            first, m = open_[room].pop()
            # The fullest sequence that fits takes all that it can, then the next does.
            each = min(room // length, n)
            times = min(m, n // each)
            for _ in range(each):
                places.add(piece, first)
                piece += times
            n -= each * times
            if m > times:
                open_[room].append((first + times, m - times))
            if not open_[room]:
                del open_[room], order[i]
            leave(room - each * length, first, times)
    return places, last - known


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes: token_pieces, sequence_id and offset.

    Offsets within a sequence are gapless from 0.  Only documents of more than
    ``capacity`` tokens are cut.  NULL and repeated ids are fine: every row is
    packed on its own.  No documents give no pieces.
    """
    order = ["doc_id", "piece", "ids_crc32"]
    pieces = materialize(token_pieces(docs, tokenizer, capacity), "token-pieces")
    counts = _counts(pieces, "length", capacity)
    pieces = materialize(_numbered(pieces, "length", order, counts), "numbered-pieces")
    least = int(capacity * LARGE)
    whole = int(counts[capacity])

    large = counts.copy()
    large[:least] = large[capacity] = 0
    places, sequences = plan_large(large, capacity)
    longer = (int(large.sum()) - np.cumsum(large)).tolist()  # pieces before those of a length
    number = F.element_at(F.lit(longer), (F.col("length") + 1).cast("int")) + F.col("rank")
    put = materialize(
        pieces.where((F.col("length") >= least) & (F.col("length") < capacity))
        .withColumn("number", number)
        .withColumn("sequence_id", places.column("number") + whole),
        "large-pieces",
    )
    full = pieces.where(F.col("length") == capacity).withColumn("sequence_id", F.col("rank"))

    room = (F.lit(capacity) - F.sum("length")).alias("room")
    rooms = materialize(put.groupBy("sequence_id").agg(room), "rooms")
    free = _counts(rooms, "room", capacity)
    rooms = _numbered(rooms, "room", ["sequence_id"], free)
    small = counts.copy()
    small[least:] = 0
    places, _ = plan_small(small, free, capacity)

    def numbered_from(counted: np.ndarray, size: str):
        before = (np.cumsum(counted) - counted).tolist()
        return F.element_at(F.lit(before), (F.col(size) + 1).cast("int")) + F.col("rank")

    slots = rooms.select(numbered_from(free, "room").alias("slot"), "sequence_id")
    fitted = (
        pieces.where(F.col("length") < least)
        .withColumn("number", numbered_from(small, "length"))
        .withColumn("slot", places.column("number"))
        .join(slots, "slot", "left")
        .withColumn("sequence_id", F.coalesce("sequence_id", F.col("slot") + whole))
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id"]
    before = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), *order).rowsBetween(Window.unboundedPreceding, -1)
    packed = full.select(columns).unionByName(put.select(columns)).unionByName(fitted.select(columns))
    return packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
