"""Remove every byte of a string that the corpus has had before.

A string of ``length`` bytes is removed wherever it starts but first.  Only
suffixes whose string may occur twice are sorted, a bucket at a time:

1. Each string has an anchor, the short substring in it with the smallest hash.
   Equal strings have equal anchors at equal places, so strings whose anchor
   occurs once in the corpus are unique, and only anchors are shuffled.
2. Neighbouring strings with one anchor are one slice of text.  Of equal slices
   all but the first are repeats as a whole.  Each task finds those that it has
   itself, and sends only first ones to the bucket of their anchor.  Around an
   anchor that very many texts have, strings travel on their own, each to its
   own bucket.
3. The suffixes of the remaining slices are sorted with the ranks of a
   difference cover, which puts equal strings side by side.

Equal texts are one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.llm.shingles import chunks, mix
from clickfeatures.llm.suffixes import PERIOD, sorted_suffixes, words_at
from clickfeatures.session import materialize

#: Bytes of an anchor.
ANCHOR = 32
#: Slices whose suffixes are sorted together, in bytes.
SORTED_BYTES = 4 << 20
#: An anchor in more places than this has no common bucket, as its slices could exceed SORTED_BYTES.
CROWDED = SORTED_BYTES // 200
_SEGMENT = 1 << 18


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Where the anchor of the string from each position is."""
    n = len(data) - length + 1
    out, width = np.empty(max(n, 0), np.int64), length - ANCHOR + 1
    low = np.uint64(2 * _SEGMENT - 1)
    for at in range(0, n, _SEGMENT):
        part = data[at : at + _SEGMENT + length - 1]
        least = (_hashes(part, np.arange(len(part) - ANCHOR + 1), ANCHOR) & ~low) | np.arange(len(part) - ANCHOR + 1, dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        out[at : at + len(least)] = (least & low).astype(np.int64) + at
    return out


def _hashes(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    words, out = words_at(data), np.zeros(len(at), np.uint64)
    for i in sorted({*range(0, size - 7, 8), size - 8}):
        out = (out ^ words[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix(out)


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: text number, first start, strings, anchor position."""
    anchors = _anchors(data, length)
    text = np.searchsorted(bounds, np.arange(len(anchors)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(anchors)) + length <= bounds[text + 1]) if len(anchors) else np.zeros(0, int)
    anchors, text = anchors[inside], text[inside]
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]) if len(inside) else np.zeros(0, int)
    return text[new], inside[new], np.diff(np.r_[new, len(inside)]), anchors[new]


def _anchor_rows(length: int):
    """(anchor, text_key, times): each text's different anchors, and in how many places it has them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for first, data, bounds in chunks(batch.column("text")):
                text, _, _, at = _runs(data, bounds, length)
                anchors = _hashes(data, at, ANCHOR)
                order = np.lexsort((anchors, text))
                anchors, text = anchors[order], text[order]
                new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]) if len(at) else order
                times = np.diff(np.r_[new, len(at)]).astype(np.int32)
                columns = [anchors[new].view(np.int64), keys[first + text[new]], times]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "text_key", "times"])

    return rows


_SLICES = "anchor long, slice binary, first_id long, text_key long, start long, stop long"


def _batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names = [c.split()[0] for c in _SLICES.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _first_slices(raw: bytes, at: np.ndarray, ids: np.ndarray, keys: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[pa.Array, np.ndarray, pa.RecordBatch]:
    """The slice of each row, whether it is the first such slice, and the spans of those that aren't.

    Rows are in the order of the corpus; ``at`` is a slice's place in ``raw``.
    Spans have no slice, and their text's key in place of an anchor.
    """
    slices = pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + size).tolist(), strict=True)], pa.binary())
    codes = slices.dictionary_encode().indices.to_numpy()  # numbered as they appear
    new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    joined = np.zeros(len(at), bool)  # with the span before
    joined[1:] = ~new[1:] & ~new[:-1] & (keys[1:] == keys[:-1]) & (ids[1:] == ids[:-1]) & (start[1:] <= (start + size)[:-1])
    a, b = np.flatnonzero(~new & ~joined), np.flatnonzero(~new & ~np.r_[joined, False][1:])
    return slices, new, _batch(keys[a], pa.nulls(len(a), pa.binary()), ids[a], keys[a], start[a], (start + size)[b])


def _slices(length: int):
    """Slices whose anchor is in the list ``anchors``: the first of equal ones, and spans of the others.

    Where the anchor is in the list ``crowded`` too, the slice is taken apart.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_keys, all_ids = batch.column("text_key").to_numpy(), batch.column("first_id").to_numpy()
            for first, data, bounds in chunks(batch.column("text")):
                text, at, n, anchor = _runs(data, bounds, length)
                anchor = _hashes(data, anchor, ANCHOR).view(np.int64)
                listed, crowded = (np.isin(anchor, batch.column(c).slice(first, len(bounds) - 1).flatten().to_numpy()) for c in ("anchors", "crowded"))
                order = np.lexsort((at, all_keys[first + text], all_ids[first + text]))
                order = order[listed[order]]
                if not len(order):
                    continue
                raw, text, at, n, anchor = data.tobytes(), text[order], at[order], n[order], anchor[order]
                ids, keys, start, size = all_ids[first + text], all_keys[first + text], at - bounds[text], n + length - 1
                slices, new, spans = _first_slices(raw, at, ids, keys, start, size)
                yield spans
                whole, apart = new & ~crowded[order], np.flatnonzero(new & crowded[order])
                yield _batch(anchor[whole], slices.filter(pa.array(whole)), ids[whole], keys[whole], start[whole], (start + size)[whole])
                if len(apart):
                    of = np.repeat(apart, n[apart])
                    within = np.arange(len(of)) - np.repeat(np.cumsum(n[apart]) - n[apart], n[apart])
                    at, ids, keys, start = at[of] + within, ids[of], keys[of], start[of] + within
                    strings, new, spans = _first_slices(raw, at, ids, keys, start, np.full(len(of), length))
                    yield spans
                    bucket = _hashes(data, at[new], length).view(np.int64)
                    yield _batch(bucket, strings.filter(pa.array(new)), ids[new], keys[new], start[new], start[new] + length)

    return rows


def _repeats(length: int):
    """(first_id, text_key, start, stop) of strings that have started before, from slices sorted by anchor and content.

    Rows without a slice are such spans already.
    """

    columns = ["first_id", "text_key", "start", "stop"]

    def spans(*found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the first of each slice, with whole anchors
        since, size, anchor, last = 0, 0, None, (None, None)
        for batch in batches:
            known = pc.is_null(batch.column("slice"))
            yield batch.filter(known).select(columns)
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            anchors, slices = batch.column("anchor").to_numpy(), batch.column("slice")
            same = np.r_[(anchors[0], slices[0].as_py()) == last, anchors[1:] == anchors[:-1]]
            same[1:] &= pc.equal(slices[1:], slices[:-1]).to_numpy(zero_copy_only=False)
            last = anchors[-1], slices[-1].as_py()
            if same.any():  # as a whole a repeat of the first such slice
                yield batch.filter(pa.array(same)).select(columns)
            firsts = batch.filter(pa.array(~same))
            for row in zip(*(firsts.column(c).to_pylist() for c in ("anchor", "slice", "first_id", "text_key", "start")), strict=True):
                if row[0] != anchor:
                    if since == len(held) - 1:  # an anchor with one slice has no other repeats
                        size -= len(held.pop()[1])
                    if size > SORTED_BYTES:
                        yield spans(*_sorted_repeats(held, length))
                        held, size = [], 0
                    since, anchor = len(held), row[0]
                held.append(row)
                size += len(row[1])
        if held and since == len(held) - 1:
            held.pop()
        if held:
            yield spans(*_sorted_repeats(held, length))

    return search


def _sorted_repeats(rows: list[tuple], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of the slices in which every string has an equal one in an earlier place."""
    rows = sorted(rows, key=lambda r: r[2:])  # by document, then by start
    data = np.frombuffer(b"".join(r[1] for r in rows) + bytes(length + 2 * PERIOD + 8), np.uint8)
    sizes = np.array([len(r[1]) for r in rows])
    n = sizes - length + 1
    of = np.repeat(np.arange(len(rows)), n)
    within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    starts = (np.cumsum(sizes) - sizes)[of] + within
    order = sorted_suffixes(data, starts, length)
    words, new = words_at(data), np.zeros(len(order), bool)
    new[0] = True
    for i in [*range(0, length - 7, 8), length - 8]:
        new[1:] |= words[order[1:] + i] != words[order[:-1] + i]
    # Positions in the block are in the order of the corpus.
    first = np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = np.zeros(len(data), bool)
    repeated[order[order != first]] = True
    again = repeated[starts]
    a = np.flatnonzero(again & ~np.r_[False, again[:-1] & (of[1:] == of[:-1])])
    b = np.flatnonzero(again & ~np.r_[again[1:] & (of[1:] == of[:-1]), False])
    ids, keys, begin = (np.array([r[c] for r in rows], np.int64) for c in (2, 3, 4))
    return ids[of[a]], keys[of[a]], begin[of[a]] + within[a], begin[of[b]] + within[b] + length


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans, and how many bytes and runs went."""
    for batch in batches:
        out = []
        for first_id, key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("first_id", "text_key", "text", "spans")), strict=True):
            data, kept, at, runs = text.encode(), [], 0, 0
            for span in sorted(spans, key=lambda s: (s["start"], s["stop"])):
                if span["start"] > at or not runs:
                    kept.append(data[at : span["start"]])
                    runs += 1
                at = max(at, span["stop"])
            kept = b"".join(kept) + data[at:]
            out.append({"first_id": first_id, "text_key": key, "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
        schema = pa.schema([("first_id", pa.int64()), ("text_key", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        yield pa.RecordBatch.from_pylist(out, schema)


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def remove_repeats(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """What each document loses if strings of ``length`` bytes stay only where they start first.

    First means in the document with the smallest doc_id, and there at the
    earliest start.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept and text_sha256, the digest of the whole text.  kept
    holds the remaining bytes, which may cut a character in two, and is NULL
    where nothing is removed.  NULL texts count as empty; NULL ids come first.
    Rows with the same id and text have the same result.  ``length`` is at
    least 40.  Strings around an anchor in more than ``crowded`` places are
    compared apart from each other; the result is the same with any number.
    """
    text = F.coalesce("text", F.lit(""))
    # Of very many texts some share a 64-bit key.  Equal texts are told by two such
    # keys; from then on a text goes by its first document together with one of them.
    keyed = docs.select("doc_id", _text_key(text).alias("text_key"), F.xxhash64(F.lit(1), text).alias("more_key"), text.alias("text"))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    own = ["first_id", "text_key"]
    texts = materialize(
        keyed.select(
            "doc_id", "text_key", "more_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"), order.alias("order_id")
        ),
        "text-keys",
    )
    firsts = texts.groupBy("text_key", "more_key").agg(F.min("order_id").alias("first_id"))

    anchors = keyed.where(F.octet_length("text") >= length).mapInArrow(_anchor_rows(length), "anchor long, text_key long, times int")
    of = Window.partitionBy("anchor")
    twice = (F.max("times").over(of) > 1) | (F.min("text_key").over(of) != F.max("text_key").over(of))
    shared = anchors.withColumns({"shared": twice, "crowded": F.sum("times").over(of) > crowded}).where("shared")
    lists = materialize(
        shared.groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")),
        "shared-anchors",
    )

    wanted = lists.join(firsts, "text_key")
    found = keyed.withColumn("first_id", order).join(wanted, ["text_key", "more_key", "first_id"]).dropDuplicates(own)
    affected = materialize(found.select("text_key", "first_id", "anchors", "crowded", "text"), "texts-with-shared-anchors")
    sliced = affected.mapInArrow(_slices(length), _SLICES)
    repeats = (
        sliced.repartition("anchor")
        .sortWithinPartitions("anchor", "slice", "first_id", "text_key", "start")
        .mapInArrow(_repeats(length), "first_id long, text_key long, start long, stop long")
    )
    spans = repeats.groupBy(*own).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = affected.select(*own, "text").join(spans, own).mapInArrow(_cut, "first_id long, text_key long, n_removed long, n_spans long, kept binary")
    # A later copy of a text goes as a whole if it holds any such string.
    later = (F.col("order_id") != F.col("first_id")) & (F.col("n_bytes") >= length)
    return (
        texts.join(firsts, ["text_key", "more_key"])
        .join(cut, own, "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(later, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(later, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(later, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
            "text_sha256",
        )
    )
