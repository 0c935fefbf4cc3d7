"""Documents whose word 5-grams overlap, found with few and verified with all.

Texts that agree in a band of MinHash values are candidates.  Their values are
compared a part at a time, and a pair is dropped as soon as the posterior
probability that its Jaccard similarity reaches the threshold falls below a
tolerance.  Pairs that are left are verified on their full sets of n-grams.

Pairs never become rows.  Candidates with one band value meet in blocks of
limited size, two blocks at a time, and a task reports for each text how many
partners it has there and one text that stands for those it is connected with.
A pair counts in the first band that it shares only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.llm.components import connected
from clickfeatures.llm.exact_copies import one_of_each
from clickfeatures.llm.shingles import Words, chunks, mix
from clickfeatures.session import materialize

WORDS = 5
#: At similarity 0.8 two texts share a band with probability 0.99997.
BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
#: Values compared before each decision to go on.
STEP = 16
#: Texts of a block; a task holds two blocks.
BLOCK = 512
#: Pairs compared at a time, and common n-grams that texts are compared by at a time.
PAIRS, COLUMNS = 1 << 17, 1 << 14

_SCALE = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values (uint32) of each text that has n-grams, one row each."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), VALUES), np.uint32)
    for i in range(VALUES if len(starts) else 0):
        out[:, i] = np.minimum.reduceat(((grams * _SCALE[i]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND_VALUES])
    return keys


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """How many of the first STEP, 2 * STEP, ... values must agree for a pair to go on.

    With fewer, the similarity reaches the threshold with a probability below
    ``tolerance``, given the matches and that all similarities were as likely.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(s / threshold) + (n - m) * np.log((1 - s) / (1 - threshold)) )
            if density[s >= threshold].sum() >= tolerance * density.sum():
                break
        out.append(m)
    return out


def _pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within groups of so many neighbouring rows, about PAIRS at a time."""
    first = np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes * (sizes - 1) // 2)
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, side="right")))
        rows = np.arange(first[at], first[to - 1] + sizes[to - 1])
        earlier = rows - np.repeat(first[at:to], sizes[at:to])
        b = np.repeat(rows, earlier)
        a = np.arange(len(b)) - np.repeat(np.cumsum(earlier) - earlier, earlier) + np.repeat(rows - earlier, earlier)
        yield a, b
        at = to


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows with all of each cell's together, and the sizes of the cells."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        cells = rest["cell"].to_numpy()
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.zeros(1, int)
        if starts[-1]:
            yield rest[: starts[-1]].combine_chunks(), np.diff(starts)
            rest = rest[starts[-1] :]
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.array([len(rest)])


def _likely_pairs(table: pa.Table, sizes: np.ndarray, least: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that are to meet here and that MinHash values don't rule out."""
    values = np.frombuffer(b"".join(table["minhash"].to_pylist()), np.uint32).reshape(-1, VALUES)
    keys, bands = table["key"].to_numpy().view(np.uint64), band_keys(values)
    mixed, second = (table[c].to_numpy() for c in ("mixed", "second"))
    for a, b in _pairs(sizes):
        meet = (~mixed[a] | (second[a] != second[b])) & (keys[a] == keys[b])
        a, b = a[meet], b[meet]
        equal = np.zeros(len(a), np.int32)
        for step, enough in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            equal += (values[a, part] == values[b, part]).sum(axis=1, dtype=np.int32)
            stay = equal >= enough
            a, b, equal = a[stay], b[stay], equal[stay]
        shared = bands[a] == bands[b]
        here = bands[a, shared.argmax(axis=1)] == keys[a]
        yield a[here], b[here]


def _cells(members: DataFrame) -> DataFrame:
    """Where each member (key, node) of a key meets the others: in one cell for each block of the key."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = members.join(sizes, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return placed.select(
        "key", "node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        (F.col("own") != F.col("other")).alias("mixed"), (F.col("own") > F.col("other")).alias("second"),
    )


def _together(cells: DataFrame, payload: DataFrame) -> DataFrame:
    return cells.join(payload, "node").repartition("cell").sortWithinPartitions("cell", "key")


def _node(text: Column) -> Column:
    """What stands for a text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _lowered(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _node(F.col("text")).alias("node"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))


def _minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, node, minhash) of each text; without words there is no minhash."""
    for batch in batches:
        out: list[bytes | None] = []
        for _, data, bounds in chunks(batch.column("text")):
            grams, counts = Words.of(data, bounds).ngrams(WORDS)
            values = iter(signatures(grams, counts))
            out += [next(values).tobytes() if n else None for n in counts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), pa.array(out, pa.binary())], names=["doc_id", "node", "minhash"])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, minhash, grams): each text's distinct n-grams, sorted."""
    for batch in batches:
        for at, data, bounds in chunks(batch.column("text")):
            grams, counts = Words.of(data, bounds).ngrams(WORDS)
            sets = [np.unique(g).tobytes() for g in np.split(grams, np.cumsum(counts)[:-1])]
            values = [v.tobytes() for v in signatures(grams, counts)]
            nodes = batch.column("node").slice(at, len(counts))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(values, pa.binary()), pa.array(sets, pa.binary())], names=["node", "minhash", "grams"])


def _likely(least: list[int]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, sizes in _whole_cells(batches):
            found = np.zeros(len(table), bool)
            for a, b in _likely_pairs(table, sizes, least):
                found[a] = found[b] = True
            yield from table.select(["key", "node"]).filter(pa.array(found)).to_batches()

    return search


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each of n rows is connected with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _verified(least: list[int], threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, sizes in _whole_cells(batches):
            links, pairs = np.zeros(len(table), np.int64), [(np.zeros(0, int), np.zeros(0, int))]
            grams = table["grams"].to_pylist()
            ends = np.cumsum(sizes)
            for a, b in _likely_pairs(table, sizes, least):
                cell = np.searchsorted(ends, a, side="right")
                for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(cell)) + 1) if len(a) else ():
                    similar = _jaccard(a[part], b[part], grams) >= threshold - 1e-12
                    pairs.append((a[part][similar], b[part][similar]))
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            np.add.at(links, a, 1)
            np.add.at(links, b, 1)
            linked = np.flatnonzero(links)
            nodes = table["node"]
            yield pa.RecordBatch.from_arrays(
                [nodes.take(linked).combine_chunks(), nodes.take(_roots(len(table), a, b)[linked]).combine_chunks(), pa.array(links[linked])],
                names=["node", "root", "links"],
            )

    return verify


def _jaccard(a: np.ndarray, b: np.ndarray, grams: list[bytes]) -> np.ndarray:
    """Exact similarity of the sets of each pair; every set is a row of bits."""
    rows, ab = np.unique(np.r_[a, b], return_inverse=True)
    sets = [np.frombuffer(grams[r], np.uint64) for r in rows]
    size = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1  # what one set has alone takes no column
    row, column = np.repeat(np.arange(len(rows)), size)[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = column.argsort(kind="stable")
    row, column = row[order], column[order]
    a, b = ab[: len(a)], ab[len(a) :]
    both = np.zeros(len(a), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        bits = np.zeros((len(rows), COLUMNS), bool)
        bits[row[here], column[here] - first] = True
        words = np.packbits(bits, axis=1).view(np.uint64)
        for at in range(0, len(a), 1 << 14):
            part = slice(at, at + (1 << 14))
            both[part] += np.bitwise_count(words[a[part]] & words[b[part]]).sum(axis=1, dtype=np.int64)
    return both / (size[a] + size[b] - both)


def _texts(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """One row per different text: node, class_id, links, copies, and whether it names its class."""
    least = least_matches(threshold, tolerance)
    lowered = _lowered(docs)
    texts = materialize(
        lowered.mapInArrow(_minhash, "doc_id long, node binary, minhash binary")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("minhash").alias("minhash")),
        "text-minhashes",
    )

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("minhash").to_pylist()), np.uint32).reshape(-1, VALUES)
            flat = pa.array(band_keys(values).view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS), flat)
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], names=["node", "keys"])

    hashed = texts.where("minhash IS NOT NULL").select("node", "minhash")
    members = materialize(hashed.mapInArrow(keys, "node binary, keys array<long>").select("node", F.explode("keys").alias("key")), "bands")
    likely = materialize(
        _together(_cells(members), hashed).mapInArrow(_likely(least), "key long, node binary").distinct(), "likely-similar"
    )

    # Full sets of n-grams travel only for texts that still have a likely partner.
    wanted = likely.select("node").distinct().join(texts.select("node", "first_id"), "node")
    found = lowered.alias("d").join(wanted.alias("w"), F.expr("d.node = w.node AND d.doc_id <=> w.first_id")).select("d.node", "d.text")
    sets = found.mapInArrow(_gram_sets, "node binary, minhash binary, grams binary")
    sets = materialize(sets.groupBy("node").agg(F.max("minhash").alias("minhash"), F.max("grams").alias("grams")), "gram-sets")
    linked = materialize(
        _together(_cells(likely), sets).mapInArrow(_verified(least, threshold), "node binary, root binary, links long"), "links"
    )
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))

    named = (
        texts.select("node", "first_id", "copies")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .select("node", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    )
    least_id = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))
    classes = named.groupBy("root").agg(least_id.alias("least"))
    return named.join(classes, "root").select(
        "node", F.col("least.first_id").alias("class_id"), "links", "copies", (F.col("node") == F.col("least.node")).alias("names")
    )


def similar_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: doc_id, class_id, links and copies.

    Texts are linked if the sets of their word 5-grams, in lower case, have a
    Jaccard similarity of at least ``threshold``, and documents that links or
    equal texts connect are a class, named by its smallest doc_id.  ``links``
    counts the different texts that a text is linked with, ``copies`` the
    documents with the same text.  Texts of one to four words have one n-gram;
    texts without words, and NULL texts, which count as empty, are only alike
    if they are equal.  Repeated rows stay; other columns don't matter.
    """
    texts = _texts(docs, threshold, tolerance)
    return _lowered(docs).select("doc_id", "node").join(texts, "node").select("doc_id", "class_id", "links", "copies")


def keep_one(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: one with the doc_id that names it.

    All columns stay.  NULL ids come last, so such a row stays only where its
    class has no other id.  Rows are told apart by id and text, so classes keep
    a row each also if they share an id.
    """
    stays = _texts(docs, threshold, 1e-6).where("names").select("class_id", "node")
    return one_of_each(docs, _node(F.col("text")), stays)
