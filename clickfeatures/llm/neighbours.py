"""Nearest vectors through an inverted multi-index.

Both halves of the vectors are quantised on their own, so a cell is a pair of
centroids and few centroids make many cells.  Vectors are dealt into shards of
limited size, and every query goes to every shard.  There it visits cells by
the least distance that their vectors can have, kept in a heap, until no cell
that is left can hold a nearer vector than the k found.  So results are exact;
how much is compared depends on how far the vectors are clustered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Centroids for each half of the vectors; cells are their pairs.
CENTROIDS = 32
#: Vectors that centroids are fitted on, at most.
SAMPLE = 20_000
#: Bytes of vectors in a shard, at most on average: what one task holds.
SHARD_BYTES = 128 << 20
#: Queries that visit the cells of a shard together.
GROUP = 256


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and the second half."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to their centroids."""
        half = self.first.shape[1]
        return _squared(x[:, :half], self.first), _squared(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)


def visits(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, enough: int) -> Iterator[tuple[float, np.ndarray]]:
    """All cells that hold vectors, by summed distance, in runs of at least ``enough`` vectors.

    Each run comes with its least sum; no later cell has a smaller one.
    """
    i_of, j_of = a.argsort(), b.argsort()
    heap, found, least, run = [(a[i_of[0]] + b[j_of[0]], 0, 0)], 0, 0.0, []
    while heap:
        far, i, j = heapq.heappop(heap)
        cell = int(i_of[i]) * len(b) + int(j_of[j])
        if sizes[cell]:
            least = least if run else far
            run.append(cell)
            found += sizes[cell]
            if found >= enough:
                yield least, np.array(run)
                found, run = 0, []
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i_of[i]] + b[j_of[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i_of[i + 1]] + b[j_of[0]], i + 1, 0))
    if run:
        yield least, np.array(run)


class Shard:
    """Vectors that one task holds, those of a cell together."""

    def __init__(self, index: MultiIndex, ids: np.ndarray, x: np.ndarray) -> None:
        cells = index.cells(x)
        order = cells.argsort(kind="stable")
        self.index, self.ids, self.x = index, ids[order], x[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(index.first) * len(index.second) + 1))
        self.radii = []
        for far in index.distances(x):
            radius, near = np.zeros(far.shape[1]), far.argmin(axis=1)
            np.maximum.at(radius, near, np.sqrt(np.maximum(far.min(axis=1), 0)))
            self.radii.append(radius)
        self.rounding = 1e-7 * (x**2).sum(axis=1).max()

    def nearest(self, ids: np.ndarray, x: np.ndarray, k: int, enough: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, id and distance of the k nearest vectors of each query."""
        # A vector is at least as far as its centroid less the centroid's radius.
        a, b = (np.maximum(np.sqrt(np.maximum(far, 0)) - r, 0) ** 2 for far, r in zip(self.index.distances(x), self.radii, strict=True))
        rounding = self.rounding + 1e-7 * (x**2).sum(axis=1)
        best, reach = np.full((len(x), k), np.inf), np.full(len(x), np.inf)
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for least, cells in visits(a.min(axis=0), b.min(axis=0), np.diff(self.starts), enough):
            if least > reach.max():
                break
            asks = np.flatnonzero((a[:, cells // b.shape[1]] + b[:, cells % b.shape[1]]).min(axis=1) <= reach)
            rows = np.concatenate([np.arange(self.starts[c], self.starts[c + 1]) for c in cells])
            for at in range(0, len(rows) if len(asks) else 0, enough):
                part = rows[at : at + enough]
                far = _squared(x[asks], self.x[part])
                far[np.isnan(far) | (ids[asks, None] == self.ids[part])] = np.inf
                best[asks] = np.partition(np.concatenate([best[asks], far], axis=1), k - 1, axis=1)[:, :k]
                reach[asks] = best[asks].max(axis=1) + rounding[asks]
                q, v = np.nonzero((far <= reach[asks, None]) & (far < np.inf))
                found.append((asks[q], part[v]))
        q, v = (np.concatenate(c) for c in zip(*found, strict=True))
        score = np.sqrt(((self.x[v] - x[q]) ** 2).sum(axis=1))
        order = np.lexsort((self.ids[v], score, q))
        q, v, score = q[order], v[order], score[order]
        nth = np.arange(len(q)) - np.searchsorted(q, q)
        return ids[q[nth < k]], self.ids[v[nth < k]], score[nth < k]


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(axis=1)


def _centroids(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """K-means; the first centroids are spread over the sample."""
    out = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = _squared(x, out).argmin(axis=1)
        sums = np.zeros_like(out)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(out))
        out[n > 0] = sums[n > 0] / n[n > 0, None]
    return out


def usable(vector: Column) -> Column:
    """Not NULL, not zero, and all components finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, enough: int = 6_000) -> DataFrame:
    """The ``k`` nearest vectors of each row that ``queries`` holds for.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank, vec_id and
    score, the Euclidean distance; equally near ones come by vec_id, and a
    query never finds its own id.  Rows that :func:`usable` excludes, and those
    whose length isn't the usual one, take no part.  Repeated rows count once.
    ``enough`` is how many vectors a query is compared with before it looks
    whether it can stop; results don't depend on it.
    """
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.col("count").desc(), "n").first()
    good = good.where(F.size("embedding") == (usual["n"] if usual else 0)).distinct()
    rows = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not rows.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.unique(_matrix(rows["embedding"].combine_chunks()), axis=0)
    np.random.default_rng(0).shuffle(sample)
    half = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :half], CENTROIDS), _centroids(sample[:, half:], CENTROIDS))

    # Of equal vectors only the first k, and one more for a query's own id, can be among the nearest.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = good.withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= k + 1).drop("_nth")
    shards = max(4 * vectors.sparkSession.sparkContext.defaultParallelism, -(-usual["count"] * usual["n"] * 8 // SHARD_BYTES))
    asked = good.where(queries).select(F.col("vec_id").alias("id"), "embedding", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"))
    held = entries.select(F.col("vec_id").alias("id"), "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    found = (
        held.unionByName(asked)
        .repartition("shard")
        .sortWithinPartitions("shard", "asks")
        .mapInArrow(lambda batches: _compare(batches, index, k, enough), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _compare(batches: Iterator[pa.RecordBatch], index: MultiIndex, k: int, enough: int) -> Iterator[pa.RecordBatch]:
    """The k nearest in its shard for each query; a shard's vectors come before its queries."""
    number, ids, held, shard = None, [], [], None
    for batch in batches:
        x = _matrix(batch.column("embedding"))
        at = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "asks")], axis=1)
        id_ = batch.column("id").to_numpy()
        ends = np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *ends], [*ends, len(at)], strict=True):
            if number != at[a, 0]:
                number, ids, held, shard = at[a, 0], [], [], None
            if not at[a, 1]:
                ids.append(id_[a:b])
                held.append(x[a:b])
                continue
            if held:
                shard = Shard(index, np.concatenate(ids), np.concatenate(held))
                ids, held = [], []
            order = a + index.cells(x[a:b]).argsort()  # queries of a group are near each other
            for q in range(0, b - a if shard else 0, GROUP):
                group = order[q : q + GROUP]
                found = shard.nearest(id_[group], x[group], k, enough)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])
