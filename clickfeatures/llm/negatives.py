"""Mine hard negatives: rows of another label that score nearly as well as a positive.

Scores are inner products.  Every candidate gets one more component that brings
it to one norm, so candidates lie on a sphere, and what an anchor scores with
any of them depends on an angle alone.  Cover trees over these points halve the
radius that their nodes cover from level to level.  The angle from an anchor to
a node's centre, less and plus the angle that the node covers, bounds the scores
of all candidates below it.

A search goes down a tree best bound first.  It skips nodes whose bounds miss
the wanted window of scores, or can't better what it has found, and works out
the scores of the leaves that are left exactly.

Candidates are dealt into cells around a few far-apart centres and each cell
into trees that one task can hold.  Anchors go only to trees whose cell can hold
what they look for: first to their own cell, whose finds set the mark for others.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.session import materialize

#: Bytes of candidates in a tree, at most on average.
TREE_BYTES = 4 << 20
#: Candidates for each cell on average, and the most cells.
CELL_POINTS, MAX_CELLS = 2048, 1024
#: Candidates that the centres of cells are chosen from, at most.
SAMPLE = 20_000
#: A node with so many candidates isn't split.
LEAF = 48

_FOUND = "anchor_id long, slot int, vec_id long, score double"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def on_sphere(x: np.ndarray, norm: float) -> np.ndarray:
    """Each row with one more component, which makes its length ``norm``."""
    return np.c_[x, np.sqrt(np.maximum(norm**2 - (x**2).sum(axis=1), 0))]


def _bounds(a: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of ``a`` with points of ``norm`` within ``radii`` of ``centres``."""
    most = float(np.sqrt(a @ a)) * norm
    cos = np.clip(centres[..., :-1] @ a / max(most, 1e-300), -1, 1)
    covered = np.clip(1 - (radii / max(norm, 1e-300)) ** 2 / 2, -1, 1)  # cosine of the angle that a node covers
    along, across = cos * covered, np.sqrt((1 - cos**2) * (1 - covered**2))
    high = np.where(cos >= covered, 1, along + across)
    low = np.where(cos <= -covered, -1, along - across)
    slack = 1e-7 * most + 1e-300
    return low * most - slack, high * most + slack


@dataclass(frozen=True)
class CoverTree:
    """Candidates, those below a node together, and the nodes, those of a level after those above."""

    x: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray  # first and last candidate, first and last child of each node
    norm: np.ndarray

    @classmethod
    def build(cls, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, norm: float) -> CoverTree:
        y = on_sphere(x, norm)
        order, nodes, radii, spans = np.zeros(len(x), int), [(np.arange(len(x)), 0)], [], []
        for members, start in nodes:  # grows while it is read
            far = np.sqrt(((y[members] - y[members[0]]) ** 2).sum(axis=1))
            radius, parts, rest = far.max(), [], members
            if len(members) > LEAF and radius > 0:
                # The first child keeps its parent's centre; centres are more than half a radius apart.
                while len(rest) and len(parts) <= len(members) // 8:
                    near = far <= radius / 2
                    parts.append(rest[near])
                    rest = rest[~near]
                    if len(rest):
                        far = np.sqrt(((y[rest] - y[rest[0]]) ** 2).sum(axis=1))
            if len(rest) or not parts:  # small, or too evenly spread for covers to tell apart
                parts = []
                order[start : start + len(members)] = members
            spans.append((start, start + len(members), len(nodes), len(nodes) + len(parts)))
            radii.append(radius)
            for part in parts:
                nodes.append((part, start))
                start += len(part)
        centres = y[[members[0] for members, _ in nodes]]
        return cls(x[order], ids[order], labels[order], centres, np.array(radii), np.array(spans), np.array(norm))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **asdict(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
            return cls(**arrays)

    def search(
        self, a: np.ndarray, own_id: int, label: int, same: bool, lows: np.ndarray, highs: np.ndarray, k: int
    ) -> list[tuple[int, int, float]]:
        """(window, id, score) of the first ``k`` candidates whose 100-fold score lies in each window.

        With ``same`` they have the anchor's label, without it another one.
        """
        best: list[list[tuple[float, int]]] = [[] for _ in lows]  # (-score, id), in order
        marks = lows / 100  # what a score has to reach to matter
        low, high = _bounds(a, self.centres[:1], self.radii[:1], float(self.norm))
        heap = [(-high[0], low[0], 0)]
        while heap:
            up, down, node = heapq.heappop(heap)
            if -up < marks.min():
                break
            if not ((marks <= -up) & (100 * down <= highs)).any():
                continue
            start, stop, first, last = self.spans[node]
            if first < last:
                low, high = _bounds(a, self.centres[first:last], self.radii[first:last], float(self.norm))
                for entry in zip((-high).tolist(), low.tolist(), range(first, last), strict=True):
                    heapq.heappush(heap, entry)
                continue
            score = self.x[start:stop] @ a
            fits = ((self.labels[start:stop] == label) == same) & (self.ids[start:stop] != own_id) & (score >= marks.min())
            score, ids = score[fits], self.ids[start:stop][fits]
            for i in range(len(lows)):
                inside = (100 * score >= lows[i]) & (100 * score <= highs[i]) & (score >= marks[i])
                if inside.any():
                    new = zip((-score[inside]).tolist(), ids[inside].tolist(), strict=True)
                    best[i] = heapq.nsmallest(k, [*best[i], *new])
                    if len(best[i]) == k:
                        marks[i] = max(marks[i], -best[i][-1][0])
        return [(i, id_, -s) for i, found in enumerate(best) for s, id_ in found]


@dataclass(frozen=True)
class _Cells:
    """Centres of the cells, how far each reaches, and the numbers of its trees."""

    centres: np.ndarray
    norm: float
    radii: np.ndarray | None = None
    firsts: np.ndarray | None = None

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each row, and the distance to its centre."""
        y = on_sphere(x, self.norm)
        cell = (y @ self.centres.T).argmax(axis=1)  # on a sphere the nearest has the greatest product
        return cell, np.sqrt(((y - self.centres[cell]) ** 2).sum(axis=1))


def _far_apart(y: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` rows, each the farthest from those before it."""
    chosen, far = [0], np.full(len(y), np.inf)
    while len(chosen) < k:
        far = np.minimum(far, ((y - y[chosen[-1]]) ** 2).sum(axis=1))
        if not far.max() > 0:
            break
        chosen.append(int(far.argmax()))
    return y[chosen]


def _first_of_equal(rows: DataFrame, keep: int) -> DataFrame:
    """Of rows with one vector and label those with the ``keep`` smallest ids; no others can be found."""
    nth = F.dense_rank().over(Window.partitionBy("vector", "label").orderBy("vec_id"))
    return rows.withColumn("nth", nth).where(F.col("nth") <= keep).drop("nth")


def _plant(rows: DataFrame, keep: int) -> tuple[DataFrame, _Cells] | None:
    """(tree, data) for all candidates, and the cells that trees belong to."""
    norm2 = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.max(norm2).alias("norm2"), F.max(F.size("vector")).alias("size")).first()
    if not total["n"]:
        return None
    norm = float(np.sqrt(total["norm2"])) * (1 + 1e-12)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).select("vector").toArrow()
    sample = on_sphere(_matrix(drawn["vector"].combine_chunks()), norm)
    cells = _Cells(_far_apart(sample, max(1, min(MAX_CELLS, total["n"] // CELL_POINTS))), norm)

    @F.arrow_udf("struct<cell:int,far:double>")
    def place(vectors: pa.Array) -> pa.Array:
        cell, far = cells.nearest(_matrix(vectors))
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(far)], ["cell", "far"])

    placed = materialize(_first_of_equal(rows, keep).withColumn("at", place("vector")).select("vec_id", "label", "vector", "at.*"), "negative-candidates")
    sizes = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).collect()}
    per_tree = max(LEAF, TREE_BYTES // (8 * total["size"]))
    trees = [-(-sizes[c]["n"] // per_tree) if c in sizes else 0 for c in range(len(cells.centres))]
    firsts = np.r_[0, np.cumsum(trees)]
    radii = np.array([sizes[c]["far"] if c in sizes else 0.0 for c in range(len(cells.centres))])
    spans = F.array(*[F.struct(F.lit(int(a)).alias("first"), F.lit(n).alias("n")) for a, n in zip(firsts, trees)])
    span = F.get(spans, F.col("cell"))
    numbered = placed.withColumn("tree", (span["first"] + F.pmod(F.xxhash64("vector"), span["n"])).cast("int"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column("tree").to_numpy(), b.column("vec_id").to_numpy(), b.column("label").to_numpy(), _matrix(b.column("vector"))) for b in batches if b.num_rows]
        if table:
            tree, ids, labels, x = (np.concatenate(c) for c in zip(*table, strict=True))
            if len(np.unique(ids)) < len(ids):  # repeated rows count once
                once = np.unique(np.c_[ids.view(np.float64), labels, x], axis=0, return_index=True)[1]
                ids, labels, x = ids[once], labels[once], x[once]
            data = CoverTree.build(x, ids, labels, norm).to_bytes()
            yield pa.RecordBatch.from_arrays([pa.array(tree[:1]), pa.array([data], pa.binary())], names=["tree", "data"])

    count = int(firsts[-1])
    grown = numbered.repartitionById(count, F.col("tree")).select("tree", "vec_id", "label", "vector").mapInArrow(build, "tree int, data binary")
    return materialize(grown, "cover-trees"), _Cells(cells.centres, norm, radii, firsts)


def _find(trees: DataFrame, cells: _Cells, asks: DataFrame, same: bool, k: int, home: bool | None = None) -> DataFrame:
    """What :meth:`CoverTree.search` finds for ``asks`` (anchor_id, label, vector, lows, highs).

    Anchors go to the trees whose cells can have scores in a window: with
    ``home`` to those of their own cell, with ``home=False`` to all others.
    """

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        x, out = _matrix(vectors), []
        own = cells.nearest(x)[0]
        for a, cell, low, high in zip(x, own, lows.to_pylist(), highs.to_pylist(), strict=True):
            least, most = _bounds(a, cells.centres, cells.radii, cells.norm)
            may = (100 * most[:, None] >= np.array(low)) & (100 * least[:, None] <= np.array(high))
            may = may.any(axis=1)
            if home is not None:
                may &= (np.arange(len(may)) == cell) == home
            out.append([t for c in np.flatnonzero(may) for t in range(cells.firsts[c], cells.firsts[c + 1])])
        return pa.array(out, pa.list_(pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            found = []
            if batch.num_rows and batch.column("data")[0].is_valid:
                tree = CoverTree.from_bytes(batch.column("data")[0].as_py())
                batch = batch.slice(1)
            if batch.num_rows and tree is not None:
                asked = [batch.column(c).to_pylist() for c in ("anchor_id", "label", "lows", "highs")]
                for a, id_, label, lows, highs in zip(_matrix(batch.column("vector")), *asked, strict=True):
                    found += [(id_, *f) for f in tree.search(a, id_, label, same, np.array(lows), np.array(highs), k)]
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor_id", "slot", "vec_id", "score"])

    routed = asks.withColumn("tree", F.explode(route("vector", "lows", "highs")))
    both = trees.unionByName(routed, allowMissingColumns=True)
    # One task for each tree, which comes before its anchors.
    met = both.repartitionById(int(cells.firsts[-1]), F.col("tree")).sortWithinPartitions(F.col("data").isNull())
    return met.mapInArrow(search, _FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and positive the best rows of other labels that score less by a margin.

    ``vectors`` has vec_id, label (a whole number) and vector; ``anchors`` says
    which rows are anchors.  An anchor's positives are the ``positives`` rows of
    its label with the greatest inner products.  Negatives have a score of
    ``window`` per cent of the positive's; of those the first ``negatives``
    count.  Equal scores come by vec_id.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.  Scores are exact for whole
    components, while they stay below 2 ** 46.

    Rows with a NULL id, label or vector, with a component that is NULL or not
    finite, or with another length than most vectors take no part.  Repeated
    rows count once; of anchors with one id that with the greatest label, then
    vector, asks.  Anchors whose positive has a score below zero, those that are
    alone with their label and empty tables give no rows.
    """
    finite = F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.col("count").desc(), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    planted = _plant(rows.drop("asks"), max(positives, negatives) + 1)
    if planted is None:
        empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
        return vectors.sparkSession.createDataFrame([], empty)
    trees, cells = planted

    asking = rows.where("asks").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.max(F.struct("label", "vector")).alias("row"))
    asking = materialize(asking.select("anchor_id", "row.*"), "anchors")
    every, top = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    near = materialize(_first(_find(trees, cells, asking.withColumns({"lows": every, "highs": top}), True, positives, home=True), positives), "near-positives")
    marks = near.groupBy("anchor_id").agg(F.when(F.count(F.lit(1)) == positives, F.min("score") * 100).alias("mark"))
    later = asking.join(marks, "anchor_id", "left").withColumns({"lows": F.array(F.coalesce("mark", F.lit(float("-inf")))), "highs": top}).drop("mark")
    further = _find(trees, cells, later, True, positives, home=False)
    chosen = materialize(_first(near.drop("rank").unionByName(further), positives), "positives")

    # An anchor looks for the negatives of all its positives at once.
    scores = chosen.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    asked = asking.join(scores, "anchor_id").select(
        "anchor_id", "label", "vector",
        F.transform("scores", lambda s: s * window[0]).alias("lows"),
        F.transform("scores", lambda s: s * window[1]).alias("highs"),
    )
    found = _first(_find(trees, cells, asked, False, negatives), negatives)
    of = chosen.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
