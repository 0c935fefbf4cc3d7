"""Drop lines that many documents have, with an index that grows by deliveries.

The index counts, for each line, the documents that have it.  It is a set of
sorted runs: tables of line hashes, bucketed and sorted by hash.  A delivery is
counted on its own, merge-anti-joined with the lines that the runs know to be
common already, and what is left becomes a new run.  Once FANOUT runs of a level
have gathered they are merged into one of the next level, so there are few runs
however many deliveries came, and each count is rewritten only once a level.
All runs have the same buckets, so runs meet each other without a shuffle.

A run is named for the deliveries that it covers.  One that lies within another
is not read any more, and a delivery that is covered isn't added again, so a job
that stopped half way can simply be run again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of one level that are merged into one of the next.
FANOUT = 4
#: Up to so many common lines (16 bytes each) are sent to every task.  Beyond
#: that lines are shuffled to them, those of each line over SALTS tasks.
SENT_LINES = 1_000_000
SALTS = 32

HASH = ["hash_a", "hash_b"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _folded(text: Column) -> Column:
    """A-Z in lower case, for a whole text at a time."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _bare(line: Column) -> Column:
    """The line without white space around it; folded and bare lines are compared."""
    return F.btrim(line, F.lit(" \t\n\v\f\r"))


def _hashes(key: Column) -> list[Column]:
    """128 bits for each key: with 64, some of very many lines would be taken for others."""
    return [F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")]


def document_counts(docs: DataFrame) -> DataFrame:
    """(hash_a, hash_b, docs): how many rows of ``docs`` have each line that isn't blank.

    White space around a line and the case of A-Z don't matter.
    """
    keys = F.array_distinct(F.transform(_lines(_folded(F.col("text"))), _bare))
    each = docs.select(F.explode(keys).alias("key")).where("key != ''")
    return each.select(*_hashes(F.col("key"))).groupBy(*HASH).agg(F.count(F.lit(1)).alias("docs"))


@dataclass(frozen=True)
class LineIndex:
    """Document counts of lines, kept as tables ``<name>_<first>_<last delivery>``.

    The tables lie in ``folder`` and are known to the session's catalog; with a
    lasting catalog the index serves later sessions too.  ``buckets`` must stay
    the same.  Replaced runs are left for the owner of the folder to delete.
    """

    spark: SparkSession
    name: str
    folder: str
    buckets: int
    common_from: int = 10

    def runs(self) -> list[tuple[int, int]]:
        """First and last delivery of each run that counts, in order."""
        named = (re.fullmatch(rf"{re.escape(self.name)}_(\d+)_(\d+)", t.name) for t in self.spark.catalog.listTables())
        spans = sorted((int(m[1]), int(m[2])) for m in named if m)
        return [s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans)]

    def _read(self, run: tuple[int, int]) -> DataFrame:
        return self.spark.table(f"{self.name}_{run[0]}_{run[1]}")

    def _write(self, counts: DataFrame, run: tuple[int, int]) -> None:
        table = f"{self.name}_{run[0]}_{run[1]}"
        placed = counts.repartition(self.buckets, *HASH)  # one task for each bucket, as the runs have it
        placed.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(table, path=f"{self.folder}/{table}")

    def add(self, docs: DataFrame, delivery: int) -> None:
        """Count the documents (text) of a delivery; deliveries are numbered from 0."""
        if any(first <= delivery <= last for first, last in self.runs()):
            return
        new = document_counts(docs)
        for run in self.runs():
            settled = self._read(run).where(F.col("docs") >= self.common_from)
            new = new.join(settled.hint("merge"), HASH, "left_anti")
        self._write(new, (delivery, delivery))
        size = 1
        while len(level := [r for r in self.runs() if r[1] - r[0] + 1 == size]) >= FANOUT and level[-1][1] - level[-FANOUT][0] + 1 == size * FANOUT:
            self._write(self._merged(level[-FANOUT:]), (level[-FANOUT][0], level[-1][1]))
            size *= FANOUT

    def _merged(self, runs: list[tuple[int, int]]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, [self._read(r) for r in runs])
        return rows.groupBy(*HASH).agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """Hashes of all lines that at least ``common_from`` documents have."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], "hash_a long, hash_b long")
        return self._merged(runs).where(F.col("docs") >= self.common_from).select(*HASH)


def drop_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of each row of ``docs`` without the ``common`` lines.

    ``common`` has the hashes of lines as :meth:`LineIndex.common` gives them.
    Lines end at a line feed; a NULL or empty text is one empty line.  Lines
    that stay keep their white space and order.  Blank lines always stay.
    Repeated rows stay repeated.  Other columns of ``docs`` are left out.
    """
    rows = docs.select("doc_id", "text")
    # Rows that have one id and one text lose the same lines.
    own = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")]
    lines = rows.select(*own, F.posexplode(_lines(_folded(F.col("text")))).alias("at", "line")).select(
        "id", "text_a", "text_b", "at", *_hashes(_bare(F.col("line")))
    )
    if common.count() <= SENT_LINES:
        found = lines.join(F.broadcast(common), HASH, "left_semi")
    else:
        salted = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        found = lines.withColumn("salt", F.pmod(F.xxhash64("id", "at"), F.lit(SALTS)).cast("int")).join(salted, [*HASH, "salt"], "left_semi")
    drops = found.groupBy("id", "text_a", "text_b").agg(F.collect_set("at").alias("drops"))
    joined = rows.select("doc_id", "text", *own).join(drops, ["id", "text_a", "text_b"], "left")
    # The lines are an item of a list, so that a text is split once and not for each line.
    last = F.size(F.col("lines")) - 1
    kept = F.transform(F.array_except(F.sequence(F.lit(0), last), F.col("drops")), lambda i: F.get(F.col("lines"), i))
    split = joined.withColumn("lines", _lines(F.col("text")))
    return split.select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )
