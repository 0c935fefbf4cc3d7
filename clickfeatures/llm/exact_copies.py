"""Exact duplicates between an immutable snapshot and a new delivery.

The snapshot's digests lie in buckets, each with a static filter.  A delivery's
distinct digests pass their bucket's filter; the few that it can't rule out are
joined with the snapshot's exact digests, and their texts compared byte for
byte.  Copies within one side are grouped by digest on their own, combined
before the shuffle, so a text with any number of copies is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.llm import fuse_filter
from clickfeatures.session import materialize

#: Digests in a bucket, on average: what one task holds to build a filter.
BUCKET_DIGESTS = 500_000
#: Up to so many digests that both sides have (some 40 bytes each) are sent to
#: every task, which then shuffles the texts of those alone.  Beyond that, texts
#: and digests are both shuffled.
SENT_DIGESTS = 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _bucketed(digests: DataFrame, buckets: int) -> DataFrame:
    head = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("bigint")
    return digests.withColumn("bucket", F.pmod(head, F.lit(buckets)).cast("int"))


def _keys(digests: pd.Series) -> np.ndarray:
    """64-bit filter keys: bytes 8 to 16 of each digest."""
    return np.frombuffer(b"".join(d[8:16] for d in digests), np.uint64)


def snapshot_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One static filter for each bucket that has digests: (bucket, filter)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [fuse_filter.build(_keys(rows["digest"]))]})

    return _bucketed(digests.select("digest"), buckets).groupBy("bucket").applyInPandas(build, "bucket int, filter binary")


def screen(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The ``digests`` that the filters can't rule out.

    Filters and digests of a bucket meet in one partition, the filter first, so
    a task holds one filter and one batch of digests at a time.
    """

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, blob = None, None
        for rows in batches:
            kept = []
            for b, part in rows.groupby("bucket", sort=True):
                if b != bucket:
                    bucket, blob = b, None
                if part["filter"].notna().any():
                    blob = part["filter"].dropna().iloc[0]
                asked = part["digest"].dropna()
                if blob is not None and len(asked):
                    kept.append(asked[fuse_filter.may_contain(blob, _keys(asked))])
            yield pd.DataFrame({"digest": pd.concat(kept) if kept else pd.Series([], dtype=object)})

    asked = _bucketed(digests.select("digest"), buckets)
    both = asked.unionByName(filters, allowMissingColumns=True)
    return (
        both.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", F.col("digest").asc_nulls_first())
        .mapInPandas(passing, "digest binary")
    )


def _distinct(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def group_copies(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per row of either table with the group of equal texts it is in.

    Both need doc_id and text; other columns don't matter.  Returns doc_id,
    digest, keep_id (the largest doc_id of the group; NULL only if all are),
    group_size and kept.  Exactly one row of a group is kept, also if its
    doc_id is repeated.  NULL texts count as empty, and empty texts are equal.
    Either table may be empty.
    """
    sides = {}
    for name, docs in (("old", snapshot), ("new", incoming)):
        sides[name] = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.lit(name).alias("side"))
    hashed = materialize(sides["old"].unionByName(sides["new"]), "text-digests")
    old = materialize(_distinct(hashed.where(F.col("side") == "old")), "snapshot-digests")
    new = materialize(_distinct(hashed.where(F.col("side") == "new")), "delivery-digests")

    cores = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(cores, -(-old.count() // BUCKET_DIGESTS))
    maybe = screen(new, snapshot_filters(old, buckets), buckets)
    exact = materialize(
        maybe.join(old.select("digest", F.col("keep_id").alias("old_id")), "digest").join(
            new.select("digest", F.col("keep_id").alias("new_id")), "digest"
        ),
        "digests-in-both",
    )
    few = exact.count() <= SENT_DIGESTS
    texts = {}
    for name, docs in (("old", snapshot), ("new", incoming)):
        own = docs.select(F.col("doc_id").alias(f"{name}_id"), F.coalesce("text", F.lit("")).alias(name))
        wanted = exact.select(F.col(f"{name}_id").alias("id"), F.col("digest").alias("of"))
        texts[name] = own.join(
            F.broadcast(wanted) if few else wanted, F.col(f"{name}_id").eqNullSafe(F.col("id")) & (text_digest(F.col(name)) == F.col("of"))
        ).select(F.col("of").alias("digest"), name)
    equal = texts["old"].join(texts["new"], "digest").where("old = new").select("digest").distinct()

    # Groups of both sides become one where the texts are equal.
    sizes = old.withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))
    joined = sizes.join(equal.withColumn("shared", F.lit(True)), "digest", "left")
    group = Window.partitionBy("digest", F.when(F.col("shared"), "both").otherwise(F.col("side")))
    groups = joined.select(
        "digest", "side", F.max("keep_id").over(group).alias("keep_id"), F.sum("group_size").over(group).alias("group_size"),
        F.row_number().over(group.orderBy(F.col("keep_id").desc_nulls_last(), F.col("side").desc())).alias("first"),
    )
    copies = hashed.groupBy("doc_id", "digest", "side").agg(F.count(F.lit(1)).alias("copies"))
    rows = copies.join(groups, ["digest", "side"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1) & (F.col("first") == 1)
    return rows.select("doc_id", "digest", "keep_id", "group_size", stays.alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: one with the largest doc_id.

    All columns stay as they are; of rows with that doc_id and text any one stays.
    """
    new = arrived_later(docs)
    groups = group_copies(docs.where(~new), docs.where(new))
    return one_of_each(docs, text_digest(F.col("text")), groups.where("kept").select("doc_id", "digest"))


def one_of_each(docs: DataFrame, digest: Column, stays: DataFrame) -> DataFrame:
    """A row of ``docs`` for each row (doc_id, digest) of ``stays``; of repeated ones any.

    The columns of ``docs`` travel as one, so their names can't clash with others.
    """
    rows = docs.select(F.struct("doc_id", digest.alias("digest")).alias("key"), F.struct(*docs.columns).alias("row"))
    found = rows.join(stays.toDF("doc_id", "digest").select(F.struct("doc_id", "digest").alias("key")), "key", "left_semi")
    nth = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1)))
    return found.withColumn("nth", nth).where("nth = 1").select("row.*")


def arrived_later(docs: DataFrame) -> Column:
    """Whether a row is of the later half of the ids, which came as the new delivery."""
    ids = docs.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    middle = None if ids["a"] is None else (ids["a"] + ids["b"]) // 2
    return F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False)) if middle is not None else F.lit(False)
