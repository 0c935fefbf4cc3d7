"""The operators of this package with production settings, over folders of tables.

Each function takes the session and the folder that holds documents, labels,
pages and embeddings as Parquet tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.llm import exact_copies, lines, mixing, neighbours, packing, quality, similar, substrings, url_rules, warc
from clickfeatures.session import work_dir

#: (host, path, verdict) of the rules for crawled pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and read every record's header back."""
    archive = work_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive, payloads=False).drop("payload")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and which row of it stays.

    The older half of the ids is the snapshot, the newer half the delivery.
    """
    docs = _table(spark, folder, "documents")
    new = exact_copies.arrived_later(docs)
    groups = exact_copies.group_copies(docs.where(~new), docs.where(new))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that large sources lose weight: shares follow the square root of size."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.temperature_weights(docs, 0.5))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    model = quality.fit_quality(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of similar texts for every document."""
    return similar.similar_classes(_table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document loses to strings of 100 bytes which started before."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents"), 100)
    kept = F.coalesce(F.when(F.col("kept").isNotNull(), F.sha2("kept", 256)), "text_sha256")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", kept.alias("kept_sha256"))


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have, taken in as four deliveries."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = lines.LineIndex(spark, f"lines_{uuid.uuid4().hex}", work_dir(spark, "line-index"), buckets)
    delivery = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(4))
    for n in range(4):
        index.add(docs.where(delivery == n), n)
    left = lines.drop_lines(docs, index.common())
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
