"""Turn raw documents into packed training sequences, one stored stage after another.

All stages take NULLs in any column (a NULL text counts as empty), repeated rows,
texts of any length and empty tables.  All but the last return the columns that
they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.llm import exact_copies, mixing, packing, quality, similar
from clickfeatures.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as the labels mark them.

    Equal texts score alike.  Without labels of both kinds all documents stay.
    """
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id.

    Of rows that repeat its id and text one stays; NULL ids come last.
    """
    return exact_copies.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    NULL ids come last.  Texts without words are only alike if they are equal.
    """
    return similar.keep_one(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square root of their size.

    A NULL source is a source of its own.  Repeated rows are repeated alike.
    """
    return mixing.mix_sources(docs, mixing.temperature_weights(docs, 0.5)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each piece of each document in sequences of 2048 tokens.

    Copies of a document that the mix made are packed as documents of their own.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("similar documents", drop_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
