"""Repeat documents so that sources reach target weights.

Each document appears as often as a Poisson draw says whose mean is its
source's repetition rate: target share times the corpus size over the source's
size.  Draws come from hashes of the document, so a rerun, or a task repeated
after an executor was lost, repeats them.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A larger mean is drawn as a sum of draws with equal means up to this one,
#: so that a table of CDF_STEPS values reaches beyond every 53-bit hash.
MEAN_STEP = 16.0
CDF_STEPS = 80
#: Rate tables up to this many sources are sent to every task.
BROADCAST_SOURCES = 10_000
#: Beyond that, every source's rows are spread over so many join keys.
SALTS = 64


def temperature_weights(docs: DataFrame, exponent: float) -> DataFrame:
    """(source, weight) with weights in proportion to document counts ** ``exponent``."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """(source, rate): copies that each document of a source gets on average.

    Rates are such that the expected number of copies equals the number of
    documents.  Sources that ``weights`` leaves out, or gives nothing or less,
    have rate 0.  A NULL source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    wanted = weights.where(F.col("weight") > 0).groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = both.agg(F.sum("size").alias("n"), F.sum("weight").alias("w")).first()
    if not total["w"]:
        return both.select("source", F.lit(0.0).alias("rate"))
    return both.select("source", (F.col("weight") * (total["n"] / total["w"]) / F.col("size")).alias("rate"))


def _cdf(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable with a mean up to MEAN_STEP."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), (acc["sum"] + p).alias("sum"), F.concat(acc["all"], F.array(acc["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(CDF_STEPS)), start, step, lambda acc: acc["all"])


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) from the top 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """Copies of ``docs`` in random order, with the number of the copy in ``copy``.

    ``docs`` needs doc_id, text and source; ``weights`` has source and weight.
    Draws depend on doc_id, text and ``seed``; repeated rows are drawn alike.
    NULL ids and texts, empty texts and an empty table are fine.  A column
    that is named ``copy`` already is replaced.
    """
    columns = [c for c in docs.columns if c != "copy"]
    rows = docs.select(F.struct(*columns).alias("row"), F.col("source").alias("source"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("who"))
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_STEP), F.lit(1)).cast("int")
    rates = repetition_rates(docs, weights).select(F.col("source").alias("of"), "rate")
    rates = rates.withColumn("draws", draws).withColumn("cdf", _cdf(F.col("rate") / F.col("draws")))
    own = F.col("source").eqNullSafe(F.col("of"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rated = rows.join(F.broadcast(rates), own)
    else:
        salted = rates.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rated = rows.withColumn("salt", F.pmod("who", F.lit(SALTS)).cast("int")).join(salted, own & (F.col("salt") == F.col("to")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda sum_, i: sum_ + F.size(F.filter("cdf", lambda c: c <= _uniform(F.col("who"), i))),
    )
    repeated = rated.withColumn("copies", copies).where(F.col("copies") > 0)
    placed = repeated.select("row", "who", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = placed.withColumn("place", F.xxhash64("who", "copy", F.lit("place")))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", "copy")
