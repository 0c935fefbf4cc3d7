"""Products that the same users viewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.schema import ACTIVITY_FILLED, PRODUCT_FILLED, USER

#: Products of one user that meet each other in one place.
BLOCK = 256


def also_viewed(clean: DataFrame, config: RunConfig, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each product the ``top`` others with most common viewers; ties go to the smaller id.

    A user's products are dealt into blocks of about ``block``, and every two
    blocks meet on their own.  So a user who viewed everything is counted in
    full, by as many tasks as there are pairs of blocks.
    """
    seen = (F.col(ACTIVITY_FILLED) == config.pageload) & F.col(USER).isNotNull() & F.col(PRODUCT_FILLED).isNotNull()
    views = clean.where(seen).select(USER, F.col(PRODUCT_FILLED).alias("product")).distinct()
    blocks = views.groupBy(USER).agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    placed = views.join(blocks, USER).withColumn("_own", F.pmod(F.xxhash64("product"), F.col("_blocks")))
    # Each pair of blocks (x <= y) gets the products of x on one side and those of y on the other.
    one = placed.select(USER, F.col("product").alias("a"), F.col("_own").alias("x"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("y"))
    other = placed.select(USER, F.col("product").alias("b"), F.col("_own").alias("y"), F.explode(F.sequence(F.lit(0).cast("long"), "_own")).alias("x"))
    pairs = one.join(other, [USER, "x", "y"]).where((F.col("x") < F.col("y")) | (F.col("a") < F.col("b")))
    common = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("common_viewers"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("also")), F.struct(F.col("b").alias("of"), F.col("a").alias("also"))))
    best = Window.partitionBy(PRODUCT_FILLED).orderBy(F.col("common_viewers").desc(), "also_viewed")
    both = common.select(ways.alias("w"), "common_viewers").select(F.col("w.of").alias(PRODUCT_FILLED), F.col("w.also").alias("also_viewed"), "common_viewers")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(PRODUCT_FILLED, "rank", "also_viewed", "common_viewers")
