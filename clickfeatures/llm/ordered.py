"""Look back along one global order without putting a group on one task.

Rows are range-partitioned by the order, stored with their part number, and
each part is handed what the parts before it ended with.  The hand-over is one
row per part, so any group, also one that holds most rows, may span parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.session import materialize

PART = "_part"


def in_order(df: DataFrame, order: list[Column | str], purpose: str = "ordered") -> DataFrame:
    """``df`` stored in parts that follow each other in ``order``, numbered in ``_part``.

    Rows with equal order values share a part, so ``order`` should tell rows
    apart wherever many of them may tie.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(parts, *order).withColumn(PART, F.spark_partition_id()), purpose)


def last_before(ordered: DataFrame, order: list[Column | str], values: dict[str, Column]) -> DataFrame:
    """Add, under each name, the latest non-NULL value up to and including the row.

    ``ordered`` comes from :func:`in_order` with the same ``order``.
    """
    here = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    key = F.struct(*order)
    ends = ordered.groupBy(PART).agg(*[F.max_by(v, F.when(v.isNotNull(), key)).alias(n) for n, v in values.items()])
    # One row per part: small enough for one task and for every task to hold.
    handed = ends.select(PART, *[F.last(n, ignorenulls=True).over(earlier).alias(f"_from_{n}") for n in values])
    seen = ordered.withColumns({n: F.last(v, ignorenulls=True).over(here) for n, v in values.items()})
    out = seen.join(F.broadcast(handed), PART, "left")
    return out.withColumns({n: F.coalesce(n, f"_from_{n}") for n in values}).drop(*[f"_from_{n}" for n in values])
