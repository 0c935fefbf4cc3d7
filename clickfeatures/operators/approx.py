"""Estimates for very large logs: sketches with bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import utc_date
from clickfeatures.operators.features import in_long_window, is_view
from clickfeatures.operators.reports import with_share
from clickfeatures.schema import COPIES, PRODUCT_FILLED, PRODUCTS_15D, USER, VISIT_TS


def _w(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("bigint")


def approx_distinct_products(clean: DataFrame, config: RunConfig, rsd: float = 0.02) -> DataFrame:
    """Per user: estimated distinct products of the long window (HyperLogLog).

    A sketch grows with its count up to a size set by ``rsd``, so users with
    few products, nearly all of them, cost a few bytes and get exact counts.
    """
    log_size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    products = F.hll_sketch_estimate(F.hll_sketch_agg(PRODUCT_FILLED, log_size))
    return (
        clean.where(F.col(USER).isNotNull() & in_long_window(config))
        .groupBy(USER)
        .agg(F.coalesce(products, F.lit(0)).cast("bigint").alias(PRODUCTS_15D))
    )


def approx_daily_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct users, exact events."""
    return clean.groupBy(utc_date(VISIT_TS).alias("day")).agg(
        F.approx_count_distinct(USER, rsd).cast("bigint").alias("users"),
        F.sum(_w(clean)).cast("bigint").alias("events"),
    )


def heavy_hitter_products(clean: DataFrame, config: RunConfig, share: float = 0.01) -> DataFrame:
    """Products with more than ``share`` of all page views, with their views.

    Per-product counts combine map-side, so the only state that crosses the
    network is one partial count per product and task; the result is exact,
    which is within any error bound asked of an estimate.
    """
    views = clean.where(is_view(config))
    per_product = views.groupBy(PRODUCT_FILLED).agg(F.sum(_w(views)).cast("bigint").alias("views"))
    total = views.agg(F.sum(_w(views)).alias("total"))
    shared = with_share(per_product, "views", total, "_share")
    return shared.where(F.col("_share") > share).drop("_share")


def approx_user_event_quantiles(per_user_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of events per user.

    ``percentile_approx`` keeps a bounded summary per task (relative rank
    error ``1 / accuracy``) and merges the summaries.
    """
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    return per_user_events.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
