"""Aggregate reports over the cleaned log.

Distinct counts are computed in two levels (first per (group, user), then per
group), so no group's distinct values are ever held in one aggregation
buffer, and every level combines map-side before its shuffle.  Counts honour
the ``copies`` weight of a weighted cleaned log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import utc_date, utc_hour
from clickfeatures.operators.features import in_long_window, is_view
from clickfeatures.schema import ACTIVITY_FILLED, CLIENT, COPIES, COUNTRY, OS, PRODUCT_FILLED, USER, VISIT_TS


def _w(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("bigint")


def daily_active_users(clean: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Per UTC day: distinct users, distinct listed users, events."""
    per_user_day = clean.groupBy(utc_date(VISIT_TS).alias("day"), USER).agg(F.sum(_w(clean)).alias("n"))
    listed = listed_ids.select(F.col(USER).alias("_listed")).distinct()
    tagged = per_user_day.join(listed, F.col(USER) == F.col("_listed"), "left")
    return tagged.groupBy("day").agg(
        F.count(USER).alias("users"),
        F.count("_listed").alias("registered"),
        F.sum("n").cast("bigint").alias("events"),
    )


def daily_product_views(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per (UTC day, product): page views and distinct viewers."""
    views = clean.where(is_view(config))
    per_user = views.groupBy(utc_date(VISIT_TS).alias("day"), PRODUCT_FILLED, USER).agg(F.sum(_w(views)).alias("n"))
    return per_user.groupBy("day", PRODUCT_FILLED).agg(
        F.sum("n").cast("bigint").alias("views"), F.count(USER).alias("viewers")
    )


def product_view_totals(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per product: page views and distinct viewers over the cleaned log."""
    views = clean.where(is_view(config))
    per_user = views.groupBy(PRODUCT_FILLED, USER).agg(F.sum(_w(views)).alias("n"))
    return per_user.groupBy(PRODUCT_FILLED).agg(F.sum("n").cast("bigint").alias("views"), F.count(USER).alias("viewers"))


def top_products_by_views(clean: DataFrame, config: RunConfig, k: int = 100) -> DataFrame:
    """The ``k`` most viewed products, ranked; ties by product id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its best ``k`` and only those meet on one task.
    """
    top = product_view_totals(clean, config).orderBy(F.col("views").desc(), F.col(PRODUCT_FILLED).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("views").desc(), F.col(PRODUCT_FILLED).asc()))
    return top.select(rank.cast("int").alias("rank"), PRODUCT_FILLED, "views", "viewers")


def with_share(grouped: DataFrame, count_col: str, total: DataFrame, out: str) -> DataFrame:
    """Add ``count_col`` divided by the one value of ``total``.

    The total is a scalar subquery: Spark computes it once and uses it as a
    constant, with no join.
    """
    return grouped.withColumn(out, F.col(count_col) / total.select(F.col("total").cast("double")).scalar())


def os_share(clean: DataFrame) -> DataFrame:
    """Per operating system (NULL included): events, users and event share."""
    w = _w(clean)
    per_user = clean.groupBy(F.col(OS).alias("os"), USER).agg(F.sum(w).alias("n"))
    grouped = per_user.groupBy("os").agg(F.sum("n").cast("bigint").alias("events"), F.count(USER).alias("users"))
    total = clean.agg(F.sum(w).alias("total"))
    return with_share(grouped, "events", total, "share")


def user_daily_activity(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per (user, UTC day): page loads, clicks, events, distinct products."""
    w = _w(clean)
    act = F.col(ACTIVITY_FILLED)
    per_product = (
        clean.where(F.col(USER).isNotNull())
        .groupBy(USER, utc_date(VISIT_TS).alias("day"), PRODUCT_FILLED)
        .agg(
            F.sum(F.when(act == config.pageload, w)).alias("pl"),
            F.sum(F.when(act == config.click, w)).alias("cl"),
            F.sum(w).alias("ev"),
        )
    )
    return per_product.groupBy(USER, "day").agg(
        F.coalesce(F.sum("pl"), F.lit(0)).cast("bigint").alias("pageloads"),
        F.coalesce(F.sum("cl"), F.lit(0)).cast("bigint").alias("clicks"),
        F.sum("ev").cast("bigint").alias("events"),
        F.count(PRODUCT_FILLED).alias("products"),
    )


def hourly_activity_counts(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per UTC hour: page loads, clicks, other events and distinct users."""
    w = _w(clean)
    act = F.col(ACTIVITY_FILLED)
    per_user = clean.groupBy(utc_hour(VISIT_TS).alias("hour"), USER).agg(
        F.sum(F.when(act == config.pageload, w)).alias("pl"),
        F.sum(F.when(act == config.click, w)).alias("cl"),
        F.sum(w).alias("ev"),
    )
    return per_user.groupBy("hour").agg(
        F.coalesce(F.sum("pl"), F.lit(0)).cast("bigint").alias("pageloads"),
        F.coalesce(F.sum("cl"), F.lit(0)).cast("bigint").alias("clicks"),
        (F.sum("ev") - F.coalesce(F.sum("pl"), F.lit(0)) - F.coalesce(F.sum("cl"), F.lit(0))).cast("bigint").alias("other"),
        F.count(USER).alias("users"),
    )


def country_daily_activity(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per (country as written, UTC day): events, distinct users, page loads."""
    w = _w(clean)
    per_user = clean.groupBy(COUNTRY, utc_date(VISIT_TS).alias("day"), USER).agg(
        F.sum(w).alias("ev"), F.sum(F.when(F.col(ACTIVITY_FILLED) == config.pageload, w)).alias("pl")
    )
    return per_user.groupBy(COUNTRY, "day").agg(
        F.sum("ev").cast("bigint").alias("events"),
        F.count(USER).alias("users"),
        F.coalesce(F.sum("pl"), F.lit(0)).cast("bigint").alias("pageloads"),
    )


def product_viewers_long_window(clean: DataFrame, listed_ids: DataFrame, config: RunConfig) -> DataFrame:
    """Per product: distinct listed users who viewed it in the long window, and their views."""
    views = clean.where(is_view(config) & in_long_window(config) & F.col(USER).isNotNull())
    per_user = views.groupBy(PRODUCT_FILLED, USER).agg(F.sum(_w(views)).alias("n"))
    listed = listed_ids.select(USER).distinct()
    registered = per_user.join(listed, USER, "left_semi")
    return registered.groupBy(PRODUCT_FILLED).agg(F.count(USER).alias("viewers"), F.sum("n").cast("bigint").alias("views"))


def shared_clients(clean: DataFrame) -> DataFrame:
    """Clients whose cleaned rows carry two or more distinct user ids."""
    w = _w(clean)
    per_user = clean.where(F.col(CLIENT).isNotNull()).groupBy(CLIENT, USER).agg(F.sum(w).alias("n"))
    grouped = per_user.groupBy(CLIENT).agg(
        F.count(USER).alias("users"),
        F.sum("n").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col(USER).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("anonymous"),
    )
    return grouped.where(F.col("users") >= 2)


def user_activity_span(clean: DataFrame) -> DataFrame:
    """Per non-NULL user id: events, first and last event time."""
    w = _w(clean)
    return (
        clean.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.sum(w).cast("bigint").alias("events"), F.min(VISIT_TS).alias("first_ts"), F.max(VISIT_TS).alias("last_ts"))
    )
