"""Named queries over a table folder: reports on the cleaned log (default range)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import signup_day
from clickfeatures.operators import features as feat
from clickfeatures.operators import reports as rep
from clickfeatures.plans.feature_queries import cleaned_weighted
from clickfeatures.plans.features import user_features as build_user_features
from clickfeatures.schema import (
    CLICKS_7D,
    DAYS_7D,
    PAGELOADS_7D,
    PRODUCTS_15D,
    SEGMENT,
    SIGNUP,
    USER,
    VINTAGE,
)
from clickfeatures.sources.tables import read_users

DEFAULT = RunConfig()


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active users, active listed users, events."""
    return rep.daily_active_users(cleaned_weighted(spark, folder), read_users(spark, folder))


def daily_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and product: page views and distinct viewers."""
    return rep.daily_product_views(cleaned_weighted(spark, folder), DEFAULT)


def top_products_by_views(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most viewed products of the range."""
    return rep.top_products_by_views(cleaned_weighted(spark, folder), DEFAULT, 100)


def os_share(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and share of events per operating system, NULL included."""
    return rep.os_share(cleaned_weighted(spark, folder))


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: page loads, clicks, events and distinct products."""
    return rep.user_daily_activity(cleaned_weighted(spark, folder), DEFAULT)


def hourly_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: page loads, clicks, other events and distinct users."""
    return rep.hourly_activity_counts(cleaned_weighted(spark, folder), DEFAULT)


def country_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and day: events, distinct users and page loads."""
    return rep.country_daily_activity(cleaned_weighted(spark, folder), DEFAULT)


def product_viewers_15d(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: listed users who viewed it in the last fifteen days, and views."""
    return rep.product_viewers_long_window(cleaned_weighted(spark, folder), read_users(spark, folder), DEFAULT)


def signup_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per signup month: listed users, those active in the last seven days, their active days."""
    users = read_users(spark, folder)
    per_user = feat.active_days(cleaned_weighted(spark, folder), DEFAULT)
    rows = users.select(USER, F.trunc(signup_day(SIGNUP), "month").alias("month")).join(per_user, USER, "left")
    days = F.coalesce(F.col(DAYS_7D), F.lit(0))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(days > 0, 1)).alias("active"),
        F.sum(days).cast("bigint").alias("active_days"),
    )


def segment_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average feature values per marketing segment (NULL segment included)."""
    feats = build_user_features(read_users(spark, folder), cleaned_weighted(spark, folder), DEFAULT, (SEGMENT,))
    return feats.groupBy(F.col(SEGMENT).alias("segment")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col(DAYS_7D) > 0, 1)).alias("active"),
        F.avg(DAYS_7D).alias("avg_days_7d"),
        F.avg(PRODUCTS_15D).alias("avg_products_15d"),
        F.avg(PAGELOADS_7D).alias("avg_pageloads_7d"),
        F.avg(CLICKS_7D).alias("avg_clicks_7d"),
        F.avg(VINTAGE).alias("avg_vintage"),
    )


def shared_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients used by two or more user ids in the range."""
    return rep.shared_clients(cleaned_weighted(spark, folder))


def user_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed user id: first and last event time in the range, event count."""
    ids = feat.distinct_user_ids(read_users(spark, folder))
    out = ids.join(rep.user_activity_span(cleaned_weighted(spark, folder)), USER, "left")
    return out.select(USER, "first_ts", "last_ts", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


def unregistered_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """User ids of the cleaned log that the user table does not list."""
    ids = read_users(spark, folder).select(USER).distinct()
    span = rep.user_activity_span(cleaned_weighted(spark, folder))
    return span.join(ids, USER, "left_anti").select(USER, "events", "first_ts", "last_ts")


def users_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Listed user ids without any cleaned event, with their signup date."""
    users = read_users(spark, folder)
    listed = users.groupBy(USER).agg(F.min(signup_day(SIGNUP)).alias("signup_day"))
    seen = cleaned_weighted(spark, folder).where(F.col(USER).isNotNull()).select(USER).distinct()
    return listed.join(seen, USER, "left_anti")
