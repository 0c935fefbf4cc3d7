"""Named queries over a table folder: estimates and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.operators import approx
from clickfeatures.operators.features import distinct_user_ids
from clickfeatures.operators.identity import connected_users
from clickfeatures.operators.reports import user_activity_span
from clickfeatures.plans.feature_queries import cleaned_weighted
from clickfeatures.schema import PRODUCTS_15D, USER
from clickfeatures.sources.tables import read_users, read_visitor_logs

DEFAULT = RunConfig()


def approx_distinct_products_15d(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per listed user in the last fifteen days."""
    per_user = approx.approx_distinct_products(cleaned_weighted(spark, folder), DEFAULT)
    out = distinct_user_ids(read_users(spark, folder)).join(per_user, USER, "left")
    return out.select(USER, F.coalesce(F.col(PRODUCTS_15D), F.lit(0)).cast("bigint").alias(PRODUCTS_15D))


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day, exact events per day."""
    return approx.approx_daily_users(cleaned_weighted(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products taking more than one percent of all page views."""
    return approx.heavy_hitter_products(cleaned_weighted(spark, folder), DEFAULT, 0.01)


def approx_events_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per active listed user."""
    span = user_activity_span(cleaned_weighted(spark, folder))
    active = span.join(distinct_user_ids(read_users(spark, folder)), USER, "left_semi")
    return approx.approx_user_event_quantiles(active)


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """User ids grouped into clusters linked through shared clients."""
    return connected_users(read_visitor_logs(spark, folder))
