"""Named queries over a table folder: per-user features of the default range."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.operators import features as feat
from clickfeatures.operators.skew import expand_weighted
from clickfeatures.plans import cleaning
from clickfeatures.plans.features import user_features as build_user_features
from clickfeatures.schema import (
    ACTIVITY_FILLED,
    CLICKS_7D,
    CLIENT,
    COPIES,
    COUNTRY,
    DAYS_7D,
    MOST_ACTIVE_OS,
    MOST_VIEWED_15D,
    OS,
    PAGELOADS_7D,
    PRODUCT_FILLED,
    PRODUCTS_15D,
    RECENT_PRODUCT,
    SIGNUP,
    USER,
    VISIT_TS,
)
from clickfeatures.session import checkpoint_dir
from clickfeatures.sources.store import input_fingerprint, stored_or_built
from clickfeatures.sources.tables import read_users, read_visitor_logs

DEFAULT = RunConfig()


#: What reports and features use of the cleaned log.
REPORT_COLUMNS = [CLIENT, USER, OS, COUNTRY, VISIT_TS, ACTIVITY_FILLED, PRODUCT_FILLED]


def cleaned_weighted(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """The weighted cleaned log of ``folder``'s visitor log, built once per input; see ``cleaned_ranges``."""
    return cleaned_ranges(spark, folder, [config], columns)[0]


def cleaned_ranges(
    spark: SparkSession, folder: str, configs: Sequence[RunConfig], columns: Sequence[str] = REPORT_COLUMNS
) -> list[DataFrame]:
    """The weighted cleaned log of each range, built once per input.

    Reports share one stored copy per (input files, range, columns) under the
    session's shared checkpoint folder; a changed input or range gets its own copy.
    Missing times don't depend on the range, so they are filled once for all
    ranges that have to be built.
    """
    logs = read_visitor_logs(spark, folder)
    root, identity = f"{checkpoint_dir(spark)}/weighted-clean-logs", input_fingerprint(logs)
    whole = RunConfig(min(c.start_date for c in configs), max(c.end_date for c in configs))
    time_filled = cache(lambda: cleaning.impute_visit_time(cleaning.parsed_for_range(logs, whole, columns), checkpoint=True))
    found = []
    for config in configs:
        key = f"v{cleaning.CLEANING_VERSION}-{config.key}-{identity}-{'-'.join(columns)}"
        build = lambda: cleaning.clean_time_filled(time_filled(), config).select(*columns, COPIES)
        found.append(stored_or_built(spark, root, key, build)[0])
    return found


def _per_distinct_user(spark: SparkSession, folder: str, per_user: DataFrame, column: str, default) -> DataFrame:
    users = feat.distinct_user_ids(read_users(spark, folder))
    out = feat.attach_to_users(users, per_user)
    if default is not None:
        out = out.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
    return out.select(USER, column)


def active_days_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active UTC days of each listed user in the last seven days."""
    per_user = feat.active_days(cleaned_weighted(spark, folder), DEFAULT)
    return _per_distinct_user(spark, folder, per_user, DAYS_7D, 0)


def distinct_products_15d(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products each listed user touched in the last fifteen days."""
    per_user = feat.distinct_products(cleaned_weighted(spark, folder), DEFAULT)
    return _per_distinct_user(spark, folder, per_user, PRODUCTS_15D, 0)


def most_viewed_product_15d(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed user's most viewed product of the last fifteen days."""
    per_user = feat.most_viewed_product(cleaned_weighted(spark, folder), DEFAULT)
    return _per_distinct_user(spark, folder, per_user, MOST_VIEWED_15D, DEFAULT.default_product)


def most_active_os(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed user's most frequent OS over the range; a missing OS can win."""
    per_user = feat.most_active_os(cleaned_weighted(spark, folder), DEFAULT)
    return _per_distinct_user(spark, folder, per_user, MOST_ACTIVE_OS, None)


def recently_viewed_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed user's latest viewed product over the range."""
    per_user = feat.recently_viewed_product(cleaned_weighted(spark, folder), DEFAULT)
    return _per_distinct_user(spark, folder, per_user, RECENT_PRODUCT, DEFAULT.default_product)


def pageloads_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Page loads of each listed user in the last seven days."""
    per_user = feat.event_count(cleaned_weighted(spark, folder), DEFAULT, DEFAULT.pageload, PAGELOADS_7D)
    return _per_distinct_user(spark, folder, per_user, PAGELOADS_7D, 0)


def clicks_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of each listed user in the last seven days."""
    per_user = feat.event_count(cleaned_weighted(spark, folder), DEFAULT, DEFAULT.click, CLICKS_7D)
    return _per_distinct_user(spark, folder, per_user, CLICKS_7D, 0)


def user_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each user row's signup date to the end of the range."""
    return feat.user_vintage(read_users(spark, folder), DEFAULT)


def user_product_views_15d(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user, product): page views and latest view of the last fifteen days."""
    clean = cleaned_weighted(spark, folder)
    return (
        clean.where(F.col(USER).isNotNull() & feat.is_view(DEFAULT) & feat.in_long_window(DEFAULT))
        .groupBy(USER, PRODUCT_FILLED)
        .agg(F.sum(COPIES).cast("bigint").alias("views"), F.max(VISIT_TS).alias("last_view"))
    )


def attach_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each user row paired with each of its cleaned events.

    Users without events keep one row with NULL event columns; anonymous and
    unlisted events appear nowhere.  Matched pairs come from an inner join,
    whose skewed partitions adaptive execution can split on either side, and
    the copies of each event are expanded only after the join.
    """
    users = read_users(spark, folder).select(USER, SIGNUP)
    events = cleaned_weighted(spark, folder).select(USER, CLIENT, VISIT_TS, ACTIVITY_FILLED, PRODUCT_FILLED, OS, COPIES)
    matched = expand_weighted(users.join(events, USER, "inner"), COPIES, DEFAULT.skew.expand_chunk)
    lonely = users.join(events.select(USER), USER, "left_anti")
    for c, t in [(CLIENT, "string"), (VISIT_TS, "timestamp"), (ACTIVITY_FILLED, "string"), (PRODUCT_FILLED, "string"), (OS, "string")]:
        lonely = lonely.withColumn(c, F.lit(None).cast(t))
    cols = [USER, SIGNUP, CLIENT, VISIT_TS, ACTIVITY_FILLED, PRODUCT_FILLED, OS]
    return matched.select(*cols).unionByName(lonely.select(*cols))


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-feature table: one row per user row, default range."""
    return build_user_features(read_users(spark, folder), cleaned_weighted(spark, folder), DEFAULT)
