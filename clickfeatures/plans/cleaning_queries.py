"""Named queries over a table folder: each cleaning step on its own.

Every function takes a Spark session and the folder holding the Parquet
tables and returns a lazy DataFrame.  They use the default reporting range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import fold_case_expr
from clickfeatures.operators import normalize as norm
from clickfeatures.operators.impute import fill_with_group_min, fill_with_group_mode
from clickfeatures.operators.skew import expand_weighted
from clickfeatures.plans import cleaning
from clickfeatures.schema import (
    ACTIVITY,
    ACTIVITY_FILLED,
    CLEAN_COLUMNS,
    CLIENT,
    COPIES,
    LOG_COLUMNS,
    OS,
    PRODUCT,
    PRODUCT_FILLED,
    SIGNUP,
    USER,
    VISIT_TS,
)
from clickfeatures.session import materialize
from clickfeatures.sources.tables import read_users, read_visitor_logs

DEFAULT = RunConfig()


def _rows(weighted: DataFrame, config: RunConfig = DEFAULT, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    return expand_weighted(weighted.select(*columns, COPIES), COPIES, config.skew.expand_chunk).select(*columns)


def normalize_visit_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with its event time text read as one UTC timestamp."""
    return norm.normalize_visit_time(read_visitor_logs(spark, folder))


def fold_case(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with product, activity and OS text lower-cased."""
    return norm.fold_case(read_visitor_logs(spark, folder))


def parse_signup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every user row with the calendar date its signup text starts with."""
    return norm.with_signup_day(read_users(spark, folder).select(USER, SIGNUP))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose (unimputed) event time lies in the default range."""
    return norm.filter_date_range(normalize_visit_time(spark, folder), DEFAULT)


def fill_time_by_client_product(spark: SparkSession, folder: str) -> DataFrame:
    """Missing times filled from the earliest time of the same client and product."""
    df = norm.normalize_visit_time(read_visitor_logs(spark, folder))
    return fill_with_group_min(df, VISIT_TS, [[F.col(CLIENT), fold_case_expr(PRODUCT)]]).select(*LOG_COLUMNS, VISIT_TS)


def fill_time_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Times still missing filled from the earliest time of the same user id."""
    return cleaning.impute_visit_time(read_visitor_logs(spark, folder)).select(*LOG_COLUMNS, VISIT_TS)


def _activity_previous_weighted(spark: SparkSession, folder: str) -> DataFrame:
    df = materialize(cleaning.in_range_weighted(read_visitor_logs(spark, folder), DEFAULT), "in-range-log")
    df = cleaning.fill_previous_values(df, {ACTIVITY: ACTIVITY_FILLED})
    return df.withColumn(PRODUCT_FILLED, F.col(PRODUCT))


def _product_previous_weighted(spark: SparkSession, folder: str) -> DataFrame:
    df = materialize(cleaning.in_range_weighted(read_visitor_logs(spark, folder), DEFAULT), "in-range-log")
    df = cleaning.fill_previous_values(df, {PRODUCT: PRODUCT_FILLED})
    return df.withColumn(ACTIVITY_FILLED, F.col(ACTIVITY))


def fill_activity_previous(spark: SparkSession, folder: str) -> DataFrame:
    """In-range rows; a missing activity takes the client's previous raw activity."""
    return _rows(_activity_previous_weighted(spark, folder))


def fill_product_previous(spark: SparkSession, folder: str) -> DataFrame:
    """In-range rows; a missing product takes the client's previous raw product."""
    return _rows(_product_previous_weighted(spark, folder))


def fill_activity_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Activities still missing take the user's most frequent activity."""
    df = _activity_previous_weighted(spark, folder)
    df = df.withColumns({ACTIVITY_FILLED: fold_case_expr(ACTIVITY_FILLED), OS: fold_case_expr(OS)})
    return _rows(fill_with_group_mode(df, [ACTIVITY_FILLED], USER, COPIES))


def fill_product_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Products still missing take the user's most frequent product."""
    df = _product_previous_weighted(spark, folder).withColumn(OS, fold_case_expr(OS))
    return _rows(fill_with_group_mode(df, [PRODUCT_FILLED], USER, COPIES))


def clean_visitor_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The fully cleaned log of the default range, one row per kept row."""
    from clickfeatures.plans.feature_queries import cleaned_weighted

    return _rows(cleaned_weighted(spark, folder, DEFAULT, CLEAN_COLUMNS))
