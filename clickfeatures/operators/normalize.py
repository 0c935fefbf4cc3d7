"""Row-wise cleaning steps: time parsing, case folding, range filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import fold_case_expr, parse_visit_time, signup_day, ts_literal
from clickfeatures.schema import ACTIVITY, OS, PRODUCT, SIGNUP, VISIT_TEXT, VISIT_TS


def normalize_visit_time(df: DataFrame, source: str = VISIT_TEXT, out: str = VISIT_TS) -> DataFrame:
    """Add ``out``: the event time text of ``source`` as a UTC timestamp."""
    return df.withColumn(out, parse_visit_time(source))


def fold_case(df: DataFrame, columns: Iterable[str] = (PRODUCT, ACTIVITY, OS)) -> DataFrame:
    """Lower-case the given text columns in place (full Unicode, no trim)."""
    return df.withColumns({c: fold_case_expr(c) for c in columns})


def filter_date_range(df: DataFrame, config: RunConfig, ts: str = VISIT_TS) -> DataFrame:
    """Keep rows with ``start <= ts < end``; rows without a time drop out."""
    t = F.col(ts)
    return df.where((t >= ts_literal(config.start_micros)) & (t < ts_literal(config.end_micros)))


def with_signup_day(users: DataFrame, source: str = SIGNUP, out: str = "signup_day") -> DataFrame:
    """Add ``out``: the calendar date written at the start of the signup text."""
    return users.withColumn(out, signup_day(source))
