"""Access to the job's input tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickfeatures.schema import LOG_COLUMNS

VISITOR_LOGS = "visitor_logs"
LATE_VISITOR_LOGS = "late_visitor_logs"
USER_TABLE = "user_table"
RUN_PARAMS = "run_params"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_visitor_logs(spark: SparkSession, folder: str, name: str = VISITOR_LOGS) -> DataFrame:
    """The nine raw log columns of a stored log table."""
    return read_table(spark, folder, name).select(*LOG_COLUMNS)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """The stored user table."""
    return read_table(spark, folder, USER_TABLE)


def read_run_params(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of requested reporting ranges."""
    return read_table(spark, folder, RUN_PARAMS)
