"""Named queries over a table folder: the streaming jobs run over the stored log.

The folder's visitor log, a file or a folder of files, is read as a stream until drained; results are
read back from the jobs' own output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfeatures.config import RunConfig
from clickfeatures.session import work_dir
from clickfeatures.sources.tables import VISITOR_LOGS, read_users, table_path
from clickfeatures.streaming import jobs

DEFAULT = RunConfig()


def streaming_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised, case-folded in-range rows appended as the log streams in."""
    run = work_dir(spark, "stream-clean-rows")
    jobs.stream_clean_rows(jobs.log_stream(spark, table_path(folder, VISITOR_LOGS)), DEFAULT, f"{run}/rows", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/rows")


def streaming_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user daily page loads, clicks and events, kept current while streaming."""
    run = work_dir(spark, "stream-activity")
    jobs.stream_activity_counts(jobs.log_stream(spark, table_path(folder, VISITOR_LOGS)), DEFAULT, f"{run}/changes", f"{run}/checkpoint")
    return jobs.activity_counts_view(spark, f"{run}/changes")


def streaming_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users and events per day, kept current while streaming."""
    run = work_dir(spark, "stream-daily-users")
    jobs.stream_daily_user_events(jobs.log_stream(spark, table_path(folder, VISITOR_LOGS)), DEFAULT, f"{run}/changes", f"{run}/checkpoint")
    return jobs.daily_unique_users_view(spark, f"{run}/changes")


def streaming_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-feature table over the rows streamed so far (no imputation)."""
    run = work_dir(spark, "stream-features")
    jobs.stream_feature_partials(
        jobs.log_stream(spark, table_path(folder, VISITOR_LOGS)), DEFAULT, f"{run}/products", f"{run}/os", f"{run}/checkpoint"
    )
    return jobs.streamed_features_view(spark, read_users(spark, folder), DEFAULT, f"{run}/products", f"{run}/os")
