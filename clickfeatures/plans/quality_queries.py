"""Named queries over a table folder: checks of the raw inputs and of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfeatures.config import RunConfig
from clickfeatures.operators import quality as qa
from clickfeatures.plans import cleaning
from clickfeatures.schema import COPIES, LOG_COLUMNS
from clickfeatures.session import materialize
from clickfeatures.sources.tables import LATE_VISITOR_LOGS, read_run_params, read_users, read_visitor_logs

DEFAULT = RunConfig()


def duplicate_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows sent more than once, with the number of copies."""
    return qa.duplicate_rows(read_visitor_logs(spark, folder), LOG_COLUMNS)


def duplicate_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """User ids listed more than once, and how many listings differ."""
    return qa.duplicate_listings(read_users(spark, folder))


def quarantine_bad_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with present but unreadable time text, stored for review.

    The rows are written to their own table in the shared work folder and read
    back; cleaning itself still receives them and treats the time as missing.
    """
    return materialize(qa.unreadable_visit_times(read_visitor_logs(spark, folder)), "quarantined-rows")


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How event times arrive: missing, digits, readable text, unreadable."""
    return qa.visit_time_profile(read_visitor_logs(spark, folder), DEFAULT)


def top_clients_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty clients with most raw rows, to expose hot keys."""
    return qa.top_clients(read_visitor_logs(spark, folder), 20)


def late_delivery_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows split into re-sent copies of stored rows and new rows."""
    late = read_visitor_logs(spark, folder, LATE_VISITOR_LOGS)
    return qa.delivery_overlap(read_visitor_logs(spark, folder), late, DEFAULT)


def validate_run_params(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested reporting range checked before any run."""
    return qa.check_run_params(read_run_params(spark, folder))


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what each cleaning step did on the default range."""
    logs = read_visitor_logs(spark, folder).select(*LOG_COLUMNS)
    time_filled = cleaning.impute_visit_time(logs, keep_scratch=True, checkpoint=True)
    cleaned = cleaning.clean_time_filled(time_filled, DEFAULT, keep_scratch=True)
    return qa.imputation_counts(time_filled, cleaned, DEFAULT, COPIES)
