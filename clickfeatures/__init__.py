"""Clickstream log cleaning and per-user behavioural features on Spark.

The package turns a raw visitor log (every column free text, as exported to
CSV) and a user table into a cleaned event log and an eight-column feature
table per registered user.  Every step is a lazy DataFrame transformation
built from Spark's own expressions, so Catalyst plans and optimises the whole
job and nothing passes through the Python driver.

Layout:

- ``functions``  column expressions (time parsing, case folding, dates)
- ``operators``  DataFrame -> DataFrame building blocks (imputation, features,
  reports, data-quality checks, skew helpers)
- ``sources``    readers and writers (Parquet tables, CSV exports, the
  restartable cleaned-log store)
- ``plans``      composed jobs and the named queries over a table folder
- ``streaming``  Structured Streaming versions of the incremental reports
"""

from clickfeatures.config import RunConfig, SkewConfig

__all__ = ["RunConfig", "SkewConfig"]
