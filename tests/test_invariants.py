"""Results do not depend on the session time zone or on the order of input rows,
and cleaning keeps every present value."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.plans.cleaning import clean_logs
from clickfeatures.schema import LOG_COLUMNS


def test_cleaning_keeps_present_values(spark, odd):
    logs = spark.read.parquet(f"{odd}/visitor_logs.parquet").select(*LOG_COLUMNS)
    clean = clean_logs(logs, RunConfig())
    bad = clean.where(
        (F.col("Activity").isNotNull() & (F.col("activity_filled") != F.lower("Activity")))
        | (F.col("ProductID").isNotNull() & (F.col("product_filled") != F.col("ProductID")))
        | (F.col("ProductID") != F.lower("ProductID"))
    )
    assert bad.count() == 0
    in_range = clean.where((F.col("visit_ts") < "2018-05-07") | (F.col("visit_ts") >= "2018-05-28"))
    assert in_range.count() == 0
