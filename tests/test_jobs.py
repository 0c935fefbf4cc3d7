"""Whole jobs: CSV in and out, the restartable store, backfill, late delivery."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from clickfeatures.plans import cleaning_queries, feature_queries, quality_queries
from clickfeatures.schema import LOG_COLUMNS
from clickfeatures.sources.store import only_files, stored_or_built
from tests.fixtures import logs_df


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), "out")


def test_store_ignores_partial_copy(spark):
    root = _fresh("store")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    df, reused = stored_or_built(spark, root, "k", build)
    assert not reused and df.count() == 1
    os.makedirs(f"{root}/k2/attempt-partial")
    open(f"{root}/k2/attempt-partial/part-0.parquet", "w").close()
    df, reused = stored_or_built(spark, root, "k2", build)
    assert not reused and df.count() == 1 and len(calls) == 2
    df, reused = stored_or_built(spark, root, "k2", build)
    assert reused and len(calls) == 2
    df, reused = stored_or_built(spark, root, "k2", build, refresh=True)
    assert not reused and len(calls) == 3


def test_only_logs_from_files_have_an_identity(spark, sf001):
    filed = spark.read.parquet(f"{sf001}/visitor_logs.parquet").select(*LOG_COLUMNS)
    path = f"{_fresh('identity')}.csv"
    filed.limit(5).write.option("header", True).csv(path)
    assert only_files(filed) and only_files(spark.read.option("header", True).csv(path))
    assert not only_files(filed.unionByName(logs_df(spark).select(*LOG_COLUMNS)))


def test_imputation_audit_adds_up(spark, odd):
    steps = {r.step: r["count"] for r in quality_queries.imputation_audit(spark, odd).collect()}
    assert steps["rows_in"] == steps["time_missing"] + steps["out_of_range"] + steps["rows_kept"]
    clean = cleaning_queries.clean_visitor_logs(spark, odd)
    assert steps["rows_kept"] == clean.count()
    assert steps["activity_missing"] == clean.where("activity_filled IS NULL").count()
    assert steps["product_missing"] == clean.where("product_filled IS NULL").count()
    raw = spark.read.parquet(f"{odd}/visitor_logs.parquet")
    assert steps["rows_in"] == raw.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    first = sorted(map(tuple, feature_queries.user_features(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = sorted(map(tuple, feature_queries.user_features(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second


def _features_sql_for(start: str, end: str) -> str:
    """The feature SQL re-dated to another reporting range."""
    import datetime as dt

    from clickfeatures.plans.feature_sql import USER_FEATURES_SQL

    end_day = dt.date.fromisoformat(end)
    swaps = {
        "2018-05-07 00:00:00": start + " 00:00:00",
        "2018-05-28 00:00:00": end + " 00:00:00",
        "2018-05-21 00:00:00": (end_day - dt.timedelta(days=7)).isoformat() + " 00:00:00",
        "2018-05-13 00:00:00": (end_day - dt.timedelta(days=15)).isoformat() + " 00:00:00",
        "DATE '2018-05-28'": f"DATE '{end}'",
    }
    import re

    pattern = re.compile("|".join(re.escape(k) for k in swaps))
    return pattern.sub(lambda m: swaps[m.group(0)], USER_FEATURES_SQL)


_RUN_ONCE = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from clickfeatures.plans import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
result = jobs.run_job(spark, {users!r}, {logs!r}, {out!r})
print("REUSED" if result.reused_clean_log else "BUILT", result.features.count())
"""
