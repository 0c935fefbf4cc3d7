"""Plan shapes: native expressions only, no cartesian products, no global
single-partition steps in the core jobs, and narrow scans where few columns
are needed."""

from __future__ import annotations

import re

import pytest

from clickfeatures.config import RunConfig
from clickfeatures.plans import cleaning, feature_queries, quality_queries, report_queries
from clickfeatures.sources.tables import read_visitor_logs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan(spark, sf001):
    plan = _plan(cleaning.clean_logs_weighted(read_visitor_logs(spark, sf001), RunConfig(), checkpoint=False))
    for node in FORBIDDEN:
        assert node not in plan, node
    assert "Window" in plan


def test_rows_that_need_no_filling_are_not_shuffled_whole(spark, sf001):
    plan = _plan(cleaning.clean_logs_weighted(read_visitor_logs(spark, sf001), RunConfig(), checkpoint=False))
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not any("City" in keys or "Browser" in keys for keys in dealt)


def test_the_log_meets_a_large_delivery_by_digests(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(quality_queries.late_delivery_overlap(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan
    assert not any("City" in line for line in plan.splitlines() if "SortMergeJoin" in line)


@pytest.mark.parametrize("query", [report_queries.daily_active_users, report_queries.os_share,
                                   feature_queries.user_features])
def test_reports_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, node


def test_user_table_scan_is_pruned(spark, sf001):
    plan = _plan(feature_queries.user_vintage(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("UserSegment" not in line for line in scans)
