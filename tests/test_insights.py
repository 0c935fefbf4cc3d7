"""Estimates within their error bounds, clusters against a brute-force union-find,
streaming results equal to the batch computation, segment quality."""

from __future__ import annotations

import collections
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.plans import insight_queries, segment_queries
from clickfeatures.plans.cleaning_sql import with_clean
from clickfeatures.plans.feature_sql import DISTINCT_PRODUCTS_15D_SQL
from clickfeatures.streaming import jobs as streaming
from tests.duckdb_check import duckdb_rows


def test_approx_distinct_products_within_bounds(spark, odd):
    exact = dict(duckdb_rows(DISTINCT_PRODUCTS_15D_SQL, odd))
    est = {r.UserID: r.No_Of_Products_Viewed_15_Days for r in insight_queries.approx_distinct_products_15d(spark, odd).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for u, e in exact.items() if abs(est[u] - e) <= max(1, 0.05 * e))
    assert close >= 0.95 * len(exact)
    assert all(abs(est[u] - e) <= max(2, 0.15 * e) for u, e in exact.items())
    assert all(est[u] == 0 for u, e in exact.items() if e == 0)


def test_approx_daily_users_within_bounds(spark, odd):
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(with_clean(
        "SELECT CAST(visit_ts AS DATE), count(DISTINCT UserID), count(*) FROM clean GROUP BY 1"), odd)}
    for r in insight_queries.approx_daily_unique_visitors(spark, odd).collect():
        users, events = exact[r.day]
        assert abs(r.users - users) <= 0.05 * users and r.events == events


def test_heavy_hitters(spark, odd):
    views = duckdb_rows(with_clean(
        "SELECT product_filled, count(*) FROM clean WHERE activity_filled = 'pageload' "
        "AND product_filled IS NOT NULL GROUP BY 1"), odd)
    total = sum(n for _, n in views)
    got = {r.product_filled: r.views for r in insight_queries.approx_top_products(spark, odd).collect()}
    counts = dict(views)
    assert all(p in got for p, n in views if n > 0.01 * total)
    assert all(counts[p] > 0.005 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_event_quantiles_rank_bounds(spark, odd):
    per_user = [n for _, n in duckdb_rows(with_clean(
        "SELECT UserID, count(*) FROM clean WHERE UserID IN (SELECT UserID FROM user_table) GROUP BY 1"), odd)]
    row = insight_queries.approx_events_per_user_quantiles(spark, odd).collect()[0]
    n = len(per_user)
    for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert sum(1 for x in per_user if x <= v) >= (q - 0.01) * n
        assert sum(1 for x in per_user if x >= v) >= (1 - q - 0.01) * n


def test_identity_clusters_match_union_find(spark, odd):
    rows = duckdb_rows("SELECT DISTINCT UserID, webClientID FROM visitor_logs WHERE UserID IS NOT NULL", odd)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_client = collections.defaultdict(list)
    for user, client in rows:
        find(user)
        if client is not None:
            by_client[client].append(user)
    for users in by_client.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    expected = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r.UserID: (r.cluster_id, r.cluster_size) for r in insight_queries.client_identity_clusters(spark, odd).collect()}
    assert got == expected


def test_segment_classifier_beats_majority(spark, sf01):
    users = spark.read.parquet(f"{sf01}/user_table.parquet").collect()
    pred = segment_queries.segment_classifier(spark, sf01).collect()
    assert len(pred) == len(users)
    assert {r.predicted_segment for r in pred} <= {"A", "B", "C"}
    by_user = collections.defaultdict(set)
    for r in pred:
        by_user[r.UserID].add(r.predicted_segment)
    labelled = [(u.UserID, u.UserSegment) for u in users if u.UserSegment is not None]
    majority = max(collections.Counter(s for _, s in labelled).values()) / len(labelled)
    hits = sum(1 for u, s in labelled if by_user[u] == {s}) / len(labelled)
    assert hits >= majority + 0.05


def test_kmeans_groups_every_user(spark, sf001):
    groups = segment_queries.user_kmeans_segments(spark, sf001)
    n_users = spark.read.parquet(f"{sf001}/user_table.parquet").count()
    assert groups.count() == n_users
    assert groups.where(F.col("behaviour_group").isNull()).count() == 0
    assert groups.select("behaviour_group").distinct().count() >= 3


def test_stream_resumes_without_double_counting(spark, sf001):
    """Two deliveries streamed by two runs of the same query give the batch counts."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    logs = spark.read.parquet(f"{sf001}/visitor_logs.parquet")
    first, second = logs.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(src, "d1"))
    run = tempfile.mkdtemp(prefix="stream-run-")
    changes, ckpt = f"{run}/changes", f"{run}/checkpoint"
    config = RunConfig()
    stream_dir = os.path.join(src, "incoming")
    os.makedirs(stream_dir)
    for f in os.listdir(os.path.join(src, "d1")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, "d1", f), os.path.join(stream_dir, "a-" + f))
    streaming.stream_activity_counts(streaming.log_stream(spark, stream_dir), config, changes, ckpt)
    second.write.parquet(os.path.join(src, "d2"))
    for f in os.listdir(os.path.join(src, "d2")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, "d2", f), os.path.join(stream_dir, "b-" + f))
    query = streaming.stream_activity_counts(streaming.log_stream(spark, stream_dir), config, changes, ckpt)
    assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)
    got = sorted(map(tuple, streaming.activity_counts_view(spark, changes).collect()))
    streaming.stream_activity_counts(streaming.log_stream(spark, f"{sf001}/visitor_logs.parquet"), config,
                                     f"{run}/all", f"{run}/all-ckpt")
    expected = sorted(map(tuple, streaming.activity_counts_view(spark, f"{run}/all").collect()))
    assert got == expected


def test_a_batch_that_runs_again_counts_once(spark, sf001):
    """A stop after a batch's rows were stored, but before its end was noted, repeats the batch."""
    run = tempfile.mkdtemp(prefix="stream-again-")
    users, config = spark.read.parquet(f"{sf001}/user_table.parquet"), RunConfig()
    logs = streaming.log_stream(spark, f"{sf001}/visitor_logs.parquet")
    counts, products, oses = f"{run}/counts", f"{run}/products", f"{run}/os"

    def views():
        counted = streaming.activity_counts_view(spark, counts).collect()
        features = streaming.streamed_features_view(spark, users, config, products, oses).collect()
        return sorted(map(tuple, counted)), sorted(map(tuple, features))

    seen = []
    for turn in ("first", "again"):
        if seen:
            for name in ("counts", "features"):
                shutil.copytree(f"{run}/first-{name}", f"{run}/again-{name}", ignore=shutil.ignore_patterns("commits"))
        streaming.stream_activity_counts(logs, config, counts, f"{run}/{turn}-counts")
        streaming.stream_feature_partials(logs, config, products, oses, f"{run}/{turn}-features")
        seen.append((views(), spark.read.parquet(counts).count()))
    assert seen[1][0] == seen[0][0] and len(seen[0][0][1]) == users.count()
    assert seen[1][1] == 2 * seen[0][1]  # it did run again


def test_a_stream_without_files_has_no_counts(spark):
    run = tempfile.mkdtemp(prefix="stream-none-")
    os.makedirs(f"{run}/incoming")
    streaming.stream_activity_counts(streaming.log_stream(spark, f"{run}/incoming"), RunConfig(), f"{run}/counts", f"{run}/checkpoint")
    assert streaming.activity_counts_view(spark, f"{run}/counts").count() == 0
