"""Tables of many files, inputs without files, kept results and unusual exports."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from clickfeatures.functions import parse_visit_time
from clickfeatures.operators.impute import fill_from_previous
from clickfeatures.streaming import queries as streaming


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["streaming_clean_rows", "streaming_activity_counts", "streaming_daily_unique_users", "streaming_user_features"])
def test_streams_read_a_table_of_many_files(spark, sf001, tmp_path, name):
    for table in ("visitor_logs", "user_table"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    query = getattr(streaming, name)
    one = _rows(query(spark, sf001))
    assert _rows(query(spark, str(tmp_path))) == one and len(one) > 10
    if name == "streaming_user_features":
        assert sum("Product101" not in row for row in one) > 100  # real values, not only defaults


def test_times_without_seconds(spark):
    texts = ["2018-05-20 10:00", "2018-05-20T10:00", "2018-05-20T10:00Z", "2018-05-20T10:00+05:30"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_seconds(parse_visit_time("t"))).collect()]
    assert got == [1526810400] * 3 + [1526810400 - 19800]


def test_one_busy_client_is_filled_in_parts(spark):
    """Each part's first row looks back at the part before it, also across an empty one."""
    rows = [("kiosk", i, None if i % 3 else f"a{i}", 1) for i in range(400) if not 100 <= i < 150]
    df = spark.createDataFrame(rows, "client string, ts int, a string, copies long")
    parts = fill_from_previous(df, {"a": "filled"}, "client", ["ts"], "copies", F.floor(F.col("ts") / 7))
    whole = fill_from_previous(df, {"a": "filled"}, "client", ["ts"], "copies")
    before = dict(zip([r[1] for r in rows], [None, *[r[2] for r in rows]]))
    want = {(r[1], r[2] or before[r[1]]) for r in rows}
    for filled in (parts, whole):
        assert {(r.ts, r.filled) for r in filled.collect()} == want
