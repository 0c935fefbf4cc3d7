"""Operators on small made-up frames, including odd rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.operators.impute import fill_from_previous, fill_with_group_min, fill_with_group_mode
from clickfeatures.plans.cleaning import CLIENT_EVENT_ORDER, clean_logs, in_range_weighted, with_busy_clients
from clickfeatures.schema import LOG_COLUMNS
from clickfeatures.session import materialize
from tests.fixtures import logs_df

T = dt.datetime


def test_group_min_groups_nulls_and_cascades(spark):
    df = spark.createDataFrame(
        [
            ("c1", "p", "u1", T(2018, 5, 10)),
            ("c1", "p", "u1", None),  # level 1: c1/p
            (None, None, "u1", T(2018, 5, 9)),
            (None, None, "u2", None),  # level 1: the NULL/NULL group
            ("c2", "q", "u1", None),  # level 2: u1's earliest, 05-09
            ("c3", "r", None, None),  # level 2: the anonymous group, no time
            ("c4", "s", None, T(2018, 5, 1)),
        ],
        "c string, p string, u string, ts timestamp",
    )
    out = fill_with_group_min(df, "ts", [["c", "p"], ["u"]])
    got = sorted((r.c or "", r.p or "", r.u or "", r.ts) for r in out.collect())
    assert got == sorted(
        [
            ("c1", "p", "u1", T(2018, 5, 10)),
            ("c1", "p", "u1", T(2018, 5, 10)),
            ("", "", "u1", T(2018, 5, 9)),
            ("", "", "u2", T(2018, 5, 9)),
            ("c2", "q", "u1", T(2018, 5, 9)),
            ("c3", "r", "", T(2018, 5, 1)),
            ("c4", "s", "", T(2018, 5, 1)),
        ]
    )


def test_mode_fill_ties_to_smallest_and_skips_anonymous(spark):
    df = spark.createDataFrame(
        [
            ("u1", "b", 1),
            ("u1", "a", 1),
            ("u1", None, 1),
            ("u2", "z", 3),
            ("u2", "y", 2),
            ("u2", None, 1),
            (None, "k", 5),
            (None, None, 1),
            ("u3", None, 2),
        ],
        "u string, v string, copies bigint",
    )
    out = fill_with_group_mode(df, ["v"], "u", "copies")
    got = sorted((r.u or "", r.v or "", r.copies) for r in out.collect())
    assert got == sorted(
        [("u1", "b", 1), ("u1", "a", 1), ("u1", "a", 1), ("u2", "z", 3), ("u2", "y", 2), ("u2", "z", 1),
         ("", "k", 5), ("", "", 1), ("u3", "", 2)]
    )


def test_top_per_group_orders_nulls_last_and_breaks_ties(spark):
    from clickfeatures.operators.features import fill_defaults, top_per_group

    df = spark.createDataFrame(
        [("u", 3, "b"), ("u", 3, "a"), ("u", None, "c"), ("v", None, "z"), ("w", 1, None), ("w", 1, "x")],
        "k string, n int, item string",
    )
    top = {r.k: r.item for r in top_per_group(df, ["k"], [-F.col("n")], ["item"]).collect()}
    assert top == {"u": "a", "v": "z", "w": "x"}
    filled = fill_defaults(df.where("k = 'w'"), {"item": "none"}).collect()
    assert sorted(r.item for r in filled) == ["none", "x"]


def test_cleaning_reads_its_source_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    logs = logs_df(spark)
    source = logs.mapInArrow(counted, logs.schema)
    assert clean_logs(source).count() > 0
    assert read.value == logs.count()


def test_busy_clients_are_filled_in_slices_as_others_are_whole(spark):
    rng = random.Random(5)
    pick = lambda *values: rng.choice([None, *values])
    rows = [
        (rng.choice(["c1", "c1", "c1", "c2", None]), f"2018-05-1{rng.randrange(3)} 10:{rng.randrange(60):02}:00",
         pick("p1", "p2"), pick("u1", "u2"), pick("click", "pageload"), pick("b"), pick("x", "y"), None, None)
        for _ in range(400)
    ]
    log = materialize(in_range_weighted(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS)), RunConfig()))
    found = []
    for busy_rows in (0, 150, 10**9):
        marked, part = with_busy_clients(log, busy_rows)
        filled = fill_from_previous(marked, {"Activity": "a", "ProductID": "p"}, "webClientID", CLIENT_EVENT_ORDER, "copies", part)
        found.append(Counter(map(tuple, filled.select(*log.columns, "a", "p").collect())))
    assert found[0] == found[1] == found[2] and found[0].total() == 400
