"""Journeys and comparisons on small made-up logs, against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import permutations

import pytest

from clickfeatures.config import RunConfig
from clickfeatures.operators import journeys, together
from clickfeatures.plans.cleaning import clean_logs_weighted
from clickfeatures.plans.feature_queries import  user_features

START = datetime(2018, 5, 20, tzinfo=timezone.utc)
SCHEMA = "webClientID string, UserID string, visit_ts timestamp, activity_filled string, product_filled string, copies long"


def _log(seed: int, n: int) -> list[tuple]:
    """A made-up log: a busy shared client, few others, equal times, anonymous rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        client = rng.choice(["kiosk"] * 6 + ["a", "b", None])
        at = START + timedelta(seconds=rng.choice([60, 900, 1800]) * rng.randrange(900))
        rows.append((client, rng.choice([None, None, "U1", "U2", "u1"]), at, rng.choice(["pageload", "click", None]), rng.choice(["p", "q", None]), rng.randrange(1, 4)))
    return rows


def test_sessions_and_credit_of_a_busy_client(spark):
    rows = _log(1, 700)
    clean = spark.createDataFrame(rows, SCHEMA)
    sessions: list[list] = []
    for client, _, at, activity, _, copies in sorted((r for r in rows if r[0]), key=lambda r: (r[0], r[2])):
        if not sessions or sessions[-1][0] != client or at - sessions[-1][2] >= timedelta(minutes=30):
            sessions.append([client, at, at, 0, 0, 0])
        last = sessions[-1]
        last[2] = at
        last[3] += copies
        last[4] += copies * (activity == "pageload")
        last[5] += copies * (activity == "click")
    utc = lambda t: t and t.replace(tzinfo=timezone.utc)
    got = [(r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in journeys.client_sessions(clean, RunConfig()).collect()]
    assert sorted(got) == sorted(map(tuple, sessions))

    want = Counter()
    for client, user, at, activity, product, copies in rows:
        if user is None:
            seen = [(t, u) for c, u, t, *_ in rows if c == client and u and t <= at] if client else []
            last = max((t for t, _ in seen), default=None)
            want[client, at, activity, product, min((u for t, u in seen if t == last), default=None), last] += copies
    got = Counter((r[0], utc(r[1]), *r[2:5], utc(r[5])) for r in journeys.credit_anonymous(clean, RunConfig()).collect())
    assert got == want


@pytest.mark.parametrize("block", [3, 256])
def test_products_viewed_together_with_a_user_who_viewed_everything(spark, block):
    rng = random.Random(2)
    views = {"all": {f"p{i}" for i in range(40)}} | {f"U{u}": {f"p{rng.randrange(40)}" for _ in range(6)} for u in range(60)}
    rows = [("c", u, START, "pageload", p, 1) for u, ps in views.items() for p in ps]
    common = Counter(pair for ps in views.values() for pair in permutations(ps, 2))
    want = set()
    for p in views["all"]:
        best = sorted((-n, q) for (of, q), n in common.items() if of == p)[:10]
        want |= {(p, i + 1, q, -n) for i, (n, q) in enumerate(best)}
    clean = spark.createDataFrame(rows + rows[:9], SCHEMA)
    assert {tuple(r) for r in together.also_viewed(clean, RunConfig(), block=block).collect()} == want
