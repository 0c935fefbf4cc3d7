"""The hand-derived log gives the hand-derived cleaned log and features."""

from __future__ import annotations

import datetime as dt

import pytest

from clickfeatures.config import RunConfig, SkewConfig
from clickfeatures.plans.cleaning import clean_logs
from tests.fixtures import logs_df

# The normal plan, and one that splits every client per second and expands
# every weighted row in pieces of one, so both skew paths are exercised.
CONFIGS = [RunConfig(), RunConfig(skew=SkewConfig(expand_chunk=1))]


@pytest.mark.parametrize("config", CONFIGS, ids=["plain", "split"])
def test_cleaned_log(spark, config):
    clean = clean_logs(logs_df(spark), config).collect()
    assert len(clean) == 18
    by_time = {(r.webClientID, r.visit_ts, r.Activity): r for r in clean}
    filled = by_time[("W1", dt.datetime(2018, 5, 21, 9), None)]
    assert (filled.activity_filled, filled.product_filled) == ("click", "pr3")
    mode_filled = by_time[("W1", dt.datetime(2018, 5, 22, 9), None)]
    assert (mode_filled.activity_filled, mode_filled.product_filled) == ("pageload", "pr2")
    donor = by_time[("W2", dt.datetime(2018, 5, 23, 9), None)]
    assert (donor.activity_filled, donor.product_filled) == ("pageload", "pr6")
    user_time = [r for r in clean if r.webClientID == "W3"][0]
    assert user_time.visit_ts == dt.datetime(2018, 5, 23, 9)
    late_click = [r for r in clean if r.webClientID == "W1" and r.VisitDateTime is None]
    assert [r.visit_ts for r in late_click] == [dt.datetime(2018, 5, 27, 23, 59, 59, 999000)]
    anonymous = [r for r in clean if r.webClientID == "W8"][0]
    assert (anonymous.activity_filled, anonymous.product_filled) == (None, None)
    assert sum(1 for r in clean if r.webClientID == "W6") == 2
    assert {r.ProductID for r in clean if r.ProductID} <= {"pr1", "pr2", "pr3", "pr4", "pr6", "pr7", "pr8"}
