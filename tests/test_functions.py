"""Column expressions: time parsing, signup dates, strict dates, case folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickfeatures.functions import fold_case_expr, parse_visit_time, signup_day, strict_day, utc_date, visit_time_format


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0].r


def test_epoch_nanoseconds_round_half_up(spark):
    assert _one(spark, parse_visit_time, "1526810400123456900") == dt.datetime(2018, 5, 20, 10, 0, 0, 123457)
    assert _one(spark, parse_visit_time, "1526810400123456499") == dt.datetime(2018, 5, 20, 10, 0, 0, 123456)
    assert _one(spark, parse_visit_time, "1526810400000000000") == dt.datetime(2018, 5, 20, 10, 0)


def test_short_digit_runs_are_still_nanoseconds(spark):
    assert _one(spark, parse_visit_time, "1526810400") == dt.datetime(1970, 1, 1, 0, 0, 1, 526810)
    assert _one(spark, parse_visit_time, "2018") == dt.datetime(1970, 1, 1, 0, 0, 0, 2)


def test_iso_text_forms(spark):
    assert _one(spark, parse_visit_time, "2018-05-20T23:00:00+05:30") == dt.datetime(2018, 5, 20, 17, 30)
    assert _one(spark, parse_visit_time, "2018-05-20T23:00:00-05:00") == dt.datetime(2018, 5, 21, 4, 0)
    assert _one(spark, parse_visit_time, " 2018-05-20 09:14:51.845 ") == dt.datetime(2018, 5, 20, 9, 14, 51, 845000)
    assert _one(spark, parse_visit_time, "2018-05-20") == dt.datetime(2018, 5, 20)
    assert _one(spark, parse_visit_time, "2018-05-20T10:00:00Z") == dt.datetime(2018, 5, 20, 10)


def test_unreadable_text_gives_null(spark):
    for junk in ["junk", "", "N/A", "NULL", "9" * 20, "2017-02-30", "2018-05-3l 10:00:00", "2018-05", "10:00:00",
                 "0000-00-00 00:00:00", "ERR:" + "x7Q-" * 300]:
        assert _one(spark, parse_visit_time, junk) is None, junk
    assert _one(spark, parse_visit_time, None) is None


def test_parsing_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2018-05-20 10:00:00",), ("2018-05-20",)], "v string")
        micros = [r.m for r in df.select(F.unix_micros(parse_visit_time("v")).alias("m")).collect()]
        days = [r.d for r in df.select(utc_date(parse_visit_time("v")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == [1526810400000000, 1526774400000000]
    assert days == [dt.date(2018, 5, 20), dt.date(2018, 5, 20)]


def test_format_classes(spark):
    assert _one(spark, visit_time_format, None) == "null"
    assert _one(spark, visit_time_format, "1526810400") == "digits"
    assert _one(spark, visit_time_format, "9" * 25) == "digits"
    assert _one(spark, visit_time_format, "2018-05-20") == "text"
    assert _one(spark, visit_time_format, "2017-02-30") == "invalid"
    assert _one(spark, visit_time_format, "") == "invalid"


def test_signup_day_ignores_offset(spark):
    assert _one(spark, signup_day, "2018-05-20T23:00:00-05:00") == dt.date(2018, 5, 20)
    assert _one(spark, signup_day, "2018-05-01 08:00:00.000000+00:00") == dt.date(2018, 5, 1)
    assert _one(spark, signup_day, "2012-08-23T20:03:54Z") == dt.date(2012, 8, 23)
    for bad in ["unknown", "", "31/12/2017", "2017-02-30", "0", None]:
        assert _one(spark, signup_day, bad) is None


def test_strict_day(spark):
    assert _one(spark, strict_day, "2018-05-07") == dt.date(2018, 5, 7)
    for bad in ["2018/05/07", "2018-5-7", " 2018-05-07", "2018-05-07 00:00:00", "2018-02-30", None]:
        assert _one(spark, strict_day, bad) is None


def test_fold_case_full_unicode_and_idempotent(spark):
    # Made-up spellings of real operating-system and activity values.
    values = ["İOS", "WINDOWS ", "ＣＬＩＣＫ", "PageLoad", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r.r for r in df.select(fold_case_expr("v").alias("r")).collect()]
    twice = [r.r for r in df.select(fold_case_expr(fold_case_expr("v")).alias("r")).collect()]
    assert once == ["i̇os", "windows ", "ｃｌｉｃｋ", "pageload", None]
    assert once == twice
