"""Forecast which users will click in the coming days, from what they did before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import int_div
from clickfeatures.functions.timestamps import MICROS_PER_DAY
from clickfeatures.schema import ACTIVITY_FILLED, CLICKS_7D, COPIES, USER, VISIT_TS

#: Days before the forecast whose events are counted apart from each other's.
REACHES = (1, 3, 7, 14)


def past_behaviour(users: DataFrame, clean: DataFrame, config: RunConfig) -> DataFrame:
    """One row per user: logarithms of their clicks, page loads and active days up to the end of ``config``.

    ``clean`` is the cleaned log of ``config``; users without events have zeros.
    """
    age = int_div(F.lit(config.end_micros).cast("bigint") - 1 - F.unix_micros(VISIT_TS), MICROS_PER_DAY)
    counts = []
    for days in REACHES:
        near = F.col("_age") < days
        for name, activity in (("clicks", config.click), ("views", config.pageload)):
            counts.append(F.sum(F.when(near & (F.col(ACTIVITY_FILLED) == activity), F.col(COPIES)).otherwise(0)).alias(f"{name}_{days}"))
        counts.append(F.bit_count(F.bit_or(F.when(near, F.call_function("shiftleft", F.lit(1), F.col("_age").cast("int"))).otherwise(0))).alias(f"days_{days}"))
    events = clean.where(F.col(USER).isNotNull()).withColumn("_age", age).where(F.col("_age") < max(REACHES))
    seen = events.groupBy(USER).agg(*counts)
    names = [c for c in seen.columns if c != USER]
    return users.select(USER).distinct().join(seen, USER, "left").select(USER, *[F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(c) for c in names])


def click_forecast(past: DataFrame, outcome: DataFrame, now: DataFrame) -> DataFrame:
    """(UserID, click_score): the chance that each user of ``now`` clicks in the coming week.

    ``past`` is :func:`past_behaviour` a week before ``now``, and ``outcome`` the
    feature table of the week between.  Nothing later takes part.  If all
    outcomes are alike, scores only rank users by their clicks of a week.
    """
    label = F.coalesce(F.max(F.col(CLICKS_7D) > 0), F.lit(False)).cast("double").alias("label")
    labelled = past.join(outcome.groupBy(USER).agg(label), USER)
    if len(labelled.select("label").distinct().take(2)) < 2:
        return now.select(USER, (F.col("clicks_7") / (1 + F.col("clicks_7"))).alias("click_score"))
    names = [c for c in past.columns if c != USER]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50, labelCol="label"),
    ]).fit(labelled)
    return model.transform(now).select(USER, vector_to_array("probability")[1].alias("click_score"))
