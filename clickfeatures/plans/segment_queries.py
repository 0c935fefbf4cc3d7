"""Named queries over a table folder: behaviour groups and segment prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.operators.segments import fit_segment_classifier, kmeans_segments, predict_segments
from clickfeatures.plans.feature_queries import cleaned_weighted
from clickfeatures.plans.features import user_features
from clickfeatures.schema import SEGMENT, USER
from clickfeatures.session import materialize
from clickfeatures.sources.tables import read_users

DEFAULT = RunConfig()


def _features(spark: SparkSession, folder: str) -> DataFrame:
    feats = user_features(read_users(spark, folder), cleaned_weighted(spark, folder), DEFAULT, (SEGMENT,))
    return materialize(feats, "feature-table")


def user_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Listed users clustered into six behaviour groups by their features."""
    return kmeans_segments(_features(spark, folder), DEFAULT, k=6)


def segment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The marketing segment predicted for every listed user from the features."""
    feats = _features(spark, folder)
    model = fit_segment_classifier(feats, DEFAULT)
    return predict_segments(model, feats, DEFAULT).select(USER, F.col("predicted_segment"))
