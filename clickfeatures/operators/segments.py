"""Behaviour segments from the feature table, with Spark ML.

The eight features become a numeric vector: the five counts and the tenure
(missing tenure as 0 plus a flag), whether a most-viewed and a recently viewed
product exist, and the most active OS, hashed to one of ``OS_SLOTS`` places, as
it is free text with any number of values.  Model fitting and
scoring run as distributed Spark ML jobs; only model coefficients reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.schema import (
    CLICKS_7D,
    DAYS_7D,
    MOST_ACTIVE_OS,
    MOST_VIEWED_15D,
    PAGELOADS_7D,
    PRODUCTS_15D,
    RECENT_PRODUCT,
    SEGMENT,
    USER,
    VINTAGE,
)

OS_SLOTS = 128
NUMERIC = ["f_days", "f_products", "f_vintage", "f_vintage_missing", "f_viewed", "f_recent", "f_pageloads", "f_clicks"]


def feature_vectors_input(features: DataFrame, config: RunConfig) -> DataFrame:
    """Numeric columns derived from the eight features."""
    return features.withColumns(
        {
            "f_days": F.col(DAYS_7D).cast("double"),
            "f_products": F.col(PRODUCTS_15D).cast("double"),
            "f_vintage": F.coalesce(F.col(VINTAGE), F.lit(0)).cast("double"),
            "f_vintage_missing": F.col(VINTAGE).isNull().cast("double"),
            "f_viewed": (F.col(MOST_VIEWED_15D) != config.default_product).cast("double"),
            "f_recent": (F.col(RECENT_PRODUCT) != config.default_product).cast("double"),
            "f_pageloads": F.col(PAGELOADS_7D).cast("double"),
            "f_clicks": F.col(CLICKS_7D).cast("double"),
            "f_os": F.coalesce(F.col(MOST_ACTIVE_OS), F.lit("(none)")),
        }
    )


def _vector_stages() -> list:
    return [
        FeatureHasher(inputCols=["f_os"], outputCol="f_os_vec", numFeatures=OS_SLOTS),
        VectorAssembler(inputCols=[*NUMERIC, "f_os_vec"], outputCol="f_raw"),
        StandardScaler(inputCol="f_raw", outputCol="features", withMean=True, withStd=True),
    ]


def kmeans_segments(features: DataFrame, config: RunConfig, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster users into ``k`` behaviour groups; one row per feature row."""
    data = feature_vectors_input(features, config)
    model = Pipeline(stages=[*_vector_stages(), KMeans(k=k, seed=seed, featuresCol="features", predictionCol="group")]).fit(data)
    return model.transform(data).select(USER, F.col("group").cast("int").alias("behaviour_group"))


def fit_segment_classifier(features: DataFrame, config: RunConfig, seed: int = 7) -> PipelineModel:
    """Learn the marketing segment from the features of labelled rows."""
    data = feature_vectors_input(features, config).where(F.col(SEGMENT).isNotNull())
    label = StringIndexer(inputCol=SEGMENT, outputCol="label", stringOrderType="alphabetAsc")
    label_model = label.fit(data)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=60, maxDepth=12, seed=seed, predictionCol="pred_index"
    )
    back = IndexToString(inputCol="pred_index", outputCol="predicted_segment", labels=label_model.labels)
    return Pipeline(stages=[*_vector_stages(), label_model, forest, back]).fit(data)


def predict_segments(model: PipelineModel, features: DataFrame, config: RunConfig) -> DataFrame:
    """One predicted segment per feature row."""
    data = feature_vectors_input(features, config)
    # The fitted label indexer reads the segment column; any known label will
    # do here, since only the forest's prediction is kept.
    label_model = next(s for s in model.stages if isinstance(s, StringIndexerModel) and s.getOutputCol() == "label")
    known = label_model.labels[0]
    scored = model.transform(data.withColumn(SEGMENT, F.lit(known)))
    return scored
