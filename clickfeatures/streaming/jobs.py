"""Streaming jobs over a visitor log that grows by appended files.

The stream reads Parquet files as they appear in a folder.  Times are
normalised and text folded row by row; the imputation of the batch job needs
the whole log and is not applied.  Every query keeps its progress in its own
checkpoint folder, so a restart resumes where it stopped.  By default a job
processes what is available and stops; a trigger such as
``{"processingTime": "1 minute"}`` with ``wait=False`` keeps it running.

Counting jobs append the counts of each micro-batch to a Parquet table, marked
with the batch's id, and readers add them up.  A batch that is run again after a
stop has the same rows and so appends the same counts; readers take them once.
Batches are numbered by the checkpoint, so a table belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import fold_case_expr, parse_visit_time, utc_date
from clickfeatures.operators.features import (
    activity_features,
    product_features,
    tenure_days,
    user_os_stats,
    user_product_stats,
    with_defaults,
)
from clickfeatures.operators.normalize import filter_date_range
from clickfeatures.schema import (
    ACTIVITY,
    ACTIVITY_FILLED,
    FEATURE_TABLE_COLUMNS,
    LOG_COLUMNS,
    OS,
    PRODUCT,
    PRODUCT_FILLED,
    SIGNUP,
    USER,
    VINTAGE,
    VISIT_TS,
)

LOG_SCHEMA = ", ".join(f"{c} string" for c in LOG_COLUMNS)


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw log as a stream of appended Parquet files.

    ``path`` is the folder that files are added to, or a single file.  A batch
    takes all new files unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    # As a pattern that only matches itself, the path may name a single file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]").select(*LOG_COLUMNS)


def normalized_in_range(stream: DataFrame, config: RunConfig) -> DataFrame:
    """Rows with a readable time inside the range, product/activity/OS folded."""
    df = stream.withColumn(VISIT_TS, parse_visit_time(F.col("VisitDateTime")))
    df = df.withColumns({c: fold_case_expr(c) for c in (PRODUCT, ACTIVITY, OS)})
    return filter_date_range(df, config)


DRAIN = {"availableNow": True}


def _start(writer, trigger: dict | None, wait: bool):
    """Start a streaming write; with ``wait``, block until it stops.

    The default trigger processes everything available and stops; pass for
    example ``{"processingTime": "1 minute"}`` and ``wait=False`` to keep the
    query running and get it back.
    """
    query = writer.trigger(**(trigger or DRAIN)).start()
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def stream_clean_rows(
    stream: DataFrame, config: RunConfig, out: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
):
    """Append normalised in-range rows to a Parquet table."""
    writer = (
        normalized_in_range(stream, config)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, wait)


def _stream_partials(rows: DataFrame, tables: dict, checkpoint: str, trigger: dict | None, wait: bool):
    """Append ``count(batch)`` of every micro-batch to its table; nothing is kept between batches.

    ``tables`` maps each table's path to its function ``count``.  Tables that
    aren't there yet begin empty, so they can be read before the first batch.
    """
    for path, count in tables.items():
        rows.sparkSession.createDataFrame([], count(rows).schema).write.mode("ignore").parquet(path)

    def append(df: DataFrame, batch_id: int) -> None:
        for path, count in tables.items():
            count(df).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, wait)


def _partials(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The counts of all batches, each batch once.

    One shuffle by ``keys`` serves both this and the sum over the batches.
    """
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return rows.repartition(*keys).dropDuplicates([*keys, "batch_id"])


def _added(partials: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the sum of its counts in all batches."""
    counts = [c for c in partials.columns if c not in keys and c != "batch_id"]
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def stream_activity_counts(
    stream: DataFrame, config: RunConfig, changes: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
):
    """Store each batch's per-(user, day) page loads, clicks and events.

    Readers add them up, so a row counts however late it arrives.
    """
    act = F.col(ACTIVITY)

    def count(df: DataFrame) -> DataFrame:
        return df.groupBy(USER, utc_date(VISIT_TS).alias("day")).agg(
            F.count(F.when(act == config.pageload, 1)).alias("pageloads"),
            F.count(F.when(act == config.click, 1)).alias("clicks"),
            F.count(F.lit(1)).alias("events"),
        )

    rows = normalized_in_range(stream, config).where(F.col(USER).isNotNull())
    return _stream_partials(rows, {changes: count}, checkpoint, trigger, wait)


ACTIVITY_SCHEMA = "UserID string, day date, pageloads bigint, clicks bigint, events bigint"
DAILY_SCHEMA = "day date, UserID string, events bigint"
PRODUCT_PARTIALS_SCHEMA = (
    "UserID string, product_filled string, touched_long int, views_long bigint, "
    "last_view_long timestamp, last_view timestamp"
)
OS_PARTIALS_SCHEMA = (
    "UserID string, OS string, events bigint, day_mask bigint, pageloads_short bigint, clicks_short bigint"
)


def activity_counts_view(spark: SparkSession, changes: str) -> DataFrame:
    """Current per-(user, day) counts over all batches."""
    return _added(_partials(spark, changes, ACTIVITY_SCHEMA, [USER, "day"]), [USER, "day"])


def stream_daily_user_events(
    stream: DataFrame, config: RunConfig, changes: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
):
    """Store each batch's per-(day, user) event counts; NULL users included.

    Exact distinct users per day follow from them by counting keys.
    """

    def count(df: DataFrame) -> DataFrame:
        return df.groupBy(utc_date(VISIT_TS).alias("day"), USER).agg(F.count(F.lit(1)).alias("events"))

    return _stream_partials(normalized_in_range(stream, config), {changes: count}, checkpoint, trigger, wait)


def daily_unique_users_view(spark: SparkSession, changes: str) -> DataFrame:
    """Current distinct users and events per day over all batches."""
    per_user = _added(_partials(spark, changes, DAILY_SCHEMA, ["day", USER]), ["day", USER])
    return per_user.groupBy("day").agg(F.count(USER).alias("users"), F.sum("events").cast("bigint").alias("events"))


def stream_feature_partials(
    stream: DataFrame,
    config: RunConfig,
    product_changes: str,
    os_changes: str,
    checkpoint: str,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Append each micro-batch's per-(user, product) and per-(user, OS) partials.

    The partials are sums, maxima and bit masks, so partials of different
    batches merge by aggregating them again; the feature view does that.
    """
    rows = normalized_in_range(stream, config).withColumns({ACTIVITY_FILLED: F.col(ACTIVITY), PRODUCT_FILLED: F.col(PRODUCT)})
    tables = {
        product_changes: lambda df: user_product_stats(df, config),
        os_changes: lambda df: user_os_stats(df, config),
    }
    return _stream_partials(rows, tables, checkpoint, trigger, wait)


def _merge_product_partials(df: DataFrame) -> DataFrame:
    return df.groupBy(USER, PRODUCT_FILLED).agg(
        F.max("touched_long").alias("touched_long"),
        F.sum("views_long").alias("views_long"),
        F.max("last_view_long").alias("last_view_long"),
        F.max("last_view").alias("last_view"),
    )


def _merge_os_partials(df: DataFrame) -> DataFrame:
    return df.groupBy(USER, OS).agg(
        F.sum("events").alias("events"),
        F.bit_or("day_mask").alias("day_mask"),
        F.sum("pageloads_short").alias("pageloads_short"),
        F.sum("clicks_short").alias("clicks_short"),
    )


def streamed_features_view(
    spark: SparkSession, users: DataFrame, config: RunConfig, product_changes: str, os_changes: str
) -> DataFrame:
    """The eight features over every row streamed so far (no imputation)."""
    up = _merge_product_partials(_partials(spark, product_changes, PRODUCT_PARTIALS_SCHEMA, [USER, PRODUCT_FILLED]))
    uo = _merge_os_partials(_partials(spark, os_changes, OS_PARTIALS_SCHEMA, [USER, OS]))
    per_user = activity_features(uo).join(product_features(up), USER, "left")
    listed = users.select(USER, tenure_days(F.col(SIGNUP), config).alias(VINTAGE))
    return with_defaults(listed.join(per_user, USER, "left"), config).select(*FEATURE_TABLE_COLUMNS)
