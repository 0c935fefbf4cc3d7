"""What visitors did one thing after another: sessions, credit for anonymous visits, conversion.

All take the weighted cleaned log.  One client may hold a large part of it, so a
client's events are worked on a slice of time at a time; what a slice hands to
the next ones is one row, and a client has only so many slices in a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import int_div, time_slice
from clickfeatures.operators.skew import expand_weighted
from clickfeatures.schema import ACTIVITY_FILLED, CLIENT, COPIES, PRODUCT_FILLED, USER, VISIT_TS


def client_sessions(clean: DataFrame, config: RunConfig, gap_minutes: int = 30) -> DataFrame:
    """One row per session of a client; ``gap_minutes`` without an event end it.

    Events less than a gap apart are of one session, so all events of a client
    in a slice as long as the gap are counted together first, and sessions are
    made of slices.  Events without a client belong to none.
    """
    gap = gap_minutes * 60_000_000
    count = lambda activity: F.sum(F.when(F.col(ACTIVITY_FILLED) == activity, F.col(COPIES)).otherwise(0))
    slices = (
        clean.where(F.col(CLIENT).isNotNull())
        .groupBy(CLIENT, int_div(F.unix_micros(VISIT_TS), gap).alias("_slice"))
        .agg(
            F.min(VISIT_TS).alias("session_start"), F.max(VISIT_TS).alias("session_end"), F.sum(COPIES).alias("events"),
            count(config.pageload).alias("pageloads"), count(config.click).alias("clicks"),
        )
    )
    in_time = Window.partitionBy(CLIENT).orderBy("_slice")
    idle = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
    numbered = slices.withColumn("_new", F.when(idle < gap, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(in_time))
    return numbered.groupBy(CLIENT, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("events", "pageloads", "clicks")],
    ).drop("_session")


def credit_anonymous(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Each anonymous event with the user last seen on its client, and when.

    A user seen at the very time of the event counts; of several seen at one
    time the smallest id does.  Events before the client's first known user, and
    those without a client, are credited to nobody.
    """
    columns = [CLIENT, VISIT_TS, ACTIVITY_FILLED, PRODUCT_FILLED]
    seen = clean.where(F.col(CLIENT).isNotNull() & F.col(USER).isNotNull()).groupBy(CLIENT, VISIT_TS).agg(F.min(USER).alias("_user"))
    anonymous = clean.where(F.col(USER).isNull()).groupBy(*columns).agg(F.sum(COPIES).alias(COPIES))
    lost = anonymous.where(F.col(CLIENT).isNull())
    both = anonymous.where(F.col(CLIENT).isNotNull()).unionByName(seen, allowMissingColumns=True)
    both = both.withColumn("_slice", time_slice(VISIT_TS))
    known = F.when(F.col("_user").isNotNull(), F.struct(F.col(VISIT_TS).alias("at"), F.col("_user").alias("user")))

    earlier = Window.partitionBy(CLIENT).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(CLIENT, "_slice").agg(F.max(known).alias("_end"))
    handed = ends.select(CLIENT, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
    # All rows of one time are in each other's frame, so a user seen at that time is found.
    up_to_now = Window.partitionBy(CLIENT, "_slice").orderBy(VISIT_TS).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = both.withColumn("_last", F.last(known, ignorenulls=True).over(up_to_now)).where(F.col(COPIES).isNotNull())
    credited = here.join(handed.repartition(CLIENT, "_slice"), [CLIENT, "_slice"], "left").withColumn("_last", F.coalesce("_last", "_handed"))
    found = credited.select(*columns, COPIES, F.col("_last.user").alias("credited_user"), F.col("_last.at").alias("last_seen"))
    return expand_weighted(found.unionByName(lost, allowMissingColumns=True), COPIES, config.skew.expand_chunk)


def view_to_click(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per viewed product: viewers, how many clicked it after first viewing it, and the mean seconds between.

    Only known users count; repeated events change nothing.
    """
    pair = [USER, PRODUCT_FILLED]
    known = clean.where(F.col(USER).isNotNull() & F.col(PRODUCT_FILLED).isNotNull())
    views = known.where(F.col(ACTIVITY_FILLED) == config.pageload).groupBy(*pair).agg(F.min(VISIT_TS).alias("_viewed"))
    clicks = known.where(F.col(ACTIVITY_FILLED) == config.click).select(*pair, VISIT_TS).distinct()
    later = clicks.join(views, pair).where(F.col(VISIT_TS) > F.col("_viewed")).groupBy(*pair).agg(F.min(VISIT_TS).alias("_clicked"))
    took = F.unix_micros("_clicked") - F.unix_micros("_viewed")
    per_product = views.join(later, pair, "left").groupBy(PRODUCT_FILLED)
    return per_product.agg(
        F.count(F.lit(1)).alias("viewers"), F.count("_clicked").alias("converted"),
        (F.sum(took) / F.count("_clicked") / 1_000_000).alias("mean_seconds"),
    )
