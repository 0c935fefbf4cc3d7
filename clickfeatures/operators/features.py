"""Per-user behavioural features from the cleaned log.

All features are built from two map-side-combined aggregates over the cleaned
log, so no user's rows are ever gathered in one place:

- per (user, product): whether the product was touched in the long window,
  its page views in the long window with their latest time, and the latest
  view over the whole range;
- per (user, OS): event count, a bit mask of the active days of the short
  window, page loads and clicks of the short window.

A second aggregate per user then picks winners from those small tables.  The
cleaned log may be weighted (a ``copies`` column); counts honour the weights.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig, day_micros
from clickfeatures.functions import nulls_last_key, signup_day, ts_literal, utc_day_number
from clickfeatures.schema import (
    ACTIVITY_FILLED,
    CLICKS_7D,
    COPIES,
    DAYS_7D,
    MOST_ACTIVE_OS,
    MOST_VIEWED_15D,
    OS,
    PAGELOADS_7D,
    PRODUCT_FILLED,
    PRODUCTS_15D,
    RECENT_PRODUCT,
    SIGNUP,
    USER,
    VINTAGE,
    VISIT_TS,
)


def _w(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("bigint")


def in_last_days(ts: Column | str, end_micros: int, days: int) -> Column:
    """``end - days <= ts < end`` for a UTC-midnight ``end`` given in µs."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (t >= ts_literal(end_micros - days * 86_400_000_000)) & (t < ts_literal(end_micros))


def in_short_window(config: RunConfig) -> Column:
    """Rows inside the short trailing window (7 days by default) of the range."""
    return in_last_days(VISIT_TS, config.end_micros, config.short_window_days)


def in_long_window(config: RunConfig) -> Column:
    """Rows inside the long trailing window (15 days by default) of the range."""
    return in_last_days(VISIT_TS, config.end_micros, config.long_window_days)


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], take: list[str]) -> DataFrame:
    """One row per ``keys`` group: the ``take`` columns of the first row by ``order``.

    ``order`` columns sort ascending with NULLs last (negate a number for a
    descending order); ties beyond them go to the smallest ``take`` values.
    A ``min_by`` aggregate, so it combines map-side and never sorts a group.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in take]), nulls_last_key(*order, *take))
    return df.groupBy(*keys).agg(best.alias("_top")).select(*keys, *[F.col(f"_top.{c}").alias(c) for c in take])


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL in each named column by its default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def is_view(config: RunConfig) -> Column:
    """A page load of a known product."""
    return (F.col(ACTIVITY_FILLED) == config.pageload) & F.col(PRODUCT_FILLED).isNotNull()


def _short_window_day_bit(config: RunConfig) -> Column:
    """One bit per UTC day of the short window, for rows inside it."""
    first_day = day_micros(config.end_day - timedelta(days=config.short_window_days)) // 86_400_000_000
    idx = (utc_day_number(VISIT_TS) - F.lit(first_day)).cast("int")
    return F.when(in_short_window(config), F.call_function("shiftleft", F.lit(1).cast("bigint"), idx))


def _latest_first(ts: Column, item: Column) -> Column:
    """Ordering for ``min_by``: latest time first, then smallest item."""
    return F.struct((-F.unix_micros(ts)).alias("t"), item.alias("i"))


def user_product_stats(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per (user, product): long-window touch flag, views, latest view times."""
    w = _w(clean)
    view, d15 = is_view(config), in_long_window(config)
    return (
        clean.where(F.col(USER).isNotNull() & F.col(PRODUCT_FILLED).isNotNull())
        .groupBy(USER, PRODUCT_FILLED)
        .agg(
            F.max(d15.cast("int")).alias("touched_long"),
            F.sum(F.when(view & d15, w)).alias("views_long"),
            F.max(F.when(view & d15, F.col(VISIT_TS))).alias("last_view_long"),
            F.max(F.when(view, F.col(VISIT_TS))).alias("last_view"),
        )
    )


def product_features(stats: DataFrame) -> DataFrame:
    """Per user: distinct products (long window), most viewed, latest viewed."""
    p = F.col(PRODUCT_FILLED)
    most_viewed_order = F.when(
        F.col("views_long") > 0,
        F.struct(
            (-F.col("views_long")).alias("n"),
            (-F.unix_micros("last_view_long")).alias("t"),
            p.alias("i"),
        ),
    )
    return stats.groupBy(USER).agg(
        F.sum("touched_long").cast("bigint").alias(PRODUCTS_15D),
        F.min_by(p, most_viewed_order).alias(MOST_VIEWED_15D),
        F.min_by(p, F.when(F.col("last_view").isNotNull(), _latest_first(F.col("last_view"), p))).alias(
            RECENT_PRODUCT
        ),
    )


def user_os_stats(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per (user, OS): events, short-window day mask, page loads and clicks."""
    w = _w(clean)
    d7 = in_short_window(config)
    act = F.col(ACTIVITY_FILLED)
    return (
        clean.where(F.col(USER).isNotNull())
        .groupBy(USER, OS)
        .agg(
            F.sum(w).alias("events"),
            F.bit_or(_short_window_day_bit(config)).alias("day_mask"),
            F.sum(F.when(d7 & (act == config.pageload), w)).alias("pageloads_short"),
            F.sum(F.when(d7 & (act == config.click), w)).alias("clicks_short"),
        )
    )


def activity_features(stats: DataFrame) -> DataFrame:
    """Per user: active days, most frequent OS (NULL counts), page loads, clicks."""
    os_col = F.col(OS)
    return stats.groupBy(USER).agg(
        F.bit_count(F.bit_or("day_mask")).cast("bigint").alias(DAYS_7D),
        F.min_by(os_col, F.struct((-F.col("events")).alias("n"), os_col.isNull().alias("z"), os_col.alias("v"))).alias(
            MOST_ACTIVE_OS
        ),
        F.sum("pageloads_short").cast("bigint").alias(PAGELOADS_7D),
        F.sum("clicks_short").cast("bigint").alias(CLICKS_7D),
    )


def tenure_days(signup_text: Column, config: RunConfig) -> Column:
    """Days from the signup date to the as-of date; negative when later."""
    return F.datediff(F.lit(config.as_of_day), signup_day(signup_text)).cast("int")


def with_defaults(df: DataFrame, config: RunConfig) -> DataFrame:
    """Fill the feature defaults: 0 for counts, the default product id."""
    return fill_defaults(
        df,
        {
            DAYS_7D: 0,
            PRODUCTS_15D: 0,
            MOST_VIEWED_15D: config.default_product,
            RECENT_PRODUCT: config.default_product,
            PAGELOADS_7D: 0,
            CLICKS_7D: 0,
        },
    ).withColumns({c: F.col(c).cast("bigint") for c in (DAYS_7D, PRODUCTS_15D, PAGELOADS_7D, CLICKS_7D)})


def per_user_features(clean: DataFrame, config: RunConfig) -> DataFrame:
    """All log-based features for every user id seen in the cleaned log."""
    act = activity_features(user_os_stats(clean, config))
    prod = product_features(user_product_stats(clean, config))
    return act.join(prod, USER, "left")


# Single features, each from the smallest aggregate that gives it.


def active_days(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per user: distinct UTC days with any event in the short window."""
    return clean.where(F.col(USER).isNotNull()).groupBy(USER).agg(
        F.bit_count(F.bit_or(_short_window_day_bit(config))).cast("bigint").alias(DAYS_7D)
    )


def distinct_products(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per user: distinct products touched in the long window, any activity."""
    return product_features(user_product_stats(clean, config)).select(USER, PRODUCTS_15D)


def most_viewed_product(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per user: most viewed product of the long window (ties: latest view, then smallest id)."""
    return product_features(user_product_stats(clean, config)).select(USER, MOST_VIEWED_15D)


def most_active_os(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per user: most frequent OS over the range, a missing OS counting as a value."""
    return activity_features(user_os_stats(clean, config)).select(USER, MOST_ACTIVE_OS)


def recently_viewed_product(clean: DataFrame, config: RunConfig) -> DataFrame:
    """Per user: product of the latest view (ties: smallest id)."""
    views = clean.where(F.col(USER).isNotNull() & is_view(config))
    latest = top_per_group(views, [USER], [-F.unix_micros(VISIT_TS)], [PRODUCT_FILLED])
    return latest.withColumnRenamed(PRODUCT_FILLED, RECENT_PRODUCT)


def event_count(clean: DataFrame, config: RunConfig, activity: str, name: str) -> DataFrame:
    """Per user: rows of one activity in the short window, named ``name``."""
    w = _w(clean)
    cond = in_short_window(config) & (F.col(ACTIVITY_FILLED) == activity)
    return clean.where(F.col(USER).isNotNull() & cond).groupBy(USER).agg(F.sum(w).cast("bigint").alias(name))


def attach_to_users(users: DataFrame, per_user: DataFrame) -> DataFrame:
    """Left-join per-user results onto user rows; user rows without events stay."""
    return users.join(per_user, USER, "left")


def distinct_user_ids(users: DataFrame) -> DataFrame:
    """Each user id of the user table once."""
    return users.select(USER).distinct()


def user_vintage(users: DataFrame, config: RunConfig) -> DataFrame:
    """One row per user row: the tenure in days to the as-of date."""
    return users.select(USER, tenure_days(F.col(SIGNUP), config).alias(VINTAGE))
