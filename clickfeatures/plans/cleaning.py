"""The log-cleaning job: raw visitor log -> cleaned, imputed, in-range log.

Order of the steps (each one depends on the previous):

1. parse the event time text, lower-case the product id;
2. fill a missing time with the earliest time of the same (client, product),
   then with the earliest time of the same user, over the whole log, before
   any date filter (so an imputed time may fall outside the range);
3. keep rows with ``start <= time < end``;
4. fill a missing activity or product from the previous event of the same
   client (one row back, by time and then by every other column);
5. lower-case the activity and the operating system;
6. fill what is still missing with the user's most frequent value.

Rows that need no filling are never shuffled whole, so copies of a row stay
where they were read.  The log may be weighted all the same: a ``copies`` column
says how many log rows a row stands for, and ``clean_logs`` gives one row for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.config import RunConfig
from clickfeatures.functions import fold_case_expr, parse_visit_time, time_slice, ts_literal
from clickfeatures.operators.impute import (
    fill_missing_from_previous,
    fill_with_group_min,
    fill_with_group_mode,
    rows_with_all,
)
from clickfeatures.operators.normalize import filter_date_range
from clickfeatures.operators.skew import expand_weighted
from clickfeatures.session import materialize
from clickfeatures.schema import (
    ACTIVITY,
    ACTIVITY_FILLED,
    BROWSER,
    CITY,
    CLEAN_COLUMNS,
    CLIENT,
    COPIES,
    COUNTRY,
    LOG_COLUMNS,
    OS,
    PRODUCT,
    PRODUCT_FILLED,
    USER,
    VISIT_TEXT,
    VISIT_TS,
)

# Version of the cleaning rules; part of every stored cleaned log's key, so a
# change of rules never reuses a copy made under the old ones.
CLEANING_VERSION = "1"

# Total order of a client's events used by the previous-row fill.
CLIENT_EVENT_ORDER = [VISIT_TS, USER, PRODUCT, ACTIVITY, OS, VISIT_TEXT, BROWSER, CITY, COUNTRY]

# Clients with more rows than this are worked on in slices of time.
BUSY_ROWS = 250_000

# Scratch columns kept by ``clean_logs_weighted(..., keep_scratch=True)``.
TS_PARSED = "_ts_parsed"
TS_AFTER_CLIENT = "_ts_client_product"
BUSY = "_busy_client"
ACTIVITY_PREV = "_activity_previous"
PRODUCT_PREV = "_product_previous"


def with_parsed_time(logs: DataFrame) -> DataFrame:
    """Log rows plus the time that their text says.

    Parsing is the dearest expression of the cleaning.  As the item of an exploded
    list it is worked out once a row, not again in each filter on the time.
    """
    return logs.select("*", F.explode(F.array(parse_visit_time(VISIT_TEXT))).alias(TS_PARSED))


def parsed_for_range(logs: DataFrame, config: RunConfig, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """The log with parsed times, product lower-cased, without values that cleaning ``config``'s range never uses.

    A row outside the range only lends its time to others.  Columns that aren't
    among ``columns`` only put rows that lack an activity or product in order.
    """
    df = with_parsed_time(logs.select(*LOG_COLUMNS)).withColumn(PRODUCT, fold_case_expr(PRODUCT))
    t = F.col(TS_PARSED)
    used = t.isNull() | ((t >= ts_literal(config.start_micros)) & (t < ts_literal(config.end_micros)))
    lacks = F.col(ACTIVITY).isNull() | F.col(PRODUCT).isNull()
    rest = [c for c in LOG_COLUMNS if c not in (CLIENT, PRODUCT, USER)]
    return df.withColumns({c: F.when(used if c in (*columns, ACTIVITY) else used & lacks, F.col(c)) for c in rest})


def impute_visit_time(logs: DataFrame, keep_scratch: bool = False, checkpoint: bool = False) -> DataFrame:
    """Log rows -> plus ``visit_ts``, missing times filled.

    A missing time takes the earliest time of the same (client, lower-cased
    product), else the earliest time of the same user id, counting times just
    filled.  No date filter is applied, so a filled time may lie outside any
    reporting range.  Works on row-level and on weighted frames alike.  ``logs``
    may come with its times parsed.  With ``checkpoint`` the log is stored with
    its times, so its source is read once.
    """
    df = logs if TS_PARSED in logs.columns else with_parsed_time(logs)
    if checkpoint:
        df = materialize(df, "parsed-log")
    levels = [[F.col(CLIENT), fold_case_expr(PRODUCT)], [F.col(USER)]]
    df = fill_with_group_min(
        df, TS_PARSED, levels, out=VISIT_TS, level_outputs=[TS_AFTER_CLIENT, "_ts_user"] if keep_scratch else None,
        checkpoint=checkpoint,
    )
    if keep_scratch:
        return df.drop("_ts_user")
    return df.drop(TS_PARSED)


def in_range_weighted(logs: DataFrame, config: RunConfig, keep_scratch: bool = False) -> DataFrame:
    """Time-imputed, in-range rows, product lower-cased, weighted."""
    return range_of_time_filled(impute_visit_time(logs.select(*LOG_COLUMNS), keep_scratch), config)


def range_of_time_filled(time_filled: DataFrame, config: RunConfig) -> DataFrame:
    """In-range rows of a time-imputed log, product lower-cased, weighted.

    A weighted input keeps its weights; rows of another one weigh 1.
    """
    df = filter_date_range(time_filled.withColumn(PRODUCT, fold_case_expr(PRODUCT)), config)
    return df if COPIES in df.columns else df.withColumn(COPIES, F.lit(1).cast("bigint"))


def with_busy_clients(df: DataFrame, busy_rows: int = BUSY_ROWS) -> tuple[DataFrame, Column]:
    """``df`` with a mark on busy clients, and the part of its client's events that a row lies in.

    Only busy clients, and rows without a client, are taken apart by time: what the
    parts hand to each other is nearly the whole log where a client has few events.
    """
    busy = df.groupBy(CLIENT).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_rows).select(CLIENT, F.lit(True).alias(BUSY))
    part = F.when(F.col(CLIENT).isNull() | F.col(BUSY), time_slice(VISIT_TS))
    return df.join(F.broadcast(busy), CLIENT, "left"), part


def fill_previous_values(df: DataFrame, targets: dict[str, str], checkpoint: bool = True) -> DataFrame:
    """Previous-row fill of ``targets`` (source -> output) within each client.

    With ``checkpoint`` the rows that lacked a value are stored, and no others.
    """
    marked, part = with_busy_clients(df)
    filled = fill_missing_from_previous(marked, targets, CLIENT, CLIENT_EVENT_ORDER, COPIES, part).drop(BUSY)
    if checkpoint:
        filled = materialize(filled, "previous-filled-rows")
    return rows_with_all(df, targets).unionByName(filled)


def clean_logs_weighted(
    logs: DataFrame,
    config: RunConfig,
    keep_scratch: bool = False,
    checkpoint: bool = True,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """The cleaned log in weighted form: ``columns`` (of ``CLEAN_COLUMNS``) plus ``copies``.

    With ``checkpoint`` the log is stored once with its times, and the rows that a
    step filled once more after it: every later step reads them several times, and a
    lost executor then restarts from there instead of from the raw log.
    """
    time_filled = impute_visit_time(parsed_for_range(logs, config, columns), keep_scratch, checkpoint)
    cleaned = clean_time_filled(time_filled, config, keep_scratch, checkpoint)
    return cleaned if keep_scratch else cleaned.select(*columns, COPIES)


def clean_time_filled(
    time_filled: DataFrame,
    config: RunConfig,
    keep_scratch: bool = False,
    checkpoint: bool = True,
) -> DataFrame:
    """Steps 3 to 6 on a time-imputed log; weighted output.

    The time imputation does not depend on the reporting range, so several
    ranges can share one time-imputed log.  It is read several times, so it should
    be stored.  With ``checkpoint`` the rows that later steps fill are stored too.
    """
    df = range_of_time_filled(time_filled, config)
    df = fill_previous_values(df, {ACTIVITY: ACTIVITY_FILLED, PRODUCT: PRODUCT_FILLED}, checkpoint)
    if keep_scratch:
        df = df.withColumns({ACTIVITY_PREV: F.col(ACTIVITY_FILLED), PRODUCT_PREV: F.col(PRODUCT_FILLED)})
    df = df.withColumns({ACTIVITY_FILLED: fold_case_expr(ACTIVITY_FILLED), OS: fold_case_expr(OS)})
    df = fill_with_group_mode(df, [ACTIVITY_FILLED, PRODUCT_FILLED], USER, COPIES, checkpoint)
    if keep_scratch:
        return df
    return df.select(*CLEAN_COLUMNS, COPIES)


def clean_logs(logs: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Raw visitor log -> cleaned log, one row per kept log row."""
    config = config or RunConfig()
    weighted = clean_logs_weighted(logs, config)
    return expand_weighted(weighted, COPIES, config.skew.expand_chunk).select(*CLEAN_COLUMNS)
