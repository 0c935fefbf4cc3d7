"""Parsing of the free-form time and date text found in the exports.

Every expression here is independent of the session time zone: text without
an explicit offset is read as UTC by appending one before the cast, and day
and hour numbers are computed from microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfeatures.functions.ordering import int_div

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 text accepted as an event or signup time: a yyyy-MM-dd date,
# optionally followed by a space or T, a time with optional seconds and
# fraction, and an optional zone (Z or +hh[:mm]); outer spaces are allowed.
# Group 1 is the date.  Spark's own cast accepts much more (a bare year,
# a time without a date that it places on today's date), hence this gate.
ISO_TIME_PATTERN = (
    r"\A *(\d{4}-\d{2}-\d{2})"
    r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)? *\z"
)
# The most frequent form, without zone or outer spaces, which needs no rewriting.
PLAIN_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?\z"
# Only ASCII digits, at least one: an epoch time in nanoseconds.
DIGITS_PATTERN = r"\A[0-9]+\z"


#: Length of the slices that a busy client's events are worked on in.
SLICE_MICROS = 10 * 60 * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_nanos_to_ts(text: Column) -> Column:
    """Epoch nanoseconds as digit text -> timestamp, rounded half up to µs.

    Values beyond 64 bits become NULL (``try_cast``); integer arithmetic keeps
    every digit, where a double would lose the last three.
    """
    nanos = text.try_cast("bigint")
    micros = int_div(nanos, 1000) + F.when(F.pmod(nanos, F.lit(1000)) >= 500, 1).otherwise(0)
    return F.timestamp_micros(micros)


def _iso_text_to_ts(text: Column) -> Column:
    """ISO text (already matched by ``ISO_TIME_PATTERN``) -> timestamp.

    Text without a zone gets ``Z`` appended, a bare date ``T00:00:00Z``, so
    the cast never depends on the session time zone; a time of hours and
    minutes gets ``:00``, which the cast needs before a zone.  Past the ten date
    characters a zone is the only place a ``+``, ``-`` or ``Z`` can occur.
    """
    trimmed = F.regexp_replace(F.trim(text), r"^(.{10}[T ]\d{2}:\d{2})(?=$|[Z+-])", "$1:00")
    clock = F.substring(trimmed, 11, 64)
    has_zone = (F.instr(clock, "+") > 0) | (F.instr(clock, "-") > 0) | clock.endswith("Z")
    with_zone = (
        F.when(F.length(trimmed) == 10, F.concat(trimmed, F.lit("T00:00:00Z")))
        .when(~has_zone, F.concat(trimmed, F.lit("Z")))
        .otherwise(trimmed)
    )
    return with_zone.try_cast("timestamp")


def parse_visit_time(c: Column | str) -> Column:
    """Event time text -> UTC timestamp, NULL when unreadable.

    All-digit text is epoch nanoseconds (the unit is never guessed, so epoch
    seconds land in 1970).  Other text must be ISO date or date-time; it is
    UTC unless it carries an offset.  Junk, empty text and impossible dates
    give NULL without failing the job.
    """
    text = _col(c)
    return (
        F.when(text.rlike(PLAIN_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
        .when(text.rlike(DIGITS_PATTERN), _epoch_nanos_to_ts(text))
        .when(text.rlike(ISO_TIME_PATTERN), _iso_text_to_ts(text))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def visit_time_format(c: Column | str) -> Column:
    """Format class of event time text: null, digits, text or invalid."""
    text = _col(c)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(DIGITS_PATTERN), F.lit("digits"))
        .when(text.rlike(ISO_TIME_PATTERN) & _iso_text_to_ts(text).isNotNull(), F.lit("text"))
        .otherwise(F.lit("invalid"))
    )


def signup_day(c: Column | str) -> Column:
    """The calendar date written at the start of ISO date or date-time text.

    Any zone offset is ignored, so ``2018-05-20T23:00:00-05:00`` gives
    2018-05-20.  Impossible dates, other layouts and junk give NULL.
    """
    text = _col(c)
    return F.when(
        text.rlike(ISO_TIME_PATTERN),
        F.regexp_extract(text, ISO_TIME_PATTERN, 1).try_cast("date"),
    )


def strict_day(c: Column | str) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and a real date -> date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def ts_literal(micros: int) -> Column:
    """A timestamp constant given as microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    return int_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR).cast("bigint")))


def time_slice(c: Column | str) -> Column:
    """Number of the ten minutes that a time lies in; grows with time."""
    return int_div(F.unix_micros(_col(c)), SLICE_MICROS)
