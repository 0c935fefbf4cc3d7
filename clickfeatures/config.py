"""Run parameters of the cleaning and feature jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

_STRICT_DAY = re.compile(r"\d{4}-\d{2}-\d{2}\Z")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_day(text: str) -> date:
    """Parse a strict ``yyyy-MM-dd`` calendar date or raise ``ValueError``."""
    if not isinstance(text, str) or not _STRICT_DAY.match(text):
        raise ValueError(f"not a yyyy-MM-dd date: {text!r}")
    return date.fromisoformat(text)


def day_micros(day: date) -> int:
    """Microseconds since the epoch of midnight UTC of ``day``."""
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return (start - _EPOCH) // timedelta(microseconds=1)


@dataclass(frozen=True)
class SkewConfig:
    """Tuning for keys that hold a large share of the log.

    ``expand_chunk`` bounds the
    number of identical rows one task emits when weighted rows are expanded
    back into individual log rows.
    """

    expand_chunk: int = 4096


@dataclass(frozen=True)
class RunConfig:
    """One reporting range and the feature definitions that depend on it.

    ``start_date`` is included and ``end_date`` excluded; both are midnights
    UTC.  The short and long trailing windows end at ``end_date``; a range
    shorter than a window simply clips it.  Tenure is counted to ``as_of_date``
    (default: ``end_date``).
    """

    start_date: str = "2018-05-07"
    end_date: str = "2018-05-28"
    short_window_days: int = 7
    long_window_days: int = 15
    as_of_date: str | None = None
    pageload: str = "pageload"
    click: str = "click"
    default_product: str = "Product101"
    skew: SkewConfig = field(default_factory=SkewConfig)

    def __post_init__(self) -> None:
        start, end = parse_day(self.start_date), parse_day(self.end_date)
        if start > end:
            raise ValueError(f"reversed range: {self.start_date} > {self.end_date}")
        if self.as_of_date is not None:
            parse_day(self.as_of_date)
        if not 0 < self.short_window_days <= 62 or self.long_window_days <= 0:
            raise ValueError("window lengths must be positive; the short one at most 62 days")

    @property
    def start_day(self) -> date:
        return parse_day(self.start_date)

    @property
    def end_day(self) -> date:
        return parse_day(self.end_date)

    @property
    def as_of_day(self) -> date:
        return parse_day(self.as_of_date) if self.as_of_date else self.end_day

    @property
    def start_micros(self) -> int:
        return day_micros(self.start_day)

    @property
    def end_micros(self) -> int:
        return day_micros(self.end_day)

    @property
    def key(self) -> str:
        """Text that identifies everything that changes the cleaned log."""
        return f"{self.start_date}_{self.end_date}"
