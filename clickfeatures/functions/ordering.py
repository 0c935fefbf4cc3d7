"""Helpers for exact integer arithmetic and NULL-aware ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    d = F.lit(denominator).cast("bigint")
    return F.call_function("div", numerator - F.pmod(numerator, d), d)


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last.

    Struct comparison puts NULL fields first, so each value is preceded by its
    own NULL flag: ``false`` (present) sorts before ``true`` (missing).  The
    struct itself is never NULL, so ``min_by``/``max_by`` never skip it.
    """
    fields = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
