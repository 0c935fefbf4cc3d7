"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case_expr(c: Column | str) -> Column:
    """Lower-case text under the full Unicode mapping; NULL stays NULL.

    No trimming and no width or accent folding: ``'Windows '`` and
    ``'windows'`` stay distinct, a dotted capital I becomes ``i`` followed by
    a combining dot.  Folding twice equals folding once.
    """
    return F.lower(F.col(c) if isinstance(c, str) else c)
