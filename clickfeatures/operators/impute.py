"""Imputation of missing event times, activities and products.

Each operator fills NULLs only; non-NULL values never change.  The frames are
*weighted*: a ``weight`` column says how many identical log rows one stored
row stands for, so groups of copies travel through shuffles as single rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.session import materialize


def fill_with_group_min(
    df: DataFrame,
    value: str,
    levels: Sequence[Sequence[str | Column]],
    out: str | None = None,
    level_outputs: Sequence[str] | None = None,
    checkpoint: bool = False,
) -> DataFrame:
    """Fill NULL ``value`` with the smallest value of its group, level by level.

    ``levels`` lists key sets tried in order: a row still NULL after level 1
    takes the minimum of its level-2 group, where that minimum also counts
    the values filled at level 1, and so on.  NULL is an ordinary key value:
    all rows with a NULL key form one group.

    The group minima come from one map-side-combined aggregate, and only rows
    that lack a value are shuffled to meet them, so a hot key costs one partial
    aggregate row per task rather than one sorted window.  The result
    goes to ``out`` (default: ``value``); ``level_outputs`` optionally names
    a column per level holding the value after that level.  With ``checkpoint``
    the rows that lacked a value are stored, for results that are read more than once.
    """
    out = out or value
    # A struct is never NULL and equals one with NULLs in the same places, so a
    # join on it finds NULL keys too and uses the parts an aggregate made.
    names = [f"_g{li}" for li in range(len(levels))]
    tagged = df.withColumns({
        n: F.struct(*[(F.col(k) if isinstance(k, str) else k).alias(f"k{i}") for i, k in enumerate(keys)])
        for n, keys in zip(names, levels, strict=True)
    })
    # Rows with the same keys on all levels take the same value, so each such
    # group that lacks one is one row from here on.
    reached = level_outputs or [f"_level{li}" for li in range(len(levels))]
    lacking = tagged.where(F.col(value).isNull()).select(*names).distinct().withColumn("_fill", F.lit(None).cast(df.schema[value].dataType))
    for li, (level, after) in enumerate(zip(names, reached, strict=True)):
        minima = tagged.groupBy(level).agg(F.min(value).alias("_least"), F.max(F.col(value).isNull()).alias("_lacks"))
        found = lacking.join(minima.where("_lacks").drop("_lacks"), level, "left")
        if li:  # values just filled count too
            found = found.join(lacking.groupBy(level).agg(F.min("_fill").alias("_also")), level, "left")
            found = found.withColumn("_least", F.least("_least", "_also")).drop("_also")
        found = found.withColumn("_fill", F.coalesce("_fill", "_least")).withColumn(after, F.col("_fill")).drop("_least")
        lacking = materialize(found, "group-minima")

    present = df.where(F.col(value).isNotNull()).withColumns({o: F.col(value) for o in [*(level_outputs or []), out]})
    filled = tagged.where(F.col(value).isNull()).join(lacking, names, "left").withColumn(out, F.col("_fill"))
    filled = filled.select(*present.columns)
    return present.unionByName(materialize(filled, "minimum-filled-rows") if checkpoint else filled)


def missing_with_previous(
    df: DataFrame,
    columns: Sequence[str],
    partition: str,
    order: Sequence[str],
    part: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows that lack one of ``columns``, plus ``_before``: the row before each.

    ``_before`` is a struct of ``columns`` and ``carry`` as they are in the
    previous row of the same ``partition`` value by ``order`` (ascending, NULLs
    last), or NULL for a first row.  Identical rows lie next to each other.

    Only these rows travel whole.  Of the others the shuffle takes what can be
    handed on and what decides the order between them: rows that agree up to the
    last of ``columns`` in ``order`` hand on the same.  See
    ``fill_from_previous`` for ``part``.
    """
    lacks = reduce(Column.__or__, [F.col(c).isNull() for c in columns])
    upto = max([i + 1 for i, c in enumerate(order) if c in columns]) if set(columns) <= set(order) else len(order)
    narrow = list(dict.fromkeys([partition, *order[:upto], *columns, *carry]))
    wide = [c for c in df.columns if c not in narrow]
    rest = F.when(lacks, F.struct(F.lit(True).alias("_asks"), *[F.col(f"`{c}`") for c in wide]))
    rows = df.select(*narrow, rest.alias("_rest"), (F.lit(None).cast("bigint") if part is None else part).alias("_part"))
    by = [F.col(c if c in narrow else f"_rest.{c}").asc_nulls_last() for c in order]

    here = Window.partitionBy(partition, "_part").orderBy(*by)
    given = F.struct(*[F.col(c) for c in dict.fromkeys([*columns, *carry])])
    asks = F.col("_rest").isNotNull()
    ends = F.col("_part").isNotNull() & F.lead(F.lit(True)).over(here).isNull()
    seen = rows.select("*", F.lag(given).over(here).alias("_before"), ends.alias("_ends"))
    seen = seen.where(asks | F.col("_ends")).select(
        partition, "_part",
        F.when(asks, F.struct(*[F.col(c) for c in narrow if c != partition], "_rest", "_before")).alias("_row"),
        F.when(F.col("_ends"), given).alias("_end"),
        # The first row of a part looks back at the end of the part before it.  Other
        # rows have their answer and stay apart by part, so a busy value stays spread.
        F.when(F.col("_before").isNotNull() & ~F.col("_ends"), F.col("_part")).alias("_meets"),
    )
    answered = F.col("_row").isNull() | F.col("_row._before").isNotNull()
    earlier = Window.partitionBy(partition, "_meets").orderBy("_part", answered).rowsBetween(Window.unboundedPreceding, -1)
    found = seen.withColumn("_handed", F.last("_end", ignorenulls=True).over(earlier)).where(F.col("_row").isNotNull())
    back = [F.col(c) if c == partition else F.col(f"_row.{c}" if c in narrow else f"_row._rest.{c}").alias(c) for c in df.columns]
    return found.select(*back, F.coalesce("_row._before", "_handed").alias("_before"))


def fill_from_previous(
    df: DataFrame,
    targets: dict[str, str],
    partition: str,
    order: Sequence[str],
    weight: str,
    part: Column | None = None,
) -> DataFrame:
    """Fill NULLs from the previous row of the same ``partition`` value.

    ``targets`` maps each source column to its output column.  Rows are
    ordered by ``order`` ascending with NULLs last; it should end with enough
    columns to make the order total.  A NULL takes the previous row's
    *unfilled* value, looking back one row only, and the first row of a
    partition has no donor.  NULL partition values form one partition.

    A weighted row of ``k`` copies stands for ``k`` adjacent identical rows:
    the first copy looks back at the previous distinct row and the other
    ``k - 1`` look back at an identical copy, so they keep their own value.

    ``part`` never falls along ``order``; rows of one partition value with the
    same ``part`` are sorted together, and each part is handed the last row of
    the part before it.  So a busy value spreads over as many tasks as it has
    parts.  Without ``part``, or where it is NULL for all rows of a partition value,
    the value is sorted in one piece, which shuffles less.
    """
    filled = fill_missing_from_previous(df, targets, partition, order, weight, part)
    return rows_with_all(df, targets).unionByName(filled)


def rows_with_all(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """The rows of ``df`` that lack no source of ``targets``, each copied to its output."""
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in targets])
    return df.where(whole).withColumns({out: F.col(c) for c, out in targets.items()})


def fill_missing_from_previous(
    df: DataFrame,
    targets: dict[str, str],
    partition: str,
    order: Sequence[str],
    weight: str,
    part: Column | None = None,
) -> DataFrame:
    """The rows of ``fill_from_previous`` that lacked a value, and no others."""
    lagged = missing_with_previous(df, list(targets), partition, order, part)
    # Split each weighted row into its first copy and the remaining copies.
    first_copy = F.struct(
        *[F.coalesce(F.col(s), F.col(f"_before.{s}")).alias(out) for s, out in targets.items()],
        F.lit(1).cast("bigint").alias(weight),
    )
    other_copies = F.struct(
        *[F.col(s).alias(out) for s, out in targets.items()],
        (F.col(weight) - 1).cast("bigint").alias(weight),
    )
    variants = F.when(F.col(weight) > 1, F.array(first_copy, other_copies)).otherwise(F.array(first_copy))
    keep = [c for c in df.columns if c != weight and c not in targets.values()]
    columns = [*keep, *[c for c in df.columns if c == weight], *targets.values()]
    return lagged.select(*keep, F.explode(variants).alias("_v")).select(*keep, "_v.*").select(*columns)


def fill_with_group_mode(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    weight: str,
    checkpoint: bool = False,
) -> DataFrame:
    """Fill NULLs in ``columns`` with the most frequent value of the ``key`` group.

    Counts are weighted and cover every row of the group; ties go to the
    smallest value.  Rows with a NULL ``key`` are never filled, and groups
    without any value leave the NULL in place.  The per-(key, value) counts
    combine map-side, and only rows that need a value are joined to the
    per-key winners.  With ``checkpoint`` those rows are stored, for results that
    are read more than once.
    """
    pairs = df.where(F.col(key).isNotNull()).select(
        key,
        weight,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).alias("v")) for i, c in enumerate(columns)])
        ).alias("_p"),
    )
    counts = (
        pairs.where(F.col("_p.v").isNotNull())
        .groupBy(key, F.col("_p.k").alias("_k"), F.col("_p.v").alias("_v"))
        .agg(F.sum(weight).alias("_n"))
    )
    winners = counts.groupBy(F.col(key).alias("_mkey")).agg(
        *[
            F.min_by("_v", F.when(F.col("_k") == i, F.struct((-F.col("_n")).alias("n"), F.col("_v").alias("v")))).alias(
                f"_mode{i}"
            )
            for i in range(len(columns))
        ]
    )
    needs = F.col(key).isNotNull() & F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False))
    have = df.where(~needs)
    filled = (
        df.where(needs)
        .join(winners, F.col(key) == F.col("_mkey"), "left")
        .withColumns({c: F.coalesce(F.col(c), F.col(f"_mode{i}")) for i, c in enumerate(columns)})
        .select(*df.columns)
    )
    return have.unionByName(materialize(filled, "mode-filled-rows") if checkpoint else filled)
