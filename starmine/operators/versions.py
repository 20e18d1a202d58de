"""Pick one version per key from a change feed, and detect ambiguous picks.

A feed holds several rows per key: exact repeats, corrections and late arrivals. The jobs
keep either the first version (insert-only loads) or the latest one (upserts), ordered by
one or more columns such as a load time. When different rows share the winning order value,
the pick is ambiguous and the key is quarantined rather than resolved arbitrarily.

Both the pick and the ambiguity test come out of one grouped aggregate over structs:
``min(struct(order, rest))`` is the winner with the smallest remaining columns, and
``max(struct(descending(order), rest))`` is the winner with the largest. The two agree
exactly when every row at the winning order value is the same. The aggregate is partial, so
map-side combining collapses hot keys before the shuffle and a key holding a third of all
rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.functions.columns import descending_key

AMBIGUOUS = "_ambiguous"
DIGESTS = 10**18


def pick_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    latest: bool,
    order_exprs: dict[str, F.Column] | None = None,
    check_ties: bool = True,
) -> DataFrame:
    """One row per key: the first (``latest=False``) or last row in ``order``.

    Returns the input columns plus a boolean ``_ambiguous`` column, true when different rows
    share the winning order value (exact repeats do not count). ``order_exprs`` may define
    order columns that are not in ``df`` (for example ``grade IS NOT NULL``); they are
    dropped from the result. Null keys form one group of their own.
    """
    keys, order = list(keys), list(order)
    order_exprs = dict(order_exprs or {})
    base = df
    for name, expr in order_exprs.items():
        base = base.withColumn(name, expr)
    rest = [c for c in df.columns if c not in keys and c not in order]
    # A stored row already marked ambiguous (a tombstone from an earlier merge) stays so.
    carried = AMBIGUOUS in df.columns
    types = {f.name: f.dataType for f in base.schema.fields}
    win = F.struct(*[F.col(c).alias(c) for c in order + rest])
    aggs = [(F.max(win) if latest else F.min(win)).alias("_win")]
    if check_ties:
        other = F.struct(
            *[descending_key(F.col(c), types[c]).alias(c) for c in order],
            *[F.col(c).alias(c) for c in rest],
        )
        aggs.append((F.min(other) if latest else F.max(other)).alias("_alt"))
    picked = base.groupBy(*keys).agg(*aggs)
    if check_ties:

        def rest_of(side: str) -> F.Column:
            return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in rest])

        ambiguous = ~rest_of("_win").eqNullSafe(rest_of("_alt"))
    else:
        ambiguous = F.lit(False)
    if carried:
        ambiguous = ambiguous | F.coalesce(F.col(f"_win.{AMBIGUOUS}"), F.lit(False))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_win.{c}").alias(c) for c in df.columns if c != AMBIGUOUS],
        ambiguous.alias(AMBIGUOUS),
    )


def rows_at_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """All distinct rows that hold their key's earliest ``order`` value.

    Used where every tied first row must be examined, not just a winner.
    """
    keys = list(keys)
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    cond = [df[k].eqNullSafe(firsts[k]) for k in keys] + [df[order] == firsts["_first"]]
    return df.join(firsts, cond, "left_semi").distinct()


def row_digest(*columns: str) -> F.Column:
    """A 64-bit digest of the columns that tells nulls apart by their place."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def first_rows(df: DataFrame, key: str, order: str, columns: Sequence[str], *, latest: bool = False) -> DataFrame:
    """``key``, ``columns`` and ``_ambiguous`` of each key's row with the earliest (or latest) ``order``.

    The same pick as ``pick_version``, for reports that need few columns: whole rows are
    compared by a digest, so wide columns are read but neither shuffled nor sorted. Of an
    ambiguous key the columns may come from any of the tied rows. ``order`` is a time, date or
    whole number.

    A row's place is one decimal: its order, then 18 digits of its digest, once rising and once
    falling. The least places of a key add up to the same rest only where its winning rows are
    equal, so one partial aggregate and one shuffle by key do for the pick and for its ties.
    """
    columns = [c for c in columns if c not in (key, order)]
    falling = descending_key(F.col(order), df.schema[order].dataType).cast("decimal(19,0)")
    digest = F.pmod(row_digest(*[c for c in df.columns if c not in (key, order)]), F.lit(DIGESTS))
    narrow = df.select(key, order, *columns, (falling if latest else -falling).alias("_order"), digest.alias("_digest"))

    def least(rest: F.Column) -> F.Column:
        return F.min(F.col("_order") * DIGESTS + rest)

    end, at_end = (F.max, F.max_by) if latest else (F.min, F.min_by)
    rest = F.pmod(least(F.col("_digest")) + least(DIGESTS - 1 - F.col("_digest")), F.lit(DIGESTS))
    return narrow.groupBy(key).agg(
        end(order).alias(order),
        *[at_end(c, order).alias(c) for c in columns],
        (rest != DIGESTS - 1).alias(AMBIGUOUS),
    )
