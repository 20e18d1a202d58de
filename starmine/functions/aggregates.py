"""Aggregate expressions with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integer division rounding toward negative infinity for non-negative ``b``."""
    return F.call_function("div", a - F.pmod(a, b), b)


def mean_half_up(col: str, source_scale: int = 2, scale: int = 2, precision: int = 6) -> Column:
    """Mean of the non-null values of a decimal column, rounded half up to ``scale`` places.

    The sum is taken in integer units of the column's scale and the rounding done in integer
    arithmetic, so the result is exact for any group size (``round(avg(x), 2)`` rounds twice,
    first to the average's own scale). Null when the group holds no value.
    """
    return half_up_ratio(F.sum(units_of(col, source_scale)), F.count(col), source_scale, scale, precision)


def units_of(col: str, scale: int = 2) -> Column:
    """A decimal column in whole units of its scale."""
    return (F.col(col) * (10**scale)).cast("long")


def half_up_ratio(units: Column, n: Column, source_scale: int = 2, scale: int = 2, precision: int = 6) -> Column:
    """``units / n`` as in :func:`mean_half_up`, for sums and counts made elsewhere, such as over a window."""
    shift = 10 ** (source_scale - scale) if source_scale >= scale else None
    if shift is None:
        raise ValueError("scale above the column's own scale")
    # mean in target units = units / (n * shift); half up (away from zero) on the magnitude.
    den = n * shift
    mag = _div(2 * F.abs(units) + den, 2 * den)
    rounded = F.when(units < 0, -mag).otherwise(mag)
    return F.when(n > 0, (rounded.cast(f"decimal({precision},0)") / (10**scale)).cast(f"decimal({precision},{scale})"))
