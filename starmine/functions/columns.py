"""Column expressions: integer date keys, Unicode trimming and first-letter casing.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing runs of any Unicode white space; (?U) makes \s Unicode-aware in Java.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyymmdd; null stays null."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def strip_white_space(s: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space (``trim`` removes only spaces)."""
    s = F.col(s) if isinstance(s, str) else s
    return F.regexp_replace(s, _EDGE_WHITE_SPACE, "")


def split_trimmed(s: Column | str, pattern: str = ",") -> Column:
    """Split on ``pattern`` and strip white space around every piece."""
    s = F.col(s) if isinstance(s, str) else s
    return F.transform(F.split(s, pattern), lambda x: F.regexp_replace(x, _EDGE_WHITE_SPACE, ""))


def capitalise_first(s: Column | str) -> Column:
    """Upper-case the first character and lower-case all the others.

    Only the very first character of the whole string is capitalised: ``'ab cD'`` becomes
    ``'Ab cd'``, unlike ``initcap``. Nothing is trimmed; null stays null.
    """
    s = F.col(s) if isinstance(s, str) else s
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 2147483647)))


def descending_key(c: Column, dtype: T.DataType) -> Column:
    """A column whose ascending order is the descending order of ``c``.

    Used to pick, in a single aggregate, both the smallest and the largest row among the
    rows that share an extreme of ``c``.
    """
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return -F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return -c.cast("int")
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"no descending key for {dtype}")
