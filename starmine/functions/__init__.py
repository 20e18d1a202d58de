"""Column expressions shared by the jobs."""

from starmine.functions.columns import (
    capitalise_first,
    date_key,
    descending_key,
    strip_white_space,
    split_trimmed,
)

__all__ = ["capitalise_first", "date_key", "descending_key", "strip_white_space", "split_trimmed"]
