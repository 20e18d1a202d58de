"""Small helpers shared by the text operators: word patterns, whole texts as bytes, id remainders."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of anything but ASCII white space, as bytes.split() sees it.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_KEPT = bytes(range(ord("0"), ord("9") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
PLAIN = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def byte_values(column: pa.Array) -> Iterator[bytes]:
    """The values of a string column as UTF-8 bytes, one at a time; null counts as empty."""
    for value in pc.fill_null(column.cast(pa.large_binary()), b""):
        yield value.as_buffer().to_pybytes()


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed split into folds (null: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = "_" + name
    return name
