"""Fill-in-the-middle training texts: cut each text at two random units and move the middle last.

A unit is a word with the white space before it; white space at the very end is a unit of its
own. Cuts are drawn as numbers of units but applied to characters, so each text gets an
indexable skip list: every lane links units further apart than the lane below, and each link
carries its width in units and in code points. Walking down from the widest lane and adding up
widths reaches the exact character of any unit.

Output forms, with P, S and M for the three marks:

    plain   the text as it is
    psm     P prefix S suffix M middle
    spm     S suffix P prefix M middle
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.llm.texts import byte_values

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class SkipList:
    """Units of a text in order, found by rank over lanes of links with two widths."""

    STRIDE = 16

    def __init__(self, code_points: np.ndarray):
        """``code_points`` holds the width of each unit in code points."""
        units = np.ones(len(code_points), dtype=np.int64)
        self.lanes = [(units, code_points)]
        while len(units) > self.STRIDE:
            starts = np.arange(0, len(units), self.STRIDE)
            units, code_points = np.add.reduceat(units, starts), np.add.reduceat(code_points, starts)
            self.lanes.append((units, code_points))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def code_points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        link = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                points += int(point_widths[link])
                link += 1
            link *= self.STRIDE
        return points


def unit_widths(raw: bytes) -> np.ndarray:
    """Width in code points of every unit of a UTF-8 text."""
    data = np.frombuffer(raw, dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    space = _SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    starts = np.r_[0, ends]
    return np.add.reduceat((data & 0xC0 != 0x80).astype(np.int64), starts)


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def rearrange(doc_id: int | None, raw: bytes, seed: int, rate: int, spm_rate: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    text, units = raw.decode(), SkipList(unit_widths(raw))
    first, second, chosen, order = _draws(doc_id, seed)
    n = len(units)
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (units.code_points_before(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_rate:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts of ``docs`` (doc_id, text), ``spm_rate`` percent of those as spm.

    Returns one row per document: ``doc_id``; ``n``, its units; ``form``; ``prefix_chars`` and
    ``middle_chars`` in code points, null for plain texts; ``output``. Null counts as empty text.
    Texts that are empty or hold a mark stay plain. Draws depend on seed and doc_id only, so
    repeated rows get equal results; a null id draws like any other. Other columns are not
    read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
            + [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
        )
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [
                (doc_id, *rearrange(doc_id, raw, seed, rate, spm_rate))
                for doc_id, raw in zip(ids, byte_values(batch.column(1)), strict=True)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                    schema=schema,
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form alone."""
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def first(end: str) -> Column:
        return F.substr(F.substring_index(front, end, 1), F.lit(len(end) + 1))

    psm = F.concat(first(SUFFIX), middle, F.substring_index(front, SUFFIX, -1))
    spm = F.concat(F.substring_index(front, PREFIX, -1), middle, first(PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
