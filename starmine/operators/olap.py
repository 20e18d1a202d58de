"""OLAP aggregates: roll-ups with subtotals and a cube labelled by grouping level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup(df: DataFrame, levels: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Every prefix of ``levels`` plus the grand total, in one scan and one ``Expand``.

    Columns outside a row's group are null, which marks its subtotal level.
    """
    return df.rollup(*levels).agg(*measures)


def labelled_cube(
    df: DataFrame,
    dims: Sequence[str],
    measures: Sequence[Column],
    labels: Mapping[int, str],
    label_col: str = "grouping_level",
) -> DataFrame:
    """``cube(dims)`` with a label per ``grouping_id()`` value.

    The grand-total level is always present, also for empty input (its measures are then
    those of an empty global aggregate), as a ``GROUP BY ()`` branch would give. Labels come
    from ``grouping_id()``, never from null tests, so null dimension values stay apart from
    subtotals.
    """
    full = (1 << len(dims)) - 1
    cubed = df.cube(*dims).agg(*measures, F.grouping_id().alias("_gid"))
    label = F.create_map(*[x for gid, name in sorted(labels.items()) for x in (F.lit(gid), F.lit(name))])
    detail = cubed.filter(F.col("_gid") != full)
    # The grand total from the cube, outer-joined to a one-row frame so it exists on empty input.
    total = cubed.filter(F.col("_gid") == full).drop(*dims)
    anchor = df.sparkSession.range(1).select(F.lit(full).alias("_gid"))
    total = anchor.join(total, "_gid", "left").select(
        *[F.lit(None).cast(df.schema[d].dataType).alias(d) for d in dims], *[c for c in total.columns if c != "_gid"], "_gid"
    )
    out = detail.unionByName(total)
    return out.withColumn(label_col, label[F.col("_gid")]).drop("_gid")
