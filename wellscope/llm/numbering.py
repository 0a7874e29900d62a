"""Gapless numbering and running totals inside groups of any size.

``Window.partitionBy(group)`` puts a whole group into one task. Here each group
is cut into cells that follow its order; only one row of totals per cell is
summed along the group, and rows are numbered inside their cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 20_000


def hash_cell(order: Column, rows: int) -> Column:
    """The cell of a uniformly distributed 64-bit ``order`` value: its leading bits,
    as many as give cells of about ``ROWS_PER_CELL`` of ``rows`` rows."""
    bits = max(1, math.ceil(math.log2(max(2, rows / ROWS_PER_CELL))))
    return F.shiftright(order, 64 - bits)


def number_in_order(df: DataFrame, group: str, cell: str, order: list[str],
                    size: str | None = None) -> DataFrame:
    """Add ``rank`` (rows of the group before this one) and, given ``size``, ``before``
    (the sum of their sizes).

    ``group`` and ``cell`` hold no nulls, and ``cell`` never falls as ``order`` rises.
    Rows that tie in ``order`` are numbered in any order.
    """
    size_of = F.col(size) if size else F.lit(0)
    along = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(group, cell).agg(F.count(F.lit(1)).alias("_n"), F.sum(size_of).alias("_s"))
              .select(group, cell, F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_rows_before"),
                      F.coalesce(F.sum("_s").over(along), F.lit(0)).alias("_size_before")))
    inside = Window.partitionBy(group, cell).orderBy(*order)
    out = df.join(totals, [group, cell]).withColumn(
        "rank", F.col("_rows_before") + F.row_number().over(inside) - 1)
    if size:
        earlier = F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, -1))
        out = out.withColumn("before", F.col("_size_before") + F.coalesce(earlier, F.lit(0)))
    return out.drop("_rows_before", "_size_before")
