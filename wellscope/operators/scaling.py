"""Standardisation with population moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.operators.joins import one_row


def moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = one_row(df.agg(*aggs))
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: list[str], suffix: str = "_scaled",
                stats: dict | None = None, replace: bool = False) -> DataFrame:
    """Add ``(x - mean) / std`` for each column; a constant column gives 0.

    ``stats`` lets test rows reuse the moments of training rows; by default they
    are measured on ``df`` itself. Only the moments (two numbers per column)
    reach the driver; the projection itself stays a literal expression.
    """
    stats = stats if stats is not None else moments(df, cols)
    exprs = {}
    for c in cols:
        mean, std = stats[c]
        name = c if replace else f"{c}{suffix}"
        if mean is None:
            exprs[name] = F.lit(None).cast("double")
        elif not std:
            exprs[name] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[name] = (F.col(c) - F.lit(float(mean))) / F.lit(float(std))
    return df.withColumns(exprs)
