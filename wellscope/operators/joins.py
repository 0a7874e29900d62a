"""Attaching small aggregates back onto large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it provably has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def attach_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` (usually a grouped aggregate) onto ``big`` by equality on ``on``.

    The small side is fetched with a row cap of ``max_rows + 1``: if it fits, it is
    rebuilt as a local relation and broadcast, so the big side is never shuffled.
    Beyond the cap the join falls back to a shuffle join, where adaptive execution
    splits skewed keys.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        spark = big.sparkSession
        local = spark.createDataFrame(rows, schema=small.schema) if rows else \
            spark.createDataFrame([], schema=small.schema)
        return big.join(F.broadcast(local), on=on, how=how)
    return big.join(small, on=on, how=how)


def one_row(df: DataFrame) -> dict:
    """Collect a single-row aggregate as a dict (bounded by construction)."""
    rows = df.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one aggregate row, got {len(rows)}")
    return rows[0].asDict()
