"""Exact isotonic regression of yes-or-no outcomes, for any number of rows.

Neighbouring scores whose outcomes fall as the score rises are pooled until none are left. Pooling
in parts first changes nothing in the result, so each partition of the sorted scores is pooled by
itself, and the pools of all partitions then are. Pools have rising shares of whole numbers of rows,
so n rows can't have more than about n ** (2 / 3) of them: few enough for one task and for a lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL = "`group` string, start double, positive long, total long"


def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool rows that come sorted by ``group`` and ``start``."""
    pools: list[tuple] = []
    for batch in batches:
        for group, start, positive, total in zip(*(batch[c].tolist() for c in ("group", "start", "positive", "total"))):
            # Products of whole numbers compare shares exactly.
            while pools and pools[-1][0] == group and pools[-1][2] * total >= positive * pools[-1][3]:
                _, start, more, rows = pools.pop()
                positive, total = positive + more, total + rows
            pools.append((group, start, positive, total))
    yield pd.DataFrame(pools, columns=["group", "start", "positive", "total"])


def isotonic_shares(counts: DataFrame, group: str, score: str, positive: str, total: str, out: str) -> DataFrame:
    """Add ``out``, the share of ``positive`` in ``total`` that never falls as ``score`` rises and fits best.

    ``counts`` has one row for each ``group`` (a text) and ``score``.
    """
    rows = counts.select(F.col(group).alias("group"), F.col(score).alias("start"), F.col(positive).cast("long").alias("positive"),
                         F.col(total).cast("long").alias("total"))
    parts = rows.repartitionByRange("group", "start").sortWithinPartitions("group", "start").mapInPandas(pooled, POOL)
    pools = parts.repartition(1).sortWithinPartitions("group", "start").mapInPandas(pooled, POOL).toPandas()
    shares = {name: (part["start"].to_numpy(), (part["positive"] / part["total"]).to_numpy())
              for name, part in pools.groupby("group", dropna=False)}
    known = counts.sparkSession.sparkContext.broadcast(shares)

    @F.pandas_udf("double")
    def share(groups: pd.Series, scores: pd.Series) -> pd.Series:
        found = np.empty(len(scores))
        for name, places in groups.groupby(groups).indices.items():
            starts, values = known.value[name]
            found[places] = values[np.searchsorted(starts, scores.to_numpy()[places], "right") - 1]
        return pd.Series(found)

    return counts.withColumn(out, share(group, score))
