"""Connected components of a graph that may hold hot nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has long columns ``a`` and ``b``. Nodes that are the smallest of their component, or
    have no edge, get no row. Each round links every node's larger neighbours, then its smaller
    ones, to the smallest node around it, which needs a logarithmic number of rounds; minima are
    taken before rows of a hot node meet.
    """
    down = (edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            .distinct().checkpoint())
    state = None
    while True:
        found = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return down.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = found
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
