"""Partition sizing for iterative jobs.

Iterative learners (L-BFGS, tree growing, Lloyd steps) run one Spark job per
step, so a small table split into many partitions pays task overhead on every
step, while a large one needs every executor. ``right_size`` picks the
partition count from the row count.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 100_000


def right_size(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition ``df`` to about ``rows_per_partition`` rows per partition and persist it.

    ``df`` is kept while it is counted, so that it is computed once.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    want = max(1, math.ceil(kept.count() / rows_per_partition))
    out = kept.coalesce(want) if want < kept.rdd.getNumPartitions() else kept.repartition(want)
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    kept.unpersist()
    return out


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions.

    CPU-heavy row work (text rules) on a small input stored as one row group
    would otherwise run in a single task; inputs that already have enough
    partitions are returned unchanged, so large tables pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
