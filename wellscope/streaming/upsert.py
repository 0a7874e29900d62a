"""Keyed merge (update or insert) of submissions into a current-version table.

The target keeps one row per natural key ``(user_id, event_time)`` with the
winning version (latest ``received_at``, ties to the larger ``response_id``),
the set of version ids seen and the number of deliveries. The table is
partitioned by answer date, so a merge rewrites only the dates its batch
touches. Each merge is staged first and then published, and finished batch
ids are logged, so merging the same batch twice, or retrying a failed merge,
leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.streaming.batch_tables import complete_folders, overwrite_partitions, read_if_exists

KEY = ["user_id", "event_time"]


def _batch_state(batch: DataFrame) -> DataFrame:
    """Per key: best version, version ids and delivery count (combined map-side)."""
    return (batch.groupBy(*KEY)
            .agg(F.max(F.struct("received_at", "response_id")).alias("best"),
                 F.collect_set("response_id").alias("ids"),
                 F.count(F.lit(1)).alias("deliveries"))
            .withColumn("event_date", F.to_date("event_time")))


def merged_batches(spark: SparkSession, target: str) -> set:
    log = read_if_exists(spark, f"{target}/_log")
    return set() if log is None else {r[0] for r in log.select("batch_id").distinct().collect()}


def _publish(spark: SparkSession, target: str, batch_id: str) -> None:
    staged = spark.read.parquet(f"{target}/_stage/{batch_id}")
    overwrite_partitions(staged, f"{target}/table", ["event_date"])
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(f"{target}/_log")


def merge(spark: SparkSession, target: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge one identified batch into ``target``; returns False if it was merged before.

    A merge that stopped after staging is published first: what it staged was computed from the
    table as it then was, so no other batch may come between.
    """
    done = merged_batches(spark, target)
    if batch_id in done:
        return False
    for staged in sorted(set(complete_folders(spark, f"{target}/_stage")) - done):
        _publish(spark, target, staged)
        if staged == batch_id:
            return True
    new = _batch_state(batch)
    dates = [r[0] for r in new.select("event_date").distinct().collect()]
    old = read_if_exists(spark, f"{target}/table", new.schema)
    if old is not None:
        old = old.filter(F.col("event_date").isin(dates))
        both = old.select(*KEY, "event_date", "best", "ids", "deliveries").unionByName(
            new.select(*KEY, "event_date", "best", "ids", "deliveries"))
    else:
        both = new
    combined = both.groupBy(*KEY, "event_date").agg(
        F.max("best").alias("best"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"),
        F.sum("deliveries").cast("bigint").alias("deliveries"))
    combined.write.mode("overwrite").parquet(f"{target}/_stage/{batch_id}")
    _publish(spark, target, batch_id)
    return True


def current(spark: SparkSession, target: str) -> DataFrame:
    """The current row per key with its version and delivery counts."""
    merged = complete_folders(spark, f"{target}/_stage")  # these know their columns even without rows
    t = spark.read.schema(spark.read.parquet(f"{target}/_stage/{merged[0]}").schema).parquet(f"{target}/table")
    return t.select(*KEY, F.col("best.response_id").alias("response_id"),
                    F.col("best.received_at").alias("received_at"),
                    F.size("ids").cast("bigint").alias("versions"), "deliveries")
