"""Data-quality profiles: schema, nulls, summaries, per-key stability and domains.

Wide summaries are computed in a single aggregate pass and unpivoted to one row
per column, so a table with many columns is still scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.sources.tables import nan_to_null


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Name, 1-based position and Spark type of every column, with the row count."""
    spark = df.sparkSession
    rows = df.count()
    meta = [(table_name, i + 1, f.name, f.dataType.simpleString(), rows)
            for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, position int, column_name string, data_type string, rows bigint"
    return spark.createDataFrame(meta, schema)


def _is_double(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in floating-point columns."""
    aggs = []
    for c in df.columns:
        missing = F.col(c).isNull()
        if _is_double(df, c):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column_name", "nulls")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    NULL and NaN are skipped. The columns are unpivoted to ``(column_name,
    value)`` pairs inside the scan's stage and summarised by one grouped
    aggregate; quartiles use Spark's exact ``percentile`` (linear interpolation
    at ``q * (count - 1)``), whose state is one counter per distinct value.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(c).cast("double").alias("v"))
        for c in cols])).alias("p")).select("p.*")
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = pairs.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), q.alias("_q"), F.max("v").alias("max"))
    return stats.select("column_name", "count", "mean", "std", "min", F.col("_q")[0].alias("p25"),
                        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys, mean and largest rows per key (one row)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum("n").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("users"),
                       F.try_divide(F.sum("n"), F.count(F.lit(1))).cast("double")
                       .alias("mean_rows_per_user"),
                       F.max("n").cast("bigint").alias("max_rows_per_user"))


def value_stability(df: DataFrame, key: str, value: str, min_rows: int = 2) -> DataFrame:
    """For keys with ``min_rows`` or more rows: rows, sorted distinct values, changed.

    Values are first reduced to distinct ``(key, value)`` pairs with map-side
    combining, so a key with many rows contributes only its distinct values.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.sort_array(F.collect_list(value)).alias("totals"))
            .filter(F.col("rows") >= min_rows)
            .withColumn("changed", F.size("totals") > 1))


def first_row_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key, as plain columns.

    ``min`` over a struct is an algebraic aggregate, so each partition keeps only
    its own best row per key before the shuffle.
    """
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols]))
    picked = df.groupBy(key).agg(best.alias("_first"))
    return picked.select(key, *[F.col(f"_first._v_{c}").alias(c) for c in cols])


def prefixed_columns(df: DataFrame, prefixes: tuple[str, ...]) -> list[str]:
    """Columns whose names start with any prefix, case-sensitively, in stored order."""
    return [c for c in df.columns if any(c.startswith(p) for p in prefixes)]


def record_spread(df: DataFrame, key: str, cols: list[str], first_n: int = 10) -> DataFrame:
    """Spread of one row's non-missing values across ``cols`` (in the given order)."""
    # -0.0 and 0.0 are one value; NULL and NaN are missing
    values = F.transform(
        F.filter(F.array(*[F.col(c).cast("double") for c in cols]),
                 lambda x: x.isNotNull() & ~F.isnan(x)),
        lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x))
    return (df.select(key, values.alias("_vals"))
            .select(key,
                    F.size("_vals").alias("value_count"),
                    F.size(F.array_distinct("_vals")).alias("distinct_count"),
                    F.array_min("_vals").alias("min_value"),
                    F.array_max("_vals").alias("max_value"),
                    (F.size(F.array_distinct("_vals")) > 1).alias("changed"),
                    F.slice("_vals", 1, first_n).alias("first_values")))


def column_presence(df: DataFrame, required: list[str]) -> DataFrame:
    """Whether each required column exists, and its null count when it does."""
    spark = df.sparkSession
    present = [c for c in required if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).collect()[0] \
        if present else {}
    rows = [(c, i + 1, c in df.columns, int(counts[c]) if c in present else None)
            for i, c in enumerate(required)]
    return spark.createDataFrame(rows, "column_name string, position int, present boolean, nulls bigint")
