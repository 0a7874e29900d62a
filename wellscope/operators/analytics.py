"""Descriptive analytics: distributions, correlations, trends and top-k counts.

Each function returns the table behind a dashboard chart. Aggregations are
written so that Spark can combine partially on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellscope.operators.survey import SEVERITY_ORDER, histogram_band


def score_histogram(df: DataFrame, col: str = "phq9_total", lo: int = 0, hi: int = 27) -> DataFrame:
    """Count per integer score ``lo..hi`` with empty scores as 0 and a band label.

    Totals are rounded to 9 decimals before matching, so fractional totals from
    imputation match no score.
    """
    spark = df.sparkSession
    counts = (df.select(F.round(F.col(col), 9).alias("_v"))
              .filter(F.col("_v") == F.floor("_v"))
              .filter(F.col("_v").between(lo, hi))
              .groupBy(F.col("_v").cast("int").alias("score"))
              .agg(F.count(F.lit(1)).alias("rows")))
    spine = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("score"))
    return (spine.join(counts, "score", "left")
            .select("score", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    histogram_band("score").alias("band"))
            .orderBy("score"))


def severity_distribution(df: DataFrame, col: str = "depression_severity",
                          order: dict[str, int] = SEVERITY_ORDER) -> DataFrame:
    """Count and share per band present, in band order."""
    order_map = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()  # over the aggregated bands only
    return (counts.select(col, F.try_element_at(order_map, F.col(col)).alias("band_order"), "rows",
                          (F.col("rows") / F.sum("rows").over(total)).alias("share"))
            .orderBy("band_order"))


def _pair_matrix(df: DataFrame, cols: list[str], value_fn, name: str) -> DataFrame:
    """One aggregate row with a value per unordered pair, unpivoted to every ordered pair.

    The measures are symmetric, so only the upper triangle is aggregated and
    each value is emitted for both orders.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    wide = df.agg(*[value_fn(a, b).alias(f"{a}|{b}") for a, b in pairs])
    both = wide.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("item_a"), F.lit(y).alias("item_b"), F.col(f"`{a}|{b}`").alias(name))
        for a, b in pairs for x, y in ({(a, b), (b, a)})])).alias("p"))
    return both.select("p.*")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair; NULL when a column is constant."""
    sd = {c: F.stddev_samp(c) for c in cols}

    def corr(a, b):
        return F.when((sd[a] > 0) & (sd[b] > 0), F.corr(a, b))
    return _pair_matrix(df, cols, corr, "correlation")


def cooccurrence_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Share of rows in which both items are present (value above 0)."""
    def share(a, b):
        return F.avg(((F.col(a) > 0) & (F.col(b) > 0)).cast("double"))
    return _pair_matrix(df, cols, share, "share")


def daily_trend(df: DataFrame, day: str = "phq_day", value: str = "phq9_total",
                window: int = 30) -> DataFrame:
    """Mean per day, then a trailing mean over ``window`` day rows.

    The trailing window runs over the per-day aggregate (one row per distinct
    day), never over raw rows.
    """
    daily = (df.filter(F.col(day).isNotNull())
             .groupBy(day)
             .agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean_total")))
    w = Window.orderBy(day).rowsBetween(-(window - 1), 0)
    return daily.withColumn("moving_avg", F.avg("mean_total").over(w)).orderBy(day)


def group_mean(df: DataFrame, by: str = "sex", value: str = "phq9_total") -> DataFrame:
    """Row count and mean per non-null group value, compared exactly."""
    return (df.filter(F.col(by).isNotNull())
            .groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean_total")))


def pair_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Joint counts of two columns over rows where ``x`` is present."""
    return (df.filter(F.col(x).isNotNull())
            .groupBy(x, y).agg(F.count(F.lit(1)).alias("rows")))


def value_counts(df: DataFrame, col: str, source: str | None = None) -> DataFrame:
    """Counts and shares of non-null values, ranked largest first (ties by value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    ranked = Window.orderBy(F.desc("rows"), F.asc("value"))
    out = counts.select("value", "rows",
                        (F.col("rows") / F.sum("rows").over(whole)).alias("share"),
                        F.row_number().over(ranked).alias("rank"))
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "*")
    return out


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x``; NULL slope when x is constant."""
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    varying = F.stddev_pop(x) > 0
    return pts.agg(F.count(F.lit(1)).alias("rows"),
                   F.when(varying, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
                   F.when(varying, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
                   F.avg(y).alias("mean_label"))
