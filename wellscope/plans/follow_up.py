"""Reports that follow respondents over time: who stays, how totals move, and what comes next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import metrics as mt
from wellscope.operators.survey import ITEMS
from wellscope.plans.survey_reports import prepared
from wellscope.session import run_path
from wellscope.sources.tables import SURVEY, read_table, write_and_reload

GROUP_WEIGHT = 10  # respondents that a group needs before its own mean counts as much as the mean of all


def monday(time: str) -> Column:
    """The date of the Monday on or before a time."""
    return F.date_trunc("week", time).cast("date")


def current_submissions(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    """Prepared submissions, and of those with equal respondent and answer time only the one received last.

    A later version that preparation drops still replaces the earlier ones.
    """
    versions = read_table(spark, root, SURVEY).groupBy("user_id", "event_time").agg(
        F.max(F.struct("received_at", "response_id")).alias("latest"))
    return prepared(spark, root, keep=keep).join(
        versions.select(F.col("latest.response_id").alias("response_id")), "response_id", "left_semi")


def build_respondent_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One record per respondent: how often they answered, where their total began and stands, and its trend.

    The table is written and read back. The trend is the slope of a least-squares line per day; negative means
    improvement.
    """
    rows = current_submissions(spark, root, ["event_time"])
    total, time = F.col("phq9_total"), F.col("event_time")
    days = F.timestamp_diff("MICROSECOND", F.lit("2020-01-01").cast("timestamp_ntz"), time) / F.lit(86_400e6)
    table = rows.withColumn("_days", days).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.min(time).alias("first_time"), F.max(time).alias("last_time"),
        F.min_by(total, time).alias("first_total"), F.max_by(total, time).alias("last_total"),
        F.avg(total).alias("mean_total"), F.max(total).alias("highest_total"),
        F.max_by("depression_severity", time).alias("last_severity"),
        F.round(F.regr_slope(total, "_days"), 6).alias("slope_per_day"))
    return write_and_reload(table, out or run_path(spark, "respondents"))


def study_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Share of each starting cohort that still answers, by whole weeks since a respondent's first answer."""
    rows = read_table(spark, root, SURVEY).select("user_id", "event_time")
    first = rows.groupBy("user_id").agg(F.min("event_time").alias("first_time"))
    week = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_time"), F.col("event_time")) / F.lit(7 * 86_400_000_000)).cast("int")
    active = (rows.join(first, "user_id").select("user_id", monday("first_time").alias("cohort_week"), week.alias("week_no"))
              .distinct().groupBy("cohort_week", "week_no").agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = first.groupBy(monday("first_time").alias("cohort_week")).agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def symptom_combinations(spark: SparkSession, root: str) -> DataFrame:
    """How often each exact combination of present symptoms occurs, the most frequent first."""
    from pyspark.sql import Window
    present = F.concat_ws("+", *[F.when(F.col(c) > 0, F.lit(c)) for c in ITEMS]).alias("symptoms")
    found = prepared(spark, root).groupBy(present, F.col("symptom_count").cast("int").alias("symptom_count")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("phq9_total").alias("mean_total"))
    everyone = Window.partitionBy()  # at most 512 combinations
    return found.select(
        F.row_number().over(everyone.orderBy(F.desc("rows"), "symptoms")).cast("int").alias("rank"), "symptoms", "symptom_count",
        "rows", (F.col("rows") / F.sum("rows").over(everyone)).alias("share"), "mean_total")


def forecast_next_total(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast each respondent's latest total from their earlier ones; writes the forecasts and their errors.

    A forecast is the mean of the respondent's earlier totals, pulled towards the mean of respondents of the
    same sex: the fewer totals there are, and the more totals vary within respondents compared with between
    them, the further. The answers that are forecast take no part in any of these figures.
    """
    rows = current_submissions(spark, root, ["event_time", "sex"])
    rows = write_and_reload(rows.select("response_id", "user_id", "event_time", "sex", F.col("phq9_total").alias("total")),
                            run_path(spark, "current-submissions"))
    latest = rows.groupBy("user_id").agg(F.max("event_time").alias("last_time"), F.max_by("response_id", "event_time").alias("response_id"),
                                         F.max_by("total", "event_time").alias("actual"))
    total = F.col("total")
    known = (rows.join(latest.select("user_id", "last_time"), "user_id").where("event_time < last_time").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(total).alias("mean"), F.var_pop(total).alias("spread"),
                  F.max_by(total, "event_time").alias("last_total"), F.max("sex").alias("sex")))
    known = write_and_reload(known, run_path(spark, "earlier-totals"))
    n, mean = F.col("n"), F.col("mean")
    found = known.agg(F.sum(n * F.col("spread")).alias("within"), F.sum(n - 1).alias("free"), F.avg(mean).alias("mean"),
                      F.var_pop(mean).alias("between"), F.avg(1 / n).alias("share")).first()
    within = found["within"] / found["free"] if found["free"] else 0.0
    between = max((found["between"] or 0.0) - within * (found["share"] or 0.0), 0.0)
    groups = known.groupBy("sex").agg(((F.sum(mean) + F.lit(GROUP_WEIGHT * (found["mean"] or 0.0))) / (F.count(F.lit(1)) + GROUP_WEIGHT))
                                      .alias("group_mean")).withColumnRenamed("sex", "_sex")
    own = F.coalesce(F.try_divide(n * between, n * between + within), F.lit(1.0))
    forecast = (known.join(groups, F.col("sex").eqNullSafe(F.col("_sex"))).join(latest, "user_id")
                .select("response_id", "user_id", "actual", "last_total", (F.col("group_mean") + own * (mean - F.col("group_mean"))).alias("predicted")))
    base = out or run_path(spark, "forecast")
    forecast = write_and_reload(forecast, f"{base}/forecasts")
    both = forecast.select("actual", F.explode(F.create_map(F.lit("forecast"), "predicted", F.lit("last_total"), "last_total")).alias("method", "predicted"))
    write_and_reload(mt.regression_metrics(both, ["method"]).select("method", "mae", "rmse", "r2"), f"{base}/errors")
    return forecast
