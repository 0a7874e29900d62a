"""Data-quality reports over the raw questionnaire and post tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.operators import analytics, profiling
from wellscope.operators.survey import ITEMS, total_score, items_nan_as_null
from wellscope.sources.tables import POSTS, SURVEY, nan_to_null, read_table, survey_responses

# Columns the post models need, in the order the audit reports them.
POST_MODEL_COLUMNS = ["text", "class", "clean_text", "text_length", "suicide_keyword_count",
                      "sentiment_score", "emotion_intensity", "first_person_ratio",
                      "negative_word_ratio", "class_label"]

DAY = 24 * 3600 * 1_000_000  # microseconds


def _micros(col: str):
    return F.unix_micros(F.col(col).cast("timestamp"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the raw survey and post tables with its type and the row count."""
    return profiling.table_profile(read_table(spark, root, SURVEY), SURVEY).unionByName(
        profiling.table_profile(read_table(spark, root, POSTS), POSTS))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL or NaN) per column over all stored survey rows."""
    return profiling.null_counts(read_table(spark, root, SURVEY))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every double column of the distinct submissions."""
    df = survey_responses(spark, root)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return profiling.describe(df, cols)


def records_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Respondents and submissions per respondent."""
    return profiling.rows_per_key(survey_responses(spark, root), "user_id")


def user_score_stability(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw totals of respondents with two or more submissions."""
    df = items_nan_as_null(survey_responses(spark, root))
    df = df.withColumn("total", total_score(ITEMS))
    return profiling.value_stability(df, "user_id", "total").select(
        "user_id", "rows", "totals", "changed")


def column_domain(spark: SparkSession, root: str) -> DataFrame:
    """Range and distinct count of the study day, and the distinct period names."""
    df = read_table(spark, root, SURVEY).select(nan_to_null("phq_day").alias("phq_day"),
                                               "period_name")
    return df.agg(F.min("phq_day").alias("day_min"), F.max("phq_day").alias("day_max"),
                  F.count_distinct("phq_day").alias("day_distinct"),
                  F.sort_array(F.collect_set("period_name")).alias("periods"))


def first_record_profile(spark: SparkSession, root: str,
                         prefixes: tuple[str, ...] = ("phq", "Q")) -> DataFrame:
    """Spread of prefixed values on each respondent's first submission.

    First means earliest ``received_at``, ties broken by the smallest id.
    """
    df = read_table(spark, root, SURVEY)
    cols = profiling.prefixed_columns(df, prefixes)
    first = profiling.first_row_per_key(df, "user_id", ["received_at", "response_id"], cols)
    return profiling.record_spread(first, "user_id", cols)


def variation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, mean distinct value count and share of users whose first values vary."""
    prof = first_record_profile(spark, root)
    return prof.agg(F.count(F.lit(1)).alias("users"),
                    F.avg("distinct_count").alias("mean_distinct"),
                    F.coalesce(F.try_divide(100.0 * F.count_if("changed"), F.count(F.lit(1))),
                               F.lit(0.0)).alias("pct_changed"))


def feature_audit(spark: SparkSession, root: str) -> DataFrame:
    """Presence and null count of each column the post models require."""
    return profiling.column_presence(read_table(spark, root, POSTS), POST_MODEL_COLUMNS)


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of raw post classes and raw sex values, largest first."""
    posts = read_table(spark, root, POSTS)
    survey = survey_responses(spark, root)
    return analytics.value_counts(posts, "class", "class").unionByName(
        analytics.value_counts(survey, "sex", "sex"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date: submissions, late ones (over a day), largest lag, re-deliveries.

    Stored rows are first combined per submission (copies are identical, so the
    arrival time is shared), counting the repeats; the daily report then sums
    those per-submission rows.
    """
    raw = read_table(spark, root, SURVEY)
    per_id = raw.groupBy("response_id").agg(
        F.first("received_at").alias("received_at"), F.first("event_time").alias("event_time"),
        F.count(F.lit(1)).alias("copies"))
    lag = _micros("received_at") - _micros("event_time")
    return (per_id.withColumn("_lag", lag)
            .groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_lag") > DAY).alias("late_rows"),
                 (F.max("_lag") / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("redeliveries")))


def approx_distinct_users_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct respondents per answer date (HyperLogLog++ sketches)."""
    df = read_table(spark, root, SURVEY)
    return df.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))
