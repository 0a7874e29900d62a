"""Questionnaire jobs: preparation, quarantine and the analyses built on it.

Every public function takes ``(spark, root)``, where ``root`` is a folder of
Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import analytics
from wellscope.operators.joins import one_row
from wellscope.operators.sequence import trailing_mean_by_key
from wellscope.operators.scaling import standardize
from wellscope.operators.survey import ITEMS, SCALED_COLS, add_scores, clean_and_fill, flag_missing, \
    impute_group_mean, items_nan_as_null, prepare_survey
from wellscope.session import run_path
from wellscope.sources.tables import survey_responses, write_and_reload

log = logging.getLogger(__name__)

PREPARED_COLUMNS = ["response_id", "user_id", "missing_count", *ITEMS, "phq9_total",
                    "depression_severity", "core_symptoms_score", "symptom_count",
                    *[f"{c}_scaled" for c in ITEMS], "phq9_total_scaled",
                    "core_symptoms_score_scaled"]


def prepared(spark: SparkSession, root: str, scale: bool = False,
             keep: list[str] | None = None) -> DataFrame:
    """Prepared submissions, optionally with z-scores and extra source columns."""
    return prepare_survey(survey_responses(spark, root), scale=scale, keep=keep)


def prepare_survey_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, impute, validate and score every submission; write the prepared table.

    The distinct submissions are stored first, so that they are found only once.
    One aggregate pass over them measures the missing rate,
    the rows dropped by each rule (logged) and the scaling moments of the kept
    rows together; the prepared table is then written to ``out`` (default:
    under the shared checkpoint folder) and read back.
    """
    distinct = survey_responses(spark, root).select("response_id", "user_id", "sex", *ITEMS)
    stored = write_and_reload(distinct, run_path(spark, "distinct_responses"))
    scored = add_scores(clean_and_fill(stored))
    kept = F.col("invalid_reason").isNull()
    moments_aggs = []
    for c in SCALED_COLS:
        moments_aggs += [F.avg(F.when(kept, F.col(c))).alias(f"m_{c}"),
                         F.stddev_pop(F.when(kept, F.col(c))).alias(f"s_{c}")]
    stats = one_row(scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("missing_flag")).alias("with_missing"),
        F.count_if(F.col("invalid_reason") == "sparse").alias("sparse"),
        F.count_if(F.col("invalid_reason").isin("item_range", "total_range")).alias("range"),
        *moments_aggs))
    rate = 100.0 * stats["with_missing"] / stats["rows"] if stats["rows"] else 0.0
    log.info("survey missing rate %.2f%% of %d submissions", rate, stats["rows"])
    log.info("survey rows dropped: %d sparse, %d out of range", stats["sparse"], stats["range"])
    moments = {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in SCALED_COLS}
    base = [c for c in PREPARED_COLUMNS if not c.endswith("_scaled")]
    table = standardize(scored.filter(kept).select(*base), SCALED_COLS, stats=moments)
    path = out or run_path(spark, "prepared_survey")
    return write_and_reload(table.select(*PREPARED_COLUMNS), path)


def survey_missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Missing-item count and flag for each distinct submission."""
    df = flag_missing(items_nan_as_null(survey_responses(spark, root)))
    return df.select("response_id", "missing_flag", F.col("missing_count").cast("int"))


def survey_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct submissions missing at least one item, in percent."""
    df = flag_missing(items_nan_as_null(survey_responses(spark, root)))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if("missing_flag").alias("rows_with_missing")) \
        .withColumn("missing_rate_pct",
                    F.coalesce(F.try_divide(100.0 * F.col("rows_with_missing"), F.col("rows")),
                               F.lit(0.0)))


def impute_items_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Items filled with the respondent's sex-group mean (0 without a group)."""
    df = impute_group_mean(items_nan_as_null(survey_responses(spark, root)))
    return df.select("response_id", *ITEMS, F.col("imputed_count").cast("int"))


def quarantine_invalid_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Submissions that preparation drops, with the first rule each breaks.

    The rows are also written to a quarantine table so they can be reviewed.
    """
    df = clean_and_fill(survey_responses(spark, root))
    bad = df.filter(F.col("invalid_reason").isNotNull()).select(
        "response_id", "user_id", F.col("invalid_reason").alias("reason"),
        F.greatest(*[F.col(c) for c in ITEMS]).alias("max_item"))
    path = out or run_path(spark, "survey_quarantine")
    return write_and_reload(bad, path)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per integer total 0..27 with the five-band label."""
    return analytics.score_histogram(prepared(spark, root))


def severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per severity band, in severity order."""
    return analytics.severity_distribution(prepared(spark, root))


def item_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of items (81 rows)."""
    return analytics.correlation_matrix(prepared(spark, root), ITEMS)


def item_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Share of submissions with both items present, for every ordered pair."""
    return analytics.cooccurrence_matrix(prepared(spark, root), ITEMS)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean total per study day with a 30-row trailing mean."""
    return analytics.daily_trend(prepared(spark, root, keep=["phq_day"]))


def user_trend_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Each respondent's trailing mean total over their last 30 submissions."""
    df = prepared(spark, root, keep=["phq_day", "event_time"]) \
        .filter(F.col("phq_day").isNotNull()) \
        .select("response_id", "user_id", "phq_day", "event_time", "phq9_total")
    rolled = trailing_mean_by_key(df, "user_id", ["phq_day", "event_time", "response_id"],
                                  "phq9_total", window=30)
    return rolled.select("response_id", "user_id", "phq_day", "phq9_total", "moving_avg")


def user_severity_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per respondent, how often consecutive submissions move between severity bands.

    Submissions are ordered by study day, answer time and id (rows without a
    study day are left out); each submission after a respondent's first counts
    one move from the previous submission's band to its own (staying in a band
    counts too).
    """
    from wellscope.operators.sequence import previous_by_key
    df = prepared(spark, root, keep=["phq_day", "event_time"]).filter(F.col("phq_day").isNotNull()) \
        .select("response_id", "user_id", "phq_day", "event_time", "depression_severity")
    moved = previous_by_key(df, "user_id", ["phq_day", "event_time", "response_id"],
                            "depression_severity", "from_severity")
    return (moved.filter(F.col("from_severity").isNotNull())
            .groupBy("user_id", "from_severity", F.col("depression_severity").alias("to_severity"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def group_mean_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean total per exact sex string."""
    return analytics.group_mean(prepared(spark, root, keep=["sex"]), "sex", "phq9_total")


def period_mean_total(spark: SparkSession, root: str) -> DataFrame:
    """Submissions and mean total per period of the day, as recorded (exact strings)."""
    df = prepared(spark, root, keep=["period_name"])
    return analytics.group_mean(df, "period_name", "phq9_total").select(
        "period_name", "rows", "mean_total")


def severity_by_study_week(spark: SparkSession, root: str) -> DataFrame:
    """Share of submissions in each severity band per study week (week = floor(day / 7)).

    Rows without a study day are left out. The share is taken within the week
    over the aggregated (week, band) counts, so no window sees raw rows.
    """
    from pyspark.sql import Window
    df = prepared(spark, root, keep=["phq_day"]).filter(F.col("phq_day").isNotNull())
    counts = df.groupBy(F.floor(F.col("phq_day") / 7).cast("int").alias("study_week"),
                        "depression_severity").agg(F.count(F.lit(1)).alias("rows"))
    week = Window.partitionBy("study_week")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(week))


def happiness_total_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Joint counts of happiness rating and total."""
    return analytics.pair_counts(prepared(spark, root, keep=["happiness_score"]),
                                 "happiness_score", "phq9_total")


def survey_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cluster profile from a rule-based assignment on the total (0 / 1 / 2)."""
    from wellscope.operators.clustering import cluster_profile
    df = prepared(spark, root).withColumn(
        "cluster", F.when(F.col("phq9_total") < 10, 0).when(F.col("phq9_total") < 20, 1)
        .otherwise(2))
    return cluster_profile(df, "cluster")


def approx_total_quantiles_by_sex(spark: SparkSession, root: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of the total per sex group.

    Uses mergeable quantile sketches, so each group is summarised map-side and
    a hot group never gathers its rows in one task.
    """
    df = prepared(spark, root, keep=["sex"]).filter(F.col("sex").isNotNull())
    q = F.percentile_approx("phq9_total", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (df.groupBy("sex").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("sex", "rows", *[F.col("_q")[i].alias(n)
                                     for i, n in enumerate(["p25", "p50", "p75", "p95"])]))
