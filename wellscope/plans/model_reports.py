"""Reports over logged model outputs: post classifier scores, severity
regression predictions and feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import metrics as mt
from wellscope.operators.explain import importance_by_category as _by_category
from wellscope.operators.explain import rank_features, top_features
from wellscope.functions.lexicons import load_lexicons
from wellscope.operators.isotonic import isotonic_shares
from wellscope.operators.joins import attach_small
from wellscope.operators.sequence import exclusive_running_sum
from wellscope.sources.tables import (FEATURE_WEIGHTS, POST_TIMES, POSTS, PREDICTIONS, distinct_by_key, nan_to_null, post_scores,
                                      read_table)

BASELINE_CLASSIFIER = "random_baseline"
BASELINE_REGRESSOR = "mean_baseline"
# Grades of the best non-baseline R squared shown on the dashboard.
R2_GRADES = [(0.7, "good"), (0.4, "moderate")]
R2_GRADE_LOW = "weak"


def _scores(spark: SparkSession, root: str, holdout: bool) -> DataFrame:
    df = post_scores(spark, root)
    df = df.filter(F.col("fold").isNull() if holdout else F.col("fold").isNotNull())
    return mt.with_auc_score(df)


def classification_table(df: DataFrame, by: list[str]) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and AUC per group of scored rows."""
    counts = mt.with_classification_metrics(mt.classification_counts(df, by))
    return counts.join(mt.roc_auc(df, by), by, "left")


def holdout_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and exact AUC per classifier on hold-out rows."""
    out = classification_table(_scores(spark, root, True), ["model"])
    return out.select("model", "rows", "accuracy", "precision", "recall", "f1", "auc")


def confusion_matrix_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out counts for all four (label, prediction) cells per classifier, zeros included."""
    c = mt.classification_counts(post_scores(spark, root).filter(F.col("fold").isNull()), ["model"])
    cells = F.array(*[F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"),
                               F.col(n).alias("rows"))
                      for y, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return c.select("model", F.explode(cells).alias("c")).select("model", "c.*")


def cv_classification_folds(spark: SparkSession, root: str) -> DataFrame:
    """F1 and AUC of each classifier on each cross-validation fold."""
    out = classification_table(_scores(spark, root, False), ["model", "fold"])
    return out.select("model", "fold", "rows", "f1", "auc")


def cv_classification_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std and display string of F1 and AUC over folds."""
    out = mt.summarize_folds(cv_classification_folds(spark, root), ["f1", "auc"])
    return out.select("model", "f1_mean", "f1_std", "f1_mean_std", "auc_mean", "auc_std",
                      "auc_mean_std")


def best_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Highest-F1 classifier other than the baseline; CV F1 is preferred to hold-out F1."""
    cv = cv_classification_summary(spark, root).select(
        "model", F.col("f1_mean").alias("f1"), F.lit("cv").alias("source"), F.lit(0).alias("_p"))
    ho = holdout_classification_metrics(spark, root).select(
        "model", "f1", F.lit("holdout").alias("source"), F.lit(1).alias("_p"))
    cand = cv.unionByName(ho).filter(F.col("model") != BASELINE_CLASSIFIER)
    best = cand.agg(F.min(F.struct("_p", (-F.col("f1")).alias("_nf1"), "model", "f1", "source"))
                    .alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.model", "b.f1", "b.source")


def _predictions(spark: SparkSession, root: str, holdout: bool) -> DataFrame:
    df = read_table(spark, root, PREDICTIONS)
    return df.filter(F.col("fold").isNull() if holdout else F.col("fold").isNotNull())


def holdout_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R squared per regressor on hold-out predictions."""
    return mt.regression_metrics(_predictions(spark, root, True), ["model"]) \
        .select("model", "rows", "mae", "rmse", "r2")


def cv_regression_folds(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R squared per regressor and fold."""
    return mt.regression_metrics(_predictions(spark, root, False), ["model", "fold"]) \
        .select("model", "fold", "rows", "mae", "rmse", "r2")


def cv_regression_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std and display string of each regression metric over folds."""
    out = mt.summarize_folds(cv_regression_folds(spark, root), ["mae", "rmse", "r2"])
    return out.select("model", "mae_mean", "mae_std", "rmse_mean", "rmse_std", "r2_mean",
                      "r2_std", "mae_mean_std", "rmse_mean_std", "r2_mean_std")


def regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual, predicted and residual of every hold-out prediction."""
    df = _predictions(spark, root, True)
    res = F.col("actual") - F.col("predicted")
    return df.select("pred_id", "response_id", "model", "actual", "predicted",
                     res.alias("residual"), F.abs(res).alias("abs_residual"))


def residual_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample std, range and mean absolute hold-out residual per regressor."""
    res = regression_residuals(spark, root)
    return res.groupBy("model").agg(
        F.avg("residual").alias("mean_residual"), F.stddev_samp("residual").alias("std_residual"),
        F.min("residual").alias("min_residual"), F.max("residual").alias("max_residual"),
        F.avg("abs_residual").alias("mean_abs_residual"))


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width residual bins per regressor, empty bins included."""
    return mt.residual_histogram(regression_residuals(spark, root))


def best_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-RMSE regressor, and the grade of the best non-baseline R squared."""
    m = holdout_regression_metrics(spark, root)
    non_base = (F.col("model") != BASELINE_REGRESSOR) & F.col("r2").isNotNull()
    best = m.agg(F.min(F.struct("rmse", "model")).alias("b"),
                 F.min(F.when(non_base, F.struct((-F.col("r2")).alias("nr2"), "model", "r2")))
                 .alias("g"))
    r2 = F.col("g.r2")
    grade = F.when(r2.isNull(), F.lit(None).cast("string"))
    for cut, label in R2_GRADES:
        grade = grade.when(r2 >= cut, F.lit(label))
    grade = grade.otherwise(F.lit(R2_GRADE_LOW))
    return best.filter(F.col("b").isNotNull()).select(
        F.col("b.model").alias("best_model"), F.col("b.rmse").alias("rmse"),
        F.col("g.model").alias("r2_model"), r2.alias("r2"), grade.alias("grade"))


def feature_importance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each model's features by importance, highest first, with rank and share."""
    return rank_features(read_table(spark, root, FEATURE_WEIGHTS))


def top_features_display(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most important features per model, with display names."""
    return top_features(rank_features(read_table(spark, root, FEATURE_WEIGHTS)), n)


def importance_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Importance summed per word class (statistical, death, negation, first person,
    emotion, other) for each model."""
    lex = load_lexicons(spark, root)
    return _by_category(read_table(spark, root, FEATURE_WEIGHTS), lex)



def classifier_drift_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Scores and F1 of each classifier by the week in which the scored posts were published."""
    times = read_table(spark, root, POST_TIMES).filter(F.col("posted_at").isNotNull())
    rows = post_scores(spark, root).join(times, "post_id").withColumn("week_start", F.date_trunc("week", "posted_at").cast("date"))
    by = ["model", "week_start"]
    share = lambda c: F.avg((F.col(c) == 1).cast("double"))
    shares = rows.groupBy(*by).agg(share("label").alias("label_share"), share("prediction").alias("predicted_share"),
                                   F.avg(nan_to_null("prob")).alias("mean_prob"))
    found = mt.with_classification_metrics(mt.classification_counts(rows, by)).join(shares, by)
    return found.select(*by, F.col("rows").alias("scores"), "label_share", "predicted_share", "mean_prob", "f1")


def classifier_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and false-positive rate of each classifier at every probability that it gave."""
    rows = post_scores(spark, root).filter(F.col("fold").isNull() & nan_to_null("prob").isNotNull())
    is_class = lambda c: F.count_if(F.col("label") == c)
    levels = rows.groupBy("model", F.col("prob").alias("threshold"), (-F.col("prob")).alias("_order")).agg(
        is_class(1).alias("_positive"), is_class(0).alias("_negative"))
    totals = rows.groupBy("model").agg(is_class(1).alias("_positives"), is_class(0).alias("_negatives"))
    for c in ("_positive", "_negative"):
        levels = exclusive_running_sum(levels, "model", "_order", c, f"{c}_above")
    hits, alarms = (F.col(c) + F.col(f"{c}_above") for c in ("_positive", "_negative"))
    return levels.join(totals, "model").select(
        "model", "threshold", (hits + alarms).alias("flagged"), (hits / (hits + alarms)).alias("precision"),
        F.try_divide(hits, "_positives").alias("recall"), F.try_divide(alarms, "_negatives").alias("false_positive_rate"))


def cross_validated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores with a probability, of posts with a label, by classifiers that never saw them."""
    return post_scores(spark, root).where("fold is not null and label in (0, 1) and prob is not null and not isnan(prob)")


def calibrate_post_scores(spark: SparkSession, root: str) -> DataFrame:
    """What each classifier's probabilities are worth: the share of posts that truly are labelled suicide.

    The corrected probability never falls as the stated one rises, and fits the labels best among all that don't.
    Scores that name no model are left out.
    """
    counts = cross_validated_scores(spark, root).where("model is not null").groupBy("model", "prob").agg(
        F.count(F.lit(1)).alias("scores"), F.count_if(F.col("label") == 1).alias("positive"))
    table = isotonic_shares(counts, "model", "prob", "positive", "scores", "calibrated")
    return table.select("model", "prob", "scores", (F.col("positive") / F.col("scores")).alias("observed"), "calibrated")


def find_label_errors(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose label is doubted by classifiers that were fitted without them, for people to check.

    A classifier doubts a label when it finds the other class likelier, and at least as likely as it finds
    that class, on average, for the posts that are labelled with it.
    """
    scores = cross_validated_scores(spark, root)
    other = F.when(F.col("label") == 1, 1 - F.col("prob")).otherwise(F.col("prob"))
    rows = scores.select("model", "post_id", F.col("label").cast("int").alias("label"), "prob", other.alias("contrary"))
    # The bar for a label's rows is the mean certainty of the model about the posts of the other class.
    bars = rows.groupBy("model", (1 - F.col("label")).alias("label")).agg(F.avg(1 - F.col("contrary")).alias("bar"))
    rounded = F.round("contrary", 6)
    doubted = F.coalesce((rounded > F.round(1 - F.col("contrary"), 6)) & (rounded >= F.round("bar", 6)), F.lit(False))
    found = (attach_small(rows, bars, ["model", "label"]).groupBy("post_id", "label")
             .agg(F.count(F.lit(1)).alias("scores"), F.count_if(doubted).alias("doubts"), F.avg("contrary").alias("contrary_prob"))
             .where("doubts > 0"))
    texts = distinct_by_key(read_table(spark, root, POSTS).select("post_id", "text"), "post_id")
    return found.join(texts, "post_id", "left").select("post_id", "label", "scores", "doubts", "contrary_prob", "text")
