"""Model evaluation: classification and regression metrics, AUC, CV summaries.

Metrics are grouped aggregates over scored rows (``label``, ``prediction``,
``prob`` or ``actual``, ``predicted``), so a model's hold-out and per-fold
results come from one pass each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.operators.joins import attach_small


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_counts(df: DataFrame, by: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Rows and the confusion counts tp, fp, fn, tn per group (class 1 positive)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts; 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    return counts.withColumns({
        "accuracy": _safe_ratio(tp + tn, F.col("rows")),
        "precision": _safe_ratio(tp, tp + fp),
        "recall": _safe_ratio(tp, tp + fn),
        "f1": _safe_ratio(2 * tp, 2 * tp + fp + fn),
    })


def roc_auc(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    Rows are first reduced to counts per distinct ``(group, score)``; the
    running count of negatives below each score level comes from
    ``exclusive_running_sum``, which range-partitions the levels so one
    model's levels are not confined to a single task. NULL when a class is absent.
    """
    from wellscope.operators.sequence import exclusive_running_sum
    levels = (df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in by]).alias("_g"),
                       *by, score)
              .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                   F.count_if(F.col(label) == 0).alias("_neg")))
    levels = exclusive_running_sum(levels, "_g", score, "_neg", "_neg_below")
    wins = F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))
    return levels.groupBy(*by).agg(
        F.try_divide(F.sum(wins), (F.sum("_pos") * F.sum("_neg")).cast("double")).alias("auc"))


def with_auc_score(df: DataFrame, model: str = "model", prob: str = "prob",
                   prediction: str = "prediction") -> DataFrame:
    """Add ``score``: the probability, or the hard prediction for a model with none.

    Whether a model has probabilities is a per-model aggregate attached back by
    a size-checked broadcast, so rows are never grouped by model.
    """
    has = df.groupBy(model).agg((F.count(prob) > 0).alias("_has_prob"))
    out = attach_small(df, has, [model])
    return out.withColumn("score", F.when(F.col("_has_prob"), F.col(prob))
                          .otherwise(F.col(prediction).cast("double"))).drop("_has_prob")


def regression_metrics(df: DataFrame, by: list[str], actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """Rows, MAE, RMSE and R squared per group; R squared NULL for a constant target."""
    e = F.col(actual) - F.col(predicted)
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"))
    return out.withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))) \
        .drop("_sse", "_sst")


def mean_std_display(mean_col: str, std_col: str):
    """``'M ± S'`` with both parts rounded to and printed with four decimals."""
    return F.format_string("%.4f ± %.4f", F.round(F.col(mean_col), 4), F.round(F.col(std_col), 4))


def summarize_folds(folds: DataFrame, metrics: list[str], by: str = "model") -> DataFrame:
    """Mean, population std and display string of each metric over a model's folds."""
    aggs = []
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    out = folds.groupBy(by).agg(*aggs)
    return out.withColumns({f"{m}_mean_std": mean_std_display(f"{m}_mean", f"{m}_std")
                            for m in metrics})


def residual_histogram(res: DataFrame, by: str = "model", value: str = "residual",
                       bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max per group, the last bin closed, empty bins as 0.

    The bin spine comes from exploding ``sequence(0, bins - 1)`` on the per-group
    range row, so no join against a constant table is needed.
    """
    ranges = res.groupBy(by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    spine = ranges.select(by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    spine = spine.select(by, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
                         (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"))
    lo, w, r = F.col("_lo"), F.col("_w"), F.col(value)
    guess = F.floor(F.try_divide(r - lo, w)).cast("int")
    # correct the division's rounding so that lo + b w <= r < lo + (b + 1) w holds exactly
    fixed = (F.when(r < lo + guess * w, guess - 1)
             .when(r >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    binned = attach_small(res, ranges, [by], how="inner").withColumn(
        "bin", F.when(w == 0, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    return (spine.join(counts, [by, "bin"], "left")
            .select(by, F.col("bin").cast("int"), "bin_low", "bin_high",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
