"""Questionnaire cleaning, imputation, validation and scoring.

Every operator is ``DataFrame -> DataFrame`` and keeps one row per submission;
the only values that reach the driver are small aggregates (group means,
moments).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellscope.operators.joins import attach_small
from wellscope.operators.scaling import standardize
from wellscope.sources.tables import nan_to_null

ITEMS = [f"phq{i}" for i in range(1, 10)]
CORE_ITEMS = ["phq1", "phq2", "phq9"]
SCALED_COLS = ITEMS + ["phq9_total", "core_symptoms_score"]

# Four-band severity used by the prepared table: total < 5, < 10, < 15, else.
SEVERITY_BANDS = [(5, "normal"), (10, "mild"), (15, "moderate")]
SEVERITY_TOP = "severe"
SEVERITY_ORDER = {"normal": 1, "mild": 2, "moderate": 3, "severe": 4}

# Five-band labels of the score histogram: total <= 4, <= 9, <= 14, <= 19, else.
HISTOGRAM_BANDS = [(4, "minimal"), (9, "mild"), (14, "moderate"), (19, "moderately_severe")]
HISTOGRAM_TOP = "severe"


def row_sum(cols: list[Column]) -> Column:
    return reduce(add, cols)


def items_nan_as_null(df: DataFrame, items: list[str] = ITEMS) -> DataFrame:
    """NaN answers are treated as missing."""
    return df.withColumns({c: nan_to_null(c) for c in items})


def flag_missing(df: DataFrame, items: list[str] = ITEMS) -> DataFrame:
    """``missing_count`` (items that are null) and ``missing_flag`` per row."""
    count = row_sum([F.col(c).isNull().cast("int") for c in items])
    return df.withColumns({"missing_count": count, "missing_flag": count > 0})


def group_item_means(df: DataFrame, items: list[str] = ITEMS, by: str = "sex") -> DataFrame:
    """Mean of each item within each non-null group; a pre-aggregated, small table."""
    return (df.filter(F.col(by).isNotNull())
            .groupBy(by)
            .agg(*[F.avg(c).alias(f"_mean_{c}") for c in items]))


def impute_group_mean(df: DataFrame, items: list[str] = ITEMS, by: str = "sex") -> DataFrame:
    """Fill each missing item with its group's mean, or 0 where there is none.

    Observed values never change; ``imputed_count`` counts filled items. When
    ``by`` is not a column, every missing item becomes 0.
    """
    if by not in df.columns:
        filled = df
        means = {c: F.lit(None).cast("double") for c in items}
    else:
        filled = attach_small(df, group_item_means(df, items, by), on=[by])
        means = {c: F.col(f"_mean_{c}") for c in items}
    imputed = row_sum([F.col(c).isNull().cast("int") for c in items])
    filled = filled.withColumn("imputed_count", imputed)
    filled = filled.withColumns({c: F.coalesce(F.col(c), means[c], F.lit(0.0)) for c in items})
    return filled.drop(*[f"_mean_{c}" for c in items if f"_mean_{c}" in filled.columns])


def total_score(items: list[str] = ITEMS) -> Column:
    return row_sum([F.coalesce(F.col(c), F.lit(0.0)) for c in items])


def invalid_reason(items: list[str] = ITEMS, max_missing: int = 2, item_max: float = 3,
                   total_max: float = 27) -> Column:
    """The first preparation rule a filled row breaks, else NULL.

    Rules in order: too many originally missing items, an item above its
    maximum, a total above its maximum. There is no lower bound.
    """
    return (F.when(F.col("missing_count") > max_missing, F.lit("sparse"))
            .when(F.greatest(*[F.col(c) for c in items]) > item_max, F.lit("item_range"))
            .when(total_score(items) > total_max, F.lit("total_range")))


def severity_band(col: str = "phq9_total") -> Column:
    """normal / mild / moderate / severe on strict upper bounds 5, 10, 15."""
    expr = None
    for cut, label in SEVERITY_BANDS:
        cond = F.col(col) < cut
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SEVERITY_TOP))


def histogram_band(col: str = "score") -> Column:
    """minimal / mild / moderate / moderately_severe / severe on inclusive bounds."""
    expr = None
    for cut, label in HISTOGRAM_BANDS:
        cond = F.col(col) <= cut
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(HISTOGRAM_TOP))


def add_scores(df: DataFrame, items: list[str] = ITEMS) -> DataFrame:
    """Total, severity band, core-symptom subscale and symptom count."""
    df = df.withColumn("phq9_total", total_score(items))
    return df.withColumns({
        "depression_severity": severity_band("phq9_total"),
        "core_symptoms_score": row_sum([F.col(c) for c in CORE_ITEMS]),
        "symptom_count": row_sum([(F.col(c) > 0).cast("int") for c in items]),
    })


def clean_and_fill(responses: DataFrame, items: list[str] = ITEMS, by: str = "sex") -> DataFrame:
    """Distinct submissions with NaN as null, missing counts and group-mean fill.

    The group means are taken over every distinct submission before any row is
    dropped, so sparse and out-of-range rows still inform them.
    """
    df = items_nan_as_null(responses, items)
    df = flag_missing(df, items)
    df = impute_group_mean(df, items, by)
    return df.withColumn("invalid_reason", invalid_reason(items))


def prepare_survey(responses: DataFrame, scale: bool = True, keep: list[str] | None = None,
                   items: list[str] = ITEMS, by: str = "sex") -> DataFrame:
    """The prepared questionnaire table.

    ``responses`` must hold one row per submission. Rows breaking a rule are
    dropped; the rest get scores and, with ``scale``, z-scores of the items,
    total and core score over the kept rows. ``keep`` lists extra source columns
    to carry along (for analyses that need them).
    """
    df = clean_and_fill(responses, items, by)
    df = df.filter(F.col("invalid_reason").isNull())
    df = add_scores(df, items)
    base = ["response_id", "user_id", "missing_count"] + items + [
        "phq9_total", "depression_severity", "core_symptoms_score", "symptom_count"]
    extra = [c for c in (keep or []) if c not in base]
    df = df.select(*base, *extra)
    if scale:
        df = standardize(df, SCALED_COLS)
        scaled = [f"{c}_scaled" for c in SCALED_COLS]
        df = df.select(*base, *scaled, *extra)
    return df
