"""Statistics that judge the questionnaire and the course of depression, not single submissions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellscope.operators.sequence import previous_by_key
from wellscope.operators.survey import ITEMS
from wellscope.plans.follow_up import current_submissions
from wellscope.plans.survey_reports import prepared
from wellscope.session import run_path
from wellscope.sources.tables import write_and_reload


def _products(table: DataFrame, left: list[str], right: list[str], share: str = "1") -> np.ndarray:
    """Sums over ``table`` of each product of a ``left`` and a ``right`` column, divided by ``share``."""
    sums = table.agg(*[F.sum(F.expr(f"{a} * {b} / {share}")).alias(f"p{i}_{j}") for i, a in enumerate(left) for j, b in enumerate(right)])
    return np.array([x or 0.0 for x in sums.first()], float).reshape(len(left), len(right))


def questionnaire_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Do the nine items measure one thing? Cronbach's alpha, also without each item, and each item's fit with the rest.

    All come from one pass. Figures without variation are null.
    """
    total = sum((F.col(c) for c in ITEMS), F.lit(0.0))
    rest = {c: sum((F.col(o) for o in ITEMS if o != c), F.lit(0.0)) for c in ITEMS}
    spread = lambda c: F.nullif(F.var_samp(c), F.lit(0.0))
    alpha = lambda items, whole: F.lit(len(items) / (len(items) - 1)) * (1 - sum(F.var_samp(c) for c in items) / spread(whole))
    rows = [F.struct(F.lit(c).alias("item"), alpha(ITEMS, total).alias("alpha"),
                     alpha([o for o in ITEMS if o != c], rest[c]).alias("alpha_without"),
                     F.when(spread(c).isNotNull() & spread(rest[c]).isNotNull(), F.corr(F.col(c), rest[c])).alias("rest_correlation"))
            for c in ITEMS]
    return prepared(spark, root).agg(F.array(*rows).alias("items")).select(F.inline("items"))


def remission_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of respondents still depressed by day since they first scored moderate or severe.

    Respondents who stop answering count as at risk up to their last answer (the Kaplan-Meier estimate).
    """
    rows = current_submissions(spark, root, ["event_time"]).select("user_id", "event_time", "depression_severity")
    entry = (rows.where(F.col("depression_severity").isin("moderate", "severe"))
             .groupBy("user_id").agg(F.min("event_time").alias("entry")))
    exits = rows.join(entry, "user_id").where("event_time >= entry").groupBy("user_id").agg(
        F.first("entry").alias("entry"), F.max("event_time").alias("last"),
        F.min(F.when(F.col("depression_severity") == "normal", F.col("event_time"))).alias("normal"))
    day = F.floor(F.timestamp_diff("MICROSECOND", F.col("entry"), F.coalesce("normal", "last")) / F.lit(86_400_000_000)).cast("int")
    days = exits.groupBy(day.alias("day")).agg(F.count("normal").alias("remitted"), F.count_if(F.col("normal").isNull()).alias("lost"))
    order = Window.partitionBy().orderBy("day")  # one row for each day of the study
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum(F.col("remitted") + F.col("lost")).over(later))
    return at_risk.select("day", "at_risk", "remitted", "lost",
                          F.product(1 - F.col("remitted") / F.col("at_risk")).over(so_far).alias("still_depressed"))


def severity_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """How age, sex, mood and study day go with the total: least squares, with errors that respect repeated answers.

    Answers of one respondent resemble each other, so the errors come from sums over respondents. All figures
    are null if the terms depend on each other. Only sums of products reach the driver.
    """
    numbers = ["age", "happiness_score", "phq_day"]
    rows = prepared(spark, root, keep=[*numbers, "sex"])
    known = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in numbers]
    rows = rows.where(known[0] & known[1] & known[2] & (F.col("age") <= 120) & F.col("sex").isin("female", "male", "transgender"))
    is_sex = lambda name: (F.col("sex") == name).cast("double").alias(name)
    rows = write_and_reload(rows.select("user_id", F.col("phq9_total").alias("total"), F.lit(1.0).alias("intercept"),
                                        *[F.col(c).cast("double") for c in numbers], is_sex("male"), is_sex("transgender")),
                            run_path(spark, "risk-factors"))
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("male").alias("male"), F.sum("transgender").alias("transgender")).first()
    terms = ["intercept", *numbers, *[s for s in ("male", "transgender") if found[s]]]
    schema = "term string, estimate double, std_error double"
    if not found["n"]:
        return spark.createDataFrame([], schema)

    both = _products(rows, terms, [*terms, "total"])
    scale = np.sqrt(np.maximum(np.diag(both), 1e-300))  # terms of equal length show whether they depend on each other
    if np.linalg.eigvalsh(both[:, :-1] / scale / scale[:, None])[0] < 1e-10:
        return spark.createDataFrame([(t, None, None) for t in terms], schema)
    inverse = np.linalg.inv(both[:, :-1] / scale / scale[:, None]) / scale / scale[:, None]
    estimate = inverse @ both[:, -1]
    residual = F.col("total") - sum(float(b) * F.col(t) for t, b in zip(terms, estimate))
    by_user = rows.groupBy("user_id").agg(*[F.sum(residual * F.col(t)).alias(t) for t in terms])
    error = np.sqrt(np.diag(inverse @ _products(by_user, terms, terms) @ inverse))
    return spark.createDataFrame([(t, float(b), float(e)) for t, b, e in zip(terms, estimate, error)], schema)


def symptom_influence_network(spark: SparkSession, root: str) -> DataFrame:
    """How each symptom carries over to every symptom in a respondent's next submission.

    Each later item is regressed on all nine earlier ones. Values count by how far they lie from the
    respondent's own mean, so that lasting differences between people play no part: sums over respondents
    take these means out of the sums over all pairs. Effects are null if the earlier items depend on each other.
    """
    rows = current_submissions(spark, root, ["event_time"]).select("user_id", "event_time", F.array(*ITEMS).alias("later"))
    pairs = previous_by_key(rows, "user_id", ["event_time"], "later", "earlier").where("earlier is not null")
    earlier, later = [f"earlier_{c}" for c in ITEMS], [f"later_{c}" for c in ITEMS]
    pairs = write_and_reload(pairs.select("user_id", *[F.col(name)[i].alias(f"{name}_{c}") for name in ("earlier", "later")
                                                       for i, c in enumerate(ITEMS)]), run_path(spark, "submission-pairs"))
    by_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in earlier + later])
    whole = _products(pairs, earlier, earlier + later)
    within = whole - _products(by_user, earlier, earlier + later, "n")
    spread = np.diag(within)
    effects = np.full((len(ITEMS), len(ITEMS)), None, object)
    if (spread > 1e-10 * np.diag(whole)).all():
        scale = np.sqrt(spread)
        known = within[:, :len(ITEMS)] / scale / scale[:, None]
        if np.linalg.eigvalsh(known)[0] > 1e-10:
            effects = np.linalg.solve(known, within[:, len(ITEMS):] / scale[:, None]) / scale[:, None]
    return spark.createDataFrame([(a, b, None if e is None else float(e)) for a, row in zip(ITEMS, effects) for b, e in zip(ITEMS, row)],
                                 "from_item string, to_item string, effect double")
