"""Questionnaire reports against their DuckDB reference SQL, plus hand-checked rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, duck
from wellscope.operators import survey as sv
from wellscope.plans import survey_reports as rep
from wellscope.plans import survey_reports_sql as sql

CASES = [
    ("severity_distribution", sql.SEVERITY_DISTRIBUTION_SQL, ["depression_severity"]),
    ("score_histogram", sql.SCORE_HISTOGRAM_SQL, ["score"]),
    ("item_correlation_matrix", sql.ITEM_CORRELATION_SQL, ["item_a", "item_b"]),
    ("item_cooccurrence", sql.ITEM_COOCCURRENCE_SQL, ["item_a", "item_b"]),
    ("daily_trend", sql.DAILY_TREND_SQL, ["phq_day"]),
    ("user_trend_rolling", sql.USER_TREND_SQL, ["response_id"]),
    ("group_mean_by_sex", sql.GROUP_MEAN_BY_SEX_SQL, ["sex"]),
    ("happiness_total_pairs", sql.HAPPINESS_TOTAL_PAIRS_SQL, ["happiness_score", "phq9_total"]),
    ("survey_missing_flags", sql.SURVEY_MISSING_FLAGS_SQL, ["response_id"]),
    ("survey_missing_rate", sql.SURVEY_MISSING_RATE_SQL, []),
    ("impute_items_by_sex", sql.IMPUTE_ITEMS_BY_SEX_SQL, ["response_id"]),
    ("quarantine_invalid_responses", sql.QUARANTINE_SQL, ["response_id"]),
    ("prepare_survey_table", sql.PREPARED_SURVEY_SQL, ["response_id"]),
    ("survey_cluster_profile", sql.SURVEY_CLUSTER_PROFILE_SQL, ["cluster"]),
    ("period_mean_total", sql.PERIOD_MEAN_TOTAL_SQL, ["period_name"]),
    ("severity_by_study_week", sql.SEVERITY_BY_STUDY_WEEK_SQL, ["study_week", "depression_severity"]),
    ("user_severity_transitions", sql.USER_SEVERITY_TRANSITIONS_SQL,
     ["user_id", "from_severity", "to_severity"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, query, key):
    got = getattr(rep, name)(spark, root).toPandas()
    want = duck(root, query)
    assert_frames_match(got, want[list(got.columns)], key, tol=1e-8)


def test_odd_rows(spark, odd_root):
    got = rep.prepare_survey_table(spark, odd_root).toPandas()
    want = duck(odd_root, sql.PREPARED_SURVEY_SQL)
    assert_frames_match(got, want[list(got.columns)], ["response_id"], tol=1e-8)


def _rows(spark, rows):
    cols = ["response_id", "user_id", "sex"] + sv.ITEMS
    return spark.createDataFrame(rows, cols)


def test_missing_items_fill_and_scores(spark):
    # Four hand-worked submissions: one missing item each in rows 1-3.
    df = _rows(spark, [
        (0, 1, "M", 1.0, 0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 0.0, 1.0),
        (1, 2, "F", None, 1.0, 2.0, 1.0, 0.0, 1.0, 2.0, 1.0, 0.0),
        (2, 3, "M", 2.0, None, 3.0, 2.0, 1.0, 0.0, 1.0, 2.0, 1.0),
        (3, 4, "F", 3.0, 2.0, None, 3.0, 2.0, 1.0, 0.0, 1.0, 2.0),
    ])
    out = {r.response_id: r for r in sv.prepare_survey(df, scale=False).collect()}
    assert [out[i].missing_count for i in range(4)] == [0, 1, 1, 1]
    assert out[1].phq1 == 3.0 and out[2].phq2 == 0.0 and out[3].phq3 == 2.0
    assert [out[i].phq9_total for i in range(4)] == [5.0, 11.0, 12.0, 16.0]
    assert [out[i].depression_severity for i in range(4)] == ["mild", "moderate", "moderate", "severe"]
    assert [out[i].core_symptoms_score for i in range(4)] == [2.0, 4.0, 3.0, 7.0]
    assert [out[i].symptom_count for i in range(4)] == [5, 7, 7, 8]


def test_drop_rules_and_null_group(spark):
    df = _rows(spark, [
        (0, 1, "f", None, None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),   # 3 missing: sparse
        (1, 1, "f", 4.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),      # item above 3
        (2, 1, "f", -1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),     # below 0 is kept
        (3, 2, None, None, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0),    # null sex: fill 0
    ])
    checked = {r.response_id: r.invalid_reason for r in sv.clean_and_fill(df).collect()}
    assert checked == {0: "sparse", 1: "item_range", 2: None, 3: None}
    kept = {r.response_id: r for r in sv.prepare_survey(df, scale=False).collect()}
    assert set(kept) == {2, 3}
    assert kept[3].phq1 == 0.0 and kept[3].phq2 == 2.0


def test_severity_edges(spark):
    df = spark.createDataFrame([(4.5,), (5.0,), (9.99,), (10.0,), (15.0,)], ["phq9_total"])
    got = [r[0] for r in df.select(sv.severity_band("phq9_total")).collect()]
    assert got == ["normal", "mild", "mild", "moderate", "severe"]


def test_approx_quantiles_within_rank_tolerance(spark, root):
    exact = duck(root, sql.PREPARED_SURVEY_CTE + " SELECT sex, phq9_total FROM p WHERE sex IS NOT NULL")
    got = rep.approx_total_quantiles_by_sex(spark, root).toPandas().set_index("sex")
    for sex, g in exact.groupby("sex"):
        vals = np.sort(g.phq9_total.to_numpy())
        n = len(vals)
        assert got.loc[sex, "rows"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = got.loc[sex, col]
            ranks = np.nonzero(np.isclose(vals, v))[0] + 1
            # ranks are integers, so a small group needs up to one rank of slack beyond 1%
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def pd_isna(v):
    return v is None or v != v
