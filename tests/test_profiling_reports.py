"""Data-quality reports against reference SQL or direct pandas computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import assert_frames_match, duck
from wellscope.plans import profiling_reports as prof
from wellscope.plans import profiling_reports_sql as sql

CASES = [
    ("records_per_user", sql.RECORDS_PER_USER_SQL, []),
    ("user_score_stability", sql.USER_SCORE_STABILITY_SQL, ["user_id"]),
    ("column_domain", sql.COLUMN_DOMAIN_SQL, []),
    ("first_record_profile", sql.FIRST_RECORD_PROFILE_SQL, ["user_id"]),
    ("variation_summary", sql.VARIATION_SUMMARY_SQL, []),
    ("category_value_counts", sql.CATEGORY_VALUE_COUNTS_SQL, ["source", "value"]),
    ("late_arrival_report", sql.LATE_ARRIVAL_SQL, ["received_date"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, name, query, key):
    folder = request.getfixturevalue(scale)
    got = getattr(prof, name)(spark, folder).toPandas()
    want = duck(folder, query)
    assert_frames_match(got, want[list(got.columns)], key, tol=1e-9)


def _raw(folder, name="survey_responses"):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_null_counts(spark, odd_root):
    raw = _raw(odd_root)
    got = prof.null_counts(spark, odd_root).toPandas().set_index("column_name")["nulls"]
    for col in raw.columns:
        assert got[col] == int(raw[col].isna().sum()), col


def test_describe_numeric(spark, root):
    raw = _raw(root).drop_duplicates("response_id")
    got = prof.describe_numeric(spark, root).toPandas().set_index("column_name")
    for col in ["phq1", "age", "q10", "phq_day"]:
        v = raw[col].dropna().to_numpy()
        row = got.loc[col]
        assert row["count"] == len(v)
        assert np.isclose(row["mean"], v.mean())
        assert np.isclose(row["std"], v.std(ddof=1))
        assert np.isclose(row["p25"], np.quantile(v, 0.25))
        assert np.isclose(row["p75"], np.quantile(v, 0.75))
        assert row["min"] == v.min() and row["max"] == v.max()


def test_table_profile(spark, root):
    got = prof.table_profile(spark, root).toPandas()
    survey = got[got.table_name == "survey_responses"].sort_values("position")
    assert survey.column_name.tolist()[:3] == ["response_id", "user_id", "phq1"]
    assert dict(zip(survey.column_name, survey.data_type))["event_time"] == "timestamp_ntz"
    assert survey.rows.iloc[0] == len(_raw(root))


def test_feature_audit(spark, root):
    got = prof.feature_audit(spark, root).toPandas().set_index("column_name")
    assert bool(got.loc["text", "present"]) and not bool(got.loc["clean_text", "present"])
    assert got.loc["text", "nulls"] == int(_raw(root, "posts")["text"].isna().sum())
    assert pd.isna(got.loc["class_label", "nulls"])


def test_approx_distinct_users_daily(spark, root):
    raw = _raw(root)
    exact = raw.groupby(raw.event_time.dt.date).user_id.nunique()
    got = prof.approx_distinct_users_daily(spark, root).toPandas().set_index("event_date")["users_approx"]
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)
