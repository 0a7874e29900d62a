"""Follow-up and classifier reports against their reference SQL, also on tables with nulls and repeated rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import assert_frames_match, duck
from wellscope.plans import follow_up, follow_up_sql, model_reports, model_reports_sql, survey_statistics, survey_statistics_sql

CASES = [
    (follow_up.build_respondent_table, follow_up_sql.RESPONDENT_TABLE_SQL, ["user_id"]),
    (follow_up.study_retention_by_week, follow_up_sql.STUDY_RETENTION_SQL, ["cohort_week", "week_no"]),
    (follow_up.symptom_combinations, follow_up_sql.SYMPTOM_COMBINATIONS_SQL, ["symptoms"]),
    (model_reports.classifier_drift_by_week, model_reports_sql.CLASSIFIER_DRIFT_SQL, ["model", "week_start"]),
    (model_reports.find_label_errors, model_reports_sql.LABEL_ERRORS_SQL, ["post_id", "label"]),
    (survey_statistics.questionnaire_reliability, survey_statistics_sql.RELIABILITY_SQL, ["item"]),
    (survey_statistics.remission_curve, survey_statistics_sql.REMISSION_CURVE_SQL, ["day"]),
    (model_reports.classifier_threshold_curve, model_reports_sql.THRESHOLD_CURVE_SQL, ["model", "threshold"]),
]


@pytest.mark.parametrize("folder", ["root", "odd_root"])
@pytest.mark.parametrize("report, query, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, report, query, key):
    path = request.getfixturevalue(folder)
    got, want = report(spark, path).toPandas(), duck(path, query)
    assert_frames_match(got, want[list(got.columns)], key, tol=1e-7)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_risk_factors(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = survey_statistics.severity_risk_factors(spark, path).toPandas().set_index("term")
    rows = duck(path, survey_statistics_sql.RISK_FACTOR_ROWS_SQL).astype(float)
    x = rows[list(got.index)].to_numpy()
    want, *_ = np.linalg.lstsq(x, rows.total.to_numpy())
    inverse = np.linalg.inv(x.T @ x)
    sums = (x * (rows.total.to_numpy() - x @ want)[:, None])
    by_user = np.array([sums[group].sum(0) for group in rows.groupby("user_id").indices.values()])
    assert len(got) >= 5 and got.estimate.to_numpy() == pytest.approx(want, rel=1e-6)
    assert got.std_error.to_numpy() == pytest.approx(np.sqrt(np.diag(inverse @ by_user.T @ by_user @ inverse)), rel=1e-6)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_symptom_network(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = survey_statistics.symptom_influence_network(spark, path).toPandas()
    rows = duck(path, survey_statistics_sql.ORDERED_SUBMISSIONS_SQL).astype(float)
    items = list(rows.columns[1:])
    earlier = rows.groupby("user_id")[items].shift()
    known = earlier[items[0]].notna()
    centred = [part[known] - part[known].groupby(rows.user_id[known]).transform("mean") for part in (earlier, rows[items])]
    want, *_ = np.linalg.lstsq(*(part.to_numpy() for part in centred))
    assert got.pivot(index="from_item", columns="to_item", values="effect").loc[items, items].to_numpy() == pytest.approx(want, abs=1e-8)


def test_symptom_network_without_variation(spark, tmp_path):
    import datetime as dt
    items = [f"phq{i}" for i in range(1, 10)]
    # Made-up submissions in which every item has the same value.
    rows = [(i, i % 3, *[float(i % 2)] * 9, "male", *[dt.datetime(2026, 1, 1) + dt.timedelta(days=i)] * 2) for i in range(12)]
    schema = "response_id long, user_id long, " + ", ".join(f"{c} double" for c in items) + ", sex string, event_time timestamp_ntz, received_at timestamp_ntz"
    for name, part in (("equal", rows), ("empty", [])):
        spark.createDataFrame(part, schema).write.parquet(str(tmp_path / name / "survey_responses.parquet"))
        got = survey_statistics.symptom_influence_network(spark, str(tmp_path / name)).toPandas()
        assert len(got) == 81 and got.effect.isna().all()


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_forecast(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    got = follow_up.forecast_next_total(spark, path, str(tmp_path)).toPandas()
    assert_frames_match(got.drop(columns="predicted"), duck(path, follow_up_sql.FORECAST_ROWS_SQL), ["response_id"])
    error = lambda c: (got[c] - got.actual).abs().mean()
    assert error("predicted") < 0.85 * error("last_total") and not got.predicted.isna().any()
    errors = spark.read.parquet(str(tmp_path / "errors")).toPandas().set_index("method")
    assert errors.mae["forecast"] == pytest.approx(error("predicted")) and errors.mae["last_total"] == pytest.approx(error("last_total"))


def test_forecast_does_not_see_its_answers(spark, tmp_path):
    """Changing the totals that are forecast changes no forecast."""
    import datetime as dt
    items = [f"phq{i}" for i in range(1, 10)]
    start = dt.datetime(2026, 1, 1)

    def table(last: float):
        # Made-up submissions: four respondents with up to four rows each; one has a single row.
        rows = [(10 * u + i, u, *[last if i == u else float((u + i) % 3)] * 9, "female" if u % 2 else None, start + dt.timedelta(days=i), start + dt.timedelta(days=i))
                for u in range(4) for i in range(u + 1)]
        return spark.createDataFrame(rows, "response_id long, user_id long, " + ", ".join(f"{c} double" for c in items)
                                     + ", sex string, event_time timestamp_ntz, received_at timestamp_ntz")

    found = []
    for last in (0.0, 3.0):
        path = str(tmp_path / str(last))
        table(last).write.parquet(f"{path}/survey_responses.parquet")
        found.append(sorted((r.user_id, r.predicted) for r in follow_up.forecast_next_total(spark, path).collect()))
    assert found[0] == found[1] and [u for u, _ in found[0]] == [1, 2, 3]
