"""Physical-plan checks: native jobs stay in the JVM and scans read only the columns they use."""

from __future__ import annotations

import pytest

from wellscope.plans import model_reports, post_reports, profiling_reports, survey_reports

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

NATIVE = [
    ("severity_distribution", survey_reports.severity_distribution),
    ("item_correlation_matrix", survey_reports.item_correlation_matrix),
    ("daily_trend", survey_reports.daily_trend),
    ("first_record_profile", profiling_reports.first_record_profile),
    ("late_arrival_report", profiling_reports.late_arrival_report),
    ("cv_regression_summary", model_reports.cv_regression_summary),
    ("importance_by_category", model_reports.importance_by_category),
    ("clean_post_text", post_reports.clean_post_text),
    ("tokenize_posts", post_reports.tokenize_posts),
    ("lexicon_ratio_features", post_reports.lexicon_ratio_features),
    ("tfidf_vocabulary", post_reports.tfidf_vocabulary),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", NATIVE, ids=[n for n, _ in NATIVE])
def test_no_python_in_native_jobs(spark, small_root, name, fn):
    plan = _plan(fn(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_survey_scan_prunes_columns(spark, small_root):
    plan = _plan(profiling_reports.late_arrival_report(spark, small_root))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema:")[1] if "ReadSchema:" in scan else scan
    assert "phq1" not in read and "q47" not in read
