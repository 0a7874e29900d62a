"""Model-output reports against their DuckDB reference SQL, plus hand-made cases."""

from __future__ import annotations

import pytest

from tests.conftest import assert_frames_match, duck
from wellscope.operators import metrics as mt
from wellscope.plans import model_reports as rep
from wellscope.plans import model_reports_sql as sql

CASES = [
    ("holdout_classification_metrics", sql.HOLDOUT_CLASSIFICATION_SQL, ["model"]),
    ("confusion_matrix_by_model", sql.CONFUSION_MATRIX_SQL, ["model", "label", "prediction"]),
    ("cv_classification_folds", sql.CV_CLASSIFICATION_FOLDS_SQL, ["model", "fold"]),
    ("cv_classification_summary", sql.CV_CLASSIFICATION_SUMMARY_SQL, ["model"]),
    ("best_classifier", sql.BEST_CLASSIFIER_SQL, []),
    ("holdout_regression_metrics", sql.HOLDOUT_REGRESSION_SQL, ["model"]),
    ("cv_regression_folds", sql.CV_REGRESSION_FOLDS_SQL, ["model", "fold"]),
    ("cv_regression_summary", sql.CV_REGRESSION_SUMMARY_SQL, ["model"]),
    ("regression_residuals", sql.REGRESSION_RESIDUALS_SQL, ["pred_id"]),
    ("residual_stats", sql.RESIDUAL_STATS_SQL, ["model"]),
    ("residual_histogram", sql.RESIDUAL_HISTOGRAM_SQL, ["model", "bin"]),
    ("best_regressor", sql.BEST_REGRESSOR_SQL, []),
    ("feature_importance_ranking", sql.FEATURE_IMPORTANCE_RANKING_SQL, ["model", "feature"]),
    ("top_features_display", sql.TOP_FEATURES_DISPLAY_SQL, ["model", "rank"]),
    ("importance_by_category", sql.IMPORTANCE_BY_CATEGORY_SQL, ["model", "category"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, name, query, key):
    folder = request.getfixturevalue(scale)
    got = getattr(rep, name)(spark, folder).toPandas()
    want = duck(folder, query)
    assert_frames_match(got, want[list(got.columns)], key, tol=1e-9)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame(
        [("m", 1, 0.9), ("m", 1, 0.5), ("m", 0, 0.5), ("m", 0, 0.1), ("n", 1, 0.3)],
        "model string, label int, score double")
    got = {r.model: r.auc for r in mt.roc_auc(df, ["model"]).collect()}
    assert got["m"] == pytest.approx((2 + 1.5) / 4)
    assert got["n"] is None


def test_histogram_constant_residuals(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0)], "model string, residual double")
    rows = mt.residual_histogram(df).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0].rows == 2 and sum(r.rows for r in rows) == 2
