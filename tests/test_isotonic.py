"""Corrected probabilities against the direct definition of isotonic regression."""

from __future__ import annotations

import numpy as np
import pytest

from wellscope.operators.isotonic import isotonic_shares
from wellscope.plans import model_reports


def directly(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The largest, over all starts up to a place, of the smallest mean from there to any end from the place on."""
    hits, rows = np.concatenate([[0], np.cumsum(positive)]), np.concatenate([[0], np.cumsum(total)])
    best = np.full(len(total), -np.inf)
    for start in range(len(total)):
        means = (hits[start + 1:] - hits[start]) / (rows[start + 1:] - rows[start])
        best[start:] = np.maximum(best[start:], np.minimum.accumulate(means[::-1])[::-1])
    return best


def test_made_up_counts(spark):
    rng = np.random.default_rng(4)
    rows = []
    for name, size in (("a", 700), ("b", 40), ("c", 1)):
        total = rng.integers(1, 5, size)
        rows += [(name, i / 1000, int(rng.binomial(t, i / size)), int(t)) for i, t in enumerate(total)]
    table = spark.createDataFrame(rows, "name string, score double, hits long, n long").repartition(5)
    got = isotonic_shares(table, "name", "score", "hits", "n", "share").toPandas().sort_values(["name", "score"])
    for _, part in got.groupby("name"):
        assert part.share.to_numpy() == pytest.approx(directly(part.hits.to_numpy(), part.n.to_numpy()))
    assert isotonic_shares(table.limit(0), "name", "score", "hits", "n", "share").count() == 0


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_calibrated_scores(spark, request, folder):
    got = model_reports.calibrate_post_scores(spark, request.getfixturevalue(folder)).toPandas()
    assert len(got) and not got.duplicated(["model", "prob"]).any()
    for _, part in got.sort_values("prob").groupby("model"):
        want = directly((part.observed * part.scores).to_numpy(), part.scores.to_numpy())
        assert part.calibrated.to_numpy() == pytest.approx(want) and part.calibrated.is_monotonic_increasing
