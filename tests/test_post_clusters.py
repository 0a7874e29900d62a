"""Post cluster reports against the prepared posts of the row-by-row Python statement."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.test_post_text import py_prepared
from wellscope.functions.lexicons import load_lexicons
from wellscope.plans import post_reports as rep


@pytest.fixture(scope="module", params=["root", "odd_root"])
def joined(request, spark):
    folder = request.getfixturevalue(request.param)
    prep = py_prepared(folder, load_lexicons(spark, folder))
    clusters = pd.read_parquet(f"{folder}/post_clusters.parquet").drop_duplicates("post_id")
    return folder, prep.merge(clusters[clusters.cluster.notna()], on="post_id"), clusters


def test_cluster_stats(spark, joined):
    folder, df, _ = joined
    got = rep.post_cluster_stats(spark, folder).toPandas().set_index("cluster")
    for c, g in df.groupby("cluster"):
        row = got.loc[int(c)]
        assert row.posts == len(g)
        assert row.length_mean == pytest.approx(round(g.text_length.mean(), 4), abs=1e-9)
        std = g.text_length.std(ddof=1)
        assert (pd.isna(row.length_std) and len(g) < 2) or row.length_std == pytest.approx(round(std, 4), abs=1e-9)
        assert row.label_mean == pytest.approx(round(g.class_label.dropna().mean(), 4), abs=1e-9)


def test_cluster_sizes_and_dashboard(spark, joined):
    folder, df, clusters = joined
    sizes = rep.post_cluster_sizes(spark, folder).toPandas()
    want = clusters[clusters.cluster.notna()].cluster.value_counts()
    assert dict(zip(sizes.cluster, sizes.posts)) == {int(k): int(v) for k, v in want.items()}
    assert np.isclose(sizes.share.sum(), 1.0)
    dash = rep.post_cluster_dashboard(spark, folder).toPandas().set_index("cluster")
    assert list(dash.index) == [0, 1, 2]
    for c in range(3):
        g = df[df.cluster == c]
        rate = g.class_label.dropna().mean() if len(g.class_label.dropna()) else 0.0
        assert dash.loc[c, "label_rate"] == pytest.approx(rate)
        r = rate / (1 + rate) if rate > 1 else rate
        length = g.text_length.mean() if len(g) else 0.0
        tier = ("high_acute" if length < 80 else "high") if r > 0.5 else "medium" if r > 0.3 else "low"
        assert dash.loc[c, "risk_tier"] == tier


def indices(points: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """The three indices from all distances between rows."""
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    names, widths = np.unique(label), []
    for i, own in enumerate(label):
        inner = apart[i, label == own].sum() / max((label == own).sum() - 1, 1)
        outer = min(apart[i, label == other].mean() for other in names if other != own)
        widths.append((outer - inner) / max(inner, outer) if (label == own).sum() > 1 and max(inner, outer) > 0 else 0.0)
    centres = np.array([points[label == c].mean(axis=0) for c in names])
    sizes = np.array([(label == c).sum() for c in names])
    inside = sum(((points[label == c] - m) ** 2).sum() for c, m in zip(names, centres))
    between = (sizes * ((centres - points.mean(axis=0)) ** 2).sum(axis=1)).sum()
    spread = [np.linalg.norm(points[label == c] - m, axis=1).mean() for c, m in zip(names, centres)]
    worst = [max((spread[i] + spread[j]) / np.linalg.norm(centres[i] - centres[j]) for j in range(len(names)) if j != i)
             for i in range(len(names))]
    return np.mean(widths), between / (len(names) - 1) / (inside / (len(points) - len(names))), np.mean(worst)


def test_cluster_quality(spark, joined):
    folder, df, _ = joined
    got = rep.post_cluster_quality(spark, folder).first()
    points = df[["text_length", "suicide_keyword_count", "sentiment_score", "emotion_intensity"]].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert (got.rows, got.clusters) == (len(df), df.cluster.nunique())
    assert [got.silhouette, got.calinski_harabasz, got.davies_bouldin] == pytest.approx(indices(points, df.cluster.to_numpy()), rel=1e-6)
