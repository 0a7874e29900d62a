"""Exact nearest neighbours against brute force, and SMOTE's construction rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellscope.operators.neighbors import exact_knn
from wellscope.operators.sampling import smote


def _points(spark, n=300, seed=5):
    # made-up points: integer-ish lengths, many exact duplicates, a few far outliers
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 40, n).astype(float), rng.integers(0, 3, n).astype(float),
                         rng.choice([0.0, 0.1, 0.25], n)])
    x[:40] = x[0]
    x[-3:] += 500.0
    rows = [(i, *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double"), x


@pytest.mark.parametrize("block", [25, 2000])
def test_exact_knn_matches_brute_force(spark, block):
    df, x = _points(spark)
    got = {r.id: (list(r.neighbours), list(r.distances))
           for r in exact_knn(df, "id", ["a", "b", "c"], 5, rows_per_block=block).collect()}
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(len(x)):
        kth = np.sort(d[i])[4]
        ids, dist = got[i]
        assert len(ids) == 5 and i not in ids
        assert np.allclose(sorted(dist), np.sort(d[i])[:5])
        assert all(d[i, j] <= kth + 1e-12 for j in ids)


def test_sparse_values_count_towards_distances(spark):
    # made-up term weights beside two plain features; one row in ten has none
    rng = np.random.default_rng(3)
    x, terms = rng.normal(size=(400, 2)).round(1), np.where(rng.random((400, 30)) < 0.15, rng.random((400, 30)), 0.0)
    terms[::10], x[:30], terms[:30] = 0, x[0], terms[0]
    held = [{int(i): float(row[i]) for i in np.flatnonzero(row)} for row in terms]
    rows = [(i, *map(float, a), m or None) for i, (a, m) in enumerate(zip(x, held))]
    df = spark.createDataFrame(rows, "id long, a double, b double, terms map<int,double>")
    got = exact_knn(df, "id", ["a", "b"], 5, rows_per_block=20, sparse="terms", wanted=F.col("id") % 3 == 0).collect()
    assert sorted(r.id for r in got) == list(range(0, 400, 3))
    whole = np.hstack([x, terms])
    for r in got:
        d = np.sqrt(((whole - whole[r.id]) ** 2).sum(1))
        d[r.id] = np.inf
        assert np.allclose(r.distances, np.sort(d)[:5]) and np.allclose(d[r.neighbours], r.distances)


def test_smote_balances_with_points_on_segments(spark):
    df, x = _points(spark, n=200)
    labelled = df.withColumn("label", (df.id % 4 == 0).cast("int"))
    out = smote(labelled, "id", "label", ["a", "b", "c"], k=5, seed=42, rows_per_block=30).toPandas()
    n1 = int((np.arange(200) % 4 == 0).sum())
    assert (out.label == 1).sum() == (out.label == 0).sum() == 200 - n1
    assert (~out.synthetic).sum() == 200
    minority = x[np.arange(200) % 4 == 0]
    for r in out[out.synthetic].itertuples():
        p = np.array([r.a, r.b, r.c])
        seed_pt = x[r.id]
        # the synthetic point lies on a segment from its seed to another minority point
        on = [np.allclose(np.cross(p - seed_pt, y - seed_pt), 0) if y.shape[0] == 3 else False
              for y in minority]
        assert any(on)
