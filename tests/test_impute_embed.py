"""Chained-regression imputation and text embeddings."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from wellscope.operators.embeddings import embed_text
from wellscope.operators.impute import iterative_impute


def test_impute_recovers_linear_relation(spark):
    # made-up rows: y = 2x + 1 exactly, with some y and x values missing
    rows = [(i, float(i % 17), 2.0 * (i % 17) + 1.0) for i in range(200)]
    rows = [(i, None if i % 23 == 0 else x, None if i % 7 == 0 else y) for i, x, y in rows]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    out = {r.id: r for r in iterative_impute(df, ["x", "y"], "id", rounds=5, ridge=1e-9).collect()}
    for i, x, y in rows:
        if y is None and x is not None:
            assert abs(out[i].y - (2 * x + 1)) < 1e-6
        if x is not None:
            assert out[i].x == x
    assert all(r.x is not None and r.y is not None for r in out.values())


def test_rounds_follow_each_other_without_storing_rows(spark):
    # made-up table: four related columns, a third of the cells missing, one column never observed
    rng = np.random.default_rng(3)
    table = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    table[rng.random(table.shape) < 0.3] = np.nan
    table[:, 4] = np.nan
    names = list("abcde")
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(table)], ["id", *names]).repartition(3)
    missing = np.isnan(table)
    want = np.where(missing, np.append(np.nanmean(table[:, :4], axis=0), 0), table)
    for _ in range(4):
        last = want.copy()
        for j in range(4):
            x, seen = np.delete(last, j, axis=1), ~missing[:, j]
            x = np.hstack([np.ones((300, 1)), x])
            coef = np.linalg.solve(x[seen].T @ x[seen] + np.diag([0, 0.1, 0.1, 0.1, 0.1]), x[seen].T @ table[seen, j])
            want[:, j] = np.where(seen, table[:, j], x @ coef)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    stored = set(folder.glob("rdd-*"))
    got = iterative_impute(df, names, "id", rounds=4, ridge=0.1).toPandas().sort_values("id")
    assert np.allclose(got[names], want)
    assert set(folder.glob("rdd-*")) == stored


def test_embeddings_zero_and_encoder(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "abcd")], "id long, t string")
    zeros = embed_text(df, "t", dim=8).collect()
    assert all(len(r.embedding) == 8 and not any(r.embedding) for r in zeros)

    def make_encoder():
        def encode(texts):
            return np.array([[len(t), t.count("a")] for t in texts], dtype=np.float32)
        return encode
    got = {r.id: list(r.embedding) for r in embed_text(df, "t", make_encoder, dim=2).collect()}
    assert got == {1: [2.0, 1.0], 2: [0.0, 0.0], 3: [4.0, 1.0]}
