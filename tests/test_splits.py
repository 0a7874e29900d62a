"""Exact sizes, reproducibility and partition independence of samples, splits and folds."""

from __future__ import annotations

import math

import pytest

from wellscope.operators import sampling as sm
from wellscope.plans import splits


def _frame(spark, n=1000, hot=400):
    # made-up rows: one hot group holding 40% of rows, labels 30/70
    rows = [(i, 0 if i < hot else i % 97, 1 if i % 10 < 3 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "id long, grp long, label int")


def test_split_exact_and_partition_independent(spark):
    df = _frame(spark)
    a = sm.train_test_split(df, "id", 0.2, 42).toPandas().set_index("id").split
    b = sm.train_test_split(df.repartition(7), "id", 0.2, 42).toPandas().set_index("id").split
    assert (a == "test").sum() == math.ceil(0.2 * 1000)
    assert a.sort_index().equals(b.sort_index())
    c = sm.train_test_split(df, "id", 0.2, 7).toPandas().set_index("id").split
    assert not a.sort_index().equals(c.sort_index())


def test_stratified_split_and_folds(spark):
    df = _frame(spark, n=1003)
    s = sm.stratified_split(df, "id", "label", 0.2, 42).toPandas()
    assert (s.split == "test").sum() == math.ceil(0.2 * 1003)
    for lab, g in s.groupby("label"):
        assert abs((g.split == "test").sum() - 0.2 * len(g)) <= 1
    f = sm.kfold(df, "id", 5, 42, label="label").toPandas()
    for lab, g in f.groupby("label"):
        sizes = g.fold.value_counts()
        assert set(sizes.index) == set(range(5)) and sizes.max() - sizes.min() <= 1


def test_grouped_split_keeps_groups(spark):
    df = _frame(spark)
    s = sm.grouped_split(df, "grp", 0.2, 42).toPandas()
    assert (s.groupby("grp").split.nunique() == 1).all()
    users = s.drop_duplicates("grp")
    assert (users.split == "test").sum() == math.ceil(0.2 * users.shape[0])


def test_sample_exact(spark):
    df = _frame(spark)
    got = sm.sample_exact(df, 150, "id", 42).toPandas()
    assert len(got) == 150 and got.id.is_unique
    assert len(sm.sample_exact(df, 5000, "id", 42).toPandas()) == 1000


def test_bootstrap_minority(spark):
    df = _frame(spark)
    out = sm.bootstrap_minority(df, "id", "label", 42).toPandas()
    n0 = int((df.toPandas().label == 0).sum())
    assert out[out.label == 0].copies.sum() == n0 and (out[out.label == 0].copies == 1).all()
    assert out[out.label == 1].copies.sum() == n0
    assert out.id.is_unique


def test_class_weights(spark):
    w = sm.class_weights(_frame(spark), "label").toPandas().set_index("label")
    assert w.loc[0, "weight"] == 1000 / (2 * 700) and w.loc[1, "weight"] == 1000 / (2 * 300)
    assert (w.pos_weight == 700 / 300).all()


def test_registered_split_jobs(spark, root):
    s = splits.stratified_split_posts(spark, root).toPandas()
    assert (s.split == "test").sum() == math.ceil(0.2 * len(s))
    g = splits.grouped_split_survey(spark, root).toPandas()
    assert (g.groupby("user_id").split.nunique() == 1).all()
    m = splits.mean_baseline_predictions(spark, root).toPandas()
    t = splits.train_test_split_survey(spark, root).toPandas()
    assert len(m) == (t.split == "test").sum() and m.predicted.nunique() == 1
    e = splits.encode_survey_features(spark, root).toPandas().set_index("response_id").sort_index()
    raw = spark.read.parquet(f"{root}/survey_responses.parquet").dropDuplicates(["response_id"]).toPandas()
    raw = raw.set_index("response_id").loc[e.index]
    sex = raw.sex.map({"female": 0, "male": 1, "transgender": 2})
    period = raw.period_name.map({"morning": 0, "midday": 1, "evening": 2})
    want = {"age": raw.age, "age_squared": raw.age ** 2, "sex_encoded": sex, "happiness_score": raw.happiness_score,
            "happiness_squared": raw.happiness_score ** 2, "phq_day": raw.phq_day, "day_squared": raw.phq_day ** 2,
            "period_encoded": period, "age_happiness": raw.age * raw.happiness_score,
            "sex_happiness": sex * raw.happiness_score}
    assert list(e.columns) == list(want)
    for name, values in want.items():
        assert e[name].tolist() == pytest.approx(values.astype(float).fillna(0).tolist()), name
