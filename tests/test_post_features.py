"""Post feature layouts and clusters against direct computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from wellscope.functions import text as tx
from wellscope.operators.text import STAT_FEATURES
from wellscope.plans import  post_reports


def grams(text: str) -> list[str]:
    words = regex.findall(r"\w{2,}", text.lower())
    return words + [a + " " + b for a, b in zip(words, words[1:])]


def test_value_counts(spark):
    df = spark.createDataFrame([(["b", "a", "b", "ab", "b"],), ([],), (None,), (["x"],)], "v array<string>")
    got = [r.c for r in df.select(tx.value_counts(F.col("v")).alias("c")).collect()]
    assert [tuple(x) for x in got[0]] == [("a", 1), ("ab", 1), ("b", 3)]
    assert got[1] == [] and got[2] is None and [tuple(x) for x in got[3]] == [("x", 1)]


def test_assembled_features(spark, small_root):
    posts = post_reports.prepared_posts(spark, small_root).toPandas()
    counts = {p.post_id: Counter(grams(p.clean_text)) for p in posts.itertuples()}
    total, having = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        having.update(c.keys())
    terms = sorted(total, key=lambda t: (-total[t], t))[:5000]
    labelled = posts[posts.class_label.notna()]
    stats = labelled[STAT_FEATURES].to_numpy(float)
    spread = stats.std(axis=0)
    scaled = np.where(spread > 0, (stats - stats.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    want = {}
    for post_id, row in zip(labelled.post_id, scaled):
        want |= {(post_id, i): v for i, v in enumerate(row) if v != 0}
        raw = {i: counts[post_id][t] * (math.log((1 + len(posts)) / (1 + having[t])) + 1)
               for i, t in enumerate(terms) if t in counts[post_id]}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want |= {(post_id, 6 + i): v / norm for i, v in raw.items()}
    got = {(r.post_id, r.position): r.value for r in post_reports.assemble_post_features(spark, small_root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in want.items())
