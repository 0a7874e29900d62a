"""Streaming and merge jobs: final state, restart without loss or repeats, idempotent merges."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, duck
from wellscope.plans import stream_jobs_sql as sql
from wellscope.sources.tables import read_table
from wellscope.streaming import upsert as up


def _staged(spark, root, parts: int):
    """Write the stored submissions as ``parts`` files in arrival order (one per slice)."""
    table = read_table(spark, root, "survey_responses")
    raw = table.toPandas().sort_values("received_at")
    folder = tempfile.mkdtemp(prefix="wellscope-arrivals-")
    size = -(-len(raw) // parts)
    for i in range(parts):
        part = raw.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(part, schema=table.schema).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part{i:02d}"))
    return folder


def _stream(spark, folder, schema):
    # one arrival file per micro-batch
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)


def test_merge_is_idempotent_and_order_free(spark, small_root):
    raw = read_table(spark, small_root, "survey_responses").select(
        "response_id", "user_id", "event_time", "received_at")
    t1, t2 = tempfile.mkdtemp(prefix="wellscope-m1-"), tempfile.mkdtemp(prefix="wellscope-m2-")
    odd = F.pmod(F.col("response_id"), F.lit(3))
    for b in range(3):
        up.merge(spark, t1, raw.filter(odd == b), f"b{b}")
    assert not up.merge(spark, t1, raw.filter(odd == 0), "b0")
    for b in (2, 0, 1):
        up.merge(spark, t2, raw.filter(odd == b), f"b{b}")
    a = up.current(spark, t1).toPandas().sort_values(["user_id", "event_time"]).reset_index(drop=True)
    c = up.current(spark, t2).toPandas().sort_values(["user_id", "event_time"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, c)
    want = duck(small_root, sql.UPSERT_SURVEY_SQL)
    assert_frames_match(a, want[list(a.columns)], ["user_id", "event_time"])


def test_interrupted_merge_is_finished_first(spark, small_root, monkeypatch):
    raw = read_table(spark, small_root, "survey_responses").select(
        "response_id", "user_id", "event_time", "received_at")
    half = F.pmod(F.col("response_id"), F.lit(2))
    target = tempfile.mkdtemp(prefix="wellscope-stopped-")

    def stop(*_):
        raise RuntimeError("stopped after staging")

    with monkeypatch.context() as patched:
        patched.setattr(up, "_publish", stop)
        with pytest.raises(RuntimeError):
            up.merge(spark, target, raw.filter(half == 0), "a")
    up.merge(spark, target, raw.filter(half == 1), "b")
    assert not up.merge(spark, target, raw.filter(half == 0), "a")
    got = up.current(spark, target).toPandas()
    assert_frames_match(got, duck(small_root, sql.UPSERT_SURVEY_SQL)[list(got.columns)], ["user_id", "event_time"])
