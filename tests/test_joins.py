"""Size-checked attachment of small aggregates: broadcast and fallback give the same rows."""

from __future__ import annotations

from wellscope.operators.joins import attach_small


def test_broadcast_and_fallback_agree(spark):
    # made-up rows: one hot key and a few rare ones
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 5}") for i in range(60)], "id long, key string")
    small = spark.createDataFrame([("hot", 1.0), ("k0", 2.0), ("k1", 3.0), ("k2", 4.0), ("k4", 5.0)],
                                  "key string, v double")
    a = attach_small(big, small, ["key"]).orderBy("id").collect()
    b = attach_small(big, small, ["key"], max_rows=2).orderBy("id").collect()
    assert a == b and len(a) == 60
    plan = attach_small(big, small, ["key"])._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
