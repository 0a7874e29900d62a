"""Exact k-nearest neighbours among the rows of a table, without all-pairs work.

1. Rows are range-partitioned on all features and then the id, into blocks of
   at most about ``rows_per_block`` rows; the id in the sort key splits even a
   block of identical points, so no block is unbounded.
2. Inside each block every row finds its k nearest block mates by brute force
   (NumPy, a block at a time) and so an upper bound ``r`` on its k-th distance.
3. A row is sent to another block only if that block's bounding box is
   strictly closer than ``r``; routed rows are compared with the block's rows
   in a co-grouped pandas function. Points at distance exactly ``r`` are ties
   and cannot improve the answer, so rows whose k nearest are duplicates are
   never routed at all. Boxes are looked up through boxes around runs of
   neighbouring blocks, and a block that many rows ask for is copied to
   several tasks, which share them.
4. Per row, the local and routed candidates are merged to the final k
   (nearest first, ties by id).

Rows may also have sparse values, such as term weights. They count towards
distances, through an index from each position to the block's rows that hold
it, while boxes cover the plain features alone and so stay a lower bound.

Only the block boxes (two numbers per feature per block) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.session import ensure_checkpoint_dir

CAND = T.StructType([T.StructField("qid", T.LongType()), T.StructField("cid", T.LongType()),
                     T.StructField("d", T.DoubleType())])
BOXES_PER_RUN = 64
BLOCKS_OF_QUERIES = 16
SPARSE = ["_places", "_values"]


def _squares(q: np.ndarray, p: np.ndarray, chunk: int = 256) -> np.ndarray:
    """Exact squared Euclidean distances, computed in query chunks to bound memory."""
    out = np.empty((len(q), len(p)))
    for s in range(0, len(q), chunk):
        diff = q[s:s + chunk, None, :] - p[None, :, :]
        out[s:s + chunk] = (diff * diff).sum(-1)
    return out


def _sparse_squares(queries: pd.DataFrame, points: pd.DataFrame) -> np.ndarray:
    """Squared distances of sparse rows, from the products of the positions that they share."""
    square = lambda rows: np.array([np.dot(v, v) for v in rows["_values"]], float)
    out = square(queries)[:, None] + square(points)[None, :]
    place = np.concatenate([*points["_places"], np.empty(0, int)]).astype(int)
    order = np.argsort(place, kind="stable")
    holder = np.repeat(np.arange(len(points)), [len(v) for v in points["_places"]])[order]
    value, place = np.concatenate([*points["_values"], np.empty(0)])[order], place[order]
    for i, (wanted, weight) in enumerate(zip(queries["_places"], queries["_values"])):
        start, end = np.searchsorted(place, wanted, "left"), np.searchsorted(place, wanted, "right")
        held = end - start
        found = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
        out[i] -= 2 * np.bincount(holder[found], value[found] * np.repeat(weight, held), len(points))
    return np.where(out < 1e-14, 0.0, out)  # what rounding leaves between equal rows


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, id_col: str, feats: list[str], k: int,
             chunk: int = 1000) -> pd.DataFrame:
    """The k nearest ``points`` of each query."""
    rows, p, ids = [], points[feats].to_numpy(dtype=float), points[id_col].to_numpy()
    for s in range(0, len(queries) if len(points) else 0, chunk):
        some = queries.iloc[s:s + chunk]
        square = _squares(some[feats].to_numpy(dtype=float), p)
        if SPARSE[0] in points:
            square += _sparse_squares(some, points)
        rows += _topk(some[id_col].to_numpy(), ids, np.sqrt(square), k)
    return pd.DataFrame(rows, columns=["qid", "cid", "d"])


def _topk(qids, cids, dist, k, chunk: int = 512):
    """Rows (qid, cid, d) of the k smallest distances per query, excluding the query
    itself; ties are broken by candidate id."""
    qids, cids = np.asarray(qids), np.asarray(cids)
    dist = np.where(cids[None, :] == qids[:, None], np.inf, dist)
    m = min(k, len(cids))
    q_out, c_out, d_out = [], [], []
    for s in range(0, len(qids), chunk):
        d = dist[s:s + chunk]
        order = np.lexsort((np.broadcast_to(cids, d.shape), d), axis=-1)[:, :m]
        picked = np.take_along_axis(d, order, axis=1)
        ok = np.isfinite(picked)
        q_out.append(np.broadcast_to(qids[s:s + chunk, None], order.shape)[ok])
        c_out.append(cids[order][ok])
        d_out.append(picked[ok])
    if not q_out:
        return []
    return list(zip(np.concatenate(q_out).tolist(), np.concatenate(c_out).tolist(),
                    np.concatenate(d_out).tolist()))


def _local(id_col, feats, k):
    def fn(batches):
        parts = [pdf for pdf in batches]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        yield _nearest(pdf[pdf["_wanted"]], pdf, id_col, feats, k)
    return fn


def _remote(id_col, feats, k):
    def fn(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        return _nearest(queries, points, id_col, feats, k)
    return fn


def _route(id_col, feats, lo, hi):
    runs = np.arange(0, len(lo), BOXES_PER_RUN)
    run_lo, run_hi = np.minimum.reduceat(lo, runs), np.maximum.reduceat(hi, runs)

    def distance(x, low, high):
        gap = np.maximum(0.0, np.maximum(low[None] - x[:, None], x[:, None] - high[None]))
        return np.sqrt((gap ** 2).sum(-1))

    def fn(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            r = pdf["_r"].to_numpy(dtype=float)
            own = pdf["_pid"].to_numpy()
            for run, first in enumerate(runs):
                near = np.flatnonzero(distance(x, run_lo[run:run + 1], run_hi[run:run + 1])[:, 0] < r)
                boxes = slice(first, first + BOXES_PER_RUN)
                qi, bi = np.nonzero(distance(x[near], lo[boxes], hi[boxes]) < r[near, None])
                qi, bi = near[qi], bi + first
                keep = bi != own[qi]
                out = pdf.iloc[qi[keep]].drop(columns=["_r", "_pid"])
                out["_target"] = bi[keep].astype("int32")
                yield out
    return fn


def exact_knn(df: DataFrame, id_col: str, feats: list[str], k: int, rows_per_block: int = 2000,
              sparse: str | None = None, wanted: Column | None = None) -> DataFrame:
    """``(id, neighbours, distances)``: each row's k nearest other rows, nearest first.

    Rows with NULL features are left out. Fewer than k neighbours when the
    table has fewer than k + 1 rows. ``sparse`` names a map from positions to
    further values of each row (NULL: none). ``wanted`` says which rows to find
    the neighbours of, all by default.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = [] if sparse is None else [F.coalesce(f(sparse), F.array()).alias(c) for f, c in zip((F.map_keys, F.map_values), SPARSE)]
    data = df.select(id_col, *[F.col(c).cast("double") for c in feats], *held,
                     F.coalesce(F.lit(True) if wanted is None else wanted, F.lit(False)).alias("_wanted")).dropna(subset=[id_col, *feats])
    n = data.count()
    blocks = max(1, math.ceil(n / rows_per_block))
    parted = (data.repartitionByRange(blocks, *feats, id_col)
              .withColumn("_pid", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    box_rows = parted.groupBy("_pid").agg(*[F.min(c).alias(f"lo_{c}") for c in feats],
                                          *[F.max(c).alias(f"hi_{c}") for c in feats]).collect()
    lo = np.full((blocks, len(feats)), np.inf)
    hi = np.full((blocks, len(feats)), -np.inf)
    for r in box_rows:
        lo[r["_pid"]] = [r[f"lo_{c}"] for c in feats]
        hi[r["_pid"]] = [r[f"hi_{c}"] for c in feats]

    local = parted.mapInPandas(_local(id_col, feats, k), CAND).persist(StorageLevel.MEMORY_AND_DISK)
    kth = local.groupBy("qid").agg(F.count(F.lit(1)).alias("_n"), F.max("d").alias("_d"))
    radius = F.when(F.col("_n") < k, F.lit(float("inf"))).otherwise(F.col("_d"))
    with_r = (parted.filter("_wanted").drop("_wanted")
              .join(kth.select(F.col("qid").alias(id_col), radius.alias("_r")), id_col, "left")
              .withColumn("_r", F.coalesce("_r", F.lit(float("inf")))))
    route_schema = T.StructType([f for f in with_r.schema if f.name not in ("_r", "_pid")] + [T.StructField("_target", T.IntegerType())])
    copies = math.ceil(blocks / BLOCKS_OF_QUERIES)
    routed = with_r.mapInPandas(_route(id_col, feats, lo, hi), route_schema) \
        .withColumn("_copy", F.pmod(F.xxhash64(id_col), F.lit(copies)).cast("int"))
    points = parted.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    remote = routed.groupBy("_target", "_copy").cogroup(points.groupBy("_pid", "_copy")) \
        .applyInPandas(_remote(id_col, feats, k), CAND)
    cands = local.unionByName(remote)
    best = cands.groupBy("qid").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("d", "cid"))), 1, k).alias("_c"))
    out = best.select(F.col("qid").alias(id_col), F.col("_c.cid").alias("neighbours"),
                      F.col("_c.d").alias("distances")).checkpoint()
    parted.unpersist()
    local.unpersist()
    return out
