"""Near copies among embeddings, found by binary codes and checked on the vectors.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates make balanced codes that similar vectors mostly share. The code is cut
into the keys of several hash tables. Vectors that meet in a table are compared by
the cosine of their original values.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.llm.components import connected_components
from wellscope.session import run_path
from wellscope.sources.tables import read_table, write_and_reload

COSINE = 0.9
RECALL = 0.995  # of pairs at the threshold; closer pairs are found more surely
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
SAMPLE_ROWS = 20_000
MEASURED_BITS = 512


def learn_codes(sample: np.ndarray, bits: int, seed: int = 3, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projections ``(dimension, bits)`` whose signs are the code.

    Principal axes are rotated so that the projections lie close to their signs. One rotation gives
    as many bits as there are axes; further ones start from other random rotations.
    """
    rng, mean = np.random.default_rng(seed), sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(sample - mean, rowvar=False, bias=True).reshape(len(mean), -1))
    axes = axes[:, ::-1][:, :64]
    spread, found = (sample - mean) @ axes, []
    for _ in range(-(-bits // axes.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(spread @ turn >= 0, 1.0, -1.0).T @ spread)
            turn = (left @ right).T
        found.append(axes @ turn)
    return mean, np.concatenate(found, axis=1)[:, :bits]


def shared_bits(sample: np.ndarray, cosine: float) -> np.ndarray:
    """For each sampled unit vector, the share of code bits that it has in common with a vector at ``cosine``.

    That vector lies in the direction of another sampled one. Codes are signs around the mean, from where a
    pair is seen at a wider angle the more the vectors have in common, so the share is measured on codes.
    """
    other = np.roll(sample, 1, axis=0)
    across = other - (other * sample).sum(axis=1, keepdims=True) * sample
    length = np.linalg.norm(across, axis=1, keepdims=True)
    near = cosine * sample + math.sqrt(1 - cosine ** 2) * across / np.maximum(length, 1e-9)
    near = np.where(length > 1e-9, near, sample)
    mean, axes = learn_codes(sample, MEASURED_BITS)
    return (((sample - mean) @ axes >= 0) == ((near - mean) @ axes >= 0)).mean(axis=1)


def table_plan(vectors: int, shared: np.ndarray, recall: float = RECALL) -> tuple[int, int]:
    """The number of tables and the bits of their keys.

    Keys grow with the number of vectors, so that buckets don't. There are as many tables as it takes for
    pairs at the threshold, which have the shares ``shared`` of their bits in common, to meet. Where their
    buckets would hold as many vectors as there are, one table without bits compares all.
    """
    bits = max(0, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS)))
    apart, most = 1 - shared ** bits, math.ceil(vectors / BUCKET_ROWS)
    tables = 1 + bisect_left(range(1, most), True, key=lambda n: bool(np.mean(apart ** n) <= 1 - recall))
    return (tables, bits) if tables < most else (1, 0)


def matrix(column: pa.ListArray, dimension: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones end with zeros."""
    out, sizes = np.zeros((len(column), dimension)), np.diff(column.offsets.to_numpy())
    out[np.arange(dimension) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # so squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def local_roots(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` the smallest node connected with it by the pairs of places ``a``, ``b``."""
    root = nodes.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (before == root).all():
            return root


def keyed_nodes(nodes: DataFrame, dimension: int, vectors: int, cosine: float) -> DataFrame:
    """Add ``keys``, the key of each of the ``vectors`` nodes in each table."""
    tables, bits = 1, 0
    if vectors > BUCKET_ROWS:
        sample = nodes.orderBy("node").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
        sample = matrix(sample, dimension)
        tables, bits = table_plan(vectors, shared_bits(sample, cosine))
    if not bits:
        return nodes.withColumn("keys", F.array(F.lit(0)))
    mean, axes = learn_codes(sample, tables * bits)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = matrix(batch["vector"], dimension) - mean
            keys = np.empty((len(centred), tables), np.int32)
            for table in range(tables):
                keys[:, table] = (centred @ axes[:, table * bits:(table + 1) * bits] >= 0) @ (1 << np.arange(bits))
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * tables),
                                              pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "keys"])

    return nodes.mapInArrow(add, "node long, copies long, vector array<double>, keys array<int>")


def links_in_buckets(keyed: DataFrame, dimension: int, cosine: float) -> DataFrame:
    """``node``, ``links`` (vectors linked with it) and ``root`` (a node connected with it), for each bucket.

    A large bucket is cut into chunks, and each pair of chunks is compared by a task of its own.
    A pair counts only in the first table in which it meets.
    """
    rows = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    sizes = (rows.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_chunks"))
             .where("_chunks > 1"))
    rows = (rows.join(sizes, ["table", "key"], "left").withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
            .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("_chunks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
            .withColumn("low", F.least("chunk", "_other")).withColumn("high", F.greatest("chunk", "_other"))
            .select("table", "key", "low", "high", "chunk", "node", "copies", "vector", "keys"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        chunk, nodes, copies = (group[c].to_numpy() for c in ("chunk", "node", "copies"))
        vectors = matrix(group["vector"].combine_chunks(), dimension)
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        left, right = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
        found = []
        for start in range(0, len(left), 512):
            part = left[start:start + 512]
            a, b = np.nonzero(vectors[part] @ vectors[right].T >= cosine)
            a, b = part[a], right[b]
            fresh = a < b if low == high else np.ones(len(a), bool)
            for earlier in range(table):
                fresh &= keys[a, earlier] != keys[b, earlier]
            found.append((a[fresh], b[fresh]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        some = links > 0
        return pa.table({"node": nodes[some], "links": links[some].astype(np.int64),
                         "root": local_roots(nodes, a, b)[some]})

    return rows.groupBy("table", "key", "low", "high").applyInArrow(compare, "node long, links long, root long")


def linked_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    ``embedding`` is an array of numbers. Vectors link from the given cosine on. Null, empty and zero
    vectors, and those with null or non-finite values, link with nothing. Equal vectors are compared
    once, and each links with all its copies. A component's id is the smallest ``vec_id`` in it.
    Rows with equal or null ids count as vectors of their own. Vectors of different lengths are
    compared as if the shorter one ended with zeros.
    """
    spark = embeddings.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .withColumn("node", F.when(finite & F.exists("vector", lambda x: x != 0), F.xxhash64("vector"))))
    nodes = write_and_reload(
        rows.where("node is not null").groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id")),
        run_path(spark, "vector-nodes"))
    count, dimension = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    keyed = keyed_nodes(nodes.select("node", "copies", "vector"), dimension or 1, count, cosine)
    found = write_and_reload(links_in_buckets(keyed, dimension or 1, cosine), run_path(spark, "vector-links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (nodes.select("node", "copies", "first_id").join(groups, "node", "left").join(links, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("_smallest"))
    known = placed.join(smallest, "component").select(
        "node", "_smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("_smallest"))
    return (rows.select("vec_id", "node").join(known, "node", "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near copies of each other: cosines of 0.9 or more."""
    return linked_vectors(read_table(spark, root, "embeddings"))
