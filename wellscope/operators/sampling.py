"""Reproducible sampling, splitting, folds, bootstrap balancing and class weights.

Every draw is a function of ``xxhash64(seed, id)``, so the same seed and input
give the same rows whatever the partitioning. Exact counts need an exact rank
of the hash; ``hash_rank`` gets it without a single-task window: rows are
bucketed by the top bits of the hash (uniform, so buckets are balanced even
when a label or user is hot), counted per bucket, and ranked inside their
bucket with the bucket's offset added.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 16


def hash_of(seed: int, col: str):
    return F.xxhash64(F.lit(int(seed)), F.col(col))


def hash_rank(df: DataFrame, id_col: str, seed: int, by: list[str] | None = None,
              bits: int = HASH_BITS) -> tuple[DataFrame, dict]:
    """Add ``_h`` and the exact 0-based ``_rank`` of ``(_h, id)`` within each ``by`` group.

    Returns the ranked frame and the row count of each group. Only one count
    per (group, bucket) reaches the driver: at most ``2 ** bits`` per group.
    """
    by = list(by or [])
    spark = df.sparkSession
    d = df.withColumn("_h", hash_of(seed, id_col)).withColumn("_b", F.shiftright("_h", 64 - bits))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    counts.sort(key=lambda r: (tuple(r[c] for c in by), r["_b"]))
    offsets, totals = [], {}
    for r in counts:
        g = tuple(r[c] for c in by)
        offsets.append((*g, r["_b"], totals.get(g, 0)))
        totals[g] = totals.get(g, 0) + r["_n"]
    schema = ", ".join([f"`{c}` {d.schema[c].dataType.simpleString()}" for c in by]
                       + ["_b bigint", "_off bigint"])
    off = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy(*by, "_b").orderBy("_h", id_col)
    ranked = (d.join(F.broadcast(off), [*by, "_b"])
              .withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1)
              .drop("_b", "_off"))
    return ranked, totals


def sample_exact(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each row equally likely."""
    ranked, _ = hash_rank(df, id_col, seed)
    return ranked.filter(F.col("_rank") < n).drop("_h", "_rank")


def train_test_split(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` rows are 'test'."""
    ranked, totals = hash_rank(df, id_col, seed)
    t = math.ceil(test_size * totals.get((), 0))
    return ranked.withColumn("split", F.when(F.col("_rank") < t, "test").otherwise("train")) \
        .drop("_h", "_rank")


def stratified_test_counts(totals: dict, test_size: float) -> dict:
    """Per-class test counts within 1 of ``test_size * n_c`` summing to ``ceil(test_size * n)``."""
    n = sum(totals.values())
    target = math.ceil(test_size * n)
    base = {g: math.floor(test_size * c) for g, c in totals.items()}
    rest = target - sum(base.values())
    by_frac = sorted(totals, key=lambda g: (-(test_size * totals[g] - base[g]), g))
    for g in by_frac[:max(rest, 0)]:
        base[g] += 1
    return base


def stratified_split(df: DataFrame, id_col: str, label: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` keeping class proportions (each class within one row of its share)."""
    ranked, totals = hash_rank(df, id_col, seed, by=[label])
    quota = stratified_test_counts(totals, test_size)
    m = F.create_map(*[x for g, t in quota.items() for x in (F.lit(g[0]), F.lit(t))])
    test = F.col("_rank") < F.try_element_at(m, F.col(label))
    return ranked.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h", "_rank")


def kfold(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, label: str | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1; fold sizes (within each class if ``label``) differ by at most 1."""
    ranked, _ = hash_rank(df, id_col, seed, by=[label] if label else None)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank")


def grouped_split(df: DataFrame, group_col: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` drawing whole groups: exactly ``ceil(test_size * groups)`` groups are 'test'.

    Groups are ranked on their distinct keys; the last test group's
    ``(hash, key)`` becomes a literal threshold applied row by row, so the rows
    are never joined or shuffled by group (a hot group costs nothing extra).
    """
    groups = df.select(group_col).distinct()
    ranked, totals = hash_rank(groups, group_col, seed)
    t = math.ceil(test_size * totals.get((), 0))
    h = hash_of(seed, group_col)
    if t == 0:
        return df.withColumn("split", F.lit("train"))
    last = ranked.filter(F.col("_rank") == t - 1).select("_h", group_col).collect()[0]
    key = F.struct(h.alias("h"), F.col(group_col).alias("g"))
    bound = F.struct(F.lit(last["_h"]).alias("h"), F.lit(last[group_col]).alias("g"))
    return df.withColumn("split", F.when(key <= bound, "test").otherwise("train"))


def bootstrap_minority(df: DataFrame, id_col: str, label: str, seed: int = 42) -> DataFrame:
    """Replace the smaller class-1 set by a bootstrap sample the size of class 0.

    Returns ``(id, label, copies)``. Draws are ``xxhash64(seed, i) mod n1`` for
    ``i < n0``, counted per drawn rank and joined to the ranked class-1 rows on
    that (unique) rank. If class 1 is not smaller, every row is kept once.
    """
    spark = df.sparkSession
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    base = df.select(id_col, label)
    if n1 >= n0 or n1 == 0:
        return base.withColumn("copies", F.lit(1).cast("bigint"))
    ranked, _ = hash_rank(df.filter(F.col(label) == 1).select(id_col, label), id_col, seed)
    draws = (spark.range(n0)
             .select(F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(n1)).alias("_rank"))
             .groupBy("_rank").agg(F.count(F.lit(1)).alias("copies")))
    picked = ranked.join(draws, "_rank").select(id_col, label, "copies")
    zeros = base.filter(F.col(label) == 0).withColumn("copies", F.lit(1).cast("bigint"))
    return zeros.unionByName(picked)


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Rows, balanced weight ``n / (2 n_c)`` and ``pos_weight = n0 / max(n1, 1)`` per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect()
    n = sum(r["rows"] for r in counts)
    by = {r[label]: r["rows"] for r in counts}
    pos_weight = by.get(0, 0) / max(by.get(1, 0), 1)
    rows = [(r[label], r["rows"], n / (2.0 * r["rows"]), float(pos_weight)) for r in counts]
    return df.sparkSession.createDataFrame(
        rows, f"{label} int, rows bigint, weight double, pos_weight double")


def smote(df: DataFrame, id_col: str, label: str, feats: list[str], k: int = 5, seed: int = 42,
          rows_per_block: int = 2000, sparse: str | None = None) -> DataFrame:
    """Originals plus ``|n0 - n1|`` synthetic rows of the smaller class.

    Draw ``i`` picks a seed row of the smaller class (``xxhash64(seed, i) mod
    n_minority`` on the exact hash rank), one of its ``k`` exact nearest
    neighbours in that class and ``u`` in [0, 1], and emits ``x + u (y - x)``
    under the seed row's id. Neighbours come from ``neighbors.exact_knn``, for
    drawn rows only. ``sparse`` names a map from positions to further features,
    where missing ones are 0.
    """
    from wellscope.operators.neighbors import exact_knn
    spark = df.sparkSession
    more = [] if sparse is None else [sparse]
    base = df.select(id_col, label, *[F.col(c).cast("double") for c in feats], *more)
    counts = {r[label]: r["n"] for r in base.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = base.select(id_col, F.lit(False).alias("synthetic"), label, *feats, *more)
    if len(counts) < 2 or counts.get(0, 0) == counts.get(1, 0):
        return originals
    minority = min(counts, key=lambda c: (counts[c], c))
    n_min, n_syn = counts[minority], abs(counts.get(0, 0) - counts.get(1, 0))
    kk = min(k, n_min - 1)
    rows = base.filter(F.col(label) == minority)
    if kk < 1:
        return originals
    draws = spark.range(n_syn).select(
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n_min)).alias("_rank"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(kk)).alias("_pick"),
        (F.pmod(F.xxhash64(F.lit(seed + 2), "id"), F.lit(1 << 30)) / F.lit(float((1 << 30) - 1))).alias("_u"))
    ranked, _ = hash_rank(rows, id_col, seed)
    drawn = ranked.join(draws.select("_rank", F.lit(True).alias("_drawn")).distinct(), "_rank", "left")
    knn = exact_knn(drawn, id_col, feats, kk, rows_per_block, sparse, F.col("_drawn"))
    seeds = ranked.join(knn, id_col).select("_rank", id_col, "neighbours",
                                           *[F.col(c).alias(f"_x_{c}") for c in feats + more])
    picked = draws.join(seeds, "_rank").withColumn(
        "_nid", F.element_at("neighbours", (F.col("_pick") + 1).cast("int")))
    ys = rows.select(F.col(id_col).alias("_nid"), *[F.col(c).alias(f"_y_{c}") for c in feats + more])
    between = lambda x, y: x + F.col("_u") * (y - x)
    mixed = [F.map_zip_with(f"_x_{c}", f"_y_{c}", lambda _, x, y: between(F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0)))).alias(c)
             for c in more]
    synth = picked.join(ys, "_nid").select(
        id_col, F.lit(True).alias("synthetic"), F.lit(minority).cast(df.schema[label].dataType).alias(label),
        *[between(F.col(f"_x_{c}"), F.col(f"_y_{c}")).alias(c) for c in feats], *mixed)
    return originals.unionByName(synth)
