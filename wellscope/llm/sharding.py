"""Uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

Rows start in hashed cells. How many rows each cell sends to each shard is drawn
from the multivariate hypergeometric law, the law these counts have under a
uniform permutation of all rows. Each cell is then permuted and dealt out by its
counts, and each shard is permuted again. Only row counts reach the driver.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wellscope.llm.numbering import hash_cell, number_in_order
from wellscope.sources.tables import read_table


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many good items are among ``draws`` taken without replacement.

    Inverts the distribution outwards from its mode, so the work is a few
    standard deviations, whatever the population.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode)
                       - log_choose(good + bad, draws))
    left = rng.random() - at_mode
    down = up = mode
    p_down = p_up = at_mode
    while left > 0 and (p_down > 0 or p_up > 0):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        else:
            p_up = 0.0
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        else:
            p_down = 0.0
    return mode


def communication_matrix(cell_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each cell, the rows it sends to each shard. Shard totals differ by one at most."""
    rng, total = random.Random(seed), sum(cell_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in cell_rows:
        sent, left, others = [], rows, sum(room)
        for s in range(shards):
            others -= room[s]
            sent.append(draw_hypergeometric(rng, room[s], others, left))
            left -= sent[-1]
        room = [r - x for r, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, identity: list[Column], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    ``identity`` tells rows apart; it may hold nulls. Rows that agree in all of it
    are dealt like any others, but from one cell. The result depends only on the
    rows and ``seed``. An empty table gives an empty result. Columns named
    ``shard``, ``slot``, ``rank`` or with a leading ``_`` are replaced.
    """
    spark = df.sparkSession
    rows = df.count()
    cells = max(1, round(math.sqrt(rows) / 4))
    dealt = (df.withColumn("_local", F.xxhash64(F.lit(seed), *identity))
             .withColumn("_place", F.xxhash64(F.lit(seed + 1), *identity))
             .withColumn("_cell", F.pmod(F.xxhash64(F.lit(seed + 2), *identity), F.lit(cells))))
    counts = {r["_cell"]: r["count"] for r in dealt.groupBy("_cell").count().collect()}
    numbers = sorted(counts)
    matrix = communication_matrix([counts[c] for c in numbers], shards, seed)
    ends = [(c, *(sum(sent[:s + 1]) for s in range(shards))) for c, sent in zip(numbers, matrix)]
    bounds = spark.createDataFrame(ends, "_cell long, " + ", ".join(f"_end{s} long" for s in range(shards)))
    # One row per cell, and there are sqrt(rows) / 4 cells.
    dealt = dealt.join(F.broadcast(bounds), "_cell")
    position = F.row_number().over(Window.partitionBy("_cell").orderBy("_local"))
    passed = sum((F.col("_position") > F.col(f"_end{s}")).cast("int") for s in range(shards))
    dealt = (dealt.withColumn("_position", position).withColumn("shard", passed)
             .withColumn("_stretch", hash_cell(F.col("_place"), rows // shards)))
    out = number_in_order(dealt, "shard", "_stretch", ["_place"])
    return out.withColumn("slot", F.col("rank")).select(*[c for c in df.columns if c not in ("shard", "slot")],
                                                        "shard", "slot")


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents in uniformly random order over 16 shards whose row counts differ by one at
    most, with each text's size (UTF-8 bytes and one) and checksum."""
    docs = read_table(spark, root, "documents")
    out = shuffle_into_shards(docs, [F.col("doc_id"), F.col("text")], shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return out.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                      F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
