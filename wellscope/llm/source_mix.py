"""Mixing sources to target weights with a low-discrepancy schedule.

The schedule's slots are van der Corput points. Each point falls into one
source's share of the unit interval, so every stretch of the schedule holds each
source close to its weight. A source's documents, in shuffled order, form one
stream of words that is cut into equal blocks; its n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellscope.llm.numbering import ROWS_PER_CELL, hash_cell, number_in_order
from wellscope.sources.tables import read_table

BLOCK_WORDS = 2048
POINT_BITS = 48
GRID = 1024


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``source_no`` (from 0, by code point, null last), ``weight`` and ``target``.

    ``sizes`` has one row per source with its ``source_size``. Weights repeat along
    the sources. Targets share ``share`` times all words by weight, but stop at
    ``most`` times their source's size; what this leaves over is shared again.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = (sizes.withColumn("source_no", F.row_number().over(order) - 1)
                .withColumn("weight", F.element_at(cycle, (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int")))
                .withColumn("_cap", F.col("source_size") * F.lit(float(most))))
    # Sources fill up in the order of cap / weight. With all earlier ones full, a level
    # (words per unit of weight) is left for the others. The first source under its cap sets it;
    # those after it see lower levels, as a cap that isn't reached is taken off for them.
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (numbered.withColumn("_level", (total * F.lit(float(share)) - full) / open_weight)
             .withColumn("_under", F.when(F.col("_cap") > F.col("_level") * F.col("weight"), F.col("_level"))))
    settled = F.max("_under").over(Window.partitionBy())
    return (level.withColumn("target", F.when(F.col("_under").isNull(), F.col("_cap"))
                             .otherwise(settled * F.col("weight")))
            .drop("_cap", "_level", "_under"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per slot: ``slot``, its ``source_no`` and ``block``, the slot's rank in its source.

    A source whose share is too small to catch a point gets one slot at the end.
    """
    spark = targets.sparkSession
    total, sources = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    slots = max(1, -(-int(total or 0) // block_words))
    low = F.sum("target").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1))
    shares = (targets.where("target > 0")
              .withColumn("_low", F.coalesce(low, F.lit(0.0)) / F.lit(float(total or 1)))
              .withColumn("_high", F.coalesce(F.lead("_low").over(Window.orderBy("source_no")), F.lit(1.0)))
              .select("source_no", "_low", "_high", F.explode(F.sequence(
                  F.floor(F.col("_low") * GRID), F.least(F.floor(F.col("_high") * GRID), F.lit(GRID - 1)))).alias("_grid")))
    bits = F.lpad(F.bin("slot"), POINT_BITS, "0")
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("_point", F.conv(F.reverse(bits), 2, 10).cast("double") / F.lit(2.0 ** POINT_BITS))
              .withColumn("_grid", F.floor(F.col("_point") * GRID)))
    dealt = (points.join(shares, "_grid").where("_point >= _low and _point < _high")
             .select("slot", "source_no"))
    missed = (targets.where("target > 0").join(dealt.select("source_no").distinct(), "source_no", "left_anti")
              .select((F.lit(slots) + F.col("source_no")).cast("long").alias("slot"), "source_no"))
    cells = dealt.union(missed).withColumn("_cell", F.floor(F.col("slot") / ROWS_PER_CELL))
    return number_in_order(cells, "source_no", "_cell", ["slot"]).select(
        "slot", "source_no", F.col("rank").alias("block"))


def place_documents(docs: DataFrame, weights: Sequence[float], share: float, most: int,
                    seed: int = 29) -> tuple[DataFrame, DataFrame]:
    """The documents in the shuffled order of their source, and the sources' targets.

    Documents gain ``size`` (words), ``source_no``, ``source_size``, ``target``, ``rank``
    and ``before`` (documents and words ahead in the source); equal columns of theirs are
    replaced. ``docs`` has ``doc_id``, ``text`` and ``source``, each of which may be null.
    """
    sized = docs.drop("size", "source_no", "source_size", "target", "rank", "before", "weight").withColumn(
        "size", word_count(F.col("text")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    targets = targets.checkpoint()
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    known = targets.withColumnRenamed("source", "_source")
    placed = (sized.withColumn("_order", order)
              .withColumn("_cell", hash_cell(F.col("_order"), docs.count()))
              .join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight"))
    return number_in_order(placed, "source_no", "_cell", ["_order", "size"], "size").drop("_cell", "_order"), targets


def read_passes(docs: DataFrame, weights: Sequence[float], share: float, most: int,
                block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each document once per pass over its source, and the schedule.

    Documents gain the columns of :func:`place_documents`, ``_pass``, ``_from`` and ``_to`` (the words of
    the source's stream that the mix takes from them in this pass) and ``_block_words``.
    """
    placed, targets = place_documents(docs, weights, share, most, seed)
    schedule = slot_schedule(targets, block_words).checkpoint()
    blocks = schedule.groupBy("source_no").agg(F.count(F.lit(1)).alias("_blocks"))
    taken = F.round("target").cast("long")
    spans = (placed.join(blocks, "source_no", "left")
             .withColumn("_block_words", F.ceil(taken / F.coalesce("_blocks", F.lit(1))))
             .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
             .withColumn("_from", F.col("_pass") * F.col("source_size") + F.col("before"))
             .withColumn("_to", F.least(F.col("_from") + F.col("size"), taken)))
    return spans.drop("_blocks"), schedule


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 29) -> DataFrame:
    """The mix as pieces of documents in schedule order.

    One row per piece: the columns of :func:`place_documents`, ``slot`` (its place in the
    schedule), ``start`` and ``words`` (the piece is words ``start .. start + words - 1``).
    A source is read again from its start once it is used up, ``most`` times at most. A
    document of which nothing is taken has one row with null ``slot`` and 0 words. A null
    text is an empty one; documents without a source form a source of their own.
    """
    spans, schedule = read_passes(docs, weights, share, most, block_words, seed)
    some = (F.col("_to") > F.col("_from"))
    cut = (spans.where(some | (F.col("_pass") == 0))
           .withColumn("block", F.explode(F.when(some, F.sequence(
               F.floor(F.col("_from") / F.col("_block_words")), F.floor((F.col("_to") - 1) / F.col("_block_words"))))
               .otherwise(F.array(F.lit(-1).cast("long")))))
           .withColumn("_start", F.greatest(F.col("_from"), F.col("block") * F.col("_block_words")))
           .withColumn("_end", F.least(F.col("_to"), (F.col("block") + 1) * F.col("_block_words")))
           .withColumn("words", F.when(F.col("block") >= 0, F.col("_end") - F.col("_start")).otherwise(F.lit(0)))
           .withColumn("start", F.when(F.col("block") >= 0, F.col("_start") - F.col("_from")).otherwise(F.lit(0))))
    return cut.join(schedule, ["source_no", "block"], "left").drop(
        "_block_words", "_pass", "_from", "_to", "_start", "_end", "block")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                    block_words: int = BLOCK_WORDS, seed: int = 29) -> DataFrame:
    """The mix in whole documents, in the order in which the schedule begins to read them.

    A document is repeated as often as the mix begins to read it. Each partition holds a stretch of the
    schedule, and so every source close to its weight. Documents are placed without their texts, which then
    move twice: to their places, and into the order of the schedule.
    """
    key = F.xxhash64("doc_id", "text", F.col("text").isNull(), "source").alias("_key")
    spans, schedule = read_passes(docs.select("doc_id", "text", "source", key), weights, share, most, block_words, seed)
    places = (spans.where("_to > _from").withColumn("block", F.floor(F.col("_from") / F.col("_block_words")))
              .join(schedule, ["source_no", "block"]).groupBy("_key", "source_no", "rank")
              .agg(F.collect_list(F.struct("slot", "_from")).alias("_places")))
    # Rows that are alike have one key; the first of them gets the places of the first rank, and so on.
    both = (docs.select(F.struct(*docs.columns).alias("_doc"), key)
            .unionByName(places.select("_key", "rank", "_places"), allowMissingColumns=True).repartition("_key")
            .withColumn("_is_doc", F.col("_doc").isNotNull()))
    met = (both.withColumn("_copy", F.row_number().over(Window.partitionBy("_key", "_is_doc").orderBy("rank")))
           .withColumn("_places", F.max("_places").over(Window.partitionBy("_key", "_copy"))))
    return (met.where("_is_doc").select("_doc", F.explode("_places").alias("_place"))
            .orderBy("_place.slot", "_place._from").select("_doc.*"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 3, 1, 2 in turn and
    sharing 150 % of all words, none more than twice its size."""
    pieces = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return (pieces.groupBy("source_no", "rank", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
