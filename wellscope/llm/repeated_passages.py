"""Removing passages that occur elsewhere in the corpus, by sorted suffixes.

A passage of ``least`` bytes counts as repeated if it starts anywhere else, in the
same text or another. Sorting every suffix of a corpus would move each byte hundreds
of times. Instead each passage is known by its anchor: of the short grams in it, the
leftmost with the smallest hash. Equal passages have equal anchors, so only anchors
that occur twice need a look, and only at the text around them.

Around an anchor, the text after it and the text before it (read backwards) are
sorted like the suffixes of a suffix array. Where two anchors are near each other in
both orders, a passage that holds them is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.llm.suffix_order import common_prefixes, string_order
from wellscope.session import run_path
from wellscope.sources.tables import read_table, write_and_reload

LEAST_BYTES = 200
STEP = 1 << 16  # passages looked at together, so that arrays stay in the CPU's cache
GROUP_ROWS = 40_000  # surroundings sorted together
NODE_BUCKETS = 1 << 20
_random = np.random.default_rng(20240815)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high bits depend on all."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class AnchorFinder:
    """Finds the anchors of all passages of ``least`` bytes."""

    def __init__(self, least: int):
        self.least = least
        self.gram = max(1, least // 4)
        self.width = least - self.gram + 1  # grams in a passage, and so places where its anchor can be
        size = STEP + 4 * least + 1
        steps = [np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        self.powers, self.inverses = (np.multiply.accumulate(s) for s in steps)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For the texts ``data[offsets[i]:offsets[i + 1]]``, arrays of anchors in their order: the text's
        number, the anchor's place in it, and hashes of the gram and of all that can lie in one passage with it."""
        last, position_bits = -1, np.uint64((1 << 20) - 1)
        for start in range(0, len(data) - self.least + 1, STEP):
            low, count = max(0, start - self.width), min(STEP, len(data) - self.least + 1 - start)
            part = data[low:start + count + 2 * self.least]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[part] * self.powers[:len(part)], out=sums[1:])
            hashes = mix((sums[self.gram:] - sums[:-self.gram]) * self.inverses[:len(part) - self.gram + 1])
            ranked = hashes[start - low:start - low + count + self.width - 1] & ~position_bits
            ranked |= np.arange(len(ranked), dtype=np.uint64)
            anchor = (smallest_in_windows(ranked, self.width) & position_bits).astype(np.int64) + start
            first, final = np.searchsorted(offsets, [start, start + count - 1], "right") - 1
            ends = np.repeat(offsets[first + 1:final + 2], np.diff(np.clip(offsets[first:final + 2], start, start + count)))
            anchor = anchor[np.arange(start, start + count) + self.least <= ends]  # passages within one text
            anchor = anchor[np.diff(anchor, prepend=last) > 0]
            if not len(anchor):
                continue
            last = anchor[-1]
            text = np.searchsorted(offsets, anchor, "right") - 1
            left = np.maximum(offsets[text], anchor - self.width + 1)
            right = np.minimum(offsets[text + 1], anchor + self.least)
            shape = ((anchor - left) * (self.least + 1) + right - anchor).astype(np.uint64)
            around = mix((sums[right - low] - sums[left - low]) * self.inverses[left - low] + mix(shape + np.uint64(1)))
            yield text, anchor - offsets[text], hashes[anchor - low], around


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary column, and where each begins and ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def anchors(texts: DataFrame, least: int) -> DataFrame:
    """``anchor``, ``around``, ``node``, ``place`` and ``extent`` of all anchors of ``texts`` (``node``, ``text``).

    Neighbouring anchors with the same surroundings, as in a line of dashes, make one row that reaches
    ``extent`` bytes beyond its place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(least)
        for batch in batches:
            nodes, (data, offsets) = batch["node"].to_numpy(), text_buffers(batch["text"])
            for text, place, gram, around in finder.find(data, offsets):
                fresh = np.ones(len(text), bool)
                fresh[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])
                starts = np.flatnonzero(fresh)
                ends = np.append(starts[1:], len(text)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (gram[starts].view(np.int64), around[starts].view(np.int64), nodes[text[starts]],
                                           place[starts], place[ends] - place[starts])],
                    ["anchor", "around", "node", "place", "extent"])

    return texts.mapInArrow(run, "anchor long, around long, node long, place long, extent long")


def shared_anchors(found: DataFrame) -> DataFrame:
    """Those anchors that occur more than once, each place of a text once.

    ``first`` marks one row for each anchor and its surroundings, and ``many`` says there whether both occur again.
    """
    run = Window.partitionBy("anchor").orderBy("around", "node", "place")
    before = lambda name: F.lag(name).over(run)
    same = before("around").eqNullSafe(F.col("around"))
    marked = found.select(
        "*", (~same).alias("first"), before("around").isNotNull().alias("_before"),
        F.lead("around").over(run).alias("_next"),
        (same & (before("node") == F.col("node")) & (before("place") == F.col("place"))).alias("_copy"))
    many = (F.col("extent") > 0) | F.col("_next").eqNullSafe(F.col("around"))
    return (marked.where((F.col("_before") | F.col("_next").isNotNull() | (F.col("extent") > 0)) & ~F.col("_copy"))
            .select("anchor", "around", "node", "place", "extent", "first", many.alias("many")))


def near_nodes(texts: DataFrame, nodes: DataFrame, kind: str = "left_semi") -> DataFrame:
    """The ``texts`` whose node may be among ``nodes``: hashed nodes have ``NODE_BUCKETS`` values at most, so
    they can be broadcast. With ``left_anti``, the other texts."""
    bucket = F.pmod("node", F.lit(NODE_BUCKETS)).cast("int").alias("_bucket")
    return texts.withColumn("_bucket", bucket).join(F.broadcast(nodes.select(bucket).distinct()), "_bucket", kind).drop("_bucket")


def surroundings(texts: DataFrame, shared: DataFrame, least: int) -> DataFrame:
    """The text around one of each of the ``shared`` anchors: ``anchor``, ``around``, ``many``, ``left`` (bytes
    before the anchor) and ``bytes``."""
    width = AnchorFinder(least).width
    wanted = shared.where("first").groupBy("node").agg(F.collect_list(F.struct("anchor", "around", "many", "place")).alias("spots"))
    texts = near_nodes(texts, wanted).dropDuplicates(["node"]).join(wanted, "node").select("text", "spots")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            spots = batch["spots"]
            text = np.repeat(np.arange(len(batch)), spots.value_lengths().to_numpy())
            fields = spots.flatten()
            for start in range(0, len(text), 10_000):
                part, of = fields.slice(start, 10_000), text[start:start + 10_000]
                anchor = part.field("place").to_numpy() + offsets[of]
                left = np.maximum(offsets[of], anchor - width + 1)
                right = np.minimum(offsets[of + 1], anchor + least)
                yield pa.RecordBatch.from_arrays(
                    [part.field("anchor"), part.field("around"), part.field("many"), pa.array((anchor - left).astype(np.int32)),
                     pa.array([data[a:b].tobytes() for a, b in zip(left, right)], pa.binary())],
                    ["anchor", "around", "many", "left", "bytes"])

    return texts.mapInArrow(run, "anchor long, around long, many boolean, left int, bytes binary")


def reach(rows: list[bytes], left: np.ndarray, many: np.ndarray, least: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated passages that hold each anchor reach before and after its place; 0 if there are none."""
    count, after, before = len(rows), np.zeros((len(rows), least), np.uint8), np.zeros((len(rows), width - 1), np.uint8)
    right = np.array([len(r) for r in rows]) - left
    for i, (row, cut) in enumerate(zip(rows, left)):
        whole = np.frombuffer(row, np.uint8)
        after[i, :right[i]], before[i, :cut] = whole[cut:], whole[:cut][::-1]
    orders = [string_order(side) for side in (after, before)]
    shared = [common_prefixes(side, order) for side, order in zip((after, before), orders)]
    most_before, most_after = np.zeros(count, np.int64), np.zeros(count, np.int64)
    alike = np.empty((2, count), np.int64)
    for ahead in range(width):  # passages that start so many bytes before the anchor
        for side, (order, prefix, depth) in enumerate(zip(orders, shared, (least - ahead, ahead))):
            alike[side, order] = np.cumsum(prefix < depth)
        whole = np.flatnonzero((left >= ahead) & (right >= least - ahead))
        label = alike[0, whole] * (count + 1) + alike[1, whole]
        order = np.argsort(label)
        same = np.diff(label[order]) == 0
        again = many[whole]
        again[order[1:]] |= same
        again[order[:-1]] |= same
        again = whole[again]
        most_before[again] = ahead
        most_after[again] = np.maximum(most_after[again], least - ahead)
    return most_before, most_after


def reaches_by_sorting(around: DataFrame, rows: int, least: int) -> DataFrame:
    """``anchor``, ``around``, ``before`` and ``after`` where a passage with the anchor is repeated."""
    width = AnchorFinder(least).width

    def run(group: pa.Table) -> pa.Table:
        before, after = reach(group["bytes"].to_pylist(), group["left"].to_numpy().astype(np.int64),
                              group["many"].to_numpy(), least, width)
        some = after > 0
        return pa.table({"anchor": group["anchor"].to_numpy()[some], "around": group["around"].to_numpy()[some],
                         "before": before[some], "after": after[some]})

    groups = max(1, math.ceil(rows / GROUP_ROWS))
    return around.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("_group")).applyInArrow(
        run, "anchor long, around long, before long, after long")


def reaches_by_counting(around: DataFrame, least: int) -> DataFrame:
    """The same for anchors with too many surroundings to sort in one task: each passage is counted for itself."""
    ahead = F.explode(F.sequence(F.greatest(F.lit(0), least - (F.length("bytes") - F.col("left"))), F.col("left")))
    passage = F.substring("bytes", F.col("left") - F.col("_ahead") + 1, F.lit(least))
    rows = (around.where(F.length("bytes") >= least).select("*", ahead.alias("_ahead"))
            .select("anchor", "around", "many", "_ahead", F.sha2(passage, 256).alias("_passage")))
    same = ["anchor", "_ahead", "_passage"]  # other anchors may lie in the passage too
    again = rows.groupBy(same).agg((F.count(F.lit(1)) + F.max(F.col("many").cast("int"))).alias("_n")).where("_n > 1")
    return (rows.join(again.select(same), same).groupBy("anchor", "around")
            .agg(F.max("_ahead").cast("long").alias("before"), (least - F.min("_ahead")).cast("long").alias("after")))


def repeated_spans(texts: DataFrame, least: int = LEAST_BYTES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``node`` and ``spans`` (``start``, ``stop``; they may overlap) of all texts with repeated passages.

    ``texts`` has ``node``, equal for equal texts only, and ``text``, binary and never null.
    """
    shared = write_and_reload(shared_anchors(anchors(texts, least)), run_path(texts.sparkSession, "shared-anchors"))
    sizes = shared.where("first").groupBy("anchor").agg(F.count(F.lit(1)).alias("_n"))
    rows, most = sizes.agg(F.sum("_n"), F.max("_n")).first()
    around = surroundings(texts, shared, least)
    if (most or 0) > group_rows:
        around = write_and_reload(around, run_path(texts.sparkSession, "surroundings"))
        large = sizes.where(F.col("_n") > group_rows).select("anchor")
        found = reaches_by_sorting(around.join(large, "anchor", "left_anti"), rows, least).union(
            reaches_by_counting(around.join(large, "anchor", "left_semi"), least))
    else:
        found = reaches_by_sorting(around, rows or 0, least)
    return (shared.join(found, ["anchor", "around"])
            .select("node", F.struct((F.col("place") - F.col("before")).alias("start"),
                                     (F.col("place") + F.col("extent") + F.col("after")).alias("stop")).alias("span"))
            .groupBy("node").agg(F.collect_list("span").alias("spans")))


@F.pandas_udf(T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
def cut_out(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """A text without the bytes in any of its spans, how many these are, and in how many runs."""
    rows = []
    for data, found in zip(text, spans):
        kept, end, runs = [], 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in found):
            if start > end or not runs:
                kept.append(data[end:start])
                runs += 1
            end = max(end, stop)
        whole = b"".join([*kept, data[end:]])
        rows.append((whole, len(data) - len(whole), runs))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary), ``n_removed`` and ``n_spans`` of every row of ``docs``.

    All bytes go that lie in a passage of ``least`` bytes which starts anywhere else in the input, as UTF-8;
    ``n_spans`` counts the runs of removed bytes. Passages end with their text. What is kept may begin or end
    within a character. Each row is a text of its own, so a text that comes twice is repeated in both. A null
    text is an empty one, and ids may be null or repeated.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).select(
        "doc_id", F.xxhash64("_text").alias("node"), F.col("_text").cast("binary").alias("text"))
    spans = write_and_reload(repeated_spans(texts.select("node", "text"), least), run_path(docs.sparkSession, "repeated-spans"))
    size, zero = F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long")
    found = F.coalesce("spans", F.array().cast("array<struct<start:long,stop:long>>"))
    cut = near_nodes(texts, spans).join(spans, "node", "left").select("doc_id", size, cut_out("text", found).alias("_cut"))
    return cut.select("doc_id", "n_bytes", "_cut.kept", "_cut.n_removed", "_cut.n_spans").union(
        near_nodes(texts, spans, "left_anti").select("doc_id", size, "text", zero, zero))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of 200 bytes found elsewhere, and a digest of the rest."""
    digest: Column = F.sha2("kept", 256).alias("kept_sha256")
    return without_repeats(read_table(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", digest)
