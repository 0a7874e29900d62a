"""Rearranging texts so that a model learns to fill in their middle.

Each text is cut twice between lines, and its middle moves to the end behind
markers. The places where lines end are kept in a compressed set with cumulative
counts, which finds the end of any line without walking over the others.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.sources.tables import read_table

BLOCK = 1 << 16
MARKERS = ("<P>", "<S>", "<M>")
CUTS = T.StructType().add("units", "long").add("first", "long").add("second", "long")


class ArrayContainer:
    """A few offsets, one by one."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


class BitmapContainer:
    """Many scattered offsets, one bit for each possible one."""

    def __init__(self, offsets: np.ndarray):
        bits = np.zeros(BLOCK, bool)
        bits[offsets] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.counts, rank, "right"))
        before = int(self.counts[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[rank - before])


class RunContainer:
    """Neighbouring offsets, such as those of empty lines, as starts and lengths."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.counts = starts.astype(np.uint16), np.cumsum(lengths)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.counts, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.counts[run - 1]) if run else 0)


def container(offsets: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below ``BLOCK``: two bytes for each offset, four for each
    run, or one bit for each possible offset."""
    starts = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(offsets), BLOCK // 8):
        return RunContainer(offsets[starts], np.diff(starts, append=len(offsets)))
    return ArrayContainer(offsets) if 2 * len(offsets) <= BLOCK // 8 else BitmapContainer(offsets)


class LineEnds:
    """The offsets, in characters, where a text's lines end, and 0.

    Offsets with equal high bits share a container; texts are read one container at a time.
    """

    def __init__(self, text: str):
        self.containers, self.blocks, counts = [], [], []
        for start in range(0, len(text) + 1, BLOCK):
            # An offset belongs to the set if the character before it ends a line.
            before = text[start - 1:start + BLOCK - 1] if start else "\n" + text[:BLOCK - 1]
            offsets = np.flatnonzero(np.frombuffer(before.encode("utf-32-le", "surrogatepass"), np.uint32) == 10)
            if start + BLOCK > len(text) and not text.endswith("\n") and text:
                offsets = np.append(offsets, len(text) - start)
            if len(offsets):
                self.containers.append(container(offsets))
                self.blocks.append(start)
                counts.append(len(offsets))
        self.counts = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def select(self, rank: int) -> int:
        """Where the line of that number ends, counted from 1; 0 for 0."""
        place = int(np.searchsorted(self.counts, rank, "right"))
        return self.blocks[place] + self.containers[place].select(rank - (int(self.counts[place - 1]) if place else 0))


@F.pandas_udf(CUTS)
def line_cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """The number of lines, and two cuts between them in order, drawn by the numbers ``one`` and ``other``."""
    rows = []
    for value, a, b in zip(text, one, other):
        ends = LineEnds(value)
        low, high = sorted((int(a) % len(ends), int(b) % len(ends)))
        rows.append((len(ends) - 1, ends.select(low), ends.select(high)))
    return pd.DataFrame(rows, columns=CUTS.names)


def check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must be found again in the output, so none may begin with another's end, or hold another."""
    if not all(markers) or any(b in a for a, b in permutations(markers, 2)) or any(
            a.endswith(b[:k]) for a in markers for b in markers for k in range(1, min(len(a), len(b)))):
        raise ValueError("markers must not be empty or overlap each other")


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``text`` and ``output`` of every row.

    ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of these to suffix, prefix, middle
    (form ``spm``) and the others to prefix, suffix, middle (``psm``), each behind its marker. The rest, empty
    texts and those that hold a marker stay as they are (``plain``, without counts of characters). Cuts and
    forms are drawn from a hash of ``seed`` and ``doc_id``, so rows with equal ids and texts get the same
    output; null ids are one id. A null text is an empty one.
    """
    check_markers(markers)
    text, digest = F.coalesce("text", F.lit("")), F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"_h{i + 1}") for i in range(4)]
    rows = (docs.select("doc_id", text.alias("text"), digest.alias("_digest")).select("doc_id", "text", *drawn)
            .withColumn("_cuts", line_cuts("text", "_h1", "_h2")))
    plain = (F.col("text") == "") | (F.col("_h3") % 100 >= rate)
    for marker in markers:
        plain = plain | F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(F.col("_h4") % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("_cuts.first").cast("int"), F.col("_cuts.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    p, s, m = map(F.lit, markers)
    output = (F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    chars = lambda value: F.when(F.col("form") != "plain", value)
    return rows.withColumn("form", form).select(
        "doc_id", F.col("_cuts.units").alias("n"), "form", chars(F.col("_cuts.first")).alias("prefix_chars"),
        chars(F.col("_cuts.second") - F.col("_cuts.first")).alias("middle_chars"), "text", output.alias("output"))


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    p, s, m = markers
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, m, -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .otherwise(F.concat(between(p, m), middle, between(s, p))))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut for training to fill in the middle, with digests of the result and of the text
    rebuilt from it."""
    out = fill_in_middle(read_table(spark, root, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
