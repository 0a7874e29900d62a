"""A quality classifier learned from heuristics instead of labels.

Several cheap labellers vote on each document or abstain. Expectation-maximisation
estimates how far each can be trusted from how their votes overlap, over the counts
of all vote patterns in the corpus. The posterior of each document's votes then
trains a linear scorer over hashed features, which judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.sources.tables import read_table

BUCKETS = 1 << 12
TRAINING_DOCUMENTS = 4000
LEAST_SCORE = 0.1
SYMBOLS = b"#*$%&<>"
PUNCTUATION = b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = b"abcdefghijklmnopqrstuvwxyz"
# Each sort of bad text is seen by two labellers or more; how they overlap shows which to trust.
LABELLERS = ("symbols", "capitals", "list_marks", "repeated_words", "repeated_lines", "shouting", "punctuation",
             "variety")


def share_vote(share: float, good: float, bad: float) -> int:
    """1 for a share up to ``good``, -1 from ``bad`` on, 0 between."""
    return 1 if share <= good else -1 if share >= bad else 0


def repeated_share(words: list[bytes]) -> float:
    """The share of words equal to the one before."""
    return sum(map(eq, words, words[1:])) / max(1, len(words))


def votes(text: bytes) -> tuple[int, ...]:
    """One vote per labeller: 1 good, -1 bad, 0 abstains. A text of under 3 words gets none."""
    words = text.split()
    n = len(words)
    if n < 3:
        return (0,) * len(LABELLERS)
    without = lambda characters: len(text) - len(text.translate(None, characters))
    upper, lower = without(UPPER), without(LOWER)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (share_vote(without(SYMBOLS) / n, 0.05, 0.3),
            share_vote(upper / max(1, upper + lower), 0.2, 0.4),
            share_vote(text.count(b"|") / n, 0.02, 0.15),
            share_vote(repeated_share(words), 0.05, 0.2),
            share_vote(1 - len(set(lines)) / len(lines), 0.1, 0.3) if len(lines) > 3 else 0,
            share_vote(text.count(b"!") / n, 0.05, 0.3),
            share_vote(without(PUNCTUATION) / n, 0.1, 0.3),
            share_vote(1 - len(set(words)) / n, 0.7, 0.85) if n > 30 else 0)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500
                        ) -> tuple[np.ndarray, np.ndarray]:
    """The chance that documents with each pattern of votes are good, and each labeller's habits.

    Habits, by class (bad, good), labeller and vote (bad, none, good), are the chances of each vote.
    Within a class, labellers vote independently in this model. At the start, documents with a
    bad vote are likely bad, and the others likely good.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns == -1).any(axis=1), 0.02, 0.98)
    habits = None
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        seen = np.einsum("cp,plv->clv", weight, cast) + 0.1  # so no chance is 0
        new = seen / seen.sum(axis=2, keepdims=True)
        fit = np.einsum("clv,plv->cp", np.log(new), cast) + np.log(weight.sum(axis=1) + 1)[:, None]
        good = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))
        if habits is not None and np.abs(new - habits).max() < 1e-9:
            break
        habits = new
    return good, new


def hashed_features(text: bytes) -> tuple[np.ndarray, float]:
    """The hashed buckets of all runs of three bytes, and the share of repeated words."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> 20
    return grams, repeated_share(text.split())


def feature_row(text: bytes) -> np.ndarray:
    """Mean counts of a whole text's buckets, its share of repeated words, and 1; long texts are read in parts."""
    row, grams = np.zeros(BUCKETS + 2, np.float32), max(1, len(text) - 2)
    for start in range(0, len(text) - 2, 1 << 20):
        row[:BUCKETS] += np.bincount(hashed_features(text[start:start + (1 << 20) + 2])[0], minlength=BUCKETS)
    row[:BUCKETS] *= 30 / grams
    row[BUCKETS:] = 10 * repeated_share(text.split()), 1
    return row


def train_scorer(x: np.ndarray, posterior: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on rows of features by Adam; the last two weights are for repeated words and the offset."""
    # Bad documents are rarer: both classes weigh the same.
    weight = np.where(posterior >= 0.5, 0.5 / max(1, (posterior >= 0.5).sum()), 0.5 / max(1, (posterior < 0.5).sum()))
    w, first, second = (np.zeros(BUCKETS + 2, np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = (weight * (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) - posterior)).astype(np.float32)
        slope = error @ x + 1e-5 * w
        first += 0.1 * (slope - first)
        second += 0.001 * (slope ** 2 - second)
        w -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return w


def vote_patterns(docs: DataFrame) -> pd.DataFrame:
    """How many documents have each pattern of votes; there are 3 ** 8 patterns at most."""
    def cast(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda x: ",".join(map(str, votes((x or "").encode()))))

    cast.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    pattern = F.pandas_udf(cast, T.StringType())(F.col("text"))
    return docs.select(pattern.alias("votes")).groupBy("votes").count().orderBy("votes").toPandas()


def training_rows(docs: DataFrame, most: int) -> DataFrame:
    """``votes`` and ``row`` (features) of about ``most`` of the distinct texts, chosen by hash."""
    texts = docs.where("text is not null").select("text")
    share = most / max(1, texts.agg(F.approx_count_distinct("text", 0.02)).first()[0])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [text.encode() for text in batch]
            yield pd.DataFrame({"votes": [list(votes(x)) for x in data], "row": [feature_row(x).tobytes() for x in data]})

    describe.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    kind = T.StructType().add("votes", T.ArrayType(T.IntegerType())).add("row", "binary")
    chosen = texts.where(drawn < share).distinct()
    return chosen.select(F.xxhash64("text").alias("_order"), F.pandas_udf(describe, kind)("text").alias("_d")).select("_order", "_d.*")


def fit_quality_scorer(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Weights of the scorer, from the votes on all ``docs`` and about ``most`` of their distinct texts.

    None where no labeller votes.
    """
    patterns = vote_patterns(docs)
    patterns = patterns[patterns["votes"].str.contains("1")]  # a vote of 1 or -1
    if not len(patterns):
        return None
    table = np.array([[int(v) for v in x.split(",")] for x in patterns["votes"]])
    posterior, _ = estimate_accuracies(table, patterns["count"].to_numpy(float))
    by_votes = dict(zip(map(tuple, table.tolist()), posterior))
    sample = [r for r in training_rows(docs, most).orderBy("_order").collect() if tuple(r["votes"]) in by_votes]
    if not sample:
        return None
    return train_scorer(np.stack([np.frombuffer(r["row"], np.float32) for r in sample]), np.array([by_votes[tuple(r["votes"])] for r in sample]))


def quality_score(text: Column, weights: np.ndarray | None) -> Column:
    """The chance that a whole text is good. Null and empty texts, or texts of under 3 words, get 0.5."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text: str | None) -> float:
            data = (text or "").encode()
            if weights is None or len(data.split(None, 3)) < 3:
                return 0.5
            total, grams = 0.0, 0
            for start in range(0, len(data) - 2, 1 << 20):  # so long texts take little memory
                found, _ = hashed_features(data[start:start + (1 << 20) + 2])
                total, grams = total + weights[found].sum(), grams + len(found)
            linear = 30 * total / max(1, grams) + 10 * repeated_share(data.split()) * weights[-2] + weights[-1]
            linear *= grams / (grams + 60)  # a short text says less
            return float(1 / (1 + np.exp(-np.clip(linear, -50, 50))))

        for batch in batches:
            yield batch.map(one).astype(float)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, T.DoubleType())(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of all documents, and whether they are kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_quality_scorer(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= LEAST_SCORE)
