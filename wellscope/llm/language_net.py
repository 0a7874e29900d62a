"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; the
largest response of each filter goes to a softmax over the languages. The network
is trained with numpy on labelled text, and applied to all windows of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.sources.tables import read_table

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
DOCUMENTS_PER_LANGUAGE = 400
WINDOWS_PER_DOCUMENT = 6
EPOCHS = 6
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@dataclass
class ByteNet:
    """Filter weights by width, place and byte; their offsets; weights and offsets of the languages."""
    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], seed: int = 5, epochs: int = EPOCHS) -> ByteNet:
    """Fit the network with Adam. Half of the windows are cut short, so short texts are learned too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    data = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(data, texts):
        most = WINDOW if rng.random() < 0.5 else int(rng.integers(12, WINDOW))
        cut = np.frombuffer(text[:most], np.uint8)
        row[:len(cut)] = cut
    values = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    features = len(WIDTHS) * FILTERS
    values |= {"bias": np.zeros(features, np.float32), "out_bias": np.zeros(len(languages), np.float32),
               "out": rng.normal(0, 0.3, (features, len(languages))).astype(np.float32)}
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = {k: np.zeros_like(v) for k, v in values.items()}
    step, at_filter = 0, np.arange(FILTERS)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // 64)):
            x, best, peaks = data[rows], [], []
            for w in WIDTHS:
                length = WINDOW - w + 1
                response = sum(values[w][j][x[:, j:j + length]] for j in range(w))
                peaks.append(response.argmax(axis=1))
                best.append(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(best, 1) + values["bias"], 0)
            error = softmax(hidden @ values["out"] + values["out_bias"])
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ values["out"].T) * (hidden > 0)
            slopes = {"out": hidden.T @ error, "out_bias": error.sum(0), "bias": back.sum(0)}
            for i, w in enumerate(WIDTHS):  # only a filter's peak has a slope
                slopes[w] = np.zeros_like(values[w])
                for j in range(w):
                    seen = np.take_along_axis(x, peaks[i] + j, 1)
                    np.add.at(slopes[w][j], (seen, at_filter), back[:, i * FILTERS:(i + 1) * FILTERS])
            step += 1
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope ** 2 - second[k])
                values[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return ByteNet(languages, {w: values[w] for w in WIDTHS}, values["bias"], values["out"], values["out_bias"])


class WindowScorer:
    """Applies a network to batches of texts. Two neighbouring bytes take one table look-up."""

    def __init__(self, net: ByteNet):
        self.net, self.pairs = net, {}
        for w, f in net.filters.items():
            self.pairs[w] = [(f[j][None, :, :] + f[j + 1][:, None, :]).reshape(65536, -1) if j + 1 < w else f[j]
                             for j in range(0, w, 2)]  # little-endian: the first byte is the low one

    def windows(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of windows with the number of the text that each is from."""
        step, block, owner = WINDOW - max(WIDTHS) + 1, [], []
        for number, text in enumerate(texts):
            count = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
            for start in range(0, count, 512):
                some = min(512, count - start)
                data = np.zeros(some * step + WINDOW - step, np.uint8)
                part = np.frombuffer(text, np.uint8, min(len(data), len(text) - start * step), start * step)
                data[:len(part)] = part
                block.append(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[::step])
                owner += [number] * some
                if len(owner) >= 512:
                    yield np.concatenate(block), np.array(owner)
                    block, owner = [], []
        if owner:
            yield np.concatenate(block), np.array(owner)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of each language over a text's windows."""
        total, seen = np.zeros((len(texts), len(self.net.languages))), np.zeros(len(texts))
        for data, owner in self.windows(texts):
            pair = data[:, :-1].astype(np.uint16) | data[:, 1:].astype(np.uint16) << 8
            best = []
            for w, tables in self.pairs.items():
                length = WINDOW - w + 1
                response = tables[0][pair[:, :length]]
                for j, table in enumerate(tables[1:], 1):
                    source = pair if len(table) == 65536 else data
                    response += table[source[:, 2 * j:2 * j + length]]
                best.append(response.max(axis=1))
            hidden = np.maximum(np.concatenate(best, 1) + self.net.bias, 0)
            np.add.at(total, owner, softmax(hidden @ self.net.out + self.net.out_bias))
            np.add.at(seen, owner, 1)
        return total / seen[:, None]


def training_windows(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE,
                     per_document: int = WINDOWS_PER_DOCUMENT) -> pd.DataFrame:
    """``lang`` and ``piece`` for about ``per_language`` distinct texts of each language, chosen by hash: up to
    ``per_document`` windows each, spread over the whole text.

    One count for each language reaches the driver; the network has an output for each anyway.
    """
    known = docs.where("lang is not null and length(text) > 0").select("lang", "text")
    counts = known.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n")).collect()
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], per_language / r["n"])]) if counts else F.lit(None).cast("map<string,double>")
    # A hash as a fraction of 1
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.where(drawn < F.try_element_at(share, F.col("lang"))).distinct()
    count = F.least(F.lit(per_document), F.ceil(F.length("text") / WINDOW)).cast("int")
    return (chosen.withColumn("_count", count)
            .withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
            .select("lang", F.lower(F.substring(
                F.col("text"), (F.floor(F.col("_at") * F.length("text") / F.col("_count")) + 1).cast("int"),
                F.lit(WINDOW))).alias("piece"))
            .orderBy("lang", "piece").toPandas())


def fit_language_net(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNet | None:
    """Train on the ``text`` and ``lang`` of ``docs``; None where no row has both."""
    sample = training_windows(docs, per_language)
    return train([x.encode() for x in sample["piece"]], list(sample["lang"])) if len(sample) else None


def predicted_language(text: Column, net: ByteNet | None) -> Column:
    """``struct<lang, score>`` of a text: the likeliest language and its probability.

    Texts that are null or have no letter get ``und`` with score 0, as do all without a network.
    """
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer, names = WindowScorer(net), np.array(net.languages, dtype=object)
        for batch in batches:
            scores = scorer.scores([x.encode() if x else b"" for x in batch])
            yield pd.DataFrame({"lang": names[scores.argmax(1)], "score": scores.max(1).clip(0, 1)})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.pandas_udf(predict, RESULT)(F.lower(text))
                  ).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of all documents, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    net = fit_language_net(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predicted_language(F.col("text"), net).alias("_p"))
            .select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score")))
