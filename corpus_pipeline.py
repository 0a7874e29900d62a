"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps, with their
columns; the last one returns packed pieces. Between stages, documents are written and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.llm import language_net, packing, quality_model, shingle_join, source_mix
from wellscope.session import run_path
from wellscope.sources.tables import read_table, write_and_reload


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those that could be in any of the languages."""
    net = language_net.fit_language_net(docs)
    found = docs.withColumn("_language", language_net.predicted_language(F.col("text"), net))
    likely = 1.2 / len(net.languages) if net else 0.0
    return found.where((F.col("_language.lang") != "und") & (F.col("_language.score") >= likely)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that read like those which the text heuristics call bad."""
    score = quality_model.quality_score(F.col("text"), quality_model.fit_quality_scorer(docs))
    return docs.withColumn("_score", score).where(F.col("_score") >= quality_model.LEAST_SCORE).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat both id and text are one document. Ids may be null, which counts as larger than
    all others, or shared by different texts; of equal ids, a hash of the text decides.
    """
    text_hash = F.xxhash64("text")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), text_hash.alias("text_hash"))
    groups = shingle_join.similar_groups(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id.id").alias("_id"), F.col("doc_id.text_hash").alias("_text_hash")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_text_hash")),
                     "left_semi").dropDuplicates(["doc_id", "text"])


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop or repeat documents so that each source has its share of all words, and deal them by the schedule."""
    return source_mix.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("source mix", weighted_mix),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, root), run_path(spark, name.replace(" ", "-")))
    return docs
