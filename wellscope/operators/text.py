"""Post preparation and text features as DataFrame operators.

``prepare_posts`` composes the row-wise rules from ``wellscope.functions.text``
with two corpus-level statistics (the length quantile for truncation and, for
the vectoriser, the vocabulary and document frequencies). Only those small
results reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellscope.functions import text as tx
from wellscope.functions.lexicons import Lexicons
from wellscope.operators.joins import one_row

STAT_FEATURES = ["text_length", "suicide_keyword_count", "sentiment_score", "emotion_intensity",
                 "first_person_ratio", "negative_word_ratio"]

PREPARED_POST_COLUMNS = ["post_id", "clean_text", "normalized_text", "text_truncated",
                         "text_length", "suicide_keyword_count", "has_suicide_keywords",
                         *STAT_FEATURES[2:], "class_label"]


def drop_blank_posts(df: DataFrame, text: str = "text", label: str = "class") -> DataFrame:
    """Drop rows with NULL text or label, or text without a non-white-space character."""
    return df.filter(F.col(text).isNotNull() & F.col(label).isNotNull()
                     & F.col(text).rlike("(?U)\\S"))


def add_tokens(df: DataFrame, lex: Lexicons, text: str = "text") -> DataFrame:
    """``cleaned`` text, its ``tokens`` and the space-joined ``clean_text``."""
    df = df.withColumn("cleaned", tx.clean_text(text))
    df = df.withColumn("tokens", tx.tokenize("cleaned", lex.stop_en, lex.stop_zh,
                                             lex.segment_zh, lex.synonyms))
    return df.withColumn("clean_text", F.array_join("tokens", " "))


def add_text_features(df: DataFrame, lex: Lexicons, col: str = "clean_text") -> DataFrame:
    """Length, risk-keyword count and flag, and the four lexicon ratios of ``col``."""
    df = df.withColumns({
        "text_length": F.length(col).cast("int"),
        "suicide_keyword_count": tx.substring_count(col, lex.risk),
    })
    df = df.withColumn("has_suicide_keywords", F.col("suicide_keyword_count") > 0)
    return df.withColumns(tx.lexicon_ratios(col, lex.positive, lex.negative, lex.first_person,
                                            lex.negation))


def length_quantile_cap(df: DataFrame, q: float = 0.95, col: str = "text_length") -> int | None:
    """``floor`` of the exact, linearly interpolated ``q`` quantile of ``col``.

    Spark's ``percentile`` keeps one counter per distinct length, so its state
    is bounded by the longest post, not by the number of posts.
    """
    row = one_row(df.agg(F.percentile(F.col(col), F.lit(q)).alias("q")))
    return None if row["q"] is None else int(row["q"] // 1)


def truncate(df: DataFrame, cap: int | None, col: str = "clean_text") -> DataFrame:
    """``normalized_text`` = the first ``cap`` characters; ``text_truncated`` flags longer text."""
    if cap is None:
        return df.withColumns({"normalized_text": F.col(col), "text_truncated": F.lit(False)})
    return df.withColumns({
        "normalized_text": F.substring(F.col(col), 1, cap),
        "text_truncated": F.length(col) > cap,
    })


def prepare_posts(posts: DataFrame, lex: Lexicons, cap: int | None | str = "auto",
                  q: float = 0.95) -> DataFrame:
    """The prepared post table (one row per kept post).

    Features are computed on each row's own text, never attached by position.
    ``cap='auto'`` measures the truncation cap on these rows; pass a number to
    reuse a cap measured elsewhere, or ``None`` to skip truncation.
    """
    df = drop_blank_posts(posts)
    df = add_tokens(df, lex)
    df = add_text_features(df, lex)
    df = df.withColumn("class_label", tx.label_code("class"))
    if cap == "auto":
        # the cap needs every length first; keep the tokenised rows rather than tokenise twice
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        cap = length_quantile_cap(df, q)
    df = truncate(df, cap)
    return df.select(*PREPARED_POST_COLUMNS)


def with_terms(df: DataFrame, col: str = "clean_text") -> DataFrame:
    """Add ``terms``, every unigram and bigram of a post in order."""
    return df.withColumn("terms", tx.with_bigrams(tx.word_terms(col)))


def post_terms(df: DataFrame, id_col: str = "post_id") -> DataFrame:
    """``(post_id, term, count)`` for every one of a post's ``terms``.

    Terms are counted inside the row, so nothing is shuffled.
    """
    return df.select(id_col, F.inline(tx.value_counts(F.col("terms"))).alias("term", "count"))


def vocabulary(terms: DataFrame, max_features: int = 5000) -> DataFrame:
    """Top terms by corpus frequency (ties by term), with document frequency and rank.

    The per-term sums combine map-side, so frequent terms never gather in one
    task; the top-k selection keeps ``max_features`` rows per partition.
    """
    freq = terms.groupBy("term").agg(F.sum("count").cast("bigint").alias("frequency"),
                                    F.count(F.lit(1)).alias("document_frequency"))
    top = freq.orderBy(F.desc("frequency"), F.asc("term")).limit(max_features)
    order = Window.orderBy(F.desc("frequency"), F.asc("term"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "term", "frequency",
                      "document_frequency")
