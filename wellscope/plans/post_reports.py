"""Post jobs: preparation, text features, vocabulary, TF-IDF and cluster reports."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellscope.functions import text as tx
from wellscope.functions.lexicons import Lexicons, load_lexicons
from wellscope.operators import analytics, features
from wellscope.operators import text as ops
from wellscope.operators.clustering import cluster_quality
from wellscope.operators.joins import attach_small
from wellscope.operators.partitioning import spread
from wellscope.operators.scaling import standardize
from wellscope.session import run_path
from wellscope.sources.tables import POST_TIMES, POSTS, post_clusters, read_table, write_and_reload

log = logging.getLogger(__name__)

# Risk tiers of the dashboard's cluster page.
HIGH_RATE, MEDIUM_RATE, ACUTE_LENGTH = 0.5, 0.3, 80


def raw_posts(spark: SparkSession, root: str) -> DataFrame:
    """The stored posts, spread over the cores when the file is a single small block."""
    return spread(read_table(spark, root, POSTS))


def prepared_posts(spark: SparkSession, root: str, truncate: bool = False) -> DataFrame:
    """Prepared posts; truncation (a corpus quantile) only when asked for."""
    lex = load_lexicons(spark, root)
    return ops.prepare_posts(raw_posts(spark, root), lex, cap="auto" if truncate else None)


def prepare_posts_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, tokenise, label and featurise every post; write the prepared table.

    Logs how many rows were dropped as blank or unlabelled and the class counts.
    """
    raw = raw_posts(spark, root)
    counts = raw.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("text").isNull() | ~F.col("text").rlike("(?U)\\S")).alias("blank"),
                     F.count_if(F.col("class").isNull()).alias("unlabelled")).collect()[0]
    log.info("posts: %d rows, %d blank, %d without a class", counts["rows"], counts["blank"],
             counts["unlabelled"])
    table = ops.prepare_posts(raw, load_lexicons(spark, root))
    path = out or run_path(spark, "prepared_posts")
    result = write_and_reload(table, path)
    dist = {r["class_label"]: r["count"] for r in result.groupBy("class_label").count().collect()}
    log.info("posts kept %d; class distribution %s", sum(dist.values()), dist)
    return result


def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Each post's text after the character, white-space, URL and repeat rules."""
    return raw_posts(spark, root).select("post_id", tx.clean_text("text").alias("clean_text"))


def segment_chinese_posts(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary segmentation of posts whose cleaned text holds Chinese characters."""
    lex = load_lexicons(spark, root)
    df = raw_posts(spark, root).select("post_id", tx.clean_text("text").alias("c"))
    return df.filter(tx.has_cjk("c")).select("post_id", tx.segment_cjk("c", lex.segment_zh)
                                            .alias("tokens"))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tokens of each post's cleaned text."""
    lex = load_lexicons(spark, root)
    df = ops.add_tokens(raw_posts(spark, root), lex)
    return df.select("post_id", "tokens", F.col("clean_text").alias("clean_tokens_text"),
                     F.size("tokens").alias("token_count"))


def truncate_posts_to_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Cap every prepared post at the 95th-percentile cleaned length."""
    df = prepared_posts(spark, root)
    cap = ops.length_quantile_cap(df)
    out = ops.truncate(df, cap)
    return out.select("post_id", F.lit(cap).cast("int").alias("cap"), "normalized_text",
                      "text_truncated")


def approx_length_cap(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th-percentile length cap from a mergeable sketch, and its truncation count."""
    df = prepared_posts(spark, root).select("text_length")
    q = df.agg(F.percentile_approx("text_length", 0.95, accuracy).alias("q"),
               F.count(F.lit(1)).alias("rows")).collect()[0]
    cap = None if q["q"] is None else int(q["q"])
    truncated = F.count_if(F.col("text_length") > F.lit(cap)) if cap is not None else F.lit(0)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(cap).cast("int").alias("cap"),
                  truncated.cast("bigint").alias("truncated"))


def risk_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Risk-keyword occurrences per prepared post and the has-any flag."""
    return prepared_posts(spark, root).select("post_id", "suicide_keyword_count",
                                              "has_suicide_keywords")


def lexicon_ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment, intensity, first-person and negation ratios per prepared post."""
    return prepared_posts(spark, root).select("post_id", *ops.STAT_FEATURES[2:])


def tfidf_vocabulary(spark: SparkSession, root: str, max_features: int = 5000) -> DataFrame:
    """The most frequent unigrams and bigrams of the prepared corpus."""
    return ops.vocabulary(ops.post_terms(ops.with_terms(prepared_posts(spark, root))), max_features)


def tfidf_weights(spark: SparkSession, root: str, max_features: int = 5000) -> DataFrame:
    """L2-normalised TF-IDF weight of every vocabulary term in every post."""
    posts = ops.with_terms(prepared_posts(spark, root)).select("post_id", "terms").persist(StorageLevel.MEMORY_AND_DISK)
    vocab = ops.vocabulary(ops.post_terms(posts), max_features).collect()
    return features.tfidf_weights(posts, vocab, posts.count()).select("post_id", "term", "weight")


def frequent_positive_words(posts: DataFrame, lex: Lexicons, n: int = 200) -> DataFrame:
    """Rank, word and count of the most frequent words of the raw ``posts`` labelled suicide."""
    pos = ops.drop_blank_posts(posts).filter(tx.label_code("class") == 1)
    words = pos.select(F.explode(tx.cloud_words("text")).alias("word"))
    words = words.filter(~F.array_contains(tx.literal_array(lex.stop_en), F.col("word")))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
                      .cast("int").alias("rank"), "word", "count")


def top_terms_positive_posts(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Most frequent raw-text words of posts labelled suicide (the word cloud's table)."""
    return frequent_positive_words(raw_posts(spark, root), load_lexicons(spark, root), n)


def label_on_sentiment(posts: DataFrame) -> DataFrame:
    """Least-squares line of the label on sentiment over labelled prepared ``posts``."""
    df = posts.filter(F.col("class_label").isNotNull()).withColumn("class_label", F.col("class_label").cast("double"))
    return analytics.linear_trend(df, "sentiment_score", "class_label")


def sentiment_label_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of the label on sentiment over labelled prepared posts."""
    return label_on_sentiment(prepared_posts(spark, root))


def keyword_prevalence_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of posts with any risk keyword, by posting time; weeks start on Monday."""
    times = read_table(spark, root, POST_TIMES).filter(F.col("posted_at").isNotNull())
    posts = prepared_posts(spark, root).select("post_id", "has_suicide_keywords").join(times, "post_id")
    weeks = posts.groupBy(F.date_trunc("week", "posted_at").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("has_suicide_keywords").alias("keyword_posts"))
    return weeks.withColumn("share", F.col("keyword_posts") / F.col("posts"))


def distinctive_terms_by_class(spark: SparkSession, root: str, max_features: int = 5000) -> DataFrame:
    """How strongly each vocabulary term marks posts labelled suicide: its log odds ratio between the classes.

    Terms and labels of every post are counted in one pass, of which the vocabulary keeps its part.
    """
    posts = prepared_posts(spark, root).select("post_id", "clean_text", "class_label").persist(StorageLevel.MEMORY_AND_DISK)
    classes = posts.agg(F.count_if(F.col("class_label") == 1).alias("n1"), F.count_if(F.col("class_label") == 0).alias("n0")).first()
    terms = posts.select("class_label", F.inline(tx.value_counts(tx.with_bigrams(tx.word_terms("clean_text")))).alias("term", "count"))
    counts = terms.groupBy("term").agg(F.sum("count").alias("frequency"), F.count_if(F.col("class_label") == 1).alias("suicide_posts"),
                                       F.count_if(F.col("class_label") == 0).alias("other_posts"))
    a, b = F.col("suicide_posts"), F.col("other_posts")
    odds = ((a + 0.5) * (classes["n0"] - b + 0.5)) / ((b + 0.5) * (classes["n1"] - a + 0.5))
    return (counts.orderBy(F.desc("frequency"), "term").limit(max_features)
            .select("term", "suicide_posts", "other_posts", F.round(F.log(odds), 6).alias("log_odds")))


def _clustered(spark: SparkSession, root: str) -> DataFrame:
    clusters = post_clusters(spark, root).filter(F.col("cluster").isNotNull())
    return prepared_posts(spark, root).join(clusters, "post_id")


def post_cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: mean and sample std of length and keywords, label rate, posts (4 decimals)."""
    df = _clustered(spark, root)
    def r(c):
        return F.bround(c, 4)
    return df.groupBy("cluster").agg(
        r(F.avg("text_length")).alias("length_mean"), r(F.stddev_samp("text_length")).alias("length_std"),
        r(F.avg("suicide_keyword_count")).alias("keyword_mean"),
        r(F.stddev_samp("suicide_keyword_count")).alias("keyword_std"),
        r(F.avg("class_label")).alias("label_mean"), F.count(F.lit(1)).alias("posts"))


def post_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Posts and share per cluster id, largest first."""
    df = post_clusters(spark, root).filter(F.col("cluster").isNotNull())
    counts = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select("cluster", "posts",
                         (F.col("posts") / F.sum("posts").over(Window.partitionBy())).alias("share")) \
        .orderBy(F.desc("posts"), "cluster")


def risk_tier(rate: str = "label_rate", length: str = "avg_length"):
    """high (high_acute when posts are short), medium or low from the label rate."""
    r = F.when(F.col(rate) > 1, F.col(rate) / (1 + F.col(rate))).otherwise(F.col(rate))
    return (F.when((r > HIGH_RATE) & (F.col(length) < ACUTE_LENGTH), F.lit("high_acute"))
            .when(r > HIGH_RATE, F.lit("high")).when(r > MEDIUM_RATE, F.lit("medium"))
            .otherwise(F.lit("low")))


def post_cluster_dashboard(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Profile and risk tier of every cluster 0..k-1, absent clusters as zeros."""
    prof = _clustered(spark, root).groupBy("cluster").agg(
        F.avg("text_length").alias("avg_length"), F.avg("suicide_keyword_count").alias("avg_keywords"),
        F.avg("class_label").alias("label_rate"))
    spine = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    out = attach_small(spine, prof, ["cluster"]).select(
        "cluster", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["avg_length", "avg_keywords", "label_rate"]])
    return out.withColumn("risk_tier", risk_tier()).orderBy("cluster")


def class_weights_posts(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights and the positive-class weight over labelled posts."""
    from wellscope.operators.sampling import class_weights
    df = prepared_posts(spark, root).filter(F.col("class_label").isNotNull())
    return class_weights(df, "class_label")


def assemble_post_features(spark: SparkSession, root: str, max_features: int = 5000) -> DataFrame:
    """Long-form model features: six standardised statistics, then TF-IDF by vocabulary rank."""
    posts = prepared_posts(spark, root)
    return features.assemble_long(posts, max_features)


def post_cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette, Calinski-Harabasz and Davies-Bouldin index of the stored post clusters."""
    names = ["text_length", "suicide_keyword_count", "sentiment_score", "emotion_intensity"]
    posts = _clustered(spark, root).select("cluster", *[F.col(c).cast("double").alias(c) for c in names]).persist(StorageLevel.MEMORY_AND_DISK)
    return cluster_quality(standardize(posts, names, replace=True), names)
