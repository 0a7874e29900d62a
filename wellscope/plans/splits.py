"""Sampling, splitting and balancing jobs for the model pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import features as fx
from wellscope.operators import sampling as sm
from wellscope.operators.partitioning import right_size
from wellscope.plans.post_reports import prepared_posts
from wellscope.plans.survey_reports import prepared

SEED = 42


def labelled_posts(spark: SparkSession, root: str) -> DataFrame:
    return prepared_posts(spark, root).filter(F.col("class_label").isNotNull())


def sample_posts_exact(spark: SparkSession, root: str, n: int = 15_000, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, N)`` prepared posts without replacement."""
    return sm.sample_exact(prepared_posts(spark, root).select("post_id"), n, "post_id", seed)


def oversample_minority(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Bootstrap the smaller suicide class up to the size of the other class."""
    df = labelled_posts(spark, root).select("post_id", "class_label")
    return sm.bootstrap_minority(df, "post_id", "class_label", seed)


def stratified_split_posts(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """80/20 split of labelled posts keeping class proportions."""
    df = labelled_posts(spark, root).select("post_id", "class_label")
    return sm.stratified_split(df, "post_id", "class_label", 0.2, seed) \
        .select("post_id", "class_label", "split")


def stratified_kfold_posts(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five class-balanced folds of labelled posts."""
    df = labelled_posts(spark, root).select("post_id", "class_label")
    return sm.kfold(df, "post_id", k, seed, label="class_label").select("post_id", "class_label", "fold")


def train_test_split_survey(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """80/20 split of prepared submissions."""
    df = prepared(spark, root).select("response_id")
    return sm.train_test_split(df, "response_id", 0.2, seed).select("response_id", "split")


def kfold_assign_survey(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five shuffled folds of prepared submissions."""
    df = prepared(spark, root).select("response_id")
    return sm.kfold(df, "response_id", k, seed).select("response_id", "fold")


def grouped_split_survey(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """80/20 split drawing whole respondents."""
    df = prepared(spark, root).select("response_id", "user_id")
    return sm.grouped_split(df, "user_id", 0.2, seed).select("response_id", "user_id", "split")


SURVEY_SOURCE_COLUMNS = ["age", "sex", "happiness_score", "phq_day", "period_name",
                         *fx.EXTRA_ITEMS]


def encode_survey_features(spark: SparkSession, root: str) -> DataFrame:
    """Regression features of every prepared submission."""
    df = prepared(spark, root, keep=SURVEY_SOURCE_COLUMNS)
    feats, _ = fx.survey_features(df)
    return feats.select("response_id", "age", "age_squared", "sex_encoded", "happiness_score",
                        "happiness_squared", "phq_day", "day_squared", "period_encoded",
                        "age_happiness", "sex_happiness")


def mean_baseline_predictions(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Predict each test submission's total as the mean total of the training rows."""
    df = prepared(spark, root).select("response_id", "phq9_total")
    split = sm.train_test_split(df, "response_id", 0.2, seed)
    mean = split.filter(F.col("split") == "train").agg(F.avg("phq9_total")).collect()[0][0]
    return split.filter(F.col("split") == "test").select(
        "response_id", F.col("phq9_total").alias("actual"),
        F.lit(mean).cast("double").alias("predicted"))


def iterative_impute_survey(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Chained-regression imputation of every numeric column of the distinct submissions."""
    from pyspark.sql import types as T
    from wellscope.operators.impute import iterative_impute
    from wellscope.sources.tables import survey_responses
    df = survey_responses(spark, root)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return iterative_impute(df, cols, "response_id", rounds)


def embed_posts(spark: SparkSession, root: str, make_encoder=None, dim: int = 768) -> DataFrame:
    """Sentence vectors of every prepared post's normalised text (zeros without an encoder)."""
    from wellscope.operators.embeddings import embed_text
    posts = prepared_posts(spark, root, truncate=True)
    return embed_text(posts, "normalized_text", make_encoder, dim).select("post_id", "embedding")


def smote_balance_posts(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Training posts plus synthetic minority rows between exact nearest neighbours."""
    from wellscope.operators.text import STAT_FEATURES
    posts = labelled_posts(spark, root)
    split = sm.stratified_split(posts.select("post_id", "class_label"), "post_id", "class_label", 0.2, seed)
    train = posts.join(split.filter(F.col("split") == "train").select("post_id"), "post_id")
    # several passes follow (counts, blocks, ranks), so the prepared rows are kept once
    train = right_size(train.select("post_id", "class_label", *STAT_FEATURES))
    return sm.smote(train, "post_id", "class_label", STAT_FEATURES, k, seed)
