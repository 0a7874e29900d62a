"""Readers for the stored tables and the writers jobs use for their outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SURVEY = "survey_responses"
PREDICTIONS = "survey_predictions"
POSTS = "posts"
POST_SCORES = "post_scores"
POST_CLUSTERS = "post_clusters"
POST_TIMES = "post_times"
UPLOADS = "upload_files"
LEXICON = "lexicon_terms"
FEATURE_WEIGHTS = "feature_weights"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies.

    Re-delivered rows are byte-for-byte copies, so keeping any one of them is
    exact; the shuffle is on the key, which is unique apart from the copies, so
    it cannot be skewed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def survey_responses(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, root, SURVEY)
    return distinct_by_key(df, "response_id") if distinct else df


def post_scores(spark: SparkSession, root: str) -> DataFrame:
    return distinct_by_key(read_table(spark, root, POST_SCORES), "score_id")


def post_clusters(spark: SparkSession, root: str) -> DataFrame:
    return distinct_by_key(read_table(spark, root, POST_CLUSTERS), "post_id")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` (Parquet by default, CSV with a header for reports).

    By default an existing table at ``path`` is an error rather than replaced,
    so a job never deletes data it did not write in the same run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Persist ``df`` as Parquet and return a DataFrame reading it back.

    Reading the written table cuts the lineage, so downstream stages and any
    retried task start from stored data rather than recomputing the plan.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def nan_to_null(col):
    """Double NaN becomes NULL so that aggregates skip it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# Uploaded questionnaire headers use dotted names; tables use these instead.
CSV_RENAMES = {"happiness.score": "happiness_score", "time": "event_time",
               "period.name": "period_name", "start.time": "start_time", "phq.day": "phq_day"}


def read_csv(spark: SparkSession, path: str, schema=None, limit: int | None = None,
             encoding: str = "UTF-8", multiline: bool = True, options: dict | None = None) -> DataFrame:
    """Header CSV scan with quoted multi-line fields; dotted column names are renamed.

    Without ``schema`` the column types are inferred (an extra pass over the
    files). A ``limit`` keeps the first rows only, for previews. ``options`` are
    further ones of Spark's CSV reader.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline).option("encoding", encoding).options(**(options or {})))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    df = df.toDF(*[CSV_RENAMES.get(c, c.replace(".", "_")) for c in df.columns])
    return df.limit(limit) if limit is not None else df


def load_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Every table under ``root`` that exists (all known tables by default), by name."""
    from wellscope.streaming.batch_tables import path_exists
    wanted = names or [SURVEY, PREDICTIONS, POSTS, POST_SCORES, POST_CLUSTERS, UPLOADS, LEXICON,
                       FEATURE_WEIGHTS]
    return {n: read_table(spark, root, n) for n in wanted if path_exists(spark, table_path(root, n))}
