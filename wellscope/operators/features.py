"""Model feature construction: survey regression features and the post feature layout.

Post features are six standardised statistics at positions 0..5 followed by the
TF-IDF block at ``5 + rank`` of each vocabulary term. The same layout is
available in long form (one row per non-zero position) and as sparse ML
vectors built by Spark ML stages.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wellscope.functions import text as tx
from wellscope.operators import text as ops
from wellscope.operators.sampling import smote
from wellscope.operators.scaling import moments, standardize
from wellscope.operators.vectors import joined_vector

SEX_CODES = {"female": 0, "male": 1, "transgender": 2}
PERIOD_CODES = {"morning": 0, "midday": 1, "evening": 2}
EXTRA_ITEMS = [f"q{i}" for i in range(10, 48)]


def code_of(col: str, codes: dict[str, int]):
    """Exact-match ordinal code; anything else is NULL."""
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, F.col(col))


def survey_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Regression features of prepared submissions carrying their source columns.

    Squares and products use the raw values; every NULL feature then becomes 0.
    Returns the frame and the feature column names (in layout order).
    """
    extra = [c for c in EXTRA_ITEMS if c in df.columns]
    feats = {
        "age": F.col("age"), "age_squared": F.col("age") * F.col("age"),
        "sex_encoded": code_of("sex", SEX_CODES),
        "happiness_score": F.col("happiness_score"),
        "happiness_squared": F.col("happiness_score") * F.col("happiness_score"),
        "phq_day": F.col("phq_day"), "day_squared": F.col("phq_day") * F.col("phq_day"),
        "period_encoded": code_of("period_name", PERIOD_CODES),
        "age_happiness": F.col("age") * F.col("happiness_score"),
    }
    out = df.withColumns({k: v.cast("double") for k, v in feats.items()})
    out = out.withColumn("sex_happiness", F.col("sex_encoded") * F.col("happiness_score"))
    for c in extra:
        out = out.withColumns({c: F.col(c).cast("double"), f"{c}_squared": F.col(c) * F.col(c)})
    names = list(feats) + ["sex_happiness"] + [x for c in extra for x in (c, f"{c}_squared")]
    out = out.withColumns({c: F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(0.0)) for c in names})
    return out, names


def stat_feature_names() -> list[str]:
    return list(ops.STAT_FEATURES)


def tfidf_stages(vocab_terms: list[str], doc_freqs: list[int], n_docs: int):
    """Spark ML stages turning a ``terms`` array into L2-normalised TF-IDF vectors."""
    import math
    cv = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="_terms", outputCol="_tf")
    idf = Vectors.dense([math.log((1.0 + n_docs) / (1.0 + d)) + 1.0 for d in doc_freqs]) \
        if vocab_terms else Vectors.dense([])
    scale = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf_raw")
    norm = Normalizer(p=2.0, inputCol="_tfidf_raw", outputCol="tfidf")
    return cv, scale, norm


def fit_post_layout(posts: DataFrame, labelled: DataFrame, max_features: int = 5000) -> dict:
    """Measure what the layout needs: vocabulary and document frequencies over ``posts``
    (all kept posts), and standardisation moments over ``labelled``."""
    terms = ops.post_terms(ops.with_terms(posts))
    vocab = ops.vocabulary(terms, max_features).orderBy("rank").collect()
    return {
        "terms": [r.term for r in vocab],
        "doc_freqs": [r.document_frequency for r in vocab],
        "n_docs": posts.count(),
        "moments": moments(labelled, stat_feature_names()),
    }


def post_vectors(df: DataFrame, layout: dict) -> DataFrame:
    """Add ``features``: the six standardised statistics then the TF-IDF block, sparse."""
    stats = stat_feature_names()
    scaled = standardize(df, stats, stats=layout["moments"])
    scaled = scaled.withColumn("_terms", tx.with_bigrams(tx.word_terms("clean_text")))
    cv, scale, norm = tfidf_stages(layout["terms"], layout["doc_freqs"], layout["n_docs"])
    v = norm.transform(scale.transform(cv.transform(scaled)))
    asm = VectorAssembler(inputCols=[f"{c}_scaled" for c in stats] + ["tfidf"],
                          outputCol="features", handleInvalid="keep")
    return asm.transform(v).drop("_terms", "_tf", "_tfidf_raw")


def balanced_posts(rows: DataFrame, layout: dict, k: int = 5, seed: int = 42) -> DataFrame:
    """``label`` and ``features`` of ``rows``, with synthetic rows of the smaller class until both are equal.

    ``rows`` come from :func:`post_vectors`. Neighbours are the nearest by all features. ``row_key`` tells
    rows apart, as synthetic ones share the ``post_id`` of the post that they start from.
    """
    scaled = [f"{c}_scaled" for c in stat_feature_names()]
    weights = F.unwrap_udt("tfidf")
    parts = rows.select("post_id", "label", *[F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).alias(c) for c in scaled],
                        F.map_from_arrays(weights["indices"], weights["values"]).alias("weights"))
    mixed = smote(parts, "post_id", "label", scaled, k, seed, sparse="weights")
    out = mixed.select("post_id", "synthetic", "label", joined_vector(scaled, "weights", len(feature_names(layout))).alias("features"))
    return out.withColumn("row_key", F.xxhash64("post_id", "synthetic", "features"))


def feature_names(layout: dict) -> list[str]:
    return stat_feature_names() + [f"tfidf_{t}" for t in layout["terms"]]


def tfidf_weights(posts: DataFrame, vocab: list[Row], n_docs: int) -> DataFrame:
    """``post_id``, ``term``, ``rank`` and ``weight`` of every vocabulary term in every post with ``terms``.

    Each post is weighed and normalised within its row, so nothing is shuffled. The vocabulary's size is a
    parameter, whatever the number of posts.
    """
    spark = posts.sparkSession
    if not vocab:
        return spark.createDataFrame([], "post_id long, term string, rank int, weight double")
    rows = posts.select("post_id", F.col("terms").alias("_terms"))
    for stage in tfidf_stages([r.term for r in vocab], [r.document_frequency for r in vocab], n_docs):
        rows = stage.transform(rows)
    vector = F.unwrap_udt("tfidf")
    held = rows.select("post_id", F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias("place", "weight"))
    names = spark.createDataFrame([(i, r.term, r["rank"]) for i, r in enumerate(vocab)], "place int, term string, rank int")
    return held.join(F.broadcast(names), "place").select("post_id", "term", "rank", "weight")


def assemble_long(posts: DataFrame, max_features: int = 5000) -> DataFrame:
    """Long form of the layout for labelled posts: one row per non-zero position."""
    stats = stat_feature_names()
    posts = ops.with_terms(posts).select("post_id", "class_label", *stats, "terms").persist(StorageLevel.MEMORY_AND_DISK)
    labelled = posts.filter(F.col("class_label").isNotNull())
    vocab = ops.vocabulary(ops.post_terms(posts), max_features).collect()
    scaled = standardize(labelled, stats)
    stat_rows = scaled.select("post_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"{c}_scaled").alias("value"))
        for i, c in enumerate(stats)])).alias("s")).select("post_id", "s.*")
    weights = tfidf_weights(labelled, vocab, posts.count())
    tfidf_rows = weights.select("post_id", (F.col("rank") + len(stats) - 1).cast("int").alias("position"),
                                F.concat(F.lit("tfidf_"), F.col("term")).alias("feature"),
                                F.col("weight").alias("value"))
    return stat_rows.unionByName(tfidf_rows).filter(F.col("value") != 0)
