"""Text rules, and how much a document reads like trusted ones.

Hashed word n-grams are counted in trusted documents and in the whole corpus. A
document's score is the mean logarithm of the ratio of both distributions over its
n-grams. Every document is judged by the same threshold, without sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.sources.tables import read_table

BUCKETS = 1 << 16
ID_BUCKETS = 1 << 20
WINDOW = 8
THRESHOLD = -0.1
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words parted by ASCII white space."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def pair_hashes(hashes: Column, apart: int) -> Column:
    """A hash of each element with the one ``apart`` places after it."""
    return F.zip_with(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - apart, F.lit(0))),
                      F.slice(hashes, F.lit(1 + apart), F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more."""
    def from_hashes(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            same = lambda k, p: F.coalesce(F.get(pairs, k)["h"] == p["h"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(pairs, lambda p, k: F.when(k > 0, same(k - 1, p)).otherwise(False) | same(k + 1, p)),
                lambda p: p["i"]))

        # Each window adds the words that lie after the end of the one before.
        covered = F.aggregate(
            let(ordered, starts), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda a, i: F.struct((i + WINDOW).alias("end"),
                                  (a["words"] + i + WINDOW - F.greatest(a["end"], i)).alias("words")))["words"]
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)

    # A hash of eight words joins two hashes of four, and so on.
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(
        pair_hashes(one, 1), lambda two: let(pair_hashes(two, 2), lambda four: pair_hashes(four, 4))))
    return F.when(F.size(words) > WINDOW, let(hashes, from_hashes)).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def gram_hashes(words: Column) -> Column:
    """A hash of each word, and of each pair of neighbours."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(h, pair_hashes(h, 1)))


def bucket_of(gram: str, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def target_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket``, ``ratio``: the log ratio of each bucket's share in trusted documents and in all.

    ``docs`` has ``doc_id`` and ``_text``; ``trusted`` has distinct ids. Texts only move if their hashed id is
    among those of trusted documents; hashed ids have ``ID_BUCKETS`` values at most, so they can be broadcast.
    The ids themselves grow with the corpus and never are.
    """
    id_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS)).cast("int").alias("_id_bucket")
    likely = docs.select("*", id_bucket).join(F.broadcast(trusted.select(id_bucket).distinct()), "_id_bucket", "left_semi")

    def counts(texts: DataFrame, name: str) -> DataFrame:
        grams = texts.select(F.explode(gram_hashes(words_of(F.col("_text")))).alias("_gram"))
        return grams.groupBy(bucket_of("_gram", buckets).alias("bucket")).agg(F.count(F.lit(1)).alias(name))

    found = (counts(docs, "n").join(counts(likely.join(trusted.hint("merge"), "doc_id", "left_semi"), "t"), "bucket", "left")
             .fillna(0, ["t"]).checkpoint())
    total = found.agg(F.sum("n").alias("n"), F.sum("t").alias("t")).first()
    share = lambda c: (F.col(c) + F.lit(0.5)) / F.lit((total[c] or 0) + 0.5 * buckets)
    return found.select("bucket", (F.log(share("t")) - F.log(share("n"))).alias("ratio"))


def score_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                    buckets: int = BUCKETS) -> DataFrame:
    """Counts, rule results and the score of every document.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the distinct ids of trusted documents.
    Each row is judged for itself, repeated and null ids included. Columns:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``score`` (null
    without words), ``base_failed`` (under 20 words, or over 30 % in repeated windows) and ``kept``.
    A null text has no words. An empty ``trusted`` gives scores that say nothing.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("_text")).withColumn("_words", words_of(F.col("_text")))
    ratios = target_log_ratios(split.select("doc_id", "_text"), trusted, buckets)
    as_long = {"n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")),
               "n_symbols": F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")), "n_dup_lines": repeated_lines(F.col("_text")),
               "n_repeat_words": repeated_words(F.col("_words"))}
    counted = split.select("doc_id", F.monotonically_increasing_id().alias("_row"), "_words",
                           *[value.cast("long").alias(name) for name, value in as_long.items()])
    grams = counted.select("_row", "doc_id", *as_long, F.explode_outer(gram_hashes(F.col("_words"))).alias("_gram"))
    # The ratios have one row per bucket at most.
    scored = (grams.withColumn("bucket", bucket_of("_gram", buckets)).join(F.broadcast(ratios), "bucket", "left")
              .groupBy("_row").agg(F.first("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in as_long],
                                   F.avg("ratio").alias("score")).drop("_row"))
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.coalesce("score", F.lit(0.0)) >= threshold))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """All documents labelled as good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and whether they pass the text rules and read
    like documents labelled as good."""
    return score_documents(read_table(spark, root, "documents"), trusted_ids(read_table(spark, root, "labels")))
