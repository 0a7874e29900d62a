"""Column expressions for post text: cleaning, routing, segmentation, tokens, counts.

All rules are Java regular expressions and higher-order array functions, so
they run inside the JVM on every row with no Python round trip. ``(?U)`` makes
``\\s`` and ``\\w`` follow Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellscope.functions.lexicons import literal_array, literal_map

# The CJK range the rules treat as Chinese text.
CJK = "\\u4e00-\\u9fa5"
HAS_CJK = f"[{CJK}]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(term: str) -> str:
    """A Java-regex literal for ``term``."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def clean_text(text) -> Column:
    """The cleaning rules, in order.

    1. keep ASCII letters and digits, white space and CJK characters only;
    2. squeeze white-space runs to one space and strip the ends;
    3. delete ``http`` or ``www``, whichever comes first, with the non-space characters after them;
    4. collapse runs of three or more equal characters to one.
    NULL text gives ``''``.
    """
    s = F.coalesce(col(text), F.lit(""))
    s = F.regexp_replace(s, f"(?U)[^A-Za-z0-9\\s{CJK}]", "")
    s = F.trim(F.regexp_replace(s, "(?U)\\s+", " "))
    s = F.regexp_replace(s, "(?:http|www)\\S*", "")
    return F.regexp_replace(s, "(.)\\1{2,}", "$1")


def has_cjk(text) -> Column:
    return col(text).rlike(HAS_CJK)


def segment_pattern(dictionary: list[str]) -> str:
    """Token pattern for dictionary segmentation of cleaned text.

    Alternatives are tried in order at each position: a run of ASCII letters
    and digits; the longest dictionary word starting here (words are listed
    longest first); otherwise the stretch up to the next position where a
    space, an ASCII run or a dictionary word starts.
    """
    words = sorted({w for w in dictionary if w}, key=lambda w: (-len(w), w))
    starts = ["[A-Za-z0-9]", " "] + [quote(w) for w in words]
    parts = ["[A-Za-z0-9]+"] + [quote(w) for w in words]
    stretch = "(?:(?!" + "|".join(starts) + ").)+"
    return "|".join(parts + [stretch])


def segment_cjk(text, dictionary: list[str]) -> Column:
    """Dictionary segmentation of cleaned text into tokens, case kept."""
    return F.regexp_extract_all(col(text), F.lit(segment_pattern(dictionary)), 0)


def space_tokens(text) -> Column:
    """Lower-cased tokens split at single spaces (cleaned text has no other white space)."""
    return F.filter(F.split(F.lower(col(text)), " "), lambda t: t != "")


def drop_stopwords(tokens, stopwords: list[str]) -> Column:
    """Remove stop words and tokens shorter than two characters."""
    stops = literal_array(stopwords)
    return F.filter(col(tokens), lambda t: (F.length(t) > 1) & ~F.array_contains(stops, t))


def map_synonyms(tokens, mapping: dict[str, str]) -> Column:
    """Replace each token found in ``mapping`` once (no chains)."""
    m = literal_map(mapping)
    return F.transform(col(tokens), lambda t: F.coalesce(F.try_element_at(m, t), t))


def tokenize(clean, stop_en: list[str], stop_zh: list[str], dictionary: list[str],
             synonyms: dict[str, str]) -> Column:
    """Route by script, drop stop words and one-character tokens, then map synonyms."""
    zh = drop_stopwords(segment_cjk(clean, dictionary), stop_zh)
    en = drop_stopwords(space_tokens(clean), stop_en)
    return map_synonyms(F.when(has_cjk(clean), zh).otherwise(en), synonyms)


def value_counts(values: Column) -> Column:
    """``array<struct<value, count>>``: how often each element occurs in an array."""
    def from_sorted(found: Column) -> Column:
        places = F.filter(F.transform(found, lambda v, i: F.when((i == 0) | (v != F.get(found, i - 1)), i)),
                          lambda i: i.isNotNull())
        return let(places, lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(found, start).alias("value"),
            (F.coalesce(F.get(starts, k + 1), F.size(found)) - start).cast("bigint").alias("count"))))

    return let(F.array_sort(values), from_sorted)


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def substring_count(text, terms: list[str]) -> Column:
    """Sum over terms of non-overlapping, left-to-right occurrences in ``text``.

    Each term is counted on its own, so overlapping terms each add their count.
    """
    text = col(text)
    counts = [F.regexp_count(text, F.lit(quote(t.lower()))) for t in terms if t]
    if not counts:
        return F.lit(0)
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return total.cast("int")


def _share(words: Column, n: Column, pred) -> Column:
    hits = F.size(F.filter(words, pred))
    return F.when(n > 0, hits / n).otherwise(F.lit(0.0))


def lexicon_ratios(text, positive: list[str], negative: list[str], first_person: list[str],
                   negation: list[str]) -> dict[str, Column]:
    """Sentiment, intensity, first-person and negation shares over space-split words."""
    words = F.filter(F.split(col(text), " "), lambda w: w != "")
    n = F.size(words)
    pos, neg = literal_array(positive), literal_array(negative)
    fp, ng = literal_array(first_person), literal_array(negation)
    is_pos = F.size(F.filter(words, lambda w: F.array_contains(pos, w)))
    is_neg = F.size(F.filter(words, lambda w: ~F.array_contains(pos, w) & F.array_contains(neg, w)))
    return {
        "sentiment_score": F.when(n > 0, (is_pos - is_neg) / n).otherwise(F.lit(0.0)),
        "emotion_intensity": F.when(n > 0, (is_pos + is_neg) / n).otherwise(F.lit(0.0)),
        "first_person_ratio": _share(words, n, lambda w: F.array_contains(fp, F.lower(w))),
        "negative_word_ratio": _share(words, n, lambda w: F.array_contains(ng, F.lower(w))),
    }


def word_terms(text) -> Column:
    """Lower-cased maximal runs of two or more Unicode word characters."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit("(?U)\\w{2,}"), 0)


def with_bigrams(terms) -> Column:
    """Unigrams followed by adjacent pairs joined by one space."""
    t = col(terms)
    n = F.size(t)
    pairs = F.zip_with(F.slice(t, 1, F.greatest(n - 1, F.lit(0))),
                       F.slice(t, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.when(n > 1, F.concat(t, pairs)).otherwise(t)


def cloud_words(text) -> Column:
    """Lower-cased words of letters, digits and apostrophes starting with a letter or digit."""
    found = F.regexp_extract_all(F.coalesce(col(text), F.lit("")),
                                 F.lit("[\\p{L}\\p{N}][\\p{L}\\p{N}']+"), 0)
    return F.transform(found, lambda w: F.lower(w))


def label_code(cls, positive: str = "suicide", negative: str = "non-suicide") -> Column:
    """1 for the exact positive class, 0 for the exact negative, else NULL."""
    c = col(cls)
    return F.when(c == positive, F.lit(1)).when(c == negative, F.lit(0)).cast("int")
