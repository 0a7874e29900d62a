"""Post text jobs against an independent row-by-row Python statement of the rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match
from wellscope.functions import text as tx
from wellscope.functions.lexicons import load_lexicons
from wellscope.plans import post_reports as rep

# Java's White_Space property: Python's isspace() minus the four separator controls.
_JAVA_WS = {c for c in map(chr, range(0x3001)) if c.isspace()} - {"\x1c", "\x1d", "\x1e", "\x1f"}


def py_clean(t):
    if t is None:
        return ""
    t = "".join(c for c in t if (c.isascii() and c.isalnum()) or c in _JAVA_WS
                or "一" <= c <= "龥")
    t = re.sub(r"\s+", " ", t).strip(" ")
    t = re.sub(r"http\S*", "", t)
    t = re.sub(r"www\S*", "", t)
    return re.sub(r"(.)\1{2,}", r"\1", t)


def py_segment(text, words):
    words = set(words)
    longest = max((len(w) for w in words), default=0)
    out = []
    for piece in text.split(" "):
        i = 0

        def starts(j):
            if piece[j].isascii() and piece[j].isalnum():
                return True
            return any(piece[j:j + k] in words for k in range(1, longest + 1))
        while i < len(piece):
            if piece[i].isascii() and piece[i].isalnum():
                j = i
                while j < len(piece) and piece[j].isascii() and piece[j].isalnum():
                    j += 1
            else:
                hit = [k for k in range(longest, 0, -1) if piece[i:i + k] in words]
                if hit:
                    j = i + hit[0]
                else:
                    j = i + 1
                    while j < len(piece) and not starts(j):
                        j += 1
            out.append(piece[i:j])
            i = j
    return out


def py_tokens(clean, lex):
    if re.search("[一-龥]", clean):
        toks, stops = py_segment(clean, lex.segment_zh), set(lex.stop_zh)
    else:
        toks, stops = [t for t in clean.lower().split(" ") if t], set(lex.stop_en)
    toks = [t for t in toks if t not in stops and len(t) > 1]
    return [lex.synonyms.get(t, t) for t in toks]


def py_features(clean, lex):
    words = [w for w in clean.split(" ") if w]
    n = len(words)
    pos = sum(w in lex.positive for w in words)
    neg = sum(w not in lex.positive and w in lex.negative for w in words)
    fp = sum(w.lower() in lex.first_person for w in words)
    ng = sum(w.lower() in lex.negation for w in words)
    kw = sum(clean.count(t.lower()) for t in lex.risk)
    return dict(text_length=len(clean), suicide_keyword_count=kw, has_suicide_keywords=kw > 0,
                sentiment_score=(pos - neg) / n if n else 0.0,
                emotion_intensity=(pos + neg) / n if n else 0.0,
                first_person_ratio=fp / n if n else 0.0, negative_word_ratio=ng / n if n else 0.0)


def py_prepared(folder, lex):
    raw = pd.read_parquet(f"{folder}/posts.parquet")
    keep = raw.text.notna() & raw["class"].notna() & raw.text.map(
        lambda t: t is not None and any(c not in _JAVA_WS for c in t))
    rows = []
    for r in raw[keep].itertuples():
        clean = " ".join(py_tokens(py_clean(r.text), lex))
        label = 1 if r[3] == "suicide" else 0 if r[3] == "non-suicide" else None
        rows.append(dict(post_id=r.post_id, clean_text=clean, class_label=label,
                         **py_features(clean, lex)))
    df = pd.DataFrame(rows)
    cap = int(np.quantile(df.text_length.to_numpy(), 0.95) // 1)
    df["normalized_text"] = df.clean_text.str.slice(0, cap)
    df["text_truncated"] = df.text_length > cap
    return df


@pytest.fixture(scope="module", params=["root", "odd_root"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    lex = load_lexicons(spark, folder)
    return folder, lex, py_prepared(folder, lex)


def test_clean_text_edges(spark):
    rows = [("Sooo good!!! 1000",), ("awwww cute",), ("café don't",), ("see http://a.com/x now",),
            (None,), ("  a　b\tc ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(tx.clean_text("t")).collect()]
    assert got == ["So good 10", "a cute", "caf dont", "see  now", "", "a b c"]


def test_clean_post_text(spark, case):
    folder, _, _ = case
    raw = pd.read_parquet(f"{folder}/posts.parquet")
    got = rep.clean_post_text(spark, folder).toPandas().set_index("post_id").clean_text
    for r in raw.itertuples():
        assert got[r.post_id] == py_clean(r.text), r.post_id


def test_segment_and_tokens(spark, case):
    folder, lex, _ = case
    raw = pd.read_parquet(f"{folder}/posts.parquet")
    seg = rep.segment_chinese_posts(spark, folder).toPandas().set_index("post_id").tokens
    tok = rep.tokenize_posts(spark, folder).toPandas().set_index("post_id")
    for r in raw.itertuples():
        c = py_clean(r.text)
        if re.search("[一-龥]", c):
            assert list(seg[r.post_id]) == py_segment(c, lex.segment_zh), r.post_id
        assert list(tok.tokens[r.post_id]) == py_tokens(c, lex), r.post_id


def test_tokenize_example(spark, root):
    lex = load_lexicons(spark, root)
    df = spark.createDataFrame([("I am feeling very sad and I don't know what to do.",)], "t string")
    out = df.select(F.array_join(tx.tokenize(tx.clean_text("t"), lex.stop_en, lex.stop_zh,
                                       lex.segment_zh, lex.synonyms), " ")).collect()[0][0]
    assert out == "am feeling very depression dont know what do"


def test_prepare_posts_table(spark, case):
    folder, _, want = case
    got = rep.prepare_posts_table(spark, folder).toPandas()
    assert_frames_match(got, want[list(got.columns)], ["post_id"], tol=1e-12)


def test_vocabulary_and_tfidf(spark, case):
    folder, _, prep = case
    docs = {r.post_id: regex.findall(r"\w{2,}", r.clean_text.lower()) for r in prep.itertuples()}
    grams = {k: v + [a + " " + b for a, b in zip(v, v[1:])] for k, v in docs.items()}
    freq, dfreq = Counter(), Counter()
    for g in grams.values():
        freq.update(g)
        dfreq.update(set(g))
    top = sorted(freq, key=lambda t: (-freq[t], t))[:5000]
    got = rep.tfidf_vocabulary(spark, folder).toPandas()
    assert got.term.tolist() == top
    assert got.document_frequency.tolist() == [dfreq[t] for t in top]
    n = len(prep)
    idf = {t: math.log((1 + n) / (1 + dfreq[t])) + 1 for t in top}
    w = rep.tfidf_weights(spark, folder).toPandas()
    sample = list(grams)[:50]
    for pid in sample:
        c = Counter(t for t in grams[pid] if t in idf)
        raw = {t: k * idf[t] for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        sub = w[w.post_id == pid].set_index("term").weight
        assert len(sub) == len(raw)
        for t, v in raw.items():
            assert sub[t] == pytest.approx(v / norm, rel=1e-9)


def test_top_terms_positive_posts(spark, case):
    folder, lex, _ = case
    raw = pd.read_parquet(f"{folder}/posts.parquet")
    pos = raw[(raw["class"] == "suicide") & raw.text.map(
        lambda t: t is not None and any(c not in _JAVA_WS for c in t))]
    cnt = Counter(w.lower() for t in pos.text for w in regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}']+", t)
                  if w.lower() not in lex.stop_en)
    top = sorted(cnt, key=lambda w: (-cnt[w], w))[:200]
    got = rep.top_terms_positive_posts(spark, folder).toPandas()
    assert got.word.tolist() == top
    assert got["count"].tolist() == [cnt[w] for w in top]


def test_truncation_and_sentiment_trend(spark, case):
    folder, _, prep = case
    got = rep.truncate_posts_to_quantile(spark, folder).toPandas()
    assert got.cap.iloc[0] == int(np.quantile(prep.text_length, 0.95) // 1)
    lab = prep[prep.class_label.notna()]
    x, y = lab.sentiment_score.to_numpy(), lab.class_label.to_numpy(float)
    slope = np.cov(x, y, bias=True)[0, 1] / x.var()
    trend = rep.sentiment_label_trend(spark, folder).collect()[0]
    assert trend.rows == len(lab)
    assert trend.slope == pytest.approx(slope, rel=1e-9)
    assert trend.intercept == pytest.approx(y.mean() - slope * x.mean(), rel=1e-9, abs=1e-12)


def test_approx_length_cap(spark, case):
    folder, _, prep = case
    got = rep.approx_length_cap(spark, folder).collect()[0]
    lengths = np.sort(prep.text_length.to_numpy())
    n = len(lengths)
    assert got.rows == n
    ranks = np.nonzero(lengths == got.cap)[0] + 1
    # ranks are integers, so a small corpus needs up to one rank of slack beyond 0.5%
    assert len(ranks) and np.min(np.abs(ranks - 0.95 * n)) <= 0.005 * n + 1
    assert got.truncated == int((lengths > got.cap).sum())


def test_bare_url_starts_go(spark):
    # made-up texts
    rows = spark.createDataFrame([("see www",), ("http",), ("a http b",), ("xwwwx y",)], "text string")
    assert [r[0] for r in rows.select(tx.clean_text("text")).collect()] == ["see ", "", "a  b", "x y"]


def test_keyword_prevalence_by_week(spark, case):
    folder, _, want = case
    times = pd.read_parquet(f"{folder}/post_times.parquet").dropna()
    df = want.merge(times, on="post_id")
    df["week"] = (df.posted_at.dt.normalize() - pd.to_timedelta(df.posted_at.dt.weekday, unit="D")).dt.date
    got = rep.keyword_prevalence_by_week(spark, folder).toPandas().set_index("week_start")
    weeks = df.groupby("week").has_suicide_keywords
    assert got.posts.to_dict() == weeks.size().to_dict() and got.keyword_posts.to_dict() == weeks.sum().to_dict()
    assert (got.share == got.keyword_posts / got.posts).all()


def test_distinctive_terms_by_class(spark, case):
    folder, _, want = case
    got = rep.distinctive_terms_by_class(spark, folder).toPandas()
    vocabulary = {r.term for r in rep.tfidf_vocabulary(spark, folder).collect()}
    assert set(got.term) == vocabulary and len(got) == len(vocabulary)
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(want.clean_text, want.class_label):
        if label in seen:
            words = regex.findall(r"\b\w\w+\b", text.lower())
            seen[label].update({*words, *map(" ".join, zip(words, words[1:]))})
    n = {label: int((want.class_label == label).sum()) for label in seen}
    for r in got.itertuples():
        a, b = seen[1][r.term], seen[0][r.term]
        assert (r.suicide_posts, r.other_posts) == (a, b)
        assert r.log_odds == pytest.approx(math.log((a + .5) * (n[0] - b + .5) / ((b + .5) * (n[1] - a + .5))), abs=1e-6)
