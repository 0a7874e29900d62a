"""Corpus operators against direct computations, on small tables made up here."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wellscope.llm import (language_net, near_vectors, packing, quality_model, sharding, shingle_join, source_mix,
                           target_ratio, url_filter, warc)
from wellscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, rank string, size string"


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdehilnorstu", k=rng.randint(2, 8))) for _ in range(words)) + "."


BASE = prose(1, 200)
# Made-up documents: near and exact copies, repeated rows and ids, nulls, white space, a very long text,
# and columns whose names operators use themselves.
ROWS = [(i, prose(i + 10, 30 + i), "en" if i % 2 else "xx", f"s{i % 3}", "r", "z") for i in range(24)] + [
    (100, BASE, "en", "s0", None, None), (101, BASE.upper(), "en", "s0", None, None),
    (102, BASE + " one more word", "en", None, None, None), (103, BASE[: len(BASE) // 2], "en", "s1", None, None),
    (3, prose(13, 33), "en", "s0", "r", "z"), (3, prose(13, 33), "en", "s0", "r", "z"),
    (None, BASE, None, None, None, None), (104, None, "en", "s1", None, None), (105, "", None, "s1", None, None),
    (106, " \t\n ", "en", "s2", None, None), (107, "a b", "en", "s2", None, None), (108, "A  b", "xx", "s2", None, None),
    (109, "12 34 !", "en", "s2", None, None), (110, prose(5, 30_000), "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sharding(docs, empty):
    out = sharding.shuffle_into_shards(docs, ["doc_id", "text"], 5).toPandas()
    assert sorted(out["text"].fillna("")) == sorted(r[1] or "" for r in ROWS)
    assert set(out.columns) == {*docs.columns, "shard", "slot"}
    sizes = out.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s))) and len(s))
    assert all(sizes) and len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert sharding.shuffle_into_shards(empty, ["doc_id", "text"], 5).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(1)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(5000)]
    assert abs(np.mean(draws) - 6) < 0.1 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.25
    assert sharding.draw_hypergeometric(rng, 5, 0, 3) == 3


def test_mixing(docs, empty):
    out = source_mix.mix_sources(docs, block_words=64).toPandas()
    words = sum(len((r[1] or "").split()) for r in ROWS)
    assert abs(out["words"].sum() - 1.5 * words) <= 4
    by_source = out.groupby("source_no").agg({"words": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["words"] - by_source["target"]) <= 1).all()
    assert (by_source["target"] <= 2 * by_source["source_size"]).all()
    taken = out.groupby(["source_no", "rank"]).agg({"words": "sum", "size": "first"})
    assert len(taken) == len(ROWS) and (taken["words"] <= 2 * taken["size"]).all()
    # every tenth of the schedule holds each source close to its share
    slots = out[out["words"] > 0].groupby("slot")["source_no"].first()
    half = slots.iloc[: len(slots) // 2].value_counts(normalize=True)
    assert (abs(half - slots.value_counts(normalize=True)) < 0.05).all()
    assert source_mix.mix_sources(empty).count() == 0 and source_mix.mixed_documents(empty).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_mixed_documents_follow_the_schedule(spark):
    # Made-up documents, grouped by source, with columns that are named like the mix's own.
    rows = [(i, prose(i, 20 + i % 30), f"s{i // 200}", f"slot {i}", f"w{i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string, weight string")
    got = source_mix.mixed_documents(docs, block_words=64).collect()
    pieces = source_mix.mix_sources(docs.drop("slot", "weight"), block_words=64).where("words > 0 and start = 0")
    slots = pieces.select("slot", "doc_id").orderBy("slot").collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in slots)
    sources = [r.source for r in got]
    assert sources == [f"s{r.doc_id // 200}" for r in slots]
    for start in range(0, len(got) - 100, 100):
        part = sources[start:start + 100]
        assert all(abs(part.count(s) / 100 - sources.count(s) / len(got)) < 0.1 for s in set(sources))
    assert all((r.slot, r.weight) == (f"slot {r.doc_id}", f"w{r.doc_id}") for r in got)


def test_mixing_moves_texts_twice(spark):
    mixed = source_mix.mixed_documents(spark.createDataFrame(ROWS, SCHEMA))
    plan = spark._jvm.PythonSQLUtils.explainString(mixed._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[[^\n]*\b(?:text|_doc)#", plan)
    assert len(moved) == 2


def test_one_document_of_each_group_stays(spark):
    # Made-up documents: ids that are null, and one that two different texts share.
    a, b, c = (prose(i, 150) for i in (1, 2, 3))
    rows = [(5, a), (5, b + " more"), (4, b), (None, c), (None, c + " more"), (None, a + " more"), (None, None), (7, ""), (5, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert len(got) == 5 and {(5, a), (4, b), (None, None), (7, "")} < set(got)
    assert len({(None, c), (None, c + " more")} & set(got)) == 1


def test_packing(docs, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    ranks, reference = f"{folder}/byte_bpe_50k.tiktoken", Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    out = packing.pack_documents(docs, ranks).toPandas()
    texts = collections.Counter(tuple([*reference.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in ROWS)
    whole = [p for p in out.itertuples() if p.start == 0 and p.length == p.doc_tokens]
    assert all(texts[tuple(np.frombuffer(p.ids, "<u4"))] for p in whole) and len(whole) > 20
    assert out["length"].sum() == sum(len(t) * n for t, n in texts.items())
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        total = sequence["length"].sum()
        assert total <= 1024 and total & (total - 1) == 0
    long = out[out["doc_id"] == 110].sort_values("start")
    assert tuple(np.frombuffer(b"".join(long["ids"]), "<u4")) in texts
    assert packing.pack_documents(empty, ranks).count() == 0


@pytest.mark.parametrize("text", ["a   b", "a \n\n b", "x　 　y  z ", "  lead", "it's\tso\r\n \n", " ", "a b  c"])
def test_words_are_encoded_like_whole_texts(text):
    tokens = packing.WordTokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokens.encoding.encode_ordinary(text)


@pytest.mark.parametrize("text", ["<|endoftext|>", "a<|endoftext|>b", "a  <|endoftext|> \n b<|endoftext|><|endoftext|>", "<|endoftext"])
def test_special_token_in_a_text(text):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    found = packing.WordTokens(f"{folder}/byte_bpe_50k.tiktoken").encode(text)
    assert np.frombuffer(found, "<u4").tolist() == want


def test_similar_groups(docs, empty):
    out = shingle_join.similar_groups(docs).toPandas()

    def shingles(text):
        words = (text or "").encode().lower().split()
        return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    assert len(out) == len(ROWS)
    found = {(r.doc_id, r.n_shingles): r.component_id for r in out.dropna(subset="doc_id").itertuples()}
    assert {i for i, _ in found} == {r[0] for r in ROWS if r[0] is not None}
    assert all((r[0], len(shingles(r[1]))) in found for r in ROWS if r[0] is not None)
    groups = {i: c for (i, _), c in found.items()}
    assert [groups[i] for i in (100, 101, 102, 103, 104, 105, 106, 107, 108)] == [100, 100, 100, 103, 104, 105, 106, 107, 107]
    assert all(groups[i] == i for i in range(24)) and out[out["doc_id"].isna()]["component_id"].tolist() == [100]
    assert shingle_join.similar_groups(empty).count() == 0


def test_copies_are_signed_once_in_a_task(spark):
    text = prose(8, 60)
    one, many = (spark.createDataFrame([(i, text) for i in range(n)], "doc_id long, text string").coalesce(1) for n in (1, 30_000))
    for _ in range(2):  # a later run signs them again
        assert shingle_join.signed(many).count() == shingle_join.signed(one).count() > 0


def test_signatures_meet_at_the_threshold():
    """Random pairs of sets of all sizes at a similarity of just 0.8 share a signature."""
    rng = np.random.default_rng(0)
    for size in [*range(4, 60), 100, 333, 1000]:
        for _ in range(20):
            pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
            apart = size // 5  # elements of the union that only one set has
            cut = int(rng.integers(0, apart + 1))
            a = np.concatenate([pool[:size - apart], pool[size - apart:size - cut]])
            b = np.concatenate([pool[:size - apart], pool[size - cut:size]])
            found, owner = shingle_join.signatures([a, b])
            assert np.intersect1d(found[owner == 0], found[owner == 1]).size


def test_rare_signatures_keep_all_links(spark):
    # Made-up documents: all have a long passage in common, and some are near copies of others.
    passage = prose(999, 120)
    texts = [f"{prose(i, 215)} {passage} {prose(i + 500, 215)}" for i in range(60)]
    texts += [f"{t} changed {i} at the end" for i, t in enumerate(texts[:20])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shingle_join.summarised(docs, "bigint").cache()
    signed = shingle_join.signed(docs).groupBy("signature").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1")
    shared = signed.select("signature", F.array_min("nodes").alias("leader"), F.explode("nodes").alias("node")).where("node != leader")
    number = {r.node: r.doc_id for r in rows.collect()}

    def pairs(members):
        groups = collections.defaultdict(set)
        for r in members.collect():
            groups[r.signature].add(number[r.node])
        return {p for g in groups.values() for p in itertools.combinations(sorted(g), 2)}

    kept, every = pairs(shingle_join.rarest(shared, rows)), pairs(signed.select("signature", F.explode("nodes").alias("node")))
    assert {(i, 60 + i) for i in range(20)} <= kept <= every and len(kept) < len(every) / 2
    found = {r.doc_id: r.component_id for r in shingle_join.similar_groups(docs).collect()}
    assert found == {i: i % 60 for i in range(80)}


def test_copies_of_one_text_meet_at_that_text(spark, monkeypatch):
    # Made-up copies: each is similar to the first text and to no other copy, or to few.
    words, texts = prose(77, 400).split(), []
    for i in range(60):
        places = set(range(6 + i % 7, 400, 80))
        texts.append(" ".join(f"changed{i}" if (j - i) % 400 in places else w for j, w in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate([" ".join(words), *texts])), "doc_id long, text string")
    compared, similar_pairs = [], shingle_join.similar_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar_pairs(pairs, *others)

    monkeypatch.setattr(shingle_join, "similar_pairs", counted)
    assert {r.component_id for r in shingle_join.similar_groups(docs).collect()} == {0}
    assert sum(compared) <= 3 * len(texts)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (60, 61)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 50)}, 61: 60}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [rng.normal(size=24) for _ in range(1500)]
    rows += [rows[i % 40] + rng.normal(size=24) * 0.15 for i in range(700)] + [rows[0]] * 3
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, []), (9005, [float("inf")])]
    out = near_vectors.linked_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")).toPandas()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = out.set_index("vec_id")["n_links"]
    assert (got[range(len(rows))].to_numpy() <= want).all() and got.sum() >= 0.97 * want.sum() and got[range(9000, 9006)].sum() == 0
    assert out.set_index("vec_id")["component_id"][len(rows) - 1] == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.linked_vectors(none).count() == 0


def with_common_part(rng, share: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors at a cosine of 0.9 that have ``share`` of their squared length in one direction."""
    a, b = rng.normal(size=(2, count, 63))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    turn = (0.9001 - share) / (1 - share)
    pair = a, turn * a + np.sqrt(1 - turn ** 2) * b
    return tuple(np.hstack([np.full((count, 1), share ** 0.5), (1 - share) ** 0.5 * v]) for v in pair)


def test_near_vectors_with_a_common_direction(spark):
    a, b = with_common_part(np.random.default_rng(5), 0.6, 10_000)
    rows = [(i, v) for i, v in enumerate(np.concatenate([a, b]).tolist())]
    out = near_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert out.where("n_links > 0").count() >= 0.99 * len(rows)


@pytest.mark.parametrize("share", [0.0, 0.5])
def test_tables_for_many_vectors_find_pairs_at_the_threshold(share):
    a, b = with_common_part(np.random.default_rng(6), share, 3000)
    tables, bits = near_vectors.table_plan(1_000_000, near_vectors.shared_bits(a, 0.9))
    mean, axes = near_vectors.learn_codes(a, tables * bits)
    same = ((a - mean) @ axes >= 0) == ((b - mean) @ axes >= 0)
    assert bits == 11 and same.reshape(-1, tables, bits).all(axis=2).any(axis=1).mean() >= 0.99


def test_language_net(docs, empty):
    rng = random.Random(4)
    # two made-up languages with letters of their own
    texts = [(lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(40)))
             for lang, letters in (("p", "abcdefgh"), ("q", "éstuvwxg")) for _ in range(150)]
    net = language_net.train([t.encode() for _, t in texts[::2]], [lang for lang, _ in texts[::2]])
    scores = language_net.WindowScorer(net).scores([t.encode() for _, t in texts[1::2]])
    assert np.mean([net.languages[i] == lang for i, (lang, _) in zip(scores.argmax(1), texts[1::2])]) > 0.97
    found = docs.select("doc_id", language_net.predicted_language(docs["text"], net).alias("p")).select("doc_id", "p.*").toPandas()
    unknown = found[found["lang"] == "und"]["doc_id"]
    assert sorted(unknown) == [104, 105, 106, 109] and found["score"].between(0, 1).all()
    assert language_net.fit_language_net(empty) is None


def test_quality_model(spark, empty):
    good = [prose(i, 120) for i in range(200)]
    bad = [prose(i, 120).replace(" ", "### ") for i in range(15)] + [prose(i, 120).upper().replace(" ", "!! ") for i in range(15)]
    bad += [" ".join([w] * 40) for w in prose(3, 15).split()]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    score = quality_model.quality_score(frame["text"], quality_model.fit_quality_scorer(frame))
    got = frame.select("doc_id", score.alias("s")).orderBy("doc_id").toPandas()["s"].to_numpy()
    assert (got[:200] > 0.5).mean() > 0.98 and (got[200:-2] < 0.5).mean() > 0.9 and (got[-2:] == 0.5).all()
    assert quality_model.fit_quality_scorer(empty) is None


def test_text_rules(spark, docs, empty):
    trusted = spark.createDataFrame([(i,) for i in range(12)], "doc_id long")
    line = "one two three four five six seven eight nine"
    # made-up texts with repeated windows and lines
    more = spark.createDataFrame([(1, f"{line}\n{line}\n \n{line} #$"), (2, "w " * 20)], "doc_id long, text string")
    got = target_ratio.score_documents(more, trusted).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [(28, 110, 2, 1, 27), (20, 20, 0, 0, 20)] and all(r.base_failed for r in got)
    out = target_ratio.score_documents(docs, trusted).toPandas()
    assert sorted(out["n_words"]) == sorted(len((r[1] or "").split()) for r in ROWS)
    assert not out["kept"].isna().any() and target_ratio.score_documents(empty, trusted).count() == 0


def test_all_documents_labelled_as_good_are_trusted(spark):
    labels = spark.range(100_500).selectExpr("id doc_id", "1 quality")
    assert target_ratio.trusted_ids(labels.union(labels)).count() == 100_500


def test_url_rules(spark):
    urls = ["https://www.Example.com/en/1?x=1", "http://a.example.com/en/2", "http://x.com/z#t", "http://x.net/fr/9",
            "http://notcom/a", "http://b.org", "no address", None, "http://b.org"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, score string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"),
        ("x.com", "/z", "com/"), ("x.net", "/fr/9", "net/fr/"), ("notcom", "/a", None), ("b.org", "", None),
        ("", "", None), ("", "", None), ("b.org", "", None)]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert {got[i].verdict for i in range(4, 9)} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_archives(spark, tmp_path):
    big = "é" * 3000
    rows = [(1, "http://a", "x"), (2, "http://b c", "x"), (2, "http://b", "x"), (3, None, None), (4, "", ""),
            (5, "u", big), (None, "v", big), (6, "w", "WARC/1.1\r\n\r\n\r\n")]
    pages = spark.createDataFrame(rows, "record_key long, target_uri string, payload string").selectExpr(
        "record_key", "target_uri", "cast(payload as binary) payload")
    chunks = warc.read_archives(spark, warc.write_archives(pages, str(tmp_path / "a")), chunk_bytes=1000).toPandas()
    ends = chunks[chunks["last"]]
    assert len(ends) == len(rows) and chunks["chunk"].map(len).max() <= 1000
    assert sorted(ends["full_bytes"]) == sorted(len((r[2] or "").encode()) for r in rows)
    stored = ends[ends["record_type"] == "response"]
    assert (stored["digest_so_far"] == stored["full_digest"]).all() and len(stored) == 4
    whole = b"".join(chunks[chunks["record_id"].str.contains("page:5>")].sort_values("chunk_no")["chunk"])
    assert whole == big.encode() and zlib.crc32(whole)
    assert base64.b32encode(hashlib.sha1(whole).digest()).decode() in set(stored["full_digest"])
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_long_and_repeated_urls_get_one_score(spark):
    # Made-up addresses; the third has no rule, 100,000 characters and a copy.
    long = "http://site.org/" + "blog/" * 20_000
    urls = ["http://blog.com/blog/blog", "http://x.net/fr/zzzz", long, long]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == 4 and got[2].score == got[3].score > 0
    assert [got[i].verdict for i in range(4)][:2] == ["allow", "block"] and got[2].rule is None


def test_whole_urls_are_scored(spark):
    # Made-up addresses; those from the third on have no rule.
    urls = ["http://a.com/p?q=blogblogblog", "http://x.net/fr/p?q=zzzzzzzzzzzz", "http://s.org/p?q=blogblogblog",
            "http://s.org/p?q=zzzzzzzzzzzz", "s.org/zzzzzzzzzzzz", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].verdict for i in range(7)] == ["allow", "block", "allow", "block", "block", "allow", "allow"]
    assert [got[i].score is None for i in range(7)] == [False] * 5 + [True] * 2


def test_copies_do_not_swell_the_training_rows(spark):
    # Made-up documents, half of which are copies of ten texts.
    rows = [(i, prose(i if i % 2 else i % 20, 30), "en" if i % 4 else "xx") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(6)
    assert 50 < quality_model.training_rows(docs, 100).count() < 160
    windows = language_net.training_windows(docs, 100, per_document=1)
    assert windows["lang"].value_counts()["en"] < 160


def test_long_texts_train_whole():
    text = (prose(3, 400_000) + " ").encode()
    whole = np.bincount(quality_model.hashed_features(text)[0], minlength=quality_model.BUCKETS) * 30 / (len(text) - 2)
    assert len(text) > 2 << 20 and quality_model.feature_row(text)[:-2] == pytest.approx(whole, rel=1e-4)
