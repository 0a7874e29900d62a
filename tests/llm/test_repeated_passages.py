"""Repeated passages against a direct count of every passage."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from wellscope.llm import repeated_passages as rp
from wellscope.llm.suffix_order import common_prefixes, string_order


def cut_directly(texts: list[bytes], least: int) -> list[tuple[bytes, int, int]]:
    seen = collections.Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - least + 1):
            if seen[t[i:i + least]] > 1:
                gone[i:i + least] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((bytes(c for c, g in zip(t, gone) if not g), int(gone.sum()), runs))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random letters with shared pieces, copies, repeats inside a text, runs of one letter and odd values."""
    rng = random.Random(seed)
    letters = lambda n, of="abcdé": "".join(rng.choices(of, k=n))
    pieces = [letters(n) for n in (12, 19, 20, 21, 40, 90)]
    texts = ["".join(rng.choice([letters(rng.randrange(1, 40)), rng.choice(pieces)]) for _ in range(rng.randrange(8))) for _ in range(120)]
    texts += texts[:6] + [None, None, "", "-" * 70, "a" + "-" * 19, "=" * 33, "ab" * 30, "xyz" * 20 + "!" + "xyz" * 9]
    once = letters(50, "qrstuvw")
    return texts + [once + letters(30) + once, letters(19), "\0" * 25 + "k", "k" + "\0" * 19]


@pytest.mark.parametrize("group_rows", [rp.GROUP_ROWS, 3])
def test_every_repeated_passage_goes(spark, monkeypatch, group_rows):
    """Also where anchors have too many surroundings to be sorted together."""
    monkeypatch.setattr(rp.repeated_spans, "__defaults__", (rp.LEAST_BYTES, group_rows))
    monkeypatch.setattr(rp, "STEP", 256)
    texts = made_up_texts(group_rows)
    docs = spark.createDataFrame([(None if i == 5 else i // 2 * 2, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, node string")
    got = collections.Counter((r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans)
                              for r in rp.without_repeats(docs, 20).collect())
    data = [(t or "").encode() for t in texts]
    want = collections.Counter((None if i == 5 else i // 2 * 2, len(t), *row) for i, (t, row) in enumerate(zip(data, cut_directly(data, 20))))
    assert got == want
    assert rp.without_repeats(docs.limit(0)).count() == 0


def test_documents_table(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()
    want = cut_directly([(r.text or "").encode() for r in docs], 200)
    out = rp.deduplicated_passages(spark, small_root)
    assert out.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"), ("kept_sha256", "string")]
    assert sorted(map(tuple, out.collect())) == sorted(
        (r.doc_id, len((r.text or "").encode()), gone, runs, hashlib.sha256(kept).hexdigest()) for r, (kept, gone, runs) in zip(docs, want))


@pytest.mark.parametrize("count, length, letters", [(0, 9, 2), (1, 9, 2), (400, 20, 2), (600, 130, 2), (900, 70, 250)])
def test_string_order(count, length, letters):
    rng = np.random.default_rng(count)
    rows = rng.integers(0, letters, (count, length), dtype=np.uint8)
    for i in range(0, count, 2):  # long common beginnings
        cut = rng.integers(length + 1)
        rows[i, :cut] = rows[0, :cut]
    order = string_order(rows, shallow=16)
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(r.tobytes() for r in rows) and sorted(order) == list(range(count))
    shared = common_prefixes(rows, order)
    assert all(a[:n] == b[:n] and a[:n + 1] != b[:n + 1] or a == b and n == length
               for a, b, n in zip(strings, strings[1:], shared[1:]))
