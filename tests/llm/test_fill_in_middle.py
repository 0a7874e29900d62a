"""Cuts and outputs against a direct reading of each text, and texts rebuilt from the output."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from wellscope.llm import fill_in_middle as fim


def directly(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(m in text for m in fim.MARKERS):
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab é😀\n\n\r", k=rng.randrange(60))) for _ in range(200)]
    return texts + [None, "", "\n", "x", "\n" * 200_000, "a\n" * 70_000, "one line " * 20_000, "a <P> b\nc", "<<S", "a<\nS>\n<M", "x" * 65_536, "x" * 65_535 + "\ny"]


def test_every_text_is_cut_and_rebuilt(spark):
    rows = [(None if i == 3 else i // 3, t, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fim.fill_in_middle(docs)
    key = lambda row: (row[0] is None, row[0] or 0, *map(str, row[1:]))
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out.collect()]
    assert sorted(got, key=key) == sorted((directly(i, t or "") for i, t, _ in rows), key=key)
    assert out.where(fim.restored_text(out["output"], out["form"]) != out["text"]).count() == 0
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    none = fim.fill_in_middle(docs, rate=0)
    assert none.where("form != 'plain' or output != text").count() == 0


def test_other_markers(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts()[:50])], "doc_id long, text string")
    markers = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    out = fim.fill_in_middle(docs, markers=markers)
    assert out.where(fim.restored_text(out["output"], out["form"], markers) != out["text"]).count() == 0
    for wrong in (("", "b", "c"), ("ab", "bc", "d"), ("abc", "b", "d"), ("aa", "b", "c"), ("a", "a", "b")):
        with pytest.raises(ValueError):
            fim.fill_in_middle(docs, markers=wrong)


@pytest.mark.parametrize("share, kind", [(0.01, fim.ArrayContainer), (0.4, fim.BitmapContainer), (1.0, fim.RunContainer)])
def test_containers(share, kind):
    rng = np.random.default_rng(3)
    offsets = np.flatnonzero(rng.random(fim.BLOCK) < share)
    held = fim.container(offsets)
    assert isinstance(held, kind)
    for rank in [0, 1, len(offsets) // 2, len(offsets) - 1, *rng.integers(0, len(offsets), 50).tolist()]:
        assert held.select(rank) == offsets[rank]


def test_documents_table(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()
    out = fim.rearranged_documents(spark, small_root)
    assert out.dtypes == [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"),
                          ("middle_chars", "bigint"), ("output_sha256", "string"), ("restored_sha256", "string")]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {r.doc_id: (*(row := directly(r.doc_id, r.text or ""))[:5], sha(row[5]), sha(r.text or "")) for r in docs}
    assert {r.doc_id: tuple(r) for r in out.collect()} == want
