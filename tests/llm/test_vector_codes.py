"""Codes and codebooks against k-means that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from wellscope.llm import vector_codes as vc


def directly(rows: list[tuple], entries: int = 16, rounds: int = 6) -> tuple[list[tuple], np.ndarray]:
    """``rows`` of (id, label, vector) with finite values, in the order of their ids."""
    data = np.array([[math.floor(4096 * x) for x in v] for _, _, v in rows]).reshape(len(rows), 8, -1)
    books = data[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for p in range(8 if step < rounds else 0):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = data[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    errors = apart.min(axis=2).sum(axis=1)
    return [(i, label, "".join(f"{c:02x}" for c in code), e) for (i, label, _), code, e in zip(rows, codes.tolist(), errors.tolist())], books


@pytest.mark.parametrize("spread", [0.001, 1.0])
def test_nearest_entries(spread):
    """Few distinct values make many ties."""
    rng = np.random.default_rng(1)
    for entries in (1, 2, 16, 40):
        parts, book = (np.floor(rng.normal(size=(n, 3)) * spread * 3000).astype(np.int64) for n in (3000, entries))
        codes = rng.integers(0, entries, len(parts))
        found, distance = vc.nearest_entries(parts, codes, book)
        apart = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes(spark):
    rng = np.random.default_rng(4)
    rows = [(i, None if i % 5 == 0 else i % 3, np.round(rng.normal(size=16) * 2 ** (i % 4 - 3), 2).tolist()) for i in range(900)]
    rows += [(i + 900, 1, rows[i][2]) for i in range(300)]
    odd = [(-3, 1, None), (-2, 1, [1.0] * 15 + [None]), (-1, 1, [float("nan")] * 16), (-4, 2, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(5)
    codes, books = vc.compressed(frame)
    want, want_books = directly(rows)
    assert (books == want_books).all() and sorted(codes.collect()) == sorted(want, key=lambda r: r[0])


def test_odd_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>, row string"
    assert vc.compressed(spark.createDataFrame([], schema))[0].count() == 0
    # null and repeated ids, other lengths, very large values
    rows = [(None, None, [1.0], "x"), (1, 2, [0.5] * 9, "x"), (1, 2, [0.5] * 9, "x"), (2, 2, [], "x"), (3, 2, [3e38, -3e38], "x")]
    codes, books = vc.compressed(spark.createDataFrame(rows, schema))
    assert books.shape == (8, 5, 2) and codes.count() == 5 and codes.where("error != 0").count() == 0


def test_embeddings_table(spark, small_root):
    rows = spark.read.parquet(f"{small_root}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [(r.vec_id, r.label, r.embedding) for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    want, books = directly(rows)
    by_label: dict = {}
    for _, label, _, error in want:
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    out = vc.compressed_embeddings(spark, small_root)
    assert out.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string")]
    assert sorted(map(tuple, out.collect())) == [(i, code, error, by_label[label], digest) for i, label, code, error in want]
