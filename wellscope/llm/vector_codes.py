"""Short codes for vectors, by product quantisation with ball k-means.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry of a codebook. Codebooks are learned by k-means on integers, so results are the
same however rows are spread.

The parts of an entry form a ball. Entries further from its centre than twice its
radius are no neighbours and can't be nearer to any of its parts. A part whose distance
is below half of that to the nearest neighbour lies in the stable core and stays. Rings
around the core tell how many of the nearest neighbours each other part must be compared
with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.session import run_path
from wellscope.sources.tables import read_table, write_and_reload

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 27  # squared distances then fit into 64 bits


def nearest_entries(parts: np.ndarray, codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``parts``, the lower one on ties, and its squared distance.

    ``codes`` says in which entry's ball each row is now.
    """
    codes = codes.astype(np.int64)
    apart = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    distance = ((parts - book[codes]) ** 2).sum(axis=1)
    best, least = codes.copy(), distance.copy()
    by_ball = np.argsort(codes, kind="stable")
    for entry, members in enumerate(np.split(by_ball, np.searchsorted(codes[by_ball], np.arange(1, len(book))))):
        if not len(members):
            continue
        # Squared: an entry is a neighbour up to twice the radius, and within reach up to twice the distance.
        reach = 4 * distance[members]
        neighbours = np.flatnonzero((apart[entry] <= reach.max()) & (np.arange(len(book)) != entry))
        neighbours = neighbours[np.argsort(apart[entry, neighbours], kind="stable")]
        for other in neighbours:
            inside = reach >= apart[entry, other]  # in this ring or further out
            members, reach = members[inside], reach[inside]
            found = ((parts[members] - book[other]) ** 2).sum(axis=1)
            nearer = (found < least[members]) | ((found == least[members]) & (other < best[members]))
            best[members[nearer]], least[members[nearer]] = other, found[nearer]
    return best.astype(np.uint8), least


def as_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of many vectors as one row: ``rows`` (what belongs to each), ``data`` (32-bit integers) and ``codes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column, sizes = batch["vector"], batch["vector"].value_lengths().to_numpy()
            data = np.zeros((len(batch), width))
            data[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            data = np.clip(np.floor(data * SCALE), -LARGEST, LARGEST).astype(np.int32)
            rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["row"])
            yield pa.RecordBatch.from_arrays([rows, pa.array([data.tobytes()]), pa.array([bytes(len(batch) * PARTS)])],
                                             ["rows", "data", "codes"])

    kind = vectors.schema["row"].dataType.simpleString()
    return vectors.mapInArrow(run, f"rows array<{kind}>, data binary, codes binary")


def recoded(batch: pa.RecordBatch, i: int, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a block cut into parts, their new codes, and the squared distance of each part."""
    data = np.frombuffer(batch["data"][i].as_buffer(), np.int32).reshape(-1, PARTS, books.shape[2]).astype(np.int64)
    codes = np.frombuffer(batch["codes"][i].as_buffer(), np.uint8).reshape(-1, PARTS)
    found = [nearest_entries(data[:, p], codes[:, p], books[p]) for p in range(PARTS)]
    return data, *(np.stack(x, axis=1) for x in zip(*found))


def next_round(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The blocks with new codes, and ``totals``: for each part and entry the number of its parts and their sums."""
    entries, size = books.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data, codes, _ = recoded(batch, i, books)
                totals = np.zeros((PARTS, entries, size + 1), np.int64)
                for p in range(PARTS):
                    totals[p, :, 0] = np.bincount(codes[:, p], minlength=entries)
                    np.add.at(totals[p, :, 1:], codes[:, p], data[:, p])
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"].slice(i, 1), batch["data"].slice(i, 1), pa.array([codes.tobytes()]), pa.array([totals.ravel()])],
                    ["rows", "data", "codes", "totals"])

    kind = blocks.schema["rows"].dataType.simpleString()
    return blocks.select("rows", "data", "codes").mapInArrow(run, f"rows {kind}, data binary, codes binary, totals array<long>")


def encoded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``row``, ``code`` (two hex digits for each part) and ``error`` of every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                _, codes, distance = recoded(batch, i, books)
                digits = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"].slice(i, 1).flatten(), pa.array([digits[at:at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)]),
                     pa.array(distance.sum(axis=1))], ["row", "code", "error"])

    kind = blocks.schema["rows"].dataType.elementType.simpleString()
    return blocks.select("rows", "data", "codes").mapInArrow(run, f"row {kind}, code string, error long")


def compressed(embeddings: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of all vectors, and the codebooks (part, entry, position).

    ``embedding`` is an array of numbers. Rows without one, or with a null or non-finite value in it, are left
    out. Values are multiplied by 4096 and rounded down; those beyond 32,768 count as 32,768. A shorter vector
    ends with zeros, as do all if their length is no multiple of the parts. Codebooks start as the vectors with
    the smallest ids (null ids last, equal ids by their values), fewer if there are fewer. ``error`` is the
    squared distance from the vector that the code stands for. Up to 256 entries are possible.

    Each round writes the vectors with their new codes, so that the next one knows their balls. Only sums for
    each entry reach the driver.
    """
    spark = embeddings.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (embeddings.select(F.struct("vec_id", "label").alias("row"), F.col("embedding").cast("array<double>").alias("vector"))
               .where(F.col("vector").isNotNull() & finite))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    size = -(-longest // PARTS)
    seeds = vectors.orderBy(F.asc_nulls_last("row.vec_id"), "vector").limit(entries).select("vector").collect()
    books = np.zeros((len(seeds), PARTS * size))
    for i, seed in enumerate(seeds):
        books[i, :len(seed.vector)] = seed.vector
    books = np.clip(np.floor(books * SCALE), -LARGEST, LARGEST).astype(np.int64)
    books = books.reshape(-1, PARTS, size).transpose(1, 0, 2).copy()
    blocks = as_blocks(vectors, PARTS * size)
    for number in range(rounds if seeds else 0):
        blocks = write_and_reload(next_round(blocks, books), run_path(spark, f"vector-codes-{number}"))
        sums = blocks.select(F.posexplode("totals")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
        totals = np.array([int(r["sum"]) for r in sums.orderBy("pos").collect()], object).reshape(PARTS, len(seeds), size + 1)
        used = (totals[..., 0] > 0).nonzero()
        books[used] = totals[used][:, 1:] // totals[used][:, :1]
    return encoded(blocks, books).select("row.vec_id", "row.label", "code", "error"), books


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of eight parts, with their errors, the error of their label, and a digest of the codebooks."""
    codes, books = compressed(read_table(spark, root, "embeddings"))
    codes = write_and_reload(codes, run_path(spark, "vector-codes"))
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
