"""Packing tokenised documents into windows of several context sizes.

A document fills whole long windows first. What is left of it is routed to the
shortest context size that holds it. Each size packs its own pieces, fills gaps
with pieces from shorter sizes, and cuts a piece where none fits, so windows have
no padding. Windows of one size are grouped into training steps of equal tokens.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.sources.tables import read_table

# The split pattern and end-of-text id belong to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
# The vocabulary's special token: where a text holds it, it is one id and parts what stands around it.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
# Code points of Unicode's White_Space characters.
SPACES = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029,
                            0x202f, 0x205f, 0x3000]))
AFTER_SPACE = [" " + c for c in SPACES]
RUNS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+$")
CACHED_WORDS = 600_000
POOL_WINDOWS = 64
STEP_WINDOWS = 8


class WordTokens(dict):
    """Little-endian 32-bit token ids by word, encoded when first met.

    The vocabulary never joins text across the start of a white-space run, so words
    with the space before them can be encoded alone.
    """

    def __init__(self, ranks_path: str):
        import tiktoken
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.encoding.encode_ordinary(word)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) < 100:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if SPECIAL in text:
            return struct.pack("<I", SPECIAL_ID).join(map(self.encode, text.split(SPECIAL)))
        if len(self) > CACHED_WORDS:
            self.clear()
        if any(pair in text for pair in AFTER_SPACE[:6]) or not text.isascii() and any(
                pair in text for pair in AFTER_SPACE[6:]):
            words = RUNS.findall(text)  # white space of several characters stays in one piece
        else:
            first, *rest = text.split(" ")
            return self[first] + b"".join(map(self.__getitem__, [" " + word for word in rest]))
        return b"".join(map(self.__getitem__, words))


class WindowPacker:
    """Packs pieces ``(doc, start, ids, doc_tokens)`` and collects a row for each in ``rows``."""

    def __init__(self, sizes: tuple[int, ...], first_sequence: int):
        self.sizes = sorted(sizes)
        self.longest = self.sizes[-1]
        self.sequence = first_sequence
        self.pool: dict[int, list] = {}
        self.lengths: list[int] = []  # of the pieces in the pool, without repeats
        self.held = 0
        self.filled = dict.fromkeys(self.sizes, 0)
        self.first = first_sequence
        self.rows: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        tokens = len(ids) // 4
        whole = tokens - tokens % self.longest
        for start in range(0, whole, self.longest):
            self.close(self.longest, [(doc, start, ids[4 * start:4 * (start + self.longest)], tokens)])
        if whole < tokens:
            self.keep((doc, whole, ids[4 * whole:], tokens))
        while self.held >= POOL_WINDOWS * self.longest:
            self.fill(self.busiest())

    def keep(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        if length not in self.pool:
            self.pool[length] = []
            insort(self.lengths, length)
        self.pool[length].append(piece)
        self.held += length

    def take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
            self.lengths.remove(length)
        self.held -= length
        return piece

    def busiest(self) -> int:
        """The context size whose own pieces hold the most tokens."""
        held = dict.fromkeys(self.sizes, 0)
        for length, pieces in self.pool.items():
            held[self.sizes[bisect_left(self.sizes, length)]] += length * len(pieces)
        return max(held, key=held.get)

    def fill(self, size: int) -> None:
        pieces, gap = [], size
        while gap:
            fits = bisect_right(self.lengths, gap)
            if fits:
                piece = self.take(self.lengths[fits - 1])
            else:
                doc, start, ids, tokens = self.take(self.lengths[0])
                piece = (doc, start, ids[:4 * gap], tokens)
                self.keep((doc, start + gap, ids[4 * gap:], tokens))
            pieces.append(piece)
            gap -= len(piece[2]) // 4
        self.close(size, pieces)

    def close(self, size: int, pieces: list[tuple]) -> None:
        offset = 0
        # A step holds as many tokens in short windows as in long ones.
        step = self.filled.setdefault(size, 0) // (STEP_WINDOWS * self.longest)
        self.filled[size] += size
        for doc, start, ids, tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, ids, tokens, self.sequence, offset, size, step))
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        """Empty the pool; the last tokens go to ever shorter powers of two."""
        while self.held:
            self.fill(min(self.longest, 1 << (self.held.bit_length() - 1)))


def pack_documents(docs: DataFrame, ranks_path: str, sizes: tuple[int, ...] = (256, 512, 1024),
                   id_column: str = "doc_id") -> DataFrame:
    """One row per piece of a document, with its token ids.

    Columns: the id column; ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence), ``context`` (length of the sequence) and ``step`` (of the partition's steps with
    this context). Every document ends with an end-of-text id, and that is all that a null or
    empty text has. ``sizes`` are powers of two. Rows with equal or null ids are packed as
    documents of their own. Each input partition is packed for itself, so nothing is shuffled.
    """
    columns = docs.select(F.col(id_column), "text")
    schema = T.StructType([columns.schema[id_column]] + [
        T.StructField(name, T.BinaryType() if name == "ids" else T.LongType())
        for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(ranks_path)
        packer = WindowPacker(sizes, TaskContext.get().partitionId() << 40)
        end = struct.pack("<I", END_ID)

        def rows(least: int) -> Iterator[pa.RecordBatch]:
            if len(packer.rows) >= least:
                done, packer.rows = packer.rows, []
                fields = [pa.array(column, kind) for column, kind in zip(zip(*done), types)]
                yield pa.RecordBatch.from_arrays(fields, names)

        types, names = None, schema.names
        for batch in batches:
            types = [batch.schema.types[0]] + [pa.binary() if n == "ids" else pa.int64() for n in names[1:]]
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc.as_py(), tokens.encode(text.as_py() or "") + end)
                yield from rows(4096)
        packer.finish()
        yield from rows(1)

    return columns.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each token of all documents lies in sequences of at most 1024 tokens: one row per
    piece, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, root, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step")
