"""Writing pages as WARC archives, and reading archives as rows of payload chunks.

Payloads met before are written as ``revisit`` records, which refer to the record
that holds the payload. The reader streams: it never holds more than one chunk of
a record, and each chunk's row carries the digest of the payload up to its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.session import run_path
from wellscope.sources.tables import read_table

CHUNK_BYTES = 1 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
CHUNKS = ("archive string, record_id string, record_type string, refers_to string, target_uri string, "
          "full_bytes long, full_digest string, chunk_no long, chunk binary, bytes_so_far long, "
          "digest_so_far string, last boolean")


def base32_digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def base32_of_hex(digits: Column) -> Column:
    """A SHA-1 digest in 40 hex digits as upper-case base32: five hex digits make four characters."""
    parts = [F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 10).cast("int") for i in range(8)]
    place = lambda part, bits: F.shiftright(part, bits).bitwiseAND(F.lit(31)) + 1
    return F.concat(*[F.substring(F.lit(BASE32), place(part, bits), F.lit(1)) for part in parts for bits in (15, 10, 5, 0)])


def with_revisits(pages: DataFrame) -> DataFrame:
    """Records for ``pages``, with ``is_revisit`` and ``refers_to``: of pages with equal payloads the one with the
    smallest ``record_key`` holds the payload, and the others revisit it.

    Nulls come last. Of several pages with that key, one is the response. Copies are merged before they are
    shuffled, and revisits move without their payload.
    """
    digest = F.sha1("payload").alias("_digest")
    order = F.struct(F.col("record_key").isNull().alias("none"), "record_key", "target_uri")
    copies = pages.groupBy(digest, "record_key", "target_uri").agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.octet_length("payload")).alias("payload_bytes"))
    first = copies.groupBy("_digest").agg(F.min(order).alias("_first"))
    others = F.col("_n") - order.eqNullSafe(F.col("_first")).cast("int")
    revisits = copies.join(first, "_digest").where(others > 0).select(
        "record_key", "target_uri", F.lit(None).cast("binary").alias("payload"), "payload_bytes", "_digest",
        F.col("_first.record_key").alias("refers_to"), F.explode(F.sequence(F.lit(1), others.cast("int"))).alias("_copy")).drop("_copy")
    responses = pages.groupBy(digest).agg(F.min(F.struct(order.alias("key"), "payload")).alias("_r")).select(
        "_r.key.record_key", "_r.key.target_uri", "_r.payload", F.octet_length("_r.payload").alias("payload_bytes"), "_digest",
        F.lit(None).cast(pages.schema["record_key"].dataType).alias("refers_to"))
    return (responses.withColumn("is_revisit", F.lit(False)).union(revisits.withColumn("is_revisit", F.lit(True)))
            .withColumn("payload_digest", base32_of_hex(F.col("_digest"))).drop("_digest"))


def record_text(record_date: str) -> Column:
    """A whole record without its closing line ends, as a string that holds the raw bytes."""
    def urn(key: str) -> Column:
        return F.concat(F.lit("<urn:wellscope:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))

    block = F.when(F.col("is_revisit"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    uri = F.regexp_replace(F.coalesce("target_uri", F.lit("")), r"[\s\p{Cntrl}]+", "%20")
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(F.col("is_revisit"), "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), urn("record_key")),
             F.lit(f"WARC-Date: {record_date}"),
             F.concat(F.lit("WARC-Target-URI: "), uri),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
             F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes")),
             F.when(F.col("is_revisit"), F.concat(F.lit("WARC-Refers-To: "), urn("refers_to"))),
             F.when(F.col("is_revisit"), F.lit(
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.concat(F.lit("Content-Length: "), F.octet_length(block)),
             F.lit(RECORD_END[:2])]
    return F.concat(F.concat_ws("\r\n", *lines).cast("binary"), block).cast("string")


def write_archives(pages: DataFrame, path: str, record_date: str = "1970-01-01T00:00:00Z") -> str:
    """Write ``pages`` (``record_key``, ``target_uri``, ``payload``) as gzipped WARC files under ``path``.

    Payloads are binary; a null payload is an empty one. A null key makes a record id without
    a number, and white space in addresses is escaped. An empty table gives a folder without records.
    """
    rows = pages.select("record_key", "target_uri", F.coalesce("payload", F.lit("").cast("binary")).alias("payload"))
    (with_revisits(rows).select(record_text(record_date))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))
    return path


def parse_archive(name: str, stream, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no record starts at {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        left, number, read, digest = int(fields["content-length"]), 0, 0, hashlib.sha1()
        while left or not number:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise EOFError(f"{name}: a record is cut off")
            left, read = left - len(chunk), read + len(chunk)
            digest.update(chunk)
            yield (name, fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                   fields.get("warc-target-uri"), int(fields.get("warc-payload-length", read + left)),
                   fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                   number, chunk, read, base32_digest(digest), not left)
            number += 1


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives under ``path`` as rows of at most ``chunk_bytes`` of a record's block.

    ``full_bytes`` and ``full_digest`` are what the record says of its whole payload;
    ``digest_so_far`` is computed from the bytes read, and belongs to the whole block in the
    row marked ``last``. An empty block has one row with an empty chunk. Each file is streamed by
    one task, from any file system that PyArrow opens.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
             .select("path"))
    columns = [part.split()[0] for part in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        for batch in batches:
            for uri in batch["path"]:
                store, name = fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1)
                                                     if uri.startswith("file:/") and not uri.startswith("file://")
                                                     else uri)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in parse_archive(uri, stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[8])
                        if held >= 4 * chunk_bytes or len(rows) >= 2000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return files.mapInPandas(read, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and read them back: size and digest of each payload as stored,
    and which page a repeated payload refers to."""
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("record_key"), F.col("url").alias("target_uri"),
        F.col("html").cast("binary").alias("payload"))
    chunks = read_archives(spark, write_archives(pages, run_path(spark, "warc")))

    def key(urn: str) -> Column:
        return F.regexp_extract(urn, r"page:(-?\d+)>", 1).try_cast("long")

    response = F.col("record_type") == "response"
    return (chunks.where("last")
            .select(key("record_id").alias("page_id"),
                    F.when(response, F.col("bytes_so_far")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
                    F.when(response, F.col("digest_so_far")).otherwise(F.col("full_digest")).alias("payload_digest"),
                    "record_type", key("refers_to").alias("refers_to")))
