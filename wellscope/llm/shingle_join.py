"""Groups of documents with similar word shingles, joined by PartEnum signatures.

Two sets whose Jaccard similarity is 0.8 or more differ in few elements for their
size. Sets are compared within bands of size. In a band, the domain of shingles is
partitioned into more parts than two similar sets can differ in, so at least one
part is the same in both: a hash of each part is a signature that similar sets
share. No link is lost, and every candidate is checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellscope.llm.components import connected_components
from wellscope.session import run_path
from wellscope.sources.tables import read_table, write_and_reload

SHINGLE = 5
SKETCH_WORDS = 16
SHORT_WORDS = 4  # of the sketch that travels with signatures
BAND_STARTS = 1.25 ** np.arange(160)  # similar sets lie in one band or two neighbouring ones
CHUNK_BYTES = 1 << 20
ID_BUCKETS = 1 << 20
_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(1, 1 << 63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C17
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """64-bit hashes of the words of a text, as polynomials of their bytes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def grow(self, size: int) -> None:
        if size > len(self.powers):
            size = 1 << size.bit_length()
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def part(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], IS_WORD[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.grow(len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], dtype=np.uint64)])
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def words(self, text: bytes) -> np.ndarray:
        """Long texts are read in parts that end with a word."""
        if len(text) <= CHUNK_BYTES:
            return self.part(text)
        found, start = [], 0
        while start < len(text):
            end = min(len(text), start + CHUNK_BYTES)
            while end < len(text) and IS_WORD[text[end]]:
                end += 1
            found.append(self.part(text[start:end]))
            start = end
        return np.concatenate(found)

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted set of a text's shingles of five words; fewer words make one shingle."""
        words = self.words(text.lower())  # bytes: A-Z only
        if not len(words):
            return words
        width = min(SHINGLE, len(words))
        count = len(words) - width + 1
        joined = np.full(count, width, np.uint64) * FACTORS[-1]
        for i in range(width):
            joined += mix(words[i:i + count]) * FACTORS[i]
        return np.unique(mix(joined))


@dataclass
class Parts:
    """Sets cut into parts to meet others of a band: ``place`` is the part of each element, and of each part there
    is its ``owner``, its ``number`` and whether it is ``filled``. Similar sets have ``differ`` unequal parts at most."""
    meet: np.ndarray
    differ: np.ndarray
    place: np.ndarray
    owner: np.ndarray
    number: np.ndarray
    filled: np.ndarray


def cut_into_parts(sizes: np.ndarray, owner: np.ndarray, elements: np.ndarray) -> Iterator[Parts]:
    """The parts of sets for meeting those of their own band, then for those of the next."""
    band = np.searchsorted(BAND_STARTS, sizes, "right") - 1
    for meet in (band, band + 1):
        largest = np.ceil(BAND_STARTS[meet + 1]).astype(np.int64) - 1
        differ = 2 * largest // 9  # 2 (1 - 0.8) / (1 + 0.8) of the size
        parts = np.maximum(differ + 1, -(-largest // 4))
        offset = np.concatenate([[0], np.cumsum(parts)])
        place = (mix(elements + np.uint64(77)) % parts[owner].astype(np.uint64)).astype(np.int64) + offset[owner]
        part_owner = np.repeat(np.arange(len(sizes)), parts)
        yield Parts(meet, differ, place, part_owner, np.arange(offset[-1]) - offset[part_owner],
                    np.bincount(place, minlength=offset[-1]) > 0)


def flattened(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(s) for s in sets])
    return sizes, np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)


def marked(signature: np.ndarray, meet: np.ndarray) -> np.ndarray:
    """Signatures whose last bit tells a set's two bands apart."""
    return (signature & ~np.uint64(1)) | (meet.astype(np.uint64) & np.uint64(1))


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of non-empty sets, and the number of the set that each is from."""
    sizes, owner, elements = flattened(sets)
    low, high = (elements & np.uint64(0xFFFFFFFF)).astype(float), (elements >> np.uint64(32)).astype(float)
    found, owners = [], []
    for p in cut_into_parts(sizes, owner, elements):
        # Sums of 32-bit halves are exact in a double.
        sums = [np.bincount(p.place, half, len(p.owner)).astype(np.uint64) for half in (low, high)]
        meet = p.meet[p.owner]
        label = mix((meet.astype(np.uint64) << np.uint64(40)) + p.number.astype(np.uint64))
        found.append(marked(mix(sums[0] * FACTORS[0] + sums[1] * FACTORS[1] + label), meet)[p.filled])
        owners.append(p.owner[p.filled])
        # Where no more parts are filled than may differ, the equal ones may all be empty. This
        # then holds for both sets, and they meet by a common element.
        bare = (np.bincount(p.owner[p.filled], minlength=len(sets)) <= p.differ)[owner]
        meet = p.meet[owner[bare]]
        found.append(marked(mix(elements[bare] + mix(meet.astype(np.uint64) + np.uint64(1 << 50))), meet))
        owners.append(owner[bare])
    return np.concatenate(found), np.concatenate(owners)


def spare_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """How many signatures each set can do without, by their last bit.

    A similar set has at most 5/4 of the size, and the two differ in a ninth of both sizes at most. All
    other filled parts are equal. Without all but one of those, whichever they are, the two still meet.
    """
    sizes, owner, elements = flattened(sets)
    spare = np.zeros((2, len(sets)), np.int64)
    for p in cut_into_parts(sizes, owner, elements):
        filled = np.bincount(p.owner[p.filled], minlength=len(sets))
        spare[p.meet & 1, np.arange(len(sets))] = np.maximum(filled - np.minimum(p.differ, (sizes + 5 * sizes // 4) // 9) - 1, 0)
    return spare


def set_summary(shingles: np.ndarray) -> tuple[int, list[int]]:
    """A hash of the whole set, and the parity of its elements in each of 1024 cells.

    Each element in which two sets differ flips one parity, so they differ in at least as many
    elements as parities.
    """
    whole = int(mix(np.array([np.add.reduce(mix(shingles + np.uint64(5))) + np.uint64(len(shingles))]))[0].view(np.int64))
    bits = (np.bincount((shingles >> np.uint64(20)) & np.uint64(64 * SKETCH_WORDS - 1), minlength=64 * SKETCH_WORDS) & 1)
    return whole, np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def by_text(docs: DataFrame, schema: str, rows) -> DataFrame:
    """Apply ``rows`` (ids, sets of shingles) -> columns to batches of ``docs`` (an id and ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, sets, held = [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids.append(i)
                sets.append(hasher.shingles((text.as_py() or "").encode()))
                held += len(sets[-1])
                if held > 500_000:
                    yield rows(batch.column(0).take(pa.array(ids)), sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield rows(batch.column(0).take(pa.array(ids)), sets)

    return docs.mapInArrow(run, schema)


def summarised(docs: DataFrame, id_type: str) -> DataFrame:
    names = ["doc_id", "n_shingles", "node", "spare0", "spare1", *[f"s{i}" for i in range(SKETCH_WORDS)]]

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        found = [set_summary(s) for s in sets]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([w for w, _ in found], pa.int64()),
             *[pa.array(n) for n in spare_signatures(sets)], *[pa.array([b[i] for _, b in found], pa.int64()) for i in range(SKETCH_WORDS)]], names)

    return by_text(docs, f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:]), rows)


def signed(docs: DataFrame) -> DataFrame:
    """``signature`` and ``node`` of all documents with words; each task signs equal sets once."""
    signed_nodes: set[int] = set()  # every task has a copy of its own

    def rows(_: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        fresh = {}
        for s in sets:
            if len(s) and (node := set_summary(s)[0]) not in signed_nodes:
                signed_nodes.add(node)
                fresh[node] = s
        sets, nodes = list(fresh.values()), np.array(list(fresh), np.int64)
        found, owner = signatures(sets) if sets else (np.empty(0, np.uint64), np.empty(0, np.int64))
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(nodes[owner])], ["signature", "node"])

    return by_text(docs, "signature long, node long", rows)


def shingle_sets(docs: DataFrame) -> DataFrame:
    def rows(_: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        sets = [s for s in sets if len(s)]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([set_summary(s)[0] for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["node", "shingles"])

    return by_text(docs, "node long, shingles array<long>", rows)


def parities_apart(a: str, b: str, sketch: str = "s", words: int = SKETCH_WORDS) -> Column:
    return sum(F.bit_count(F.col(f"{a}.{sketch}{i}").bitwiseXOR(F.col(f"{b}.{sketch}{i}"))) for i in range(words))


def may_be_similar(a: str, b: str, sketch: str = "s", words: int = SKETCH_WORDS) -> Column:
    """False only if sizes or parities rule out a similarity of 0.8."""
    differ = parities_apart(a, b, sketch, words)
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (differ * 9 <= n + m) & (n * 5 >= m * 4) & (m * 5 >= n * 4)


def folded(i: int) -> Column:
    """A word of the short sketch: the parities of all cells with equal places in a part of the long one."""
    word = F.col(f"s{i}")
    for j in range(i + SHORT_WORDS, SKETCH_WORDS, SHORT_WORDS):
        word = word.bitwiseXOR(F.col(f"s{j}"))
    return word.alias(f"f{i}")


def likely_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of nodes that their long sketches don't rule out, and how many
    parities ``differ``."""
    n, m = nodes.alias("n"), nodes.alias("m")
    return (pairs.join(n, F.col("a") == F.col("n.node")).join(m, F.col("b") == F.col("m.node"))
            .where(may_be_similar("n", "m")).select(*pairs.columns, parities_apart("n", "m").alias("differ")))


def similar_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b`` and more columns) of nodes whose sets share 80 % of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    # Hashed ids have ID_BUCKETS values at most, so they can be broadcast. They keep most other texts
    # from being read into sets; the join on the node then drops the rest.
    bucket = lambda key: F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS)).cast("int")
    texts = docs.withColumn("_bucket", bucket("doc_id")).join(
        F.broadcast(wanted.select(bucket("first_id").alias("_bucket")).distinct()), "_bucket", "left_semi")
    sets = write_and_reload(shingle_sets(texts.select("doc_id", "text")).join(wanted.select("node"), "node")
                            .dropDuplicates(["node"]), run_path(pairs.sparkSession, "shingle-sets"))
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a")), "a"))
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(common * 100 >= (F.size("_a") + F.size("_b") - common) * 80).select(*pairs.columns)


def rarest(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """``signature`` and ``node`` of all nodes of the ``shared`` signatures, without those each node can spare.
    ``common`` is the number of signatures that a node shared before.

    A node spares the signatures that most nodes have. As all nodes rank them alike, two similar
    ones keep the rarest that they share.
    """
    members = shared.select("signature", "node").union(shared.select("signature", "leader").distinct())
    sizes = shared.groupBy("signature").agg(F.count(F.lit(1)).alias("_others"))
    half = F.col("signature").bitwiseAND(F.lit(1))
    own = Window.partitionBy("node", half)
    return (members.join(sizes, "signature").withColumn("_place", F.row_number().over(own.orderBy(F.desc("_others"), "signature")))
            .withColumn("common", F.count(F.lit(1)).over(own))
            .join(nodes.select("node", "spare0", "spare1"), "node")
            .where(F.col("_place") > F.when(half == 0, F.col("spare0")).otherwise(F.col("spare1")))
            .select("signature", "node", "common"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when their sets of shingles share 80 % of their union; a component's id is the
    smallest ``doc_id`` reachable by links. Equal sets are one node, however many documents have
    them. Texts without words, null ones included, link with nothing and keep their own id. Ids may
    repeat or be null; nulls count as larger than all ids.

    Every node is first compared with the centres of its signatures: of the nodes there, the one with the
    most signatures in common with others, as an original has among its edited copies. Pairs that share a
    signature and are not connected by these links are then compared one by one.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = write_and_reload(summarised(docs.select("doc_id", "text"), kind), run_path(spark, "shingle-summaries"))
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    nodes = (rows.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                  *[F.first(s).alias(s) for s in ("spare0", "spare1", *sketch)]))
    nodes = write_and_reload(nodes, run_path(spark, "shingle-nodes"))
    # The rows of a signature stream past in the order of their nodes; each node but the first is kept once.
    run = Window.partitionBy("signature").orderBy("node")
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = (signed(docs.select("doc_id", "text"))
              .withColumn("_before", F.lag("node").over(run)).withColumn("leader", F.first("node").over(so_far))
              .where("_before != node").select("signature", "node", "leader"))
    members = write_and_reload(rarest(write_and_reload(shared, run_path(spark, "shared-signatures")), nodes),
                               run_path(spark, "rare-signatures"))
    short = nodes.select("node", "n_shingles", *[folded(i) for i in range(SHORT_WORDS)])
    n, m = short.alias("n"), short.alias("m")
    centres = members.groupBy("signature").agg(F.max(F.struct("common", "node")).alias("_centre"))
    near = (members.select("signature", "node").join(centres, "signature").where("_centre.node != node")
            .groupBy(F.col("_centre.node").alias("a"), F.col("node").alias("b")).agg(F.max("_centre.common").alias("common"))
            .join(n, F.col("b") == F.col("n.node")).join(m, F.col("a") == F.col("m.node"))
            .where(may_be_similar("n", "m", "f", SHORT_WORDS)).select("a", "b", "common"))
    stars = (likely_pairs(near, nodes).groupBy("b")
             .agg(F.array_distinct(F.array(F.max_by("a", F.struct("common", "a")), F.min_by("a", F.struct("differ", "a")))).alias("a"))
             .select(F.explode("a").alias("a"), "b"))
    texts = docs.select("doc_id", "text")
    links = write_and_reload(similar_pairs(stars.checkpoint(), nodes, texts), run_path(spark, "shingle-links"))
    groups = connected_components(links)
    placed = (members.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # Similar texts share most of their signatures. Of those with the same nodes, one is enough.
    same_nodes = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"_nodes{i}") for i in range(2)]
    mixed = (placed.groupBy("signature").agg(F.min("component").alias("_l"), F.max("component").alias("_h"), *same_nodes)
             .where("_l != _h").groupBy("_nodes0", "_nodes1").agg(F.min("signature").alias("signature")))
    open_rows = placed.join(mixed.select("signature"), "signature").join(nodes, "node").checkpoint()
    x, y = open_rows.alias("x"), open_rows.alias("y")
    rest = (x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") < F.col("y.component"))
                   & may_be_similar("x", "y"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.component").alias("_x"),
                    F.col("y.component").alias("_y")).distinct())
    # Only components are left to be connected, however many links lie between two of them.
    more = similar_pairs(rest.checkpoint(), nodes, texts).select(F.col("_x").alias("a"), F.col("_y").alias("b"))
    merged = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("_merged"))
    placed = (nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
              .join(merged, "component", "left").select("node", "first_id", F.coalesce("_merged", "component").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(smallest, "component").select("node", "component_id")
    return (rows.join(ids, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are connected by near copies: shingles of five words, at a similarity of 0.8."""
    return similar_groups(read_table(spark, root, "documents"))
