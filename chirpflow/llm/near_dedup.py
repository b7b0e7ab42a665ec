"""Near-duplicate documents by an exact join of parity sketches on five-word shingles.

A document's shingles are hashed into the segments of a long bit vector, each shingle
flipping one bit, so two vectors differ in at most as many bits as their sets differ in
shingles. Sets that overlap enough differ in fewer shingles than there are segments, so
some segment must be equal in both (pigeonhole). The number of segments depends on the size band
alone, and each document sends only as many segments as could all differ, plus one, the
fullest first. Segments are joined by value, candidates pass a short sketch of the whole
set, and what remains is verified on the shingles themselves.

Only which documents belong together matters, so a group of copies is not expanded into all
its pairs: members are compared with one leader per segment, and only documents that are
still in different components afterwards are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chirpflow.llm.common import shuffle_width, staged
from chirpflow.operators.graph import connected_components

WORDS = 5
SMALL = 16  # sets below this size are joined on single shingles
SKETCH_BITS = 1024
BLOCK = 20_000  # documents of one segment value that are compared in one task
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all five-word shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        total = _mixed(total + hashes[i:i + n])
    return np.unique(total)


def segment_keys(hashes: np.ndarray) -> np.ndarray:
    """Join keys of a set: one is shared with every set at a likeness of 0.8 or more.

    Sets of sizes a <= b that are this alike differ in at most (a + b) / 9 shingles. The
    band of a, the power of two below it, fixes the number of segments; a set that could
    be the larger partner of one in the band below sends keys for that band too.
    """
    n = len(hashes)
    if not n:
        return hashes
    keys = []
    if 4 * n < 5 * SMALL:
        # Ordered by hash, the sets must share one of their first fifth plus one.
        keys.append(_mixed(hashes[:n // 5 + 1]))
    band = n.bit_length() - 1
    for low, differing in ((band, n // 4), (band - 1, ((1 << band) - 1 + n) // 9)):
        if low < SMALL.bit_length() - 1 or low < band and 4 * n >= 5 << band:
            continue
        segments = (1 << (low - 1)) + 1
        owner = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        load = np.bincount(owner, minlength=segments)
        used = np.flatnonzero(load)
        value = np.zeros(segments, np.uint64)
        value[used] = np.bitwise_xor.reduceat(_mixed(hashes), (np.cumsum(load) - load)[used])
        value = _mixed(value + np.arange(segments, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
                       + np.uint64(low))
        keys.append(value[np.lexsort((value, -load))[:differing + 1]])
    return np.concatenate(keys)


def bit_sketch(hashes: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each of a few bits."""
    bits = np.bincount((hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 80 * (len(a) + len(b) - shared) > 0


def _node(hashes: np.ndarray) -> int:
    """Identity of a shingle set, as a signed 64-bit number."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(t.as_py()) for t in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                               pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                               pa.array([bit_sketch(s) for s in sets], pa.binary())],
                              ["doc_id", "n_shingles", "node", "sketch"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {}
        for text in batch.column(0):
            hashes = shingle_hashes(text.as_py())
            if len(hashes) and (node := _node(hashes)) not in found:
                found[node] = segment_keys(hashes)
        if found:
            nodes = np.repeat(np.array(list(found), np.int64), [len(k) for k in found.values()])
            keys = np.concatenate(list(found.values())).view(np.int64)
            for at in range(0, len(keys), 500_000):
                yield pa.record_batch([pa.array(keys[at:at + 500_000]),
                                       pa.array(nodes[at:at + 500_000])], ["key", "node"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, text_a, text_b = batch.columns
        keep, last, hashes = [], None, None
        for left, x, y in zip(a.to_pylist(), text_a, text_b):
            if left != last:
                last, hashes = left, shingle_hashes(x.as_py())
            keep.append(alike(hashes, shingle_hashes(y.as_py())))
        mask = pa.array(keep, pa.bool_())
        yield pa.record_batch([a.filter(mask), b.filter(mask)], ["a", "b"])


def _close(sketches: np.ndarray, sizes: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` may be alike ``one``, by the lower bound on their difference."""
    differing = np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1)
    return others[9 * differing.astype(np.int64) <= sizes[others] + sizes[one]]


def _compare_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell (key, block, block) in different components that may be alike."""
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        node, part = rows["node"].to_numpy(), rows["component"].to_numpy()
        sizes, side = rows["n_shingles"].to_numpy(), rows["side"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        found = set()
        for i in range(len(node)):
            # Side 0 stands for a block compared with itself, 1 and 2 for two blocks.
            others = np.flatnonzero((part != part[i]) & (side == (0 if side[i] == 0 else 2)))
            others = others[others > i] if side[i] == 0 else others
            if side[i] < 2:
                found.update((min(node[i], node[j]), max(node[i], node[j]))
                             for j in _close(sketches, sizes, i, others))
        return pa.record_batch([pa.array([int(p[0]) for p in found], pa.int64()),
                                pa.array([int(p[1]) for p in found], pa.int64())], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
        for start, end in zip(starts, starts[1:]):
            if waiting and end > start and waiting[-1]["cell"][0].as_py() != cell[start]:
                yield pairs(pa.Table.from_batches(waiting))
                waiting = []
            if end > start:
                waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pairs(pa.Table.from_batches(waiting))


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Components of documents linked by a shingle overlap (Jaccard) of at least 0.8.

    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach from it. Letters A to Z are lower-cased and words end at ASCII white space. Empty
    and null texts have no shingles and are linked with nothing. Repeated rows and equal
    texts share a component. The join loses no link; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = staged(source.mapInArrow(
        _describe, "doc_id long, n_shingles long, node long, sketch binary"), "shingle-sets")
    keyed = source.select("text").mapInArrow(_keys, "key long, node long")
    same = Window.partitionBy("key")
    shared = staged(keyed.withColumn("leader", F.min("node").over(same))
                    .withColumn("last", F.max("node").over(same))
                    .where("leader != last").select("key", "node", "leader").distinct(), "shared-segments")
    nodes = staged(described.join(shared.select("node").distinct(), "node").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                        F.first("sketch").alias("sketch")), "shared-sets")
    # The shared sets grow with the corpus, so they are never sent whole to every task.
    texts = staged(source.join(nodes.select("node", "doc_id").hint("merge"), "doc_id").select("node", "text"),
                   "shared-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return staged(both.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long"),
                      "links")

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"))

    led = (shared.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
           .distinct().join(side("a"), "a").join(side("b"), "b")
           .where("10 * least(n_a, n_b) >= 8 * greatest(n_a, n_b)").select("a", "b"))
    links = verified(led)
    components = connected_components(links)
    member = (shared.join(components, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    apart = staged(member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count(F.lit(1)).alias("n"))
                   .where("low != high").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")),
                   "mixed-segments")
    # A value shared by very many documents is compared block against block.
    cells = (member.join(apart, "key").join(nodes.select("node", "n_shingles", "sketch"), "node")
             .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                     F.expr("case when block = other then 0 when block < other then 1 else 2 end").alias("side"),
                     "node", "component", "n_shingles", "sketch"))
    more = (cells.repartition(shuffle_width(docs.sparkSession), "cell").sortWithinPartitions("cell")
            .mapInArrow(_compare_apart, "a long, b long").distinct())
    components = connected_components(links.union(verified(more)))
    placed = staged(described.select("doc_id", "n_shingles", "node").join(components, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "near-groups")
    # Written first, so that the join can split the rows of a very large component.
    smallest = staged(placed.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("component", "component_id"), "near-smallest")
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
