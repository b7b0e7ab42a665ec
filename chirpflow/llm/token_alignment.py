"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

Each text is encoded once by both. Tokens are laid over the text's bytes, so two tokens are linked
where their bytes overlap, and places where both end cut a text into groups. How often two ids
are linked in the whole corpus is counted in dense vectors: the distinct id pairs are dealt to
parts by their second id, every part builds a minimal perfect hash over its pairs, and the counts
of all blocks of documents are added up as vectors indexed by that hash, tree-wise. A second pass
over the stored tokens aligns the documents again and looks up the counts that their block
needs. No table of pairs has to fit into one task, and tokens are kept per document, so that no row
is larger than one. They are compressed, since they are stored once and shuffled once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.common import shuffle_width, staged

BLOCK_BYTES = 3_000_000  # text per block of documents
ALIGNED = 250  # documents aligned at once
FAN_IN = 16  # vectors, or as many counts, added up by one task of the tree

# How byte-level tokenizers of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOKENS_DDL = "block long, doc_id long, n_a long, n_b long, a_ids binary, b_ids binary"
COUNTS_DDL = "part int, block long, pairs binary, counts binary"
RESULT_DDL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string")


def visible_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves, all other bytes follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level and a sentence-piece tokenizer, with the bytes of their tokens."""

    def __init__(self, byte_level: str, sentence_piece: str):
        import sentencepiece
        import tiktoken
        letters = visible_bytes()
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        # Ids rise in the order in which their tokens were merged, so they serve as ranks.
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items()
                 if i not in special}
        self._a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=sentence_piece)
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        self.b_bytes = [bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i) else
                        self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self._b))]
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        if max(len(self.a_lengths), len(self.b_lengths)) > 1 << 16:
            raise ValueError("ids must fit into 16 bits")

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids of both tokenizers (16 bits each); none if the second does not give the text back.

        The first one always does.
        """
        b = self._b.encode(text) if text else []
        if not text or b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return b"", b""
        a = self._a.encode_ordinary(" " + text)
        return np.array(a, "<u2").tobytes(), np.array(b, "<u2").tobytes()


def _packed(ids: bytes, codec: pa.Codec) -> bytes:
    """Compressed ids, or the ids themselves where that is no shorter."""
    packed = codec.compress(ids, asbytes=True)
    return packed if len(packed) < len(ids) else ids


def _encode(byte_level: str, sentence_piece: str, block_bytes: int):
    """Tokens of every document; neighbours share a block until it holds enough text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, codec = TokenizerPair(byte_level, sentence_piece), pa.Codec("zstd", 1)
        block, size = uuid.uuid4().int >> 65, 0
        for batch in (b.slice(at, ALIGNED) for b in batches for at in range(0, len(b), ALIGNED)):
            blocks, found = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                blocks.append(block)
                a, b = tokenizers.encode(text)
                found.append((len(a) // 2, len(b) // 2, _packed(a, codec), _packed(b, codec)))
                size += len(text) + 100
                if size > block_bytes:
                    block, size = uuid.uuid4().int >> 65, 0
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary()
            yield pa.record_batch([pa.array(blocks, pa.int64()), batch.column(0), *map(pa.array, zip(*found), kinds)],
                                  [c.split()[0] for c in TOKENS_DDL.split(", ")])
    return encode


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    return np.cumsum(flags) - flags


class Alignment:
    """Links and groups of a block's tokens; both sides cover the same bytes, document by document."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a, self.b = a, b
        self.a_ends, b_ends = np.cumsum(a_lengths[a], dtype=np.int64), np.cumsum(b_lengths[b], dtype=np.int64)
        # Tokens that end at each byte: 1 of the first tokenizer, 2 of the second, 3 of both.
        marks = np.zeros(self.a_ends[-1] + 1 if len(a) else 0, np.uint8)
        marks[self.a_ends] = 1
        marks[b_ends] += 2
        # Two tokens that overlap do so from one end of any token to the next.
        self.ends = np.flatnonzero(marks)
        marks = marks[self.ends]
        self.a_last, self.b_last, self.both = (marks & 1).astype(bool), marks > 1, marks == 3
        self.pairs = (b[_before(self.b_last)].astype(np.uint32) << np.uint32(16)) | a[_before(self.a_last)]
        self.group_ends = self.ends[self.both]

    def groups_text(self) -> np.ndarray:
        """Every token's id in the order of the groups, with the mark that follows it.

        Marks: 0 "," 1 "|" for the first tokenizer, 2 "," 3 ";" for the second.
        """
        group, n = _before(self.both), len(self.group_ends)
        a_group, b_group = group[self.a_last], group[self.b_last]
        a_counts, b_counts = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        last = self.both[self.a_last]
        codes[np.arange(len(self.a)) + (np.cumsum(b_counts) - b_counts)[a_group]] = self.a.astype(np.int64) * 4 + last
        last = self.both[self.b_last]
        codes[np.arange(len(self.b)) + np.cumsum(a_counts)[b_group]] = self.b.astype(np.int64) * 4 + 2 + last
        return codes


def _ids(docs: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of both tokenizers, each over all documents."""
    codec = pa.Codec("zstd")
    return tuple(np.frombuffer(b"".join(
        data if len(data) == 2 * n else codec.decompress(data, 2 * n, asbytes=True)
        for data, n in zip(docs[ids].to_pylist(), docs[size].to_pylist())), "<u2")
        for ids, size in (("a_ids", "n_a"), ("b_ids", "n_b")))


def _count(lengths: tuple[np.ndarray, np.ndarray], width: int):
    """Each block's distinct pairs and their counts, dealt to parts by the second tokenizer's id."""
    def dealt(block: int, links: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(links), return_counts=True)
        part = (pairs >> np.uint32(16)) % np.uint32(width)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(width + 1))
        used = np.flatnonzero(np.diff(edges))
        rows = [order[edges[i]:edges[i + 1]] for i in used]
        return pa.record_batch([
            pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int64()),
            pa.array([pairs[r].tobytes() for r in rows], pa.binary()),
            pa.array([counts[r].astype("<u4").tobytes() for r in rows], pa.binary())],
            ["part", "block", "pairs", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, links = None, []
        for batch in (b.slice(at, ALIGNED) for b in batches for at in range(0, len(b), ALIGNED)):
            blocks = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for begin, end in zip(edges, edges[1:]):
                if blocks[begin] != block:
                    if links:
                        yield dealt(block, links)
                    block, links = int(blocks[begin]), []
                links.append(Alignment(*_ids(batch.slice(begin, end - begin)), *lengths).pairs)
        if links:
            yield dealt(block, links)
    return count


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A hash of 32-bit keys that a seed changes throughout."""
    h = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h += np.uint64((seed + 1) * 0xD1B54A32D192ED03 % 2 ** 64)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class PerfectHash:
    """Minimal perfect hash of distinct 32-bit keys: n keys have the places 0 to n - 1.

    Level by level, keys alone in their cell take it and the others go on to the next, smaller
    level. A key's place is the number of taken cells before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []  # taken cells before each cell, and after the last
        taken_before, seed = 0, 0
        while len(keys):
            cells = mixed(keys, seed) % np.uint64(2 * len(keys))
            taken = np.bincount(cells.astype(np.int64), minlength=2 * len(keys)) == 1
            self.levels.append(taken_before + np.r_[0, np.cumsum(taken)])
            taken_before = int(self.levels[-1][-1])
            keys = keys[~taken[cells.astype(np.int64)]]
            seed += 1
        self.size = taken_before

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key; -1 for some of the keys that are not in the set."""
        found = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for seed, before in enumerate(self.levels):
            cell = (mixed(keys[open_keys], seed) % np.uint64(len(before) - 1)).astype(np.int64)
            here = before[cell + 1] > before[cell]
            found[open_keys[here]] = before[cell[here]]
            open_keys = open_keys[~here]
        return found


def _distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each part; a task's rows are sorted by part."""
    part, known, waiting = None, np.zeros(0, np.uint32), []

    def row():
        return pa.record_batch([pa.array([part], pa.int32()), pa.array(
            [np.unique(np.concatenate([known, *waiting])).tobytes()], pa.binary())], ["part", "pairs"])

    for batch in batches:
        for own, pairs in zip(batch.column(0).to_pylist(), batch.column(1)):
            if own != part:
                if part is not None:
                    yield row()
                part, known, waiting = own, np.zeros(0, np.uint32), []
            waiting.append(np.frombuffer(pairs.as_py(), np.uint32))
            if sum(map(len, waiting)) > len(known) + 1_000_000:
                known, waiting = np.unique(np.concatenate([known, *waiting])), []
    if part is not None:
        yield row()


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up counts into one dense vector per part and branch, indexed by the part's hash.

    Rows come sorted; the first of each part and branch has no block and holds the distinct pairs.
    """
    part, branch, hashed, total = None, None, None, None

    def row():
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([branch], pa.int64()),
                                pa.array([total.tobytes()], pa.binary())], ["part", "branch", "vector"])

    for batch in batches:
        for own_part, own_branch, block, pairs, counts in zip(*batch.columns):
            pairs = np.frombuffer(pairs.as_py(), np.uint32)
            if block.as_py() is None:
                if hashed:
                    yield row()
                part, branch, hashed = own_part.as_py(), own_branch.as_py(), PerfectHash(pairs)
                total = np.zeros(hashed.size, np.int64)
            else:
                total[hashed.places(pairs)] += np.frombuffer(counts.as_py(), np.uint32)
    if hashed:
        yield row()


def _sum_vectors(vectors: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(v, np.int64) for v in vectors.vector)
    return pd.DataFrame({"part": [vectors.part.iloc[0]], "branch": [vectors.branch.iloc[0]], "vector": [total.tobytes()]})


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block its pairs with their corpus-wide counts, negative where highest for the second id.

    Rows come sorted; the first of each part has no block and holds the distinct pairs and their vector.
    """
    for batch in batches:
        for _, block, pairs, vector in zip(*batch.columns):
            pairs = np.frombuffer(pairs.as_py(), np.uint32)
            if block.as_py() is None:
                hashed = PerfectHash(pairs)
                places = hashed.places(pairs)
                stored, signed = np.empty_like(pairs), np.empty(len(pairs), np.int64)
                stored[places] = pairs
                counts = np.frombuffer(vector.as_py(), np.int64)[places]
                first = np.flatnonzero(np.r_[True, np.diff(pairs >> np.uint32(16)) != 0])
                highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.r_[first, len(counts)]))
                signed[places] = np.where(counts == highest, -counts, counts)
                continue
            places = hashed.places(pairs)
            if (stored[places] != pairs).any():
                raise ValueError("a token pair is missing from the counted ones")
            yield pa.record_batch([pa.array([block.as_py()], pa.int64()), pa.array([pairs.tobytes()], pa.binary()),
                                   pa.array([signed[places].tobytes()], pa.binary())], ["block", "pairs", "counts"])


@functools.cache
def _marked_ids(n: int) -> np.ndarray:
    """Every id below ``n`` as written before each of the four marks."""
    return np.array([str(i).encode() + m for i in range(n) for m in (b",", b"|", b",", b";")], object)


def _look_up(lengths: tuple[np.ndarray, np.ndarray]):
    """The result rows of one block's documents, from their tokens and the counts of the block's pairs."""
    def aligned_rows(docs: pa.Table, pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        a_sizes, b_sizes = (docs[c].to_numpy() for c in ("n_a", "n_b"))
        aligned = Alignment(*_ids(docs), *lengths)
        counts = counts[np.searchsorted(pairs, aligned.pairs)]
        # A document's links and groups are those up to its last token.
        a_to, b_to = np.cumsum(a_sizes), np.cumsum(b_sizes)
        until = np.r_[0, aligned.a_ends][a_to]
        links = np.searchsorted(aligned.ends, until, "right")
        groups = np.searchsorted(aligned.group_ends, until, "right")
        best, total = np.r_[0, np.cumsum(counts < 0)][links], np.r_[0, np.cumsum(np.abs(counts))][links]
        codes, texts = aligned.groups_text(), _marked_ids(max(map(len, lengths)))
        digests = []
        for begin, end in zip(np.r_[0, (a_to + b_to)[:-1]].tolist(), (a_to + b_to).tolist()):
            digests.append(hashlib.sha256(b"".join(texts[codes[begin:end]].tolist())[:-1]).hexdigest() if end > begin else "")
        columns = [a_sizes, b_sizes, *(np.diff(x, prepend=0) for x in (groups, links, best, total))]
        return pa.record_batch([docs["doc_id"].combine_chunks(), *(pa.array(c, pa.int64()) for c in columns),
                                pa.array(digests, pa.string())], [c.split()[0] for c in RESULT_DDL.split(", ")])

    def look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = np.frombuffer(b"".join(answers["pairs"].to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.int64)
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        return pa.Table.from_batches([aligned_rows(docs.slice(at, ALIGNED), pairs, counts)
                                      for at in range(0, len(docs), ALIGNED)])
    return look_up


def align_tokenizers(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """Align the tokens of two tokenizers in every text and weigh the links by the corpus.

    ``byte_level`` and ``sentence_piece`` are vocabulary files; the first encodes the text after a
    space, which the second adds itself. Special tokens' strings are plain text. Returns per row
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between places where tokens of
    both end), ``n_links`` (pairs of tokens that overlap), ``n_best`` (links whose ids are linked at
    least as often as the second id is with any other), ``count_sum`` (how often the links' ids are
    linked in the corpus, added up) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or not given back by both tokenizers have no tokens: zeros and an
    empty digest. Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    width = shuffle_width(spark)
    tokenizers = TokenizerPair(byte_level, sentence_piece)
    lengths = tokenizers.a_lengths, tokenizers.b_lengths
    tokens = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_encode(byte_level, sentence_piece, BLOCK_BYTES), TOKENS_DDL), "tokens")
    counted = staged(tokens.drop("doc_id").mapInArrow(_count(lengths, width), COUNTS_DDL),
                     "pair-counts")
    distinct = staged(counted.select("part", "pairs").repartition(width, "part").sortWithinPartitions("part")
                      .mapInArrow(_distinct_pairs, "part int, pairs binary"), "pairs")
    # The tree: blocks are added up in branches, and branches in ever fewer ones until one is left.
    # A branch needs the distinct pairs, so it has many times as many counts to add.
    size = F.coalesce(F.sum(F.octet_length("pairs")), F.lit(0))
    branches = counted.agg(size).first()[0] // (FAN_IN * max(1, distinct.agg(size).first()[0])) + 1
    heads = distinct.select("part", F.explode(F.expr(f"sequence(0L, {branches - 1}L)")).alias("branch"),
                            F.lit(None).cast("long").alias("block"), "pairs", F.lit(None).cast("binary").alias("counts"))
    vectors = staged(heads.union(counted.select("part", F.pmod("block", F.lit(branches)), "block", "pairs", "counts"))
                     .repartition(width, "part", "branch").sortWithinPartitions("part", "branch", "block")
                     .mapInArrow(_vectors, "part int, branch long, vector binary"), "count-vectors")
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = staged(vectors.withColumn("branch", F.pmod("branch", F.lit(branches))).groupBy("part", "branch")
                         .applyInPandas(_sum_vectors, "part int, branch long, vector binary"), "count-vectors")
    heads = distinct.join(vectors, "part").select("part", F.lit(None).cast("long").alias("block"), "pairs", "vector")
    answers = (heads.union(counted.select("part", "block", "pairs", F.lit(None).cast("binary")))
               .repartition(width, "part").sortWithinPartitions("part", "block")
               .mapInArrow(_answers, "block long, pairs binary, counts binary"))
    return (tokens.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_look_up(lengths), RESULT_DDL))
