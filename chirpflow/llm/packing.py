"""Packing of documents into fixed-length token sequences along a space-filling curve.

Each text becomes a hashed vector of byte trigrams, projected to three dimensions; its cell
on a Hilbert curve through that space is its sort key. Documents are range-partitioned and
sorted by the key, so neighbours on the curve (similar texts) share sequences, and every
partition cuts its own token stream into sequences.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chirpflow.llm.common import shuffle_width

HASH_BINS = 1024
DIMENSIONS = 3
BITS = 16
# Words whose ids a task remembers (about 50 MB); the tokenizer treats words one by one.
REMEMBERED_WORDS = 250_000
SHORTEST_TAIL = 64

PIECES_DDL = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
              "sequence_id long, offset long")


@functools.cache
def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((HASH_BINS, DIMENSIONS))


def text_position(text: str | None) -> np.ndarray:
    """A text's place in the unit cube, from the projected counts of its byte trigrams."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
    if len(data) < 3:
        return np.full(DIMENSIONS, 0.5)
    codes = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) & (HASH_BINS - 1)
    counts = np.bincount(codes, minlength=HASH_BINS).astype(float)
    counts -= counts.mean()
    place = counts @ _projection() / max(np.sqrt(counts @ counts), 1e-9)
    return 1 / (1 + np.exp(-2 * place))


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Index on the Hilbert curve of integer cells, one row of coordinates each.

    Walks from the coarsest bit to the finest, undoing the reflections and axis swaps of
    each sub-cube, then interleaves the Gray-decoded bits.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            inverted = (x[i] & level) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(inverted, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn = np.where((x[n - 1] & level) != 0, turn ^ (level - 1), turn)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


@F.pandas_udf(LongType())
def curve_key(texts: pd.Series) -> pd.Series:
    """Hilbert key of each text; empty and null texts share the middle of the cube."""
    if not len(texts):
        return pd.Series([], dtype="int64")
    places = np.stack([text_position(t) for t in texts])
    return pd.Series(hilbert_key((places * ((1 << BITS) - 1)).astype(np.int64)))


@functools.cache
def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 characters
    stand for themselves, all others follow from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts from a lower-case byte-level tokenizer that drops white space.

    Such a tokenizer treats each word alone, so ids are looked up per word. A new word of
    letters, perhaps closed by a comma or full stop, goes straight to the merge rules; any
    other takes the tokenizer's whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self._ends = {end: self._whole(end) for end in (",", ".")} | {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        stem = word[:-1] if word[-1] in ",." else word
        low = stem.lower()
        if not low.isalpha() or "Σ" in stem or not unicodedata.is_normalized("NFC", stem):
            return self._whole(word)
        ids = self._known.get(low)
        if ids is None:
            if not low.isascii():
                low = low.encode().decode("latin-1").translate(_byte_letters())
            ids = np.array([t.id for t in self._merge(low)], "<u4").tobytes()
        return ids + self._ends[word[len(stem):]]

    def ids(self, text: str) -> np.ndarray:
        # str.split also breaks at four control characters that the tokenizer keeps.
        words = (re.split(r"[^\S\x1c-\x1f]+", text) if re.search("[\x1c-\x1f]", text)
                 else text.split())
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        for word in set(words).difference(self._known):
            self._known[word] = self._learn(word)
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4")


def tail_lengths(left: int, shortest: int = SHORTEST_TAIL) -> list[int]:
    """Cut what remains of a token stream into powers of two, which need no padding.

    Below ``shortest`` the rest stays one sequence.
    """
    lengths = []
    while left:
        size = 1 << (left.bit_length() - 1)
        lengths.append(size if size >= shortest else left)
        left -= lengths[-1]
    return lengths


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_path: str, length: int,
          end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(tokenizer_path)
    task = TaskContext.get()
    sequence = (task.partitionId() if task else 0) << 33
    names = [part.split()[0] for part in PIECES_DDL.split(", ")]
    types = [pa.binary() if n == "token_ids" else pa.int64() for n in names]
    done: list[tuple] = []
    waiting: list[tuple] = []  # pieces of the open sequence: (doc_id, start, ids, doc_tokens)
    filled = 0

    def batch(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def close(pieces):
        nonlocal sequence
        offset = 0
        for doc_id, start, ids, total in pieces:
            done.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
            offset += len(ids)
        sequence += 1

    for rows in batches:
        for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
            ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
            start = 0
            while start < len(ids):
                piece = ids[start:start + length - filled]
                waiting.append((doc_id, start, piece, len(ids)))
                start += len(piece)
                filled += len(piece)
                if filled == length:
                    close(waiting)
                    waiting, filled = [], 0
            if len(done) >= 2000:
                yield batch(done)
                done.clear()
    for size in tail_lengths(filled):
        taken = []
        while size:
            doc_id, start, ids, total = waiting.pop(0)
            taken.append((doc_id, start, ids[:size], total))
            if len(ids) > size:
                waiting.insert(0, (doc_id, start + size, ids[size:], total))
            size -= len(taken[-1][2])
        close(taken)
    if done:
        yield batch(done)


def pack_along_curve(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                     text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``length``.

    Every text is tokenized whole and closed by ``end_id``; documents follow each other
    along the curve and are cut where a sequence is full. Returns one row per piece:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within
    the sequence. Only the last ids of each partition can fall short of a full sequence;
    they are cut into powers of two, the lengths that training shapes hold without padding.

    A null or empty text is its end id alone. Repeated rows are packed as often as they
    occur. Equal texts share a key, so the id is the second sort column and a large group
    of copies can spread over partitions.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        curve_key(F.col(text_col)).alias("curve"))
    ordered = (keyed.repartitionByRange(shuffle_width(spark), "curve", "doc_id")
               .sortWithinPartitions("curve", "doc_id").select("doc_id", "text"))
    return ordered.mapInArrow(lambda batches: _pack(batches, tokenizer_path, length, end_id),
                              PIECES_DDL)
