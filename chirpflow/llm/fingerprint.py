"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text is cut into phrases, each the longest one met before plus one character, as a
dictionary compressor does. Texts that compress well together share many phrases, so the
overlap of their phrase sets measures likeness. A fingerprint keeps the smallest hashes of
the set, which suffice to estimate that overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from chirpflow.llm.common import shuffle_width

KEPT_HASHES = 64


def phrases(text: str, known: set[str], phrase: str = "") -> tuple[set[str], str]:
    """Phrases that a parse adds which already knows ``known`` and goes on from an open ``phrase``.

    Also returns the phrase that is open at the end, so a text gives the same phrases however it is
    cut into pieces.
    """
    met = known.copy()
    add = met.add
    for char in text:
        phrase += char
        if phrase not in met:
            add(phrase)
            phrase = ""
    return met - known, phrase


def smallest_hashes(found: set[str]) -> np.ndarray:
    """The smallest distinct 32-bit hashes of a phrase set, in order."""
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(p) for p in found), np.uint64, len(found)) >> np.uint64(32)
    if len(hashes) > 4 * KEPT_HASHES:
        hashes = np.partition(hashes, 2 * KEPT_HASHES)[:2 * KEPT_HASHES]
    return np.unique(hashes)[:KEPT_HASHES]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.union1d(a, b)[:KEPT_HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; two empty texts are alike."""
    union = merged(a, b)
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b)).mean())


def as_text(hashes: np.ndarray) -> str:
    """A fingerprint as eight hexadecimal digits per hash."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint64)


class _Parsed:
    """A text whose parse can go on from two thirds of it with another ending."""

    def __init__(self, doc_id, text: str):
        self.doc_id, self.text = doc_id, text
        self.kept = len(text) - len(text) // 3
        self.start, self.open = phrases(text[:self.kept], set())
        self.start_hashes = smallest_hashes(self.start)
        self.hashes = self._ending(text[self.kept:])

    def _ending(self, ending: str) -> np.ndarray:
        return merged(self.start_hashes, smallest_hashes(phrases(ending, self.start, self.open)[0]))

    def with_ending_of(self, other: str) -> tuple[str, np.ndarray]:
        ending = other[:len(self.text) // 3]
        return self.text[:self.kept] + ending, self._ending(ending)


def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; null counts as empty, equal texts have equal ones."""
    return as_text(_Parsed(None, text or "").hashes)


RESULT_DDL = ("doc_id long, n_chars long, edited_text string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RESULT_DDL.split(", ")]
    previous, rows, size = None, [], 0
    for batch in batches:
        for doc_id, text, guest in zip(*batch.columns):
            current = _Parsed(doc_id.as_py(), text.as_py() or "")
            if previous is not None:
                edited, hashes = previous.with_ending_of(current.text)
                rows.append((previous.doc_id, len(previous.text), edited,
                             as_text(previous.hashes), as_text(hashes),
                             likeness(previous.hashes, hashes),
                             likeness(previous.hashes, current.hashes)))
                size += len(edited)
            previous = current
            if rows and (size > 4_000_000 or guest.as_py()):
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _SCHEMA)
                rows, size = [], 0
            if guest.as_py():
                return


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with an edited version and with its neighbour.

    Neighbours follow each other by falling ``doc_id`` (nulls last, repeated ids ordered by
    their text's hash); after the last comes the first. The edited version replaces the last
    third of a text by as much of the neighbour's start. Likeness to the edited version
    should stay high and likeness to the neighbour low, so the two columns show how well
    the fingerprint separates related from unrelated texts. Null texts count as empty.

    Texts are shuffled once, into ranges of ids. The first text of each range also goes to
    the range before it, so every neighbour is at hand and no range waits for another.
    """
    spark = docs.sparkSession
    width = shuffle_width(spark)
    order = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("place"))
    steps = [i / width for i in range(1, width)] or [0.5]
    bounds = np.unique(np.array(order.agg(F.percentile_approx("place", steps, 10_000)).first()[0]
                                or [], np.int64))

    def ranges(places: pd.Series) -> np.ndarray:
        # Range 0 holds the largest ids.
        return len(bounds) - np.searchsorted(bounds, places.to_numpy(np.int64))

    range_of = F.pandas_udf(lambda p: pd.Series(ranges(p)), IntegerType())
    heads = {r.range: r.first for r in order.groupBy(range_of("place").alias("range"))
             .agg(F.max("place").alias("first")).collect()}
    used = sorted(heads)
    before = {heads[r]: used[i - 1] for i, r in enumerate(used)}

    @F.pandas_udf(ArrayType(IntegerType()))
    def targets(places: pd.Series) -> pd.Series:
        own = ranges(places)
        return pd.Series([[r, -1 - before[p]] if p in before else [r]
                          for r, p in zip(own.tolist(), places.tolist())], dtype=object)

    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    sent = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", place.alias("place"))
            .select("doc_id", "text", "place", F.explode(targets("place")).alias("target"))
            .select("doc_id", "text", "place", (F.col("target") < 0).alias("guest"),
                    F.when(F.col("target") < 0, -1 - F.col("target")).otherwise(F.col("target"))
                    .alias("range")))
    return (sent.repartitionById(len(bounds) + 1, F.col("range"))
            .sortWithinPartitions("guest", F.desc("place"), F.xxhash64("text"))
            .select("doc_id", "text", "guest").mapInArrow(_compare, RESULT_DDL))
