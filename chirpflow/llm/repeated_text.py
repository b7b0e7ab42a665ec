"""Removal of long byte strings that an earlier document already holds.

Every string of 50 bytes has an anchor, the smallest hash among its 16-byte pieces, so equal
strings have equal anchors wherever they stand. Anchors that occur in one document only cannot
belong to a repeat and are dropped before any text is sent. The passages around the others
meet by anchor, and each task indexes the passages it gets: a run-length compressed
Burrows-Wheeler transform whose runs keep one sample at their end, the first document that
holds the 50 bytes following there. Passages are then streamed backwards through the index, which
tells at each byte whether the next 50 were seen in an earlier document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.common import short_lived_shuffles, shuffle_width, staged, text_bytes
from chirpflow.session import fresh_dir
from chirpflow.sinks.fs import remove_tree

MATCH = 50
GRAM = 16
LONGEST_RUN = 128  # starts per passage
HALF = 28  # two pieces of this length cover a match
CHUNK = 500_000  # anchors that are compared with the rest of the corpus in one message
INDEX_BYTES = 150_000  # small indexes are sorted within the processor's cache
NO_ID = -2 ** 63


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start and last start of runs of 50-byte strings with one anchor."""
    if len(data) < MATCH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        h = (h[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ h[step:]
        h ^= h >> np.uint64(29)
    h *= np.uint64(0xD1B54A32D192ED03)
    for step in (1, 2, 4, 8, 16, MATCH - GRAM - 31):
        h = np.minimum(h[:-step], h[step:])
    starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
    ends = np.r_[starts[1:], len(h)]
    parts = -(-(ends - starts) // LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + part * LONGEST_RUN
    last = np.minimum(first + LONGEST_RUN, np.repeat(ends, parts)) - 1
    return h[first].view(np.int64), first, last


class RunLengthIndex:
    """Run-length Burrows-Wheeler transform of passages with a sample at each run's end."""

    def __init__(self, passages: list[bytes], owners: np.ndarray):
        n = len(passages)
        self.sizes = np.array([len(p) for p in passages])
        ends = np.cumsum(self.sizes + 1) - 1
        letters = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int64) + 1
        letters[ends] = 0
        text = letters + n
        text[ends] = np.arange(n)  # every passage ends in a mark of its own
        owner = np.repeat(owners, self.sizes + 1)
        # Suffixes are sorted by their first seven bytes, then by doubling that length.
        key, inside = np.zeros(len(text), np.int64), np.ones(len(text), bool)
        padded = np.r_[letters, np.zeros(6, np.int64)]
        for step in range(7):
            letter = padded[step:step + len(text)]
            inside &= letter > 0
            key = key * 512 + letter * inside
        order, length, halves = np.argsort(key, kind="stable"), 7, None
        changed = np.r_[False, (key[order][1:] != key[order][:-1]) | ~inside[order][1:]]
        while True:
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(changed)
            if length == HALF:
                halves = rank
            if length >= HALF and rank[order[-1]] == len(rank) - 1:
                break
            # Only suffixes that share their rank with a neighbour are sorted further.
            tied = np.flatnonzero(~changed | np.r_[~changed[1:], False])
            suffix = order[tied]
            ahead = suffix + length
            after = np.where(ahead < len(rank), rank[np.minimum(ahead, len(rank) - 1)], -1) + 1
            key = rank[suffix] * (len(rank) + 1) + after
            by_key = np.argsort(key)
            order[tied], key = suffix[by_key], key[by_key]
            changed[tied] = np.r_[tied[:1] > 0, key[1:] != key[:-1]]
            length *= 2
        ahead = np.minimum(order + MATCH - HALF, len(text) - 1)
        same = (halves[order][1:] == halves[order][:-1]) & (halves[ahead][1:] == halves[ahead][:-1])
        groups = np.flatnonzero(np.r_[True, ~same])
        before = text[order - 1]
        runs = np.r_[True, (before[1:] != before[:-1]) | ~same]
        self.starts = np.flatnonzero(runs)
        lengths = np.diff(np.r_[self.starts, len(text)])
        by_letter = np.argsort(before[self.starts], kind="stable")
        self.base = np.empty(len(self.starts), np.int64)
        self.base[by_letter] = np.cumsum(lengths[by_letter]) - lengths[by_letter]
        first = np.minimum.reduceat(owner[order], groups)
        self.sample = first[np.searchsorted(groups, self.starts, "right") - 1]
        self.run_of = np.repeat(np.arange(len(self.starts)), lengths)

    def first_owners(self) -> np.ndarray:
        """Per passage (row) and byte, the first owner of the 50 bytes from there."""
        found = np.full((len(self.sizes), self.sizes.max()), np.iinfo(np.int64).max)
        rows, active = np.arange(len(self.sizes)), np.arange(len(self.sizes))
        run = self.run_of[rows]
        for step in range(1, self.sizes.max() + 1):
            going = self.sizes[active] >= step
            active, rows, run = active[going], rows[going], run[going]
            rows = self.base[run] + rows - self.starts[run]
            run = self.run_of[rows]
            if step >= MATCH:
                found[active, self.sizes[active] - step] = self.sample[run]
        return found


def _anchor_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct anchors of every text, many texts to a row."""
    def chunk() -> pa.RecordBatch:
        return pa.record_batch([
            pa.array([uuid.uuid4().int >> 65]), pa.array([places], pa.list_(pa.int64())),
            pa.array([marks], pa.list_(pa.binary())), pa.array([[len(s) for s in sets]], pa.list_(pa.int64())),
            pa.array([np.concatenate(sets).tobytes()], pa.binary())], ["chunk", "places", "marks", "sizes", "anchors"])

    places, marks, sets, size = [], [], [], 0
    for batch in batches:
        for place, mark, data in zip(*batch.columns):
            found = np.unique(anchors(np.frombuffer(data.as_py(), np.uint8))[0])
            if len(found):
                places.append(place.as_py())
                marks.append(mark.as_py())
                sets.append(found)
                size += len(found)
            if size >= CHUNK:
                yield chunk()
                places, marks, sets, size = [], [], [], 0
    if sets:
        yield chunk()


def _messages(width: int):
    """Each chunk's distinct anchors, dealt by value; ``often`` marks those in several of its texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(*batch.columns):
                found, count = np.unique(np.frombuffer(data.as_py(), np.int64), return_counts=True)
                part = found % width
                order = np.argsort(part, kind="stable")
                found, often, edges = found[order], count[order] > 1, np.searchsorted(part[order], np.arange(width + 1))
                used = np.flatnonzero(np.diff(edges))
                yield pa.record_batch([
                    pa.array(used), pa.array(np.full(len(used), chunk.as_py())),
                    pa.array([found[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary()),
                    pa.array([np.packbits(often[edges[i]:edges[i + 1]]).tobytes() for i in used], pa.binary())],
                    ["part", "chunk", "anchors", "often"])
    return deal


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer every message with those of its anchors that several texts hold."""
    chunks, sets, often = [], [], []
    for batch in batches:
        for _, chunk, data, flags in zip(*batch.columns):
            chunks.append(chunk.as_py())
            sets.append(np.frombuffer(data.as_py(), np.int64))
            often.append(np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=len(sets[-1])).astype(bool))
    if sets:
        every = np.sort(np.concatenate([*sets, *(s[o] for s, o in zip(sets, often))]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        for chunk, found in zip(chunks, sets):
            yield pa.record_batch([pa.array([chunk]), pa.array([found[_within(found, twice)].tobytes()], pa.binary())],
                                  ["chunk", "shared"])


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared anchors of every text that has any."""
    for batch in batches:
        for places, marks, sizes, data, answers in zip(*batch.columns):
            found = np.frombuffer(data.as_py(), np.int64)
            shared = _within(found, np.sort(np.frombuffer(b"".join(answers.as_py()), np.int64)))
            ends = np.cumsum(sizes.as_py())
            kept = [found[a:b][shared[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.record_batch([places.values, marks.values, pa.array(kept, pa.binary())],
                                  ["place", "mark", "anchors"]).filter(pa.array([len(k) > 0 for k in kept], pa.bool_()))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "place", "mark", "start", "passage"]
    for batch in batches:
        for place, mark, data, shared in zip(*batch.columns):
            data = data.as_py()
            anchor, first, last = anchors(np.frombuffer(data, np.uint8))
            kept = np.flatnonzero(_within(anchor, np.frombuffer(shared.as_py(), np.int64)))
            yield pa.record_batch([
                pa.array(anchor[kept]), pa.array(np.full(len(kept), place.as_py())),
                pa.array([mark.as_py()] * len(kept), pa.binary()), pa.array(first[kept]),
                pa.array([data[a:b + MATCH] for a, b in zip(first[kept].tolist(), last[kept].tolist())],
                         pa.binary())], names)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that an earlier document holds, from rows sorted by anchor."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        place, start, mark = rows["place"].to_numpy(), rows["start"].to_numpy(), rows["mark"].combine_chunks()
        coded = rows["passage"].combine_chunks().dictionary_encode()
        which = coded.indices.to_numpy()
        owners = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(owners, which, place)
        first = RunLengthIndex(coded.dictionary.to_pylist(), owners).first_owners()
        out = []
        for at in range(0, len(which), 50_000):
            part = slice(at, at + 50_000)
            seen = np.pad(first[which[part]] < place[part, None], ((0, 0), (1, 1)))
            edge = np.diff(seen.astype(np.int8), axis=1)
            row, begin = np.nonzero(edge == 1)
            out.append((row + at, begin, np.nonzero(edge == -1)[1]))
        row, begin, end = (np.concatenate(x) for x in zip(*out))
        return pa.record_batch([pa.array(place[row]), mark.take(pa.array(row)), pa.array(start[row] + begin),
                                pa.array(start[row] + end - 1 + MATCH)], ["place", "mark", "begin", "end"])

    waiting, size = [], 0
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
        anchor = batch.column("anchor").to_numpy()
        if waiting and size > INDEX_BYTES:
            # An index ends where the anchor changes, so equal strings share one.
            last = waiting[-1].column("anchor")[-1].as_py()
            cut = int(np.argmax(anchor != last)) if (anchor != last).any() else len(anchor)
            waiting.append(batch.slice(0, cut))
            batch = batch.slice(cut)
            if len(batch):
                yield search(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if len(batch):
            waiting.append(batch)
            size += batch.column("passage").nbytes
    if waiting:
        yield search(pa.Table.from_batches(waiting))


def _without(data: bytes, ranges, later: bool) -> tuple[bytes, int, int]:
    """What is left of a text; nothing, if it is long enough and a later copy of an equal one."""
    if later and len(data) >= MATCH:
        return b"", len(data), 1
    kept, at, spans, removed = [], 0, 0, 0
    merged: list[list[int]] = []
    for begin, end in sorted((r["begin"], r["end"]) for r in (ranges if ranges is not None else [])):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    for begin, end in merged:
        kept.append(data[at:begin])
        at, spans, removed = end, spans + 1, removed + end - begin
    return b"".join([*kept, data[at:]]), removed, spans


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in an earlier document.

    Earlier means a smaller ``doc_id``; a null id comes before all others. Strings are judged
    on the input and never cross documents. Returns per row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``. Null texts count as empty.
    Rows that repeat an id never remove each other's text.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"),
                         text_bytes("text").alias("data")).withColumn("mark", F.unhex(F.md5("data")))
    width = shuffle_width(docs.sparkSession)
    sets_path = fresh_dir(docs.sparkSession, "anchors")
    sets = staged(source.select("place", "mark", "data").mapInArrow(
        _anchor_sets, "chunk long, places array<long>, marks array<binary>, sizes array<long>, anchors binary"),
        "anchors", sets_path)
    answers = (sets.select("chunk", "anchors")
               .mapInArrow(_messages(width), "part long, chunk long, anchors binary, often binary")
               .repartition(width, "part").mapInArrow(_shared, "chunk long, shared binary")
               .groupBy("chunk").agg(F.collect_list("shared").alias("answers")))
    # Of equal texts only the earliest is searched; the later ones go as a whole.
    with short_lived_shuffles(docs.sparkSession):
        wanted = staged(sets.join(answers, "chunk").select("places", "marks", "sizes", "anchors", "answers")
                        .mapInArrow(_wanted, "place long, mark binary, anchors binary")
                        .groupBy("mark").agg(F.min("place").alias("place"), F.first("anchors").alias("anchors")),
                        "shared-anchors")
    # The anchors of all texts take most of the disk and are not read again.
    remove_tree(docs.sparkSession, sets_path)
    passages = (source.select("place", "mark", "data").join(wanted, ["place", "mark"])
                .select("place", "mark", "data", "anchors")
                .mapInArrow(_passages, "anchor long, place long, mark binary, start long, passage binary"))
    repeats = (passages.repartition(width, "anchor").sortWithinPartitions("anchor")
               .mapInArrow(_repeats, "place long, mark binary, begin long, end long"))
    nothing = F.lit(None).cast("long")
    with short_lived_shuffles(docs.sparkSession):
        ranges = staged(repeats.union(wanted.select("place", "mark", nothing, nothing)).groupBy("mark").agg(
            F.min("place").alias("first"),
            F.collect_set(F.when(F.col("begin").isNotNull(), F.struct("begin", "end"))).alias("ranges")),
            "repeated-ranges")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(data: pd.Series, spans: pd.Series, later: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(*row) for row in zip(data, spans, later)],
                            columns=["kept", "n_removed", "n_spans"])

    later = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    return (source.join(ranges, "mark", "left")
            .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"),
                    cut("data", "ranges", later).alias("r"))
            .select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept"))
