"""Search for short licence notices, also misspelled or reworded ones.

A notice with at most k wrong letters, cut into k + 1 pieces, holds at least one piece unchanged.
One pass of an Aho-Corasick automaton over the text finds all pieces of all notices; only the
few places around them are compared letter by letter, with the bounded-error matching of the
``regex`` library. Texts are compared as lower-case words with single spaces between, so line
breaks, comment marks and punctuation inside a notice cost nothing.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.common import text_bytes

# Phrases that name a licence wherever their words stand together, and its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The sentences by which public licences are usually granted, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under the gnu general public license": "gpl",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "public-domain",
}
LETTERS_PER_ERROR = 15

# Bytes of words: lower-case letters, digits and everything beyond ASCII; all others part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

RESULT_DDL = ("doc_id long, n_words long, n_named long, first_word long, last_word long, "
              "named_labels array<string>, labels array<string>, score double, "
              "notices array<struct<label: string, begin: long, end: long, errors: long>>")


@dataclass(frozen=True)
class Match:
    """A notice found in a text: its first and last word and the number of wrong letters."""

    label: str
    first: int
    last: int
    errors: int
    likeness: float


def pieces(notice: str) -> list[tuple[int, str]]:
    """Cut a notice into one piece more than it may have errors: (offset, piece)."""
    count = len(notice) // LETTERS_PER_ERROR + 1
    cuts = [len(notice) * i // count for i in range(count + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Finds licence names and notices in texts given as words with single spaces between."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]):
        self._labels = notices
        found: dict[str, list[tuple[str, int, str]]] = {}
        for name, label in names.items():
            found.setdefault(f" {name} ", []).append((name, -1, label))
        for notice in notices:
            for offset, piece in pieces(notice):
                found.setdefault(piece, []).append((notice, offset, ""))
        self._seeds = ahocorasick.Automaton()
        for piece, uses in found.items():
            self._seeds.add_word(piece, (len(piece), uses))
        self._seeds.make_automaton()
        self._patterns = {n: regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={len(n) // LETTERS_PER_ERROR}}}")
                          for n in notices}
        # Boilerplate repeats, so the same surroundings come up again and again.
        self._compare = functools.lru_cache(20_000)(self._compare)

    def _compare(self, notice: str, around: str) -> tuple[int, int, int] | None:
        """Begin, end and errors of the notice's best match within ``around``."""
        found = self._patterns[notice].search(around)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def find(self, words: str) -> tuple[list[tuple[int, str]], list[Match]]:
        """Names as (first word, label) and notices; ``words`` starts and ends with a space."""
        names, near = [], {}
        for end, (size, uses) in self._seeds.iter(words):
            at = end + 1 - size
            for notice, offset, label in uses:
                if offset < 0:
                    names.append((at, label))
                    continue
                slack = len(notice) // LETTERS_PER_ERROR
                begin = max(0, at - offset - slack)
                match = self._compare(notice, words[begin:at - offset + len(notice) + slack])
                if match:
                    near[notice, begin + match[0], begin + match[1]] = match[2]
        if not names and not near:
            return [], []
        # Every word follows a space, so a place's word is the number of spaces up to it, less one.
        counted: dict[int, int] = {}
        at = n = 0
        for place in sorted({p for p, _ in names} | {p for _, a, b in near for p in (a, b - 1)}):
            n += words.count(" ", at, place + 1)
            at = place + 1
            counted[place] = n - 1
        return ([(counted[p], label) for p, label in names],
                [Match(self._labels[notice], counted[a], counted[b - 1], errors, 1 - errors / len(notice))
                 for (notice, a, b), errors in near.items()])


def _search(names: dict[str, str], notices: dict[str, str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(names, notices)
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_named", pa.int64()), ("first_word", pa.int64()),
            ("last_word", pa.int64()), ("named_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
            ("score", pa.float64()), ("notices", pa.list_(pa.struct(
                [("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())])))])
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                split = data.translate(WORD_BYTES).split()
                # One character per byte: notices are ASCII, and places stay byte places.
                words = f" {b' '.join(split).decode('latin-1')} "
                named, near = finder.find(words)
                spans = [m.span() for m in WORD.finditer(data.decode())] if near else []
                named_labels = {label for _, label in named}
                first = [word for word, _ in named]
                rows.append((
                    doc_id, len(split), len(named), min(first, default=None), max(first, default=None),
                    sorted(named_labels), sorted(named_labels | {m.label for m in near}),
                    1.0 if named else max((m.likeness for m in near), default=0.0),
                    [{"label": m.label, "begin": spans[m.first][0], "end": spans[min(m.last, len(spans) - 1)][1],
                      "errors": m.errors} for m in sorted(near, key=lambda m: (m.first, m.label, m.last))]))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)
    return search


def license_notices(docs: DataFrame, names: dict[str, str] | None = None,
                    notices: dict[str, str] | None = None) -> DataFrame:
    """Licences that each text names or grants by a notice.

    ``names`` are phrases that must stand word for word, ``notices`` sentences that may have one
    wrong, missing or added letter in fifteen; both map ASCII words to labels. Returns per
    row ``doc_id``, ``n_words``, ``n_named`` (places of names), ``first_word`` and ``last_word``
    (the smallest and largest start of a name, in words from 0; null without one),
    ``named_labels``, ``labels`` (those of notices too), ``score`` (1 with a name, else the
    likeness of the closest notice, 0 without any) and the ``notices`` with their place in the
    text in characters. A null or empty text has no words. Repeated rows are searched each on
    their own, and other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("data"))
            .mapInArrow(_search(names or NAMES, notices or NOTICES), RESULT_DDL))
