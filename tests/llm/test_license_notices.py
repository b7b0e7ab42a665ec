"""Licence notices against a word-by-word search and against notices misspelled for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from chirpflow.llm.license_notices import LETTERS_PER_ERROR, NAMES, NOTICES, license_notices, pieces

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(text):
    """Places of names, word by word."""
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for i in range(len(words)) for name, label in NAMES.items()
              if words[i:i + len(name.split())] == name.split()]
    return len(words), places


def misspelled(notice, errors, random):
    """The notice with that many letters changed, dropped or added."""
    letters = list(notice)
    for at in random.sample(range(1, len(letters) - 1), errors):
        letters[at] = random.choice([letters[at] + "q", "q", ""])
    return "".join(letters)


def test_names_like_plain_search(spark, make_docs):
    dice = random.Random(3)
    parts = ["cc", "by", "CC-BY", "MIT", "License", "apache", "gnu General", "Public", "license", "é", "mité", "\n", "0"]
    texts = [None, "", " ", "cc by cc by", "MIT\nLicense!", "the mit licenses", "x" * 100_000 + " mit license",
             *(" ".join(dice.choices(parts, k=dice.randrange(40))) for _ in range(200))]
    docs = make_docs(texts).unionAll(make_docs(["cc by"]))
    found = {(r.doc_id, r.n_words, r.n_named, r.first_word, r.last_word, ",".join(r.named_labels))
             for r in license_notices(docs).collect()}
    expected = set()
    for i, text in [*enumerate(texts), (0, "cc by")]:
        n, places = plain_search(text)
        starts = [p for p, _ in places]
        expected.add((i, n, len(places), min(starts, default=None), max(starts, default=None),
                      ",".join(sorted({label for _, label in places}))))
    assert found == expected


def test_misspelled_notices_are_found_in_place(make_docs):
    dice = random.Random(5)
    before, after = "Ünrelated words, and more.\n", " The end."
    cases = []
    for notice, label in NOTICES.items():
        for errors in range(len(notice) // LETTERS_PER_ERROR + 1):
            cases.append((label, errors, before + misspelled(notice, errors, dice) + after))
    rows = {r.doc_id: r for r in license_notices(make_docs([text for *_, text in cases])).collect()}
    for i, (label, errors, text) in enumerate(cases):
        hits = [h for h in rows[i].notices if h.label == label]
        assert hits and label in rows[i].labels and min(h.errors for h in hits) <= errors
        assert any(abs(h.begin - len(before)) <= 2 and abs(h.end - len(text) + len(after)) <= 8 for h in hits)
        assert 0.9 < rows[i].score <= 1


def test_other_wording_is_left_alone(make_docs):
    texts = ["Released under water, the submarine moved on.", "Licensed drivers under the bridge.",
             "Permission to leave was granted free of charge."]
    assert all(r.labels == [] and r.score == 0 for r in license_notices(make_docs(texts)).collect())


def test_pieces_cover_the_notice():
    for notice in NOTICES:
        cut = pieces(notice)
        assert "".join(p for _, p in cut) == notice and len(cut) == len(notice) // LETTERS_PER_ERROR + 1


def test_empty_table_and_extra_columns(spark, make_docs):
    docs = make_docs(["MIT license"]).withColumns({"labels": F.lit(1), "data": F.lit("x")})
    row = license_notices(docs).first()
    assert (row.labels, row.n_named) == (["mit"], 1)
    assert license_notices(docs.limit(0)).count() == 0
