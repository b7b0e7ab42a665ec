"""Alignment of two tokenizers against a plain count over whole texts, and the perfect hash."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from chirpflow.llm import token_alignment as ta


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Whole texts, token by token: the expected row of every text."""
    import sentencepiece
    from tokenizers import Tokenizer
    a_coder = Tokenizer.from_file(files[0])
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = ta.visible_bytes()
    links, groups, sizes = [], [], []
    for text in texts:
        a = a_coder.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_coder.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_coder.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_coder.id_to_piece, b))]
        data = (" " + (text or "")).encode()
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_at, b_at = np.cumsum([0, *map(len, a_bytes)]).tolist(), np.cumsum([0, *map(len, b_bytes)]).tolist()
        links.append([(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                      if max(a_at[i], b_at[j]) < min(a_at[i + 1], b_at[j + 1])])
        cuts = sorted(set(a_at) & set(b_at))
        groups.append([",".join(str(x) for x, e in zip(a, a_at[1:]) if low < e <= high) + "|" +
                       ",".join(str(x) for x, e in zip(b, b_at[1:]) if low < e <= high) for low, high in zip(cuts, cuts[1:])])
        sizes.append((len(a), len(b)))
    counts = collections.Counter(pair for found in links for pair in found)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(*size, len(group), len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found),
             hashlib.sha256(";".join(group).encode()).hexdigest() if group else "")
            for size, group, found in zip(sizes, groups, links)]


def test_like_plain_alignment(make_docs, files, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_BYTES", 1500)
    dice = random.Random(8)
    parts = ["the", "Thé", "coöperate", "1234567", "don't", "  ", "\n", "\t", "\x1c", "　", "日本語の", "🙂👍🏽", "<s>", "<0x41>",
             "<|endoftext|>", "--", "naïveté", "antidisestablishmentarianism", "!", " ", "\r\n", "é"]
    texts = [None, "", " ", "a", "a ▁ b", "▁", "x" * 3000, "word " * 300, "same text", "same text", " lead and trail ",
             *("".join(dice.choice(["", " "]) + dice.choice(parts) for _ in range(dice.randrange(60))) for _ in range(60))]
    found = {r.doc_id: tuple(r)[1:] for r in ta.align_tokenizers(make_docs(texts), *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts, files)


def test_empty_table_and_extra_columns(make_docs, files):
    docs = make_docs([(None, "some text"), (3, "")]).withColumnRenamed("lang", "part").withColumnRenamed("source", "block")
    assert ta.align_tokenizers(docs.limit(0), *files).count() == 0
    rows = {r.doc_id: r for r in ta.align_tokenizers(docs, *files).collect()}
    assert rows[None].n_a == 2 and rows[3].n_a == 0 and rows[3].groups_sha256 == ""


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 70_000])
def test_perfect_hash_is_minimal(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32))
    hashed = ta.PerfectHash(keys)
    assert hashed.size == len(keys) and sorted(hashed.places(keys).tolist()) == list(range(len(keys)))


def test_tree_of_vectors(make_docs, files, monkeypatch):
    """With a narrow tree, blocks are added up in several levels."""
    monkeypatch.setattr(ta, "BLOCK_BYTES", 1)
    monkeypatch.setattr(ta, "FAN_IN", 2)
    texts = [f"one and the same sentence {i % 3}" for i in range(40)]
    found = {r.doc_id: tuple(r)[1:] for r in ta.align_tokenizers(make_docs(texts), *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts, files)


def test_tokens_are_kept_per_document(make_docs, files, monkeypatch):
    """However much text a block holds, no stored row is larger than one document."""
    kept, staged = {}, ta.staged

    def watched(df, label):
        kept[label] = staged(df, label)
        return kept[label]

    monkeypatch.setattr(ta, "staged", watched)
    texts = [f"a text of its own {i}" for i in range(600)]
    found = {r.doc_id: tuple(r)[1:] for r in ta.align_tokenizers(make_docs(texts), *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts, files)
    assert max(len(r.a_ids) for r in kept["tokens"].select("a_ids").collect()) <= 2 * max(n_a for n_a, *_ in found.values())


def test_stored_tokens_are_compressed(make_docs, files, monkeypatch):
    """Two bytes an id, stored and then shuffled, would take several times the disk of the corpus."""
    kept, staged = {}, ta.staged

    def watched(df, label):
        kept[label] = staged(df, label)
        return kept[label]

    monkeypatch.setattr(ta, "staged", watched)
    dice = random.Random(3)
    words = "the of and to in that it was for on with as his they at be this from have or by one had not".split()
    texts = [" ".join(dice.choices(words, k=2000)) for _ in range(20)]
    found = {r.doc_id: tuple(r)[1:] for r in ta.align_tokenizers(make_docs(texts), *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts, files)
    stored = sum(len(r.a_ids) + len(r.b_ids) for r in kept["tokens"].select("a_ids", "b_ids").collect())
    assert stored < 0.75 * 2 * sum(n_a + n_b for n_a, n_b, *_ in found.values())
