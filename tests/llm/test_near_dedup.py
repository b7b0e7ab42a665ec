import random
import re

import numpy as np

from chirpflow.llm.near_dedup import bit_sketch, segment_keys, near_duplicates


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Brute force over all pairs."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def made_up_corpus():
    """Texts at many distances around the threshold, chains of edits and shared passages."""
    rng = random.Random(5)
    word = lambda: "w%d" % rng.randrange(3000)
    passage = [word() for _ in range(50)]
    texts = ["", None, " \t", "one two", "One TWO", "one two three", "É a b c d", "é a b c d", "A b\x0bc d e"]
    for size in (5, 8, 13, 18, 20, 24, 40, 70, 130, 260, 600):
        for _ in range(3):
            text = [word() for _ in range(size)]
            texts.append(" ".join(text))
            for _ in range(7):
                text = list(text)
                for _ in range(rng.randint(1, max(1, size // 45))):
                    text[rng.randrange(len(text))] = word()
                texts.append(" ".join(text))
    for _ in range(40):
        texts.append(" ".join(passage + [word() for _ in range(rng.randint(5, 60))]))
    rng.shuffle(texts)
    return texts


def test_components_equal_brute_force(make_docs):
    texts = made_up_corpus()
    rows = {r.doc_id: r for r in near_duplicates(make_docs(texts)).collect()}
    expected = components(texts)
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_alike_sets_always_share_a_key():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        n = int(2 ** rng.uniform(0, 10))
        pool = np.unique(rng.integers(0, 2 ** 64, 2 * n + 2, np.uint64))
        rng.shuffle(pool)
        only_a = rng.integers(0, n // 5 + 1)
        only_b = rng.integers(0, n // 5 + 1)
        a, b = np.sort(pool[:n]), np.sort(pool[only_a:n + only_b])
        shared = n - only_a
        differing = np.unpackbits(np.frombuffer(bit_sketch(a), np.uint8)
                                  ^ np.frombuffer(bit_sketch(b), np.uint8)).sum()
        assert differing <= only_a + only_b
        if 100 * shared >= 80 * (n + only_b):
            assert np.intersect1d(segment_keys(a), segment_keys(b)).size


def test_repeated_rows_and_empty_table(make_docs):
    rows = near_duplicates(make_docs([(7, "a b"), (7, "a b"), (3, "A b"), (None, None), (9, "x")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (3, 3), (7, 3), (7, 3), (9, 9)]
    assert near_duplicates(make_docs([])).count() == 0
