import random

from chirpflow.llm.fingerprint import compare_with_neighbours, fingerprint, from_text, likeness


def words(seed, n):
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("abcdefghij", k=letters.randint(2, 8))) for _ in range(n))


def test_every_text_meets_its_neighbour(make_docs):
    texts = [words(i, 150) for i in range(40)] + ["", None, "a", "ab", "abc", "é🙂é" * 40]
    rows = {r.doc_id: r for r in compare_with_neighbours(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        k = len(text) // 3
        edited = text[:len(text) - k] + after[:k]
        r = rows[i]
        assert (r.n_chars, r.edited_text) == (len(text), edited)
        assert r.fingerprint == fingerprint(text)
        assert r.edited_fingerprint == fingerprint(edited)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if 0 < i < 40:
            assert r.near_edited > r.near_next + 0.2


def test_repeated_and_null_ids_and_small_tables(make_docs):
    assert compare_with_neighbours(make_docs([(5, "x"), (5, "x"), (5, "y"), (None, "z")])).count() == 4
    assert compare_with_neighbours(make_docs(["alone"])).collect()[0].near_next == 1
    assert compare_with_neighbours(make_docs([])).count() == 0


def test_likeness_follows_shared_text():
    a, b = words(1, 400), words(2, 400)
    near = [likeness(from_text(fingerprint(a)), from_text(fingerprint(x)))
            for x in (a, a[:2000] + b[:200], b)]
    assert near[0] == 1 > near[1] > near[2]


def parsed(text):
    """The phrases of a whole text, by the plain rule."""
    found, begin = set(), 0
    for end in range(1, len(text) + 1):
        if text[begin:end] not in found:
            found.add(text[begin:end])
            begin = end
    return found


def test_likeness_estimates_the_overlap_of_phrases():
    off = []
    for seed in range(30):
        # Every case has letters of its own: shared short phrases would make the errors alike.
        own = {ord(c): chr(0x4E00 + 50 * seed + i) for i, c in enumerate("abcdefghij ")}
        a, b = words(seed, 300), words(seed + 100, 300)
        a, b = a.translate(own), b.translate(own)
        near = a[:len(a) * seed // 30] + b[:len(b) * (30 - seed) // 30]
        exact = len(parsed(a) & parsed(near)) / len(parsed(a) | parsed(near))
        off.append(likeness(from_text(fingerprint(a)), from_text(fingerprint(near))) - exact)
    assert max(map(abs, off)) < 0.25 and abs(sum(off) / len(off)) < 0.04
