import random

from chirpflow.llm import repeated_text
from chirpflow.llm.repeated_text import drop_repeated_text


def brute_force(texts):
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        grams = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, g in enumerate(grams) if g in seen for j in range(i, i + 50)}
        seen.update(grams)
        result.append((len(data), len(gone), sum(i - 1 not in gone for i in gone),
                       bytes(b for i, b in enumerate(data) if i not in gone)))
    return result


def test_equals_brute_force(make_docs):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choices("abc é", k=n))
    shared = [make(n) for n in (47, 60, 90, 400)]
    texts = [make(rng.randint(0, 90)) + rng.choice(shared) + make(rng.randint(0, 90)) + rng.choice(shared)
             for _ in range(40)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 50, "x" * 3000, "ab " * 900, "ab " * 950, texts[3], texts[3],
              texts[5][:130], "z" + texts[6][20:]]
    rows = sorted(drop_repeated_text(make_docs(texts)).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == brute_force(texts)


def test_repeated_rows_null_ids_and_empty_table(make_docs):
    rows = drop_repeated_text(make_docs([(1, "a" * 60), (1, "a" * 60), (None, "b" * 60), (2, "b" * 60)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert drop_repeated_text(make_docs([])).count() == 0


def shuffle_files(spark):
    found = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (found.apply(i).getName() for i in range(found.size())) if name.startswith("shuffle_")}


def test_finished_steps_leave_no_shuffle_files(spark, make_docs, monkeypatch):
    """Each step shuffles about the whole corpus, so the files of one must be gone when the next begins."""
    before, left, staged = shuffle_files(spark), [], repeated_text.staged

    def watched(*args):
        result = staged(*args)
        left.append(shuffle_files(spark) - before)
        return result

    monkeypatch.setattr(repeated_text, "staged", watched)
    drop_repeated_text(make_docs(["one and the same sentence, " * 4 + str(i) for i in range(20)]))
    assert left == [set()] * 3
