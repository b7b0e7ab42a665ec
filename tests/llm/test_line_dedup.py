import random

import pytest

from chirpflow.llm.line_dedup import drop_repeated_lines


def brute_force(texts, least):
    """Every run of 1, 2, 4, ... lines is looked up among all earlier ones."""
    seen, result = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines)):
            length = 1
            while i + length <= len(lines):
                run = tuple(lines[i:i + length])
                if run in seen and sum(len(x.encode()) + 1 for x in run) >= least:
                    gone.update(range(i, i + length))
                seen.add(run)
                length *= 2
        runs = sum(i - 1 not in gone for i in gone)
        result.append((len(lines), len(gone), runs, "\n".join(x for i, x in enumerate(lines) if i not in gone)))
    return result


@pytest.mark.parametrize("least", [1, 4, 9, 20])
def test_equals_brute_force(make_docs, least):
    rng = random.Random(least)
    texts = ["\n".join(rng.choices(["a", "b", "", "c" * 9, "é" * 5, "}"], k=rng.randint(1, 14))) for _ in range(60)]
    texts += [None, "", "x\nx\nx\nx\nx", "\n\n\n", "only", "é\nè", "long line " * 20_000, texts[3], texts[5] + "\n" + texts[3]]
    rows = sorted(drop_repeated_lines(make_docs(texts), least).collect())
    assert [tuple(r)[1:] for r in rows] == brute_force(texts, least)


def test_repeated_rows_null_ids_and_empty_table(make_docs):
    docs = make_docs([(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (2, "a\nb\nc")]).withColumnsRenamed(
        {"lang": "mark", "source": "line"})
    rows = drop_repeated_lines(docs, 4).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "a\nb"), (1, ""), (1, ""), (2, "c")]
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_short_lines_stay_and_paragraphs_go(make_docs):
    paragraph = "one paragraph on a line of its own " * 5
    code = ["def f() {\n}\n\nx", "def g() {\n}\n\ny"]
    rows = sorted(drop_repeated_lines(make_docs([paragraph, paragraph, f"x\n{paragraph}\ny", "x", *code])).collect())
    assert [r.text for r in rows] == [paragraph, "", "x\ny", "x", *code]


def test_long_copies(make_docs):
    text = "\n".join(f"line {i}" for i in range(3000))
    rows = sorted(drop_repeated_lines(make_docs([text, f"new\n{text}\nend"])).collect())
    assert [(r.n_removed, r.n_runs, r.text) for r in rows] == [(0, 0, text), (3000, 1, "new\nend")]
