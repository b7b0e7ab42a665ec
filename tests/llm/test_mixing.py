from collections import Counter, defaultdict

import pytest

from chirpflow.llm.mixing import mix_sources


def corpus(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, "word " * (1 + i % 7), source))
            i += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_weights_are_met_and_no_document_is_lost(spark):
    docs = corpus(spark, {"big": 4000, "mid": 1500, "small": 900, None: 800})
    rows = mix_sources(docs, entropy=0.97, most_repeats=3.0).collect()
    assert len({r.row.doc_id for r in rows}) == 7200
    tokens, weights = Counter(), {}
    for r in rows:
        tokens[r.row.source] += 1 + r.row.doc_id % 7
        weights[r.row.source] = r.weight
    total = sum(tokens.values())
    assert sum(weights.values()) == pytest.approx(1)
    for source, weight in weights.items():
        assert tokens[source] / total == pytest.approx(weight, abs=0.002)
    uses = Counter((r.row.doc_id, r["pass"]) for r in rows)
    assert max(uses.values()) == 1


def test_repetition_limit_binds(spark):
    docs = corpus(spark, {"big": 2000, "tiny": 20})
    uses = defaultdict(int)
    for r in mix_sources(docs, entropy=1.0, most_repeats=2.0).collect():
        uses[r.row.doc_id] += 1
    assert max(uses.values()) == 2 and min(uses.values()) == 1


def test_odd_tables(spark, make_docs):
    assert mix_sources(make_docs([])).count() == 0
    rows = mix_sources(make_docs([(1, None), (1, None), (None, ""), (2, "x")])).collect()
    assert len(rows) == 4
