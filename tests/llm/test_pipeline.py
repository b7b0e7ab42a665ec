import os
import random

import pytest

from chirpflow.session import fresh_dir
from corpus_pipeline import STAGES, drop_near_copies


def test_stages_drop_what_they_should_and_keep_the_rest(spark, make_docs):
    """Made-up documents; "grumblor" plays the insult."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    words = ["river", "stone", "quiet", "garden", "window", "yellow", "market", "winter", "summer"]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(300)]
    for i in range(0, 300, 5):
        texts[i] += " grumblor"
    clean = [i for i in range(300) if i % 5]
    texts += [texts[1], texts[1], texts[2] + " end", None]
    folder = fresh_dir(spark, "corpus")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    docs = make_docs(texts)
    left = {}
    for name, stage in STAGES:
        out = stage(spark, docs, folder)
        path = fresh_dir(spark, name)
        out.write.parquet(path)
        if name != "packing":
            assert out.columns == docs.columns
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["toxicity"] == {*clean, 300, 301, 302, 303}
    assert left["exact_dedup"] == left["toxicity"] - {1, 300}
    assert left["near_dedup"] == left["exact_dedup"] - {302}
    assert left["mixing"] == left["near_dedup"] == left["packing"]


def test_near_copies_are_dropped_by_row(spark, make_docs):
    """Made-up documents, some of which share an id or have none."""
    a, b, c = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    docs = make_docs([(5, a), (7, a + " end"), (7, b), (None, c), (None, c + " end"), (None, b + " end"), (8, None)])
    left = drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in left) == [(0, "c"), (5, "a"), (7, "b"), (8, "-")]
