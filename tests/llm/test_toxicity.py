import numpy as np
import pytest

from chirpflow.llm.toxicity import document_words, fit_toxicity, kernel_with, toxic_words, toxicity_score

CLEAN = ("river stone quiet garden window yellow market winter summer letter simple number "
         "people forest bridge silver candle morning evening kitchen").split()


@pytest.fixture(scope="module")
def model(spark):
    """Trained on made-up sentences; the "insults" are invented words."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        words = list(rng.choice(CLEAN, 12))
        if i % 4 == 0:
            words.insert(5, ["grumblor", "snotwick"][i % 8 // 4])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def scores(make_docs, model, texts):
    rows = make_docs(texts).select("doc_id", toxicity_score(model, "text").alias("s")).collect()
    return [r.s for r in sorted(rows)]


def test_plain_and_disguised_insults_are_found(make_docs, model):
    found = scores(make_docs, model, [
        "a quiet grumblor", "you SNOTWICK!", "gruxmblor", "g.r.u.m.b.l.o.r", "oh s n o t w i c k oh",
        "word " * 50_000 + "grumbl0r"])
    assert min(found) > 0.5


def test_clean_odd_and_empty_texts_pass(make_docs, model):
    found = scores(make_docs, model, ["", None, "quiet river, simple letter", "123 ... !!", "日本語 мир",
                                      "river " * 50_000])
    assert max(found) < 0.5


def test_kernel_is_symmetric_and_favours_shared_letters():
    words = ["idle", "idxle", "stone", "a"]
    k = kernel_with(words, words)
    assert np.allclose(k, k.T, atol=1e-5)
    assert k[0, 1] > 0.1 > k[0, 2]


def test_spelled_out_words_are_joined():
    assert "word" in document_words("say w o r d now")


def test_without_labels_nothing_is_toxic(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(make_docs(["a b"]), none)
    assert scores(make_docs, model, ["a b", None]) == pytest.approx([0, 0], abs=1e-6)
    assert make_docs([]).select(toxicity_score(model, "text")).count() == 0


def test_words_that_keep_company_with_an_insult_are_not_named(spark):
    """Made-up bags of words: "escort" stands only beside the insult "grumblor"."""
    rows = [(i, 1, ["grumblor", "river"] + ["escort"] * (i % 2)) for i in range(40)]
    rows += [(i, 1, ["snotwick", "stone"]) for i in range(40, 60)]
    rows += [(i, 0, ["river", "stone", "garden"]) for i in range(60, 400)]
    named, suspects = toxic_words(spark.createDataFrame(rows, "id long, toxic int, words array<string>"))
    assert named == {"grumblor": 40, "snotwick": 20}
    assert {r.word for r in suspects.collect()} == {"grumblor", "snotwick", "escort"}
