from collections import defaultdict

from pyspark.sql import functions as F

from chirpflow.llm.exact_dedup import exact_duplicates


def test_groups_equal_a_plain_comparison(make_docs):
    long_text = "abc é" * 6000
    texts = ["", None, "a", "a", "b", "a" * 64, "a" * 64, "a" * 65, "a" * 64 + "b", long_text,
             long_text, long_text[:-1] + "X", long_text + "!", "x" * 1088, "x" * 1088,
             "x" * 1087 + "y"] + ["copy"] * 30
    rows = exact_duplicates(make_docs(texts)).select(
        "row.doc_id", "keep_id", "group_size", "kept").collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected
    assert len(rows) == len(texts)


def test_repeated_rows_null_ids_and_clashing_names(make_docs):
    docs = (make_docs([(1, "t"), (1, "t"), (1, "u"), (None, "t"), (None, None)])
            .withColumn("kept", F.lit("mine")).withColumn("uid", F.lit(5)))
    rows = exact_duplicates(docs).collect()
    assert len(rows) == 5
    assert sorted((r.row.text or "", r.group_size) for r in rows if r.kept) == [
        ("", 1), ("t", 3), ("u", 1)]
    assert all(r.keep_id == 1 for r in rows if r.row.text == "t")
    assert {r.row.kept for r in rows} == {"mine"}


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
