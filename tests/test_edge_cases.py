"""Cases with expected values written out by hand. All tweets here are made up."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chirpflow.operators import ingest
from chirpflow.operators.graph import connected_components, retweet_pagerank
from chirpflow.operators.langid import LANGUAGES, detect_language
from chirpflow.operators.ranking import top_users
from chirpflow.plans import jobs
from chirpflow.schema import EXTENDED_DDL
from chirpflow.sinks.cards import read_cards
from chirpflow.plans.capture_queries import scan_lines_query

START = 1_778_954_400_000  # 2026-05-16 18:00 UTC


def tweet(i, author=1, of=None, ms=START, **more):
    found = {"id": i, "text": f"text {i}", "user": {"id": 50, "name": "n"}, "lang": "es",
             "timestamp_ms": str(ms), **more}
    if of:
        found["retweeted_status"] = {"id": of, "user": {"id": author, "followers_count": 3}}
    return json.dumps(found)


def capture(spark, values):
    return spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)],
                                 "line_id long, file_name string, line_no long, value string")


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(edges.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(1, 151), 1), 900: 900, 901: 900}


def test_pagerank_of_an_empty_archive(spark):
    assert retweet_pagerank(spark.createDataFrame([], EXTENDED_DDL)).count() == 0


def test_language_without_training_tweets(spark):
    lines = capture(spark, [tweet(10)])
    rows = detect_language(ingest.ingest_tweets_extended(lines)).collect()
    assert [tuple(r) for r in rows] == [(10, "es", LANGUAGES[0])]


def test_odd_lines(spark):
    lines = capture(spark, [
        tweet("1\n"), tweet(2).replace('"name": "n"', '"name": "n", "name": "m"'), "\f", "　", " null ",
        '{"id":null,"text":null,"user":5,"lang":[],"timestamp_ms":{}}', '{"id":1,"text":"a"}', "[1]", '{"id":1,'])
    assert [r.tweet_id for r in ingest.ingest_tweets(lines).collect()] == [2]
    assert [r.line_id for r in ingest.drop_incomplete(lines).collect()] == [0, 1, 5]
    reasons = {r.line_id: r.reason for r in ingest.rejected_lines(lines).collect()}
    assert reasons[0] == "bad_value" and {reasons[i] for i in (2, 3, 4)} == {"blank"}


def test_scan_keeps_capture_order(spark, small_dir):
    stored = pq.read_table(os.path.join(small_dir, "tweet_lines.parquet"))
    assert [r.line_id for r in scan_lines_query(spark, small_dir).collect()] == stored["line_id"].to_pylist()


def test_summary_cannot_replace_an_export(spark, scratch_dir):
    lines = capture(spark, [tweet(1), tweet(2, text="two\n\n\nlines")])
    for summary in (scratch_dir, os.path.join(scratch_dir, "es")):
        with pytest.raises((ValueError, FileExistsError)):
            jobs.language_export(spark, lines, scratch_dir, "es", summary)
    jobs.language_export(spark, lines, scratch_dir, "es", os.path.join(scratch_dir, "summary"))
    cards = [r.card for r in read_cards(spark, os.path.join(scratch_dir, "es")).collect()]
    assert len(cards) == 2 and sum("two\n\n\nlines" in c for c in cards) == 1
    with pytest.raises(FileExistsError):
        jobs.language_export(spark, lines, scratch_dir, "en", os.path.join(scratch_dir, "summary"))


def land(folder, name, values, minutes=0, first=0):
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    pq.write_table(pa.table({
        "line_id": pa.array(range(first, first + n), pa.int64()), "file_name": ["f"] * n,
        "line_no": pa.array(range(1, n + 1), pa.int64()),
        "received_at": pa.array([(START + minutes * 60_000) * 1000] * n, pa.timestamp("us", "UTC")),
        "value": values}), os.path.join(folder, name))
