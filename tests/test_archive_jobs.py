"""Merging a capture into the archive, reports per author, and live hashtags."""

from __future__ import annotations

import collections
import json
import os

import pytest
import regex

from chirpflow.operators.dedup import dedup_tweets
from chirpflow.operators.ingest import ingest_tweets_extended
from chirpflow.operators.tweet_archive import delete_notices, merge_capture
from chirpflow.plans import jobs
from chirpflow.plans.archive_queries import archive_tweets
from chirpflow.schema import EXTENDED_COLUMNS
from chirpflow.sources.capture import read_capture
from chirpflow.sources.tables import read_status_deletions


def test_delete_notices(spark):
    # Made-up notices: numbers and digit strings count, everything else is no notice.
    lines = ['{"delete":{"status":{"id":7,"user_id":1}}}', "{delete:{'status':{'id':'8'}}} tail",
             '{"\\u0064elete":{"status":{"id":9}}}', '{"delete":{"status":{"id":1.5}}}', '{"delete":null}',
             '{"de\\u006Cete":{"status":{"id":11}}}', '{"dele\\u0074e":{"status":{"id":12}}}', None,
             '[{"delete":{"status":{"id":10}}}]', '{"delete":{"status":{"id":', '{"text":"delete"}', "delete", ""]
    found = delete_notices(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert sorted(r.status_id for r in found.collect()) == [7, 8, 9, 11, 12]


def test_merged_archive(spark, odd_dir, scratch_dir):
    archive, capture = archive_tweets(spark, odd_dir), read_capture(spark, odd_dir)
    notices = read_status_deletions(spark, odd_dir)
    expected = {r.tweet_id: tuple(r) for r in
                dedup_tweets(ingest_tweets_extended(capture)).select(*EXTENDED_COLUMNS).collect()}
    expected |= {r.tweet_id: tuple(r) for r in archive.collect()}
    deleted = {r.status_id for r in notices.collect()}
    for r in capture.collect():
        try:
            deleted.add(int(json.loads(r.value)["delete"]["status"]["id"]))
        except (ValueError, KeyError, TypeError):
            pass
    expected = sorted(str(row) for i, row in expected.items() if i not in deleted)
    path = os.path.join(scratch_dir, "archive")
    merge_capture(archive, capture, notices).write.parquet(path)
    once = spark.read.parquet(path)
    assert sorted(str(tuple(r)) for r in once.collect()) == expected
    assert sorted(str(tuple(r)) for r in merge_capture(once, capture, notices).collect()) == expected


def test_one_file_per_author(spark, odd_dir, scratch_dir):
    capture, folder = read_capture(spark, odd_dir), os.path.join(scratch_dir, "authors")
    jobs.author_report_files(capture, folder, 10, 10)
    expected = collections.defaultdict(str)
    for r in jobs.most_retweeted_report(capture, 10, 10).orderBy("user_id", "pos").collect():
        expected[f"user_id={r.user_id}"] += r.card + "\n"
    written = {}
    for name in (d for d in os.listdir(folder) if d.startswith("user_id=")):
        (part,) = [f for f in os.listdir(os.path.join(folder, name)) if f.startswith("part-")]
        with open(os.path.join(folder, name, part), encoding="utf-8", newline="") as file:
            written[name] = file.read()
    assert expected and written == dict(expected)
    with pytest.raises(Exception, match="exist"):
        jobs.author_report_files(capture, folder, 10, 10)


def _tweet(text, ms, retweet=False):
    tweet = {"id": 1, "text": text, "user": {"id": 1, "name": "a"}, "lang": "es", "timestamp_ms": str(ms)}
    return json.dumps(tweet | ({"retweeted_status": {"id": 2, "user": {}}} if retweet else {}), ensure_ascii=False)
