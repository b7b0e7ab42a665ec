"""Jobs over capture files: tar archives with damaged members, restarts of live jobs, strict mode."""

from __future__ import annotations

import bz2
import gzip
import io
import json
import lzma
import os
import tarfile

import pytest

from chirpflow.plans import capture_queries as cq
from chirpflow.plans import jobs
from chirpflow.session import shared_dir
from chirpflow.sources.tar_archives import damaged_members, read_archives
from chirpflow.streaming.spread import  spread_time


def tweet(number, user=1, of=None, author=None, at=0, text="made up"):
    """A made-up line: a tweet, or a retweet of tweet ``of`` by ``author``."""
    line = {"id": number, "text": text, "lang": "en", "timestamp_ms": at, "user": {"id": user, "name": f"user {user}"}}
    if of:
        line["retweeted_status"] = {"id": of, "user": {"id": author, "followers_count": 3}}
    return json.dumps(line)


def deleted(number):
    return json.dumps({"delete": {"status": {"id": number}}})


def write_archive(path, members):
    with tarfile.open(path, "w") as archive:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            archive.addfile(info, io.BytesIO(data))


def test_archives_with_damage(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    lines = [tweet(i, text="é x") for i in range(3)]
    whole = "\r\n".join(lines).encode()
    # Cut off for the test.
    broken = gzip.compress("\n".join(tweet(i, text=os.urandom(40).hex()) for i in range(3000)).encode())[:-20_000]
    write_archive(f"{folder}/a.tar", {"x.0": gzip.compress(whole), "x.1": broken, "x.2": bz2.compress(b"\n\r" + whole)})
    write_archive(f"{folder}/b.tar", {"y.0": lzma.compress(whole + b"\n"), "y.1": b"", "y.2": whole})
    with open(f"{folder}/c.tar", "wb") as file:
        file.write(b"no archive" * 100)
    found = read_archives(spark, folder)
    counts = {r.member: r["count"] for r in found.where("damage is null").groupBy("member").count().collect()}
    assert counts.pop("x.1") > 100 and counts == {"x.0": 3, "x.2": 5, "y.0": 3, "y.2": 3}
    assert {(os.path.basename(r.archive), r.member) for r in damaged_members(found).collect()} == {
        ("a.tar", "x.1"), ("c.tar", None)}
    output = os.path.join(scratch_dir, "out")
    assert jobs.load_archives(spark, folder, output).count() == 2
    table = spark.read.parquet(output)
    assert sorted((r.line_no, r.tweet_id) for r in table.where("member = 'x.2'").collect()) == [(3, 0), (4, 1), (5, 2)]
    # A damaged member doesn't stop a strict run, but a line that is no tweet does.
    assert jobs.load_archives(spark, folder, os.path.join(scratch_dir, "whole"), on_error="fail").count() == 2
    write_archive(f"{folder}/d.tar", {"z.0": b"not JSON"})
    with pytest.raises(Exception, match="not a usable tweet"):
        jobs.load_archives(spark, folder, os.path.join(scratch_dir, "strict"), on_error="fail")


def land(folder, number, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{number}.txt", "w") as file:
        file.write("\n".join(lines))


def test_spread_time():
    assert spread_time([1, 1, 2, 3], [0, 5, 6, 10], 3, 10) == 10
    assert spread_time([1, 2, 3], [0, 6, 10], 3, 10) is None
    assert spread_time([1, 2, 3], [4, 4, 4], 3, 1) == 4


@pytest.mark.parametrize("summary", ["es", "es/summary", "."])
def test_summary_stays_out_of_the_export(spark, scratch_dir, summary):
    capture = spark.createDataFrame([(1, tweet(1))], "line_id bigint, value string")
    with pytest.raises(ValueError):
        jobs.language_export(spark, capture, scratch_dir, "es", os.path.normpath(os.path.join(scratch_dir, summary)))
    assert os.listdir(scratch_dir) == []


def test_reports_leave_no_parsed_copy(spark, odd_dir):
    folder = shared_dir(spark).removeprefix("file:")

    def copies():
        return {name for name in os.listdir(folder) if name.startswith(("parsed-capture", "event-tweets"))}

    before = copies()
    for query in (cq.most_retweeted_report_query, cq.top_tweets_of_top_users_query, cq.author_report_files_query,
                  cq.export_all_languages_query, cq.event_moments_query):
        assert query(spark, odd_dir).count() > 0
    assert copies() == before
