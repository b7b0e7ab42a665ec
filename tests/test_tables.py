"""Deletions, profile merges, de-duplication, incremental ingestion and the jobs."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from chirpflow.operators.dedup import dedup_tweets
from chirpflow.operators.deletions import apply_deletions, deletion_audit
from chirpflow.operators.incremental import IncrementalIngest
from chirpflow.operators.ingest import ingest_tweets, ingest_tweets_extended
from chirpflow.operators.profiles import ProfileTable, latest_profiles
from chirpflow.plans import jobs
from chirpflow.plans.archive_queries import archive_tweets
from chirpflow.sinks.cards import read_cards
from chirpflow.sources.capture import read_capture, read_capture_text
from chirpflow.sources.tables import read_account_snapshots, read_status_deletions


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_deletions_idempotent(spark, odd_dir):
    tweets = archive_tweets(spark, odd_dir)
    notices = read_status_deletions(spark, odd_dir)
    once = apply_deletions(tweets, notices)
    assert _bag(apply_deletions(once, notices)) == _bag(once)
    deleted = {r.status_id for r in notices.collect()}
    assert not any(r.tweet_id in deleted for r in once.collect())
    audit = deletion_audit(notices, tweets, ingest_tweets(read_capture(spark, odd_dir)))
    assert audit.count() == len(deleted)


def test_profile_merge_any_order(spark, odd_dir, scratch_dir):
    snapshots = read_account_snapshots(spark, odd_dir)
    early = snapshots.where(F.col("snapshot_at") < "2026-05-08")
    late = snapshots.where(F.col("snapshot_at") >= "2026-05-08")
    forward, backward = ProfileTable(spark, scratch_dir + "/a"), ProfileTable(spark, scratch_dir + "/b")
    forward.merge(early)
    forward.merge(late)
    backward.merge(late)
    backward.merge(early)
    backward.merge(early)
    expected = _bag(latest_profiles(snapshots))
    assert _bag(forward.current()) == expected
    assert _bag(backward.current()) == expected


def test_dedup_keeps_first_line(spark, odd_dir):
    tweets = ingest_tweets_extended(read_capture(spark, odd_dir))
    first = {}
    for r in sorted(tweets.collect(), key=lambda r: r.line_id):
        first.setdefault(r.tweet_id, tuple(r))
    assert sorted(tuple(r) for r in dedup_tweets(tweets).collect()) == sorted(first.values())


def test_incremental_ingest_resumes(spark, odd_dir, scratch_dir):
    capture = read_capture(spark, odd_dir)
    files = sorted(r.file_name for r in capture.select("file_name").distinct().collect())
    state = IncrementalIngest(spark, scratch_dir)
    state.run(capture.where(F.col("file_name") == files[0]))
    assert state.run(capture) == len(files) - 1
    assert state.run(capture) == 0
    assert _bag(state.table()) == _bag(ingest_tweets_extended(capture))


def test_jobs_from_text_files(spark, odd_dir, scratch_dir):
    lines = read_capture(spark, odd_dir).orderBy("line_id")
    text_dir = os.path.join(scratch_dir, "raw")
    lines.select("value").coalesce(1).write.text(text_dir)
    raw = read_capture_text(spark, text_dir)
    summary = jobs.language_export(spark, raw, os.path.join(scratch_dir, "out"), "es",
                                   os.path.join(scratch_dir, "summary"))
    table = read_capture(spark, odd_dir)
    expected = ingest_tweets(table).where(F.col("lang") == "es").count()
    assert summary.tweet_count == expected
    assert read_cards(spark, os.path.join(scratch_dir, "out", "es")).count() == expected
    from_text = jobs.most_retweeted_report(raw, 10, 10)
    from_table = jobs.most_retweeted_report(table, 10, 10)
    assert _bag(from_text.select("user_rank", "pos", "card")) == \
        _bag(from_table.select("user_rank", "pos", "card"))


def test_export_all_languages_folders(spark, odd_dir, scratch_dir):
    capture = read_capture(spark, odd_dir)
    folder = os.path.join(scratch_dir, "by-lang")
    counts = {r.lang: r.tweet_count for r in jobs.export_all_languages(capture, folder).collect()}
    expected = collections.Counter(r.lang for r in ingest_tweets(capture).collect())
    assert counts == dict(expected)
    written = collections.Counter()
    for sub in os.listdir(folder):
        if sub.startswith("lang="):
            written[sub] = read_cards(spark, os.path.join(folder, sub)).count()
    assert sum(written.values()) == sum(expected.values())
    assert written["lang=es"] == expected["es"] and written["lang=ES"] == expected["ES"]


def test_top_users_enriched_uses_latest_profile(spark, odd_dir):
    tweets = archive_tweets(spark, odd_dir)
    snapshots = read_account_snapshots(spark, odd_dir)
    latest = {}
    for r in snapshots.collect():
        key = (r.snapshot_at, r.followers_count, _neg(r.screen_name))
        if r.user_id not in latest or key > latest[r.user_id][0]:
            latest[r.user_id] = (key, r)
    rows = profiles_top(tweets, snapshots)
    for r in rows:
        if r.user_id in latest:
            best = latest[r.user_id][1]
            assert (r.screen_name, r.followers_count) == (best.screen_name, best.followers_count)
        else:
            assert r.screen_name is None and r.name is None and r.followers_count is None
    assert [r.user_rank for r in sorted(rows, key=lambda r: r.user_rank)] == list(range(1, len(rows) + 1))


def _neg(text):
    return tuple(-ord(c) for c in text) + (1,)


def profiles_top(tweets, snapshots):
    from chirpflow.operators.profiles import top_users_enriched
    return top_users_enriched(tweets, snapshots, 10).collect()


def test_deletion_audit_brute_force(spark, odd_dir):
    notices = read_status_deletions(spark, odd_dir)
    tweets = archive_tweets(spark, odd_dir)
    lines = ingest_tweets(read_capture(spark, odd_dir))
    record_ids = {r.tweet_id for r in tweets.select("tweet_id").collect()}
    line_ids = {r.tweet_id for r in lines.select("tweet_id").collect()}
    expected = {}
    for r in notices.collect():
        n, first = expected.get(r.status_id, (0, r.deleted_at))
        expected[r.status_id] = (n + 1, min(first, r.deleted_at))
    got = {r.status_id: r for r in deletion_audit(notices, tweets, lines).collect()}
    assert set(got) == set(expected)
    for sid, (n, first) in expected.items():
        assert (got[sid].notices, got[sid].first_deleted_at) == (n, first)
        assert got[sid].in_records == (sid in record_ids)
        assert got[sid].in_lines == (sid in line_ids)


def test_incremental_ingest_recovers_lost_progress(spark, odd_dir, scratch_dir):
    # The odd capture relabelled as three capture files by line ranges, for this test.
    capture = read_capture(spark, odd_dir).withColumn(
        "file_name", F.concat(F.lit("part-"), (F.col("line_id") % 3).cast("string")))
    state = IncrementalIngest(spark, scratch_dir)
    assert state.run(capture.where(F.col("file_name") == "part-0")) == 1
    # A run that wrote its rows but stopped before recording its files.
    state.run(capture.where(F.col("file_name") == "part-1"))
    from chirpflow.sinks.fs import remove_tree
    remove_tree(spark, state.files_path)
    assert state.run(capture) == 3
    assert state.run(capture) == 0
    assert _bag(state.table()) == _bag(ingest_tweets_extended(capture))


def test_staging_scope_removes_only_its_folders(spark, odd_dir, scratch_dir):
    from chirpflow.session import fresh_dir, staging_scope
    from chirpflow.sinks.fs import path_exists
    outside = fresh_dir(spark, "kept")
    spark.range(3).write.parquet(outside)
    output = os.path.join(scratch_dir, "report")
    with staging_scope(spark):
        report = jobs.most_retweeted_report(read_capture(spark, odd_dir), 10, 10)
        jobs.write_report(report, output)
        inside = fresh_dir(spark, "scoped")
        spark.range(3).write.parquet(inside)
    assert not path_exists(spark, inside)
    assert path_exists(spark, outside) and path_exists(spark, output)
    assert spark.read.text(output).count() > 0


def test_text_capture_keeps_file_and_line_order(spark, scratch_dir):
    # Three made-up files of different sizes, read with small splits so that Spark packs
    # and reorders them.
    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    expected = []
    for f, count in (("a.jsonl", 3000), ("b.jsonl", 10), ("c.jsonl", 5000)):
        rows = [f'{{"file":"{f}","n":{i}}}' for i in range(count)]
        with open(os.path.join(folder, f), "w", encoding="utf-8") as out:
            out.write("\n".join(rows) + "\n")
        expected += [(f, i + 1, r) for i, r in enumerate(rows)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_capture_text(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted(got, key=lambda r: r.line_id)
    assert [r.line_id for r in got] == list(range(len(expected)))
    assert [(os.path.basename(r.file_name), r.line_no, r.value) for r in got] == expected
