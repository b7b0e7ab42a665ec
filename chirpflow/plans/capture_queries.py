"""Queries over the raw capture (``tweet_lines``) of a data folder.

Queries that write (typed tables, quarantine, card folders) write into a fresh folder
below the shared folder and return what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import ingest
from chirpflow.operators.active_users import ActiveUsers
from chirpflow.operators.dedup import dedup_tweets
from chirpflow.operators.deletions import deletion_audit
from chirpflow.operators.incremental import IncrementalIngest
from chirpflow.operators.tweet_archive import merge_capture
from chirpflow.plans import jobs
from chirpflow.plans.archive_queries import archive_tweets
from chirpflow.session import fresh_dir
from chirpflow.sinks.cards import read_cards, stage_result
from chirpflow.sources.capture import read_capture, read_capture_lines, scan_lines
from chirpflow.sources.tables import read_status_deletions


def _written(df: DataFrame, label: str) -> DataFrame:
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scan_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_lines(read_capture_lines(spark, data_dir))


def drop_incomplete_query(spark, data_dir):
    return ingest.drop_incomplete(read_capture(spark, data_dir))


def strict_ingest_check_query(spark, data_dir):
    return ingest.strict_ingest_check(read_capture(spark, data_dir))


def ingest_tweets_query(spark, data_dir):
    return _written(ingest.ingest_tweets(read_capture(spark, data_dir)), "tweets")


def ingest_tweets_extended_query(spark, data_dir):
    return _written(ingest.ingest_tweets_extended(read_capture(spark, data_dir)), "tweets-ext")


def rejected_lines_query(spark, data_dir):
    return _written(ingest.rejected_lines(read_capture(spark, data_dir)), "quarantine")


def ingest_quality_report_query(spark, data_dir):
    return ingest.ingest_quality_report(read_capture(spark, data_dir))


def dedup_tweets_query(spark, data_dir):
    return _written(dedup_tweets(ingest.ingest_tweets_extended(read_capture(spark, data_dir))),
                    "dedup")


def language_export_query(spark, data_dir):
    folder = fresh_dir(spark, "export")
    jobs.language_export(spark, read_capture(spark, data_dir), folder, "es",
                         os.path.join(folder, "_summary"))
    return read_cards(spark, os.path.join(folder, "es"))


def most_retweeted_report_query(spark, data_dir):
    # The report has at most k x n rows; it is staged once, then written as cards.
    report = stage_result(spark, "report", lambda: jobs.most_retweeted_report(read_capture(spark, data_dir), 10, 10))
    jobs.write_report(report, fresh_dir(spark, "report-cards"))
    return report


def top_tweets_of_top_users_query(spark, data_dir):
    report = stage_result(spark, "report", lambda: jobs.top_tweets_of_top_users(read_capture(spark, data_dir), 10, 10))
    jobs.write_report(report, fresh_dir(spark, "report-cards"))
    return report


def author_report_files_query(spark, data_dir):
    return jobs.author_report_files(read_capture(spark, data_dir), fresh_dir(spark, "author-reports"))


def build_tweet_archive_query(spark, data_dir):
    return _written(merge_capture(archive_tweets(spark, data_dir), read_capture(spark, data_dir),
                                  read_status_deletions(spark, data_dir)), "archive")


def export_all_languages_query(spark, data_dir):
    return jobs.export_all_languages(read_capture(spark, data_dir), fresh_dir(spark, "by-lang"))


def incremental_ingest_query(spark, data_dir):
    state = IncrementalIngest(spark, fresh_dir(spark, "incremental"))
    capture = read_capture(spark, data_dir)
    state.run(capture)
    state.run(capture)
    return state.table()


def deletion_audit_query(spark, data_dir):
    return deletion_audit(read_status_deletions(spark, data_dir), archive_tweets(spark, data_dir),
                          ingest.ingest_tweets(read_capture(spark, data_dir)))


def audience_by_span_query(spark, data_dir):
    """Distinct users per language and span of hours; the capture is added in two batches."""
    users = ActiveUsers(spark, fresh_dir(spark, "active-users"))
    capture = read_capture(spark, data_dir)
    for half in (capture.where("line_id % 2 = 0"), capture.where("line_id % 2 = 1")):
        users.add(ingest.ingest_tweets(half))
    return users.spans()


def event_moments_query(spark, data_dir):
    path = fresh_dir(spark, "moments")
    jobs.write_event_moments(read_capture(spark, data_dir), path)
    return spark.read.parquet(path)
