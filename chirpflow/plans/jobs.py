"""End-to-end batch jobs over a raw capture.

Each job parses the capture once. Jobs that need the parsed tweets in several branches
stage them as Parquet in the shared folder (``spark.checkpoint.dir``) and read the
staged columns back, instead of parsing the JSON again.

Command line::

    python -m chirpflow.plans.jobs language-export LANG OUTPUT_FOLDER INPUT [SUMMARY_PATH]
    python -m chirpflow.plans.jobs most-retweeted INPUT OUTPUT [K N]
    python -m chirpflow.plans.jobs top-tweets-of-top-users INPUT OUTPUT [K N]
    python -m chirpflow.plans.jobs author-reports INPUT OUTPUT_FOLDER [K N]
    python -m chirpflow.plans.jobs export-all-languages INPUT OUTPUT_FOLDER
    python -m chirpflow.plans.jobs event-moments INPUT OUTPUT
    python -m chirpflow.plans.jobs load-archives ARCHIVE_FOLDER OUTPUT

INPUT is a capture table (``*.parquet``) or JSON-lines text files. With ``--strict``
before the command, a malformed line or unusable value stops the job instead of being
skipped (blank lines and objects missing a key are still skipped).
"""

from __future__ import annotations

import os
import sys
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.cards import basic_card, extended_card
from chirpflow.operators.dedup import dedup_tweets
from chirpflow.operators.ingest import ingest_tweets, ingest_tweets_extended, stop_at_offenders
from chirpflow.operators.moments import event_moments
from chirpflow.operators.reports import report_first_retweeted, report_top_retweeted
from chirpflow.operators.tweets import filter_language
from chirpflow.schema import EXTENDED_COLUMNS
from chirpflow.session import build_session, staging_scope
from chirpflow.sinks.cards import (export_cards, stage_result, stage_table, write_per_user,
                                   write_run_summary)
from chirpflow.sinks.fs import path_exists
from chirpflow.sources.capture import read_capture_any
from chirpflow.sources.tar_archives import damaged_members, read_archives


@dataclass
class ExportSummary:
    lang: str
    tweet_count: int
    elapsed_ns: int


def language_export(spark: SparkSession, capture: DataFrame, folder: str, lang: str = "es",
                    summary_path: str | None = None, on_error: str = "drop") -> ExportSummary:
    """Write the cards of one language under ``<folder>/<lang>`` and record a run summary.

    One pass over the capture: parse, filter, render and write in a single job; the
    tweet count is observed on the write. Fails, before anything is written, if
    ``<folder>/<lang>`` or the summary's folder exists or the two would overlap.
    """
    if summary_path:
        export, summary = (os.path.normpath(p) + "/" for p in (os.path.join(folder, lang), summary_path))
        if export.startswith(summary) or summary.startswith(export):
            raise ValueError(f"the summary path {summary_path} and the export would share a folder")
        if path_exists(spark, summary_path):
            raise FileExistsError(summary_path)
    started = time.perf_counter_ns()
    tweets = filter_language(ingest_tweets(capture, on_error=on_error), lang)
    _, observation = export_cards(tweets, folder, lang)
    elapsed = time.perf_counter_ns() - started
    count = int(observation.get.get("tweet_count", 0))
    summary = ExportSummary(lang, count, max(elapsed, 1))
    if summary_path:
        write_run_summary(spark, summary_path, lang, summary.tweet_count, summary.elapsed_ns)
    return summary


def _card_report(report: DataFrame, extra: list[str]) -> DataFrame:
    return report.select("user_rank", "pos", "user_id", "tweet_id", *extra,
                         extended_card().alias("card"))


def most_retweeted_report(capture: DataFrame, k: int = 10, n: int = 10,
                          stage: bool = True, on_error: str = "drop") -> DataFrame:
    """Report as coded, from a capture: top ``k`` authors, first ``n`` retweeted tweets
    each in capture order, as ten-field cards.

    Columns: user_rank, pos, user_id, tweet_id, card.
    """
    tweets = ingest_tweets_extended(capture, on_error=on_error)
    if stage:
        tweets = stage_table(tweets, "parsed-capture")
    report = report_first_retweeted(tweets, k, n, order_by=[F.col("line_id").asc()])
    return _card_report(report, [])


def top_tweets_of_top_users(capture: DataFrame, k: int = 10, n: int = 10,
                            stage: bool = True, on_error: str = "drop") -> DataFrame:
    """Report as described, from a capture: each top author's ``n`` most retweeted
    tweets present in the capture (ties by tweet id, then capture order), as cards.

    Columns: user_rank, pos, user_id, tweet_id, retweet_count, card.
    """
    tweets = ingest_tweets_extended(capture, on_error=on_error)
    if stage:
        tweets = stage_table(tweets, "parsed-capture")
    report = report_top_retweeted(tweets, k, n, tie_break=[F.col("line_id").asc()])
    return _card_report(report, ["retweet_count"])


def write_report(report: DataFrame, output: str) -> None:
    """Write report cards as one text file, ordered by rank and position.

    A report has at most k x n rows, so one task writes it.
    """
    (report.coalesce(1).sortWithinPartitions("user_rank", "pos")
     .select("card").write.mode("errorifexists").text(output))


def author_report_files(capture: DataFrame, folder: str, k: int = 10, n: int = 10,
                        on_error: str = "drop") -> DataFrame:
    """The report as coded with one text file per author, ``<folder>/user_id=<id>``.

    Returns (user_id, pos, card). Fails if ``folder`` exists; authors without a card get no
    folder.
    """
    # At most k x n cards, staged so that the report is not worked out again for the caller.
    cards = stage_result(capture.sparkSession, "report", lambda: most_retweeted_report(
        capture, k, n, on_error=on_error).select("user_id", "pos", "card"))
    write_per_user(cards, folder)
    return cards


def load_archives(spark: SparkSession, folder: str, output: str, on_error: str = "drop") -> DataFrame:
    """Load the tweets of compressed tar archives into a Parquet table; return the damaged members.

    The table has the ten tweet columns with ``member`` and ``line_no``. Fails if ``output`` exists. The
    archives are only read a second time if the write has met a damaged member.
    """
    lines = read_archives(spark, folder)
    seen = Observation("damaged-members")
    watched = lines.observe(seen, F.count("damage").alias("damaged"))
    # Damaged members end in a row without a value, which is no line.
    capture = watched.where("damage is null").select("member", "line_no", "value")
    capture = stop_at_offenders(capture) if on_error == "fail" else capture
    (ingest_tweets_extended(capture, keep=["member", "line_no"]).select("member", "line_no", *EXTENDED_COLUMNS)
     .write.mode("errorifexists").parquet(output))
    damaged = damaged_members(lines)
    return stage_table(damaged, "damaged-members") if seen.get.get("damaged") else damaged.limit(0)


def write_event_moments(capture: DataFrame, output: str, on_error: str = "drop") -> None:
    """Write the bursts of all hashtags of a capture as a Parquet table; fail if ``output`` exists."""
    with staging_scope(capture.sparkSession):
        tweets = stage_table(dedup_tweets(ingest_tweets_extended(capture, on_error=on_error))
                             .select("timestamp_ms", "text", "retweeted_tweet_id"), "event-tweets")
        event_moments(tweets).write.mode("errorifexists").parquet(output)


def export_all_languages(capture: DataFrame, folder: str, on_error: str = "drop") -> DataFrame:
    """Write every tweet's card into ``<folder>/lang=<value>``; return counts per lang.

    An empty language goes to ``lang=(empty)``; one that starts with a bracket gets a
    second bracket, so that no other value shares that folder.

    The capture is parsed once and staged; the cards and the counts are both read from
    the staged tweets. Each task writes one file per language it holds, so a dominant
    language is written by every task rather than funnelled into one.
    """
    folder_name = (F.when(F.col("lang") == "", "(empty)")
                   .when(F.col("lang").startswith("("), F.concat(F.lit("("), "lang")).otherwise(F.col("lang")))

    def export() -> DataFrame:
        tweets = stage_table(ingest_tweets(capture, on_error=on_error), "parsed-capture")
        (tweets.select(folder_name.alias("lang"), basic_card().alias("card"))
         .write.partitionBy("lang").mode("errorifexists").text(folder))
        return tweets.groupBy("lang").agg(F.count(F.lit(1)).alias("tweet_count"))

    return stage_result(capture.sparkSession, "language-counts", export)


def main(argv: list[str]) -> int:
    if not argv:
        print(__doc__)
        return 2
    on_error = "drop"
    if argv[0] == "--strict":
        on_error, argv = "fail", argv[1:]
    if not argv:
        print(__doc__)
        return 2
    spark = build_session()
    with staging_scope(spark):
        return _run(spark, argv[0], argv[1:], on_error)


def _run(spark: SparkSession, command: str, args: list[str], on_error: str) -> int:
    if command == "language-export":
        lang, folder, source = args[:3]
        summary_path = args[3] if len(args) > 3 else os.path.join(folder, f"_summary_{lang}")
        summary = language_export(spark, read_capture_any(spark, source, numbered=False), folder, lang,
                                  summary_path, on_error)
        print(f"Language: {summary.lang}\nTotal number of tweets: {summary.tweet_count}\n"
              f"Total running time in nanoseconds: {summary.elapsed_ns} ns")
    elif command in ("most-retweeted", "top-tweets-of-top-users"):
        source, output = args[:2]
        k, n = (int(args[2]), int(args[3])) if len(args) > 3 else (10, 10)
        build = most_retweeted_report if command == "most-retweeted" else top_tweets_of_top_users
        started = time.perf_counter()
        write_report(build(read_capture_any(spark, source), k, n, on_error=on_error), output)
        print(f"elapsed: {int((time.perf_counter() - started) * 1000)} ms")
    elif command == "author-reports":
        source, folder = args[:2]
        k, n = (int(args[2]), int(args[3])) if len(args) > 3 else (10, 10)
        author_report_files(read_capture_any(spark, source), folder, k, n, on_error)
    elif command == "export-all-languages":
        source, folder = args[:2]
        for row in export_all_languages(read_capture_any(spark, source), folder, on_error).toLocalIterator():
            print(f"{row.lang}\t{row.tweet_count}")
    elif command == "event-moments":
        source, output = args[:2]
        write_event_moments(read_capture_any(spark, source), output, on_error)
    elif command == "load-archives":
        folder, output = args[:2]
        for row in load_archives(spark, folder, output, on_error).toLocalIterator():
            print(f"{row.archive}: {row.member} broke off after {row.lines_read} lines ({row.damage})")
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
