"""Text sinks.

Cards are written with the text writer, which adds one newline after each card. Output
folders are written by Spark tasks in parallel; no row passes through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.cards import (RULE_58, RULE_62, basic_card, compact_card,
                                       extended_card, summary_text)
from chirpflow.session import fresh_dir, staging_scope

# How a written card starts. Every card ends with a rule and blank lines.
CARD_START = RULE_62 + "\n* TweetID: "
# Between two cards of one file that is read whole.
CARD_BOUNDARY = r"(?<=" + RULE_62 + r"\n\n\n)(?=" + RULE_62 + r"\n\* TweetID: )"
COMPACT_START = "\n" + RULE_58 + "\nTweet Id: "


def export_cards(tweets: DataFrame, folder: str, lang: str) -> tuple[DataFrame, Observation]:
    """Write six-field cards of ``tweets`` under ``<folder>/<lang>``; fail if it exists.

    Returns the written cards and an observation whose ``tweet_count`` is the number of
    cards, counted by the write itself.
    """
    observation = Observation(f"export-{lang}")
    cards = tweets.select(basic_card().alias("card")).observe(
        observation, F.count(F.lit(1)).alias("tweet_count"))
    cards.write.mode("errorifexists").text(os.path.join(folder, lang))
    return cards, observation


def append_compact_cards(tweets: DataFrame, folder: str) -> DataFrame:
    """Add five-field compact cards to ``folder`` (created if absent); older files stay."""
    cards = tweets.select(compact_card().alias("card"))
    cards.write.mode("append").text(folder)
    return cards


def export_per_user(report: DataFrame, folder: str) -> DataFrame:
    """Write each author's report rows as cards to ``<folder>/user_id=<id>``, in pos order."""
    return write_per_user(report.select("user_id", "pos", extended_card().alias("card")), folder)


def write_per_user(cards: DataFrame, folder: str) -> DataFrame:
    """Write (user_id, pos, card) rows as one text file per author; fail if ``folder`` exists.

    The rows of one author go to one task and are sorted by pos before the write, so an
    author's folder holds one file with the cards in report order.
    """
    cards = (cards.select("user_id", "pos", "card").repartition("user_id")
             .sortWithinPartitions("user_id", "pos"))
    cards.select("user_id", "card").write.partitionBy("user_id").mode("errorifexists").text(folder)
    return cards


def write_run_summary(spark: SparkSession, path: str, lang: str, tweet_count: int,
                      elapsed_ns: int) -> DataFrame:
    """Write the one-row run summary as text to the new folder ``path`` and return it as a row."""
    summary = spark.createDataFrame([(lang, int(tweet_count), int(elapsed_ns))],
                                    "lang string, tweet_count bigint, elapsed_ns bigint")
    text = F.regexp_replace(summary_text(), r"\n\z", "")
    summary.select(text.alias("value")).coalesce(1).write.mode("errorifexists").text(path)
    return summary


def read_cards(spark: SparkSession, folder: str, compact: bool = False) -> DataFrame:
    """Cards written by the text sinks under ``folder``, one row per card.

    Files are split where one card's closing blank lines meet the next card's start, so they
    stream through the reader and large ones spread over tasks.
    """
    start, end = (COMPACT_START, "\n") if compact else (CARD_START, "\n\n")
    pieces = (spark.read.option("recursiveFileLookup", "true")
              .option("lineSep", end + "\n" + start).schema("value string").text(folder))
    body = F.regexp_replace("value", r"\n+\z", "")
    return (pieces.where(F.length("value") > 0)
            .select(F.concat(F.when(F.col("value").startswith(start), "").otherwise(start), body,
                             F.lit(end)).alias("card")))


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared folder and read it back.

    Used to reuse one parse of the capture in several branches of a job: the branches
    read the staged columns (pruned, vectorised) instead of parsing JSON again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stage_result(spark: SparkSession, label: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the table that ``build`` returns, and remove what was staged on the way to it."""
    path = fresh_dir(spark, label)
    with staging_scope(spark):
        build().write.parquet(path)
    return spark.read.parquet(path)


__all__ = ["export_cards", "append_compact_cards", "export_per_user", "write_per_user", "write_run_summary",
           "read_cards", "stage_result", "stage_table"]
