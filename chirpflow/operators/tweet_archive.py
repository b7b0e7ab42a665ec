"""Merging a raw capture into the flat tweet archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.json_values import integer_from_text
from chirpflow.operators.dedup import dedup_tweets
from chirpflow.operators.ingest import JSON_OPTIONS, ingest_tweets_extended
from chirpflow.schema import EXTENDED_COLUMNS


def delete_notices(capture: DataFrame) -> DataFrame:
    """(status_id): tweets that delete notices in the capture name, repeats kept."""
    # Only lines that can hold the key are parsed; its letters may be written as escapes, \u0064 to \u0074.
    value = F.col("value")
    lines = capture.where(value.contains("delete") | value.contains("\\u006") | value.contains("\\u0074"))
    notice = F.from_json("value", "delete STRUCT<status: STRUCT<id: STRING>>, _corrupt STRING", JSON_OPTIONS)
    return (lines.select(F.explode(F.array(notice)).alias("j")).where("j._corrupt is null")
            .select(integer_from_text(F.col("j.delete.status.id")).alias("status_id"))
            .where("status_id is not null"))


def merge_capture(archive: DataFrame, capture: DataFrame, deletions: DataFrame) -> DataFrame:
    """The archive with the capture's new tweets, each once, and without deleted tweets.

    Tweets already archived keep their row. Deleted are the ids of ``deletions`` and of the
    notices in the capture, whenever they came. Merging the same capture again changes nothing.
    """
    deleted = (deletions.select(F.col("status_id").alias("tweet_id"))
               .union(delete_notices(capture)).distinct())
    kept = archive.select(*EXTENDED_COLUMNS).dropDuplicates(["tweet_id"])
    new = (dedup_tweets(ingest_tweets_extended(capture)).select(*EXTENDED_COLUMNS)
           .join(archive.select("tweet_id"), "tweet_id", "left_anti"))
    return kept.unionByName(new).join(deleted, "tweet_id", "left_anti")
