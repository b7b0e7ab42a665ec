"""The nested tweet archive (``tweet_records``) and its flat ten-column form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.schema import EXTENDED_COLUMNS, RECORDS_DDL
from chirpflow.sources.tables import read_table


def read_tweet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as landed: one nested record per row, redelivered copies included."""
    return read_table(spark, data_dir, "tweet_records", RECORDS_DDL)


def is_tweet_record() -> Column:
    """The completeness test of an archive record (see :func:`flatten_records`)."""
    rs = F.col("retweeted_status")
    return (
        F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull()
        & F.col("timestamp_ms").isNotNull() & F.col("user").isNotNull()
        & (rs.isNull() | (rs["id"].isNotNull()
                          & (rs["user"]["id"].isNull() | rs["user"]["followers_count"].isNotNull())))
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flat tweets of the archive, incomplete records dropped.

    A record is a tweet when id, text, lang, timestamp_ms and user are present and a
    present retweeted_status has an id, plus a follower count when its author has an id.
    The author becomes (user.id, user.name) when both are known, else (0, null). Only
    the nested fields used here are read from Parquet.
    """
    rs = F.col("retweeted_status")
    rs_user_id = rs["user"]["id"]
    is_retweet = rs.isNotNull()
    complete = is_tweet_record()
    known_author = F.col("user.id").isNotNull() & F.col("user.name").isNotNull()
    return records.where(complete).select(
        F.col("id").alias("tweet_id"),
        "text",
        F.when(known_author, F.col("user.id")).otherwise(F.lit(0).cast("bigint")).alias("user_id"),
        F.when(known_author, F.col("user.name")).alias("user_name"),
        "lang",
        "timestamp_ms",
        is_retweet.alias("is_retweet"),
        F.when(is_retweet, rs["id"]).alias("retweeted_tweet_id"),
        F.when(is_retweet, rs_user_id).alias("retweeted_user_id"),
        F.when(rs_user_id.isNotNull(), rs["user"]["followers_count"])
         .otherwise(F.lit(0).cast("bigint")).alias("retweeted_user_followers"),
    ).select(*EXTENDED_COLUMNS)


# DuckDB statement of the flat archive, over a view named tweet_records. The analytics
# queries below are checked against SQL built on this common table expression.
FLAT_TWEETS_CTE = """
WITH tweets AS (
  SELECT id AS tweet_id, text,
         CASE WHEN "user".id IS NOT NULL AND "user".name IS NOT NULL THEN "user".id ELSE 0 END AS user_id,
         CASE WHEN "user".id IS NOT NULL AND "user".name IS NOT NULL THEN "user".name END AS user_name,
         lang, timestamp_ms,
         retweeted_status IS NOT NULL AS is_retweet,
         CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id END AS retweeted_tweet_id,
         CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status."user".id END AS retweeted_user_id,
         CASE WHEN retweeted_status."user".id IS NOT NULL
              THEN retweeted_status."user".followers_count ELSE 0 END AS retweeted_user_followers
  FROM tweet_records
  WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL AND timestamp_ms IS NOT NULL
    AND "user" IS NOT NULL
    AND (retweeted_status IS NULL OR (retweeted_status.id IS NOT NULL
         AND (retweeted_status."user".id IS NULL
              OR retweeted_status."user".followers_count IS NOT NULL)))
), retweets AS (SELECT * FROM tweets WHERE is_retweet)
"""

FLATTEN_RECORDS_SQL = FLAT_TWEETS_CTE + "SELECT * FROM tweets"
