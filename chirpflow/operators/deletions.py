"""Delete notices: purging the archive and auditing the notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.sources.archive import FLAT_TWEETS_CTE


def apply_deletions(tweets: DataFrame, deletions: DataFrame) -> DataFrame:
    """Tweet rows whose id no delete notice names; repeats kept.

    Notices are reduced to distinct ids before the anti-join. Retweets of a deleted
    tweet stay. Applying it to its own output changes nothing.
    """
    deleted = deletions.select(F.col("status_id").alias("tweet_id")).distinct()
    return tweets.join(deleted, "tweet_id", "left_anti")


def _presence(ids: DataFrame, flag: str) -> DataFrame:
    return ids.select(F.col("tweet_id").alias("status_id")).distinct().withColumn(flag, F.lit(True))


def deletion_audit(deletions: DataFrame, record_tweets: DataFrame,
                   line_tweets: DataFrame) -> DataFrame:
    """Per deleted status: notices, first deletion time, and whether either tweet table has it.

    The notice side is aggregated to one row per id, and only the ids of the tweet
    tables are read; each side is distinct before the joins.
    """
    notices = deletions.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("notices"), F.min("deleted_at").alias("first_deleted_at"))
    in_records = _presence(record_tweets.select("tweet_id"), "in_records")
    in_lines = _presence(line_tweets.select("tweet_id"), "in_lines")
    return (notices.join(in_records, "status_id", "left").join(in_lines, "status_id", "left")
            .select("status_id", "notices", "first_deleted_at",
                    F.coalesce("in_records", F.lit(False)).alias("in_records"),
                    F.coalesce("in_lines", F.lit(False)).alias("in_lines")))


APPLY_DELETIONS_SQL = FLAT_TWEETS_CTE + """
SELECT * FROM tweets WHERE tweet_id NOT IN (SELECT status_id FROM status_deletions)"""
