"""Filters and volume counts over flat tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.sources.archive import FLAT_TWEETS_CTE


def filter_language(tweets: DataFrame, lang: str = "es") -> DataFrame:
    """Tweets whose stated language equals ``lang`` exactly (case-sensitive, untrimmed).

    Retweets stay; no language is detected. The predicate reaches the Parquet scan.
    """
    return tweets.where(F.col("lang") == F.lit(lang))


def filter_retweets(tweets: DataFrame) -> DataFrame:
    """Tweets that are retweets, including those whose retweeted author is unknown."""
    return tweets.where(F.col("is_retweet"))


def count_tweets(tweets: DataFrame, lang: str = "es") -> DataFrame:
    """One row (lang, tweet_count): the tweets of one language, 0 when there are none."""
    return (filter_language(tweets, lang)
            .agg(F.count(F.lit(1)).alias("tweet_count"))
            .select(F.lit(lang).alias("lang"), "tweet_count"))


def tweets_per_language(tweets: DataFrame) -> DataFrame:
    """Tweets and retweets per exact language value."""
    return tweets.groupBy("lang").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.count_if(F.col("is_retweet")).alias("retweet_count"))


def hourly_volume(tweets: DataFrame) -> DataFrame:
    """Tweets and retweets per UTC clock hour (from timestamp_ms) and language."""
    ms = F.col("timestamp_ms")
    # Integer arithmetic, independent of the session time zone.
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))
    return (tweets.select(hour.alias("hour"), "lang", "is_retweet")
            .groupBy("hour", "lang")
            .agg(F.count(F.lit(1)).alias("tweet_count"),
                 F.count_if(F.col("is_retweet")).alias("retweet_count")))


FILTER_LANGUAGE_SQL = FLAT_TWEETS_CTE + "SELECT * FROM tweets WHERE lang = 'es'"
FILTER_RETWEETS_SQL = FLAT_TWEETS_CTE + "SELECT * FROM retweets"
COUNT_TWEETS_SQL = (FLAT_TWEETS_CTE
                    + "SELECT 'es' AS lang, count(*) AS tweet_count FROM tweets WHERE lang = 'es'")
TWEETS_PER_LANGUAGE_SQL = FLAT_TWEETS_CTE + """
SELECT lang, count(*) AS tweet_count, count(*) FILTER (WHERE is_retweet) AS retweet_count
FROM tweets GROUP BY lang"""
HOURLY_VOLUME_SQL = FLAT_TWEETS_CTE + """
SELECT make_timestamp(CAST(floor(timestamp_ms / 3600000) AS BIGINT) * 3600000000) AS hour, lang,
       count(*) AS tweet_count, count(*) FILTER (WHERE is_retweet) AS retweet_count
FROM tweets GROUP BY 1, 2"""
