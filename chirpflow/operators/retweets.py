"""Aggregates over the retweet edges of flat tweets.

A retweet row is an edge from its author (user_id) to the retweeted tweet and that
tweet's author. Every aggregate here is a hash aggregation with a map-side partial
step, so a hot key (a viral tweet or its author) is combined before the shuffle and
sends one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.tweets import filter_retweets
from chirpflow.sources.archive import FLAT_TWEETS_CTE, is_tweet_record


def retweets_per_user(tweets: DataFrame) -> DataFrame:
    """(user_id, retweet_count): retweets received per known retweeted author.

    Repeated rows and self-retweets count; retweets of an unknown author are left out.
    """
    return (filter_retweets(tweets)
            .where(F.col("retweeted_user_id").isNotNull())
            .groupBy(F.col("retweeted_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("retweet_count")))


def retweets_per_tweet(tweets: DataFrame) -> DataFrame:
    """(tweet_id, retweet_count): retweets per retweeted tweet, present or not."""
    return (filter_retweets(tweets)
            .groupBy(F.col("retweeted_tweet_id").alias("tweet_id"))
            .agg(F.count(F.lit(1)).alias("retweet_count")))


def retweeted_ids(tweets: DataFrame) -> DataFrame:
    """(tweet_id): the distinct ids retweeted at least once."""
    return (filter_retweets(tweets)
            .select(F.col("retweeted_tweet_id").alias("tweet_id"))
            .distinct())


def users_with_many_retweeted(tweets: DataFrame, m: int = 10) -> DataFrame:
    """Authors with strictly more than ``m`` different tweets retweeted."""
    return (filter_retweets(tweets)
            .where(F.col("retweeted_user_id").isNotNull())
            .groupBy(F.col("retweeted_user_id").alias("user_id"))
            .agg(F.count_distinct("retweeted_tweet_id").alias("retweeted_tweets"))
            .where(F.col("retweeted_tweets") > F.lit(m)))


def distinct_retweeters_per_user(tweets: DataFrame) -> DataFrame:
    """Per known retweeted author: distinct retweeting users (0 is one value) and retweets."""
    return (filter_retweets(tweets)
            .where(F.col("retweeted_user_id").isNotNull())
            .groupBy(F.col("retweeted_user_id").alias("user_id"))
            .agg(F.count_distinct("user_id").alias("retweeters"),
                 F.count(F.lit(1)).alias("retweet_count")))


def missing_originals(tweets: DataFrame) -> DataFrame:
    """Retweeted tweets absent from the table, with their retweet counts.

    The anti-join probes with one row per retweeted id (aggregated first), so the viral
    tweet is a single row on its side.
    """
    present = tweets.select("tweet_id")
    return retweets_per_tweet(tweets).join(present, "tweet_id", "left_anti")


def user_activity(tweets: DataFrame) -> DataFrame:
    """Per user: originals posted, retweets made and retweets received.

    Each side is aggregated to one row per user before the outer join.
    """
    made = tweets.groupBy("user_id").agg(
        F.count_if(~F.col("is_retweet")).alias("originals"),
        F.count_if(F.col("is_retweet")).alias("retweets_made"))
    received = retweets_per_user(tweets).withColumnRenamed("retweet_count", "retweets_received")
    zero = F.lit(0).cast("bigint")
    return (made.join(received, "user_id", "full_outer")
            .select("user_id",
                    F.coalesce("originals", zero).alias("originals"),
                    F.coalesce("retweets_made", zero).alias("retweets_made"),
                    F.coalesce("retweets_received", zero).alias("retweets_received")))


def retweet_delay(tweets: DataFrame) -> DataFrame:
    """Per retweeted tweet present in the table: retweets and first/last delay in ms.

    Retweet times are reduced to (count, min, max) per retweeted id before the join, and
    the tweet side to one row per id, so the join has one row per key on each side.
    """
    spans = (filter_retweets(tweets)
             .groupBy(F.col("retweeted_tweet_id").alias("tweet_id"))
             .agg(F.count(F.lit(1)).alias("retweet_count"),
                  F.min("timestamp_ms").alias("first_ms"),
                  F.max("timestamp_ms").alias("last_ms")))
    posted = tweets.groupBy("tweet_id").agg(F.min("timestamp_ms").alias("posted_ms"))
    return spans.join(posted, "tweet_id").select(
        "tweet_id", "retweet_count",
        (F.col("first_ms") - F.col("posted_ms")).alias("first_delay_ms"),
        (F.col("last_ms") - F.col("posted_ms")).alias("last_delay_ms"))


def latest_retweeted_followers(tweets: DataFrame) -> DataFrame:
    """Per known retweeted author: follower count seen in the latest retweet of them.

    Among retweets at the same latest time the largest count wins. ``max`` over a
    (timestamp, followers) struct is one combinable aggregate, so no sort is needed.
    """
    latest = F.max(F.struct("timestamp_ms", "retweeted_user_followers"))
    return (filter_retweets(tweets)
            .where(F.col("retweeted_user_id").isNotNull())
            .groupBy(F.col("retweeted_user_id").alias("user_id"))
            .agg(latest.alias("m"))
            .select("user_id", F.col("m.retweeted_user_followers").alias("followers"),
                    F.col("m.timestamp_ms").alias("seen_ms")))


def retweet_edges(tweets: DataFrame) -> DataFrame:
    """Weighted who-retweets-whom edges (src, dst, retweets, distinct_tweets).

    src 0 (unknown author) and self-retweets are kept; dst is a known author.
    """
    return (filter_retweets(tweets)
            .where(F.col("retweeted_user_id").isNotNull())
            .groupBy(F.col("user_id").alias("src"), F.col("retweeted_user_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("retweets"),
                 F.count_distinct("retweeted_tweet_id").alias("distinct_tweets")))


RETWEETS_PER_USER_SQL = FLAT_TWEETS_CTE + """
SELECT retweeted_user_id AS user_id, count(*) AS retweet_count
FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1"""
RETWEETS_PER_TWEET_SQL = FLAT_TWEETS_CTE + """
SELECT retweeted_tweet_id AS tweet_id, count(*) AS retweet_count FROM retweets GROUP BY 1"""
RETWEETED_IDS_SQL = FLAT_TWEETS_CTE + "SELECT DISTINCT retweeted_tweet_id AS tweet_id FROM retweets"
USERS_WITH_MANY_RETWEETED_SQL = FLAT_TWEETS_CTE + """
SELECT retweeted_user_id AS user_id, count(DISTINCT retweeted_tweet_id) AS retweeted_tweets
FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT retweeted_tweet_id) > 10"""
DISTINCT_RETWEETERS_PER_USER_SQL = FLAT_TWEETS_CTE + """
SELECT retweeted_user_id AS user_id, count(DISTINCT user_id) AS retweeters, count(*) AS retweet_count
FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1"""
MISSING_ORIGINALS_SQL = FLAT_TWEETS_CTE + """
SELECT retweeted_tweet_id AS tweet_id, count(*) AS retweet_count FROM retweets
WHERE retweeted_tweet_id NOT IN (SELECT tweet_id FROM tweets) GROUP BY 1"""
USER_ACTIVITY_SQL = FLAT_TWEETS_CTE + """
, ids AS (SELECT user_id FROM tweets UNION SELECT retweeted_user_id FROM retweets
          WHERE retweeted_user_id IS NOT NULL)
SELECT ids.user_id,
       (SELECT count(*) FROM tweets t WHERE t.user_id = ids.user_id AND NOT t.is_retweet) AS originals,
       (SELECT count(*) FROM tweets t WHERE t.user_id = ids.user_id AND t.is_retweet) AS retweets_made,
       (SELECT count(*) FROM retweets r WHERE r.retweeted_user_id = ids.user_id) AS retweets_received
FROM ids"""
RETWEET_DELAY_SQL = FLAT_TWEETS_CTE + """
, posted AS (SELECT tweet_id, min(timestamp_ms) AS posted_ms FROM tweets GROUP BY 1)
SELECT r.retweeted_tweet_id AS tweet_id, count(*) AS retweet_count,
       min(r.timestamp_ms) - p.posted_ms AS first_delay_ms,
       max(r.timestamp_ms) - p.posted_ms AS last_delay_ms
FROM retweets r JOIN posted p ON p.tweet_id = r.retweeted_tweet_id
GROUP BY r.retweeted_tweet_id, p.posted_ms"""
LATEST_RETWEETED_FOLLOWERS_SQL = FLAT_TWEETS_CTE + """
SELECT user_id, followers, seen_ms FROM (
  SELECT retweeted_user_id AS user_id, retweeted_user_followers AS followers, timestamp_ms AS seen_ms,
         row_number() OVER (PARTITION BY retweeted_user_id
                            ORDER BY timestamp_ms DESC, retweeted_user_followers DESC) AS rn
  FROM retweets WHERE retweeted_user_id IS NOT NULL) WHERE rn = 1"""
RETWEET_EDGES_SQL = FLAT_TWEETS_CTE + """
SELECT user_id AS src, retweeted_user_id AS dst, count(*) AS retweets,
       count(DISTINCT retweeted_tweet_id) AS distinct_tweets
FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1, 2"""


def retweet_cascades(tweets: DataFrame) -> DataFrame:
    """How retweets of each archived tweet spread over time.

    One row per tweet present in the table and hour since its posting with at least one
    retweet: (tweet_id, hours_since, retweet_count). ``hours_since`` is the floor of
    (retweet time - posting time) / 1 hour, negative when clocks disagree. Retweets are
    counted per tweet and millisecond before the join with one posting time per tweet, so a
    viral tweet brings no more rows to the join than it has distinct retweet times.
    """
    posted = tweets.groupBy("tweet_id").agg(F.min("timestamp_ms").alias("posted_ms"))
    retweet_times = (filter_retweets(tweets)
                     .groupBy(F.col("retweeted_tweet_id").alias("tweet_id"), "timestamp_ms")
                     .agg(F.count(F.lit(1)).alias("n")))
    hours = F.floor((F.col("timestamp_ms") - F.col("posted_ms")) / F.lit(3_600_000))
    return (retweet_times.join(posted, "tweet_id")
            .groupBy("tweet_id", hours.cast("bigint").alias("hours_since"))
            .agg(F.sum("n").alias("retweet_count")))


RETWEET_CASCADES_SQL = FLAT_TWEETS_CTE + """
, posted AS (SELECT tweet_id, min(timestamp_ms) AS posted_ms FROM tweets GROUP BY 1)
SELECT r.retweeted_tweet_id AS tweet_id,
       CAST(floor((r.timestamp_ms - p.posted_ms) / 3600000) AS BIGINT) AS hours_since,
       count(*) AS retweet_count
FROM retweets r JOIN posted p ON p.tweet_id = r.retweeted_tweet_id
GROUP BY 1, 2"""


def retweet_reach(records: DataFrame) -> DataFrame:
    """Audience of each retweeted tweet, from the nested archive.

    Per retweeted tweet id: ``retweeters``, the distinct known users (not 0) who
    retweeted it, and ``reach``, the sum of their follower counts, each user's count
    being the largest seen in their retweets of that tweet (0 when never given). Follower
    counts of retweeting users are not in the flat table, so the archive is read with
    the same completeness rules. Reduced per (tweet, user) first, then per tweet; both
    steps combine map-side, so the viral tweet is no single-task hot spot.
    """
    user = F.col("user")
    known = user["id"].isNotNull() & user["name"].isNotNull() & (user["id"] != 0)
    rows = (records.where(is_tweet_record() & F.col("retweeted_status").isNotNull() & known)
            .select(F.col("retweeted_status.id").alias("tweet_id"),
                    user["id"].alias("user_id"), user["followers_count"].alias("followers")))
    per_user = rows.groupBy("tweet_id", "user_id").agg(F.max("followers").alias("followers"))
    return per_user.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("retweeters"),
        F.sum(F.coalesce("followers", F.lit(0))).cast("bigint").alias("reach"))


RETWEET_REACH_SQL = """
WITH rows AS (
  SELECT retweeted_status.id AS tweet_id, "user".id AS user_id, "user".followers_count AS followers
  FROM tweet_records
  WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL AND timestamp_ms IS NOT NULL
    AND "user" IS NOT NULL AND retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
    AND (retweeted_status."user".id IS NULL OR retweeted_status."user".followers_count IS NOT NULL)
    AND "user".id IS NOT NULL AND "user".name IS NOT NULL AND "user".id <> 0
), per_user AS (SELECT tweet_id, user_id, max(followers) AS followers FROM rows GROUP BY 1, 2)
SELECT tweet_id, count(*) AS retweeters, CAST(sum(coalesce(followers, 0)) AS BIGINT) AS reach
FROM per_user GROUP BY 1"""
