"""Rankings and top-k selections.

A full ranking gives every row a distinct 1-based position. It is computed without a
window over the whole table (which would move every row into one task): rows are
range-partitioned and sorted on the ranking key, each row takes its index within its
partition, and the partition sizes (one row per partition) give the offsets. A top-k
selection is a ``TakeOrderedAndProject`` that keeps k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.retweets import retweets_per_tweet, retweets_per_user
from chirpflow.operators.tweets import filter_retweets
from chirpflow.sinks.cards import stage_table
from chirpflow.sources.archive import FLAT_TWEETS_CTE

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end with a unique key) for positions to be
    repeatable. The sorted and indexed rows are written once to the shared folder, so
    the partition sizes and the rows they offset come from one materialisation, and a
    lost executor cannot renumber them.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = stage_table(df.repartitionByRange(parts, *order)
                          .sortWithinPartitions(*order)
                          .withColumn("_row", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(F.col("_row"), _PARTITION_SHIFT)
    indexed = indexed.withColumn("_part", part)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + local + F.lit(1))
            .drop("_row", "_part", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a top-k that keeps k rows per task; the numbering
    window then runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def user_order() -> list[Column]:
    """Most retweets first, ties to the lower user id."""
    return [F.col("retweet_count").desc(), F.col("user_id").asc()]


def tweet_order() -> list[Column]:
    """Most retweets first, ties to the lower tweet id."""
    return [F.col("retweet_count").desc(), F.col("tweet_id").asc()]


def rank_users(tweets: DataFrame) -> DataFrame:
    """Every known retweeted author ranked by retweets received, ties to the lower id."""
    ranked = global_rank(retweets_per_user(tweets), user_order(), "user_rank")
    return ranked.select("user_rank", "user_id", "retweet_count")


def rank_tweets(tweets: DataFrame) -> DataFrame:
    """Every retweeted tweet ranked by retweets, ties to the lower id."""
    ranked = global_rank(retweets_per_tweet(tweets), tweet_order(), "tweet_rank")
    return ranked.select("tweet_rank", "tweet_id", "retweet_count")


def top_users(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted authors: (user_rank, user_id, retweet_count)."""
    return (top_k(retweets_per_user(tweets), user_order(), k, "user_rank")
            .select("user_rank", "user_id", "retweet_count"))


def top_tweets(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted tweets with author and text.

    Author and text come from the tweet's own row when it is present; otherwise the
    author is the retweeted author its retweets name most often (ties to the lower id).
    Both lookups touch only the k chosen ids, broadcast as a bounded table.
    """
    head = top_k(retweets_per_tweet(tweets), tweet_order(), k, "tweet_rank")
    ids = F.broadcast(head.select("tweet_id"))
    own = (tweets.join(ids, "tweet_id", "left_semi")
           .groupBy("tweet_id")
           .agg(F.first("user_id").alias("own_user_id"),
                F.first("user_name").alias("own_user_name"),
                F.first("text").alias("own_text")))
    named = (filter_retweets(tweets).where(F.col("retweeted_user_id").isNotNull())
             .join(F.broadcast(head.select(F.col("tweet_id").alias("retweeted_tweet_id"))),
                   "retweeted_tweet_id", "left_semi")
             .groupBy("retweeted_tweet_id", "retweeted_user_id")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy(F.col("retweeted_tweet_id").alias("tweet_id"))
             .agg(F.max_by("retweeted_user_id",
                           F.struct("n", -F.col("retweeted_user_id"))).alias("named_user_id")))
    present = F.col("own_user_id").isNotNull()
    return (head.join(own, "tweet_id", "left").join(named, "tweet_id", "left")
            .select("tweet_rank", "tweet_id", "retweet_count",
                    F.when(present, F.col("own_user_id")).otherwise(F.col("named_user_id"))
                     .alias("user_id"),
                    F.col("own_user_name").alias("user_name"),
                    F.col("own_text").alias("text")))


def top_users_per_language(tweets: DataFrame, k: int = 3) -> DataFrame:
    """Per exact language of the retweet row: the ``k`` most retweeted authors.

    ``row_number() <= k`` plans as a window group limit whose partial step keeps k rows
    per language in every map task before the shuffle.
    """
    counts = (filter_retweets(tweets).where(F.col("retweeted_user_id").isNotNull())
              .groupBy("lang", F.col("retweeted_user_id").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("retweet_count")))
    w = Window.partitionBy("lang").orderBy(*user_order())
    return (counts.withColumn("lang_rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("lang_rank") <= k)
            .select("lang", "lang_rank", "user_id", "retweet_count"))


_USER_COUNTS = """
, counts AS (SELECT retweeted_user_id AS user_id, count(*) AS retweet_count
             FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1)
"""
RANK_USERS_SQL = FLAT_TWEETS_CTE + _USER_COUNTS + """
SELECT row_number() OVER (ORDER BY retweet_count DESC, user_id) AS user_rank, user_id, retweet_count
FROM counts"""
TOP_USERS_SQL = "SELECT * FROM (" + RANK_USERS_SQL + ") WHERE user_rank <= 10"
RANK_TWEETS_SQL = FLAT_TWEETS_CTE + """
, counts AS (SELECT retweeted_tweet_id AS tweet_id, count(*) AS retweet_count FROM retweets GROUP BY 1)
SELECT row_number() OVER (ORDER BY retweet_count DESC, tweet_id) AS tweet_rank, tweet_id, retweet_count
FROM counts"""
TOP_TWEETS_SQL = FLAT_TWEETS_CTE + """
, counts AS (SELECT retweeted_tweet_id AS tweet_id, count(*) AS retweet_count FROM retweets GROUP BY 1)
, head AS (SELECT row_number() OVER (ORDER BY retweet_count DESC, tweet_id) AS tweet_rank, tweet_id,
                  retweet_count FROM counts QUALIFY tweet_rank <= 10)
, own AS (SELECT tweet_id, any_value(user_id) AS user_id, any_value(user_name) AS user_name,
                 any_value(text) AS text FROM tweets GROUP BY 1)
, named AS (SELECT retweeted_tweet_id AS tweet_id, retweeted_user_id AS user_id,
                   row_number() OVER (PARTITION BY retweeted_tweet_id
                                      ORDER BY count(*) DESC, retweeted_user_id) AS rn
            FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1, 2)
SELECT h.tweet_rank, h.tweet_id, h.retweet_count,
       CASE WHEN o.tweet_id IS NOT NULL THEN o.user_id ELSE n.user_id END AS user_id,
       o.user_name, o.text
FROM head h LEFT JOIN own o ON o.tweet_id = h.tweet_id
LEFT JOIN named n ON n.tweet_id = h.tweet_id AND n.rn = 1"""
TOP_USERS_PER_LANGUAGE_SQL = FLAT_TWEETS_CTE + """
SELECT lang, lang_rank, user_id, retweet_count FROM (
  SELECT lang, retweeted_user_id AS user_id, count(*) AS retweet_count,
         row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, retweeted_user_id) AS lang_rank
  FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1, 2) WHERE lang_rank <= 3"""
