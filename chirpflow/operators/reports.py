"""The most-retweeted report and its building blocks.

The report names the k authors with most retweets received and, for each, up to n of
their tweets that were retweeted. Two orders are offered: "first" takes an author's
retweeted tweets in a given order (tweet id, or capture order), "top" takes the most
retweeted ones first. An author whose retweeted tweets are all missing from the input
keeps the rank and yields no row; empty slots are not refilled.

Plan shape: the top-k authors are a bounded table (k rows) and are broadcast; the
retweeted ids grow with the input and are joined by a shuffle, one row per id. The
per-author limit is ``row_number() <= n``, which Spark runs as a window group limit with
a partial step in every map task, so a prolific author sends at most n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.ranking import top_users
from chirpflow.operators.retweets import retweeted_ids, retweets_per_tweet
from chirpflow.operators.tweets import filter_language
from chirpflow.schema import EXTENDED_COLUMNS
from chirpflow.sources.archive import FLAT_TWEETS_CTE


def tweets_by_top_users(tweets: DataFrame, k: int = 10,
                        top: DataFrame | None = None) -> DataFrame:
    """Every tweet written by one of the top ``k`` authors, with that author's user_rank."""
    top = top if top is not None else top_users(tweets, k)
    ranks = F.broadcast(top.select("user_id", "user_rank"))
    return tweets.join(ranks, "user_id").select(*tweets.columns, "user_rank")


def retweeted_tweets(tweets: DataFrame) -> DataFrame:
    """Tweet rows whose id some retweet names; one row per own row."""
    return tweets.join(retweeted_ids(tweets), "tweet_id", "left_semi").select(*tweets.columns)


def first_n_per_user(tweets: DataFrame, n: int = 10,
                     order_by: list[Column] | None = None) -> DataFrame:
    """Each author's first ``n`` rows in ``order_by`` (default tweet id), numbered as pos."""
    order = order_by or [F.col("tweet_id").asc()]
    w = Window.partitionBy("user_id").orderBy(*order)
    return (tweets.withColumn("pos", F.row_number().over(w).cast("bigint"))
            .where(F.col("pos") <= n))


def _candidates(tweets: DataFrame, k: int) -> DataFrame:
    """Rows by a top-k author whose tweet id was retweeted, with user_rank."""
    return retweeted_tweets_of(tweets_by_top_users(tweets, k), tweets)


def retweeted_tweets_of(rows: DataFrame, tweets: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose tweet_id is retweeted by some retweet of ``tweets``."""
    return rows.join(retweeted_ids(tweets), "tweet_id", "left_semi")


def _limit_per_author(rows: DataFrame, n: int, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("user_rank").orderBy(*order)
    return (rows.withColumn("pos", F.row_number().over(w).cast("bigint"))
            .where(F.col("pos") <= n))


def report_first_retweeted(tweets: DataFrame, k: int = 10, n: int = 10,
                           order_by: list[Column] | None = None) -> DataFrame:
    """Report as coded: the first ``n`` retweeted tweets of each of the top ``k`` authors.

    ``order_by`` defaults to tweet id; pass ``[col("line_id")]`` for capture order. A
    repeated row takes two slots.
    """
    order = order_by or [F.col("tweet_id").asc()]
    report = _limit_per_author(_candidates(tweets, k), n, order)
    return report.select(*EXTENDED_COLUMNS, "user_rank", "pos",
                         *[c for c in tweets.columns if c not in EXTENDED_COLUMNS])


def report_top_retweeted(tweets: DataFrame, k: int = 10, n: int = 10,
                         tie_break: list[Column] | None = None) -> DataFrame:
    """Report as described: the ``n`` most retweeted tweets of each of the top ``k`` authors.

    Candidates are ordered by retweet_count descending, then tweet id, then
    ``tie_break`` (for instance capture order); retweet_count is joined from the
    per-tweet counts, one row per id.
    """
    counts = retweets_per_tweet(tweets)
    rows = tweets_by_top_users(tweets, k).join(counts, "tweet_id")
    order = [F.col("retweet_count").desc(), F.col("tweet_id").asc(), *(tie_break or [])]
    report = _limit_per_author(rows, n, order)
    return report.select(*EXTENDED_COLUMNS, "user_rank", "pos", "retweet_count",
                         *[c for c in tweets.columns if c not in EXTENDED_COLUMNS])


def language_report(tweets: DataFrame, lang: str = "es", k: int = 10, n: int = 10) -> DataFrame:
    """The coded report computed on the tweets of one language only."""
    return report_first_retweeted(filter_language(tweets, lang), k, n)


_TOP10 = """
, counts AS (SELECT retweeted_user_id AS user_id, count(*) AS retweet_count
             FROM retweets WHERE retweeted_user_id IS NOT NULL GROUP BY 1)
, top AS (SELECT user_id, row_number() OVER (ORDER BY retweet_count DESC, user_id) AS user_rank
          FROM counts QUALIFY user_rank <= 10)
"""
TWEETS_BY_TOP_USERS_SQL = FLAT_TWEETS_CTE + _TOP10 + """
SELECT t.*, top.user_rank FROM tweets t JOIN top ON top.user_id = t.user_id"""
RETWEETED_TWEETS_SQL = FLAT_TWEETS_CTE + """
SELECT * FROM tweets WHERE tweet_id IN (SELECT retweeted_tweet_id FROM retweets)"""
FIRST_N_PER_USER_SQL = FLAT_TWEETS_CTE + """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tweet_id) AS pos FROM tweets)
WHERE pos <= 10"""
REPORT_FIRST_RETWEETED_SQL = FLAT_TWEETS_CTE + _TOP10 + """
SELECT * FROM (
  SELECT t.*, top.user_rank,
         row_number() OVER (PARTITION BY top.user_rank ORDER BY t.tweet_id) AS pos
  FROM tweets t JOIN top ON top.user_id = t.user_id
  WHERE t.tweet_id IN (SELECT retweeted_tweet_id FROM retweets)) WHERE pos <= 10"""
REPORT_TOP_RETWEETED_SQL = FLAT_TWEETS_CTE + _TOP10 + """
, per_tweet AS (SELECT retweeted_tweet_id AS tweet_id, count(*) AS retweet_count FROM retweets GROUP BY 1)
SELECT * FROM (
  SELECT t.*, top.user_rank,
         row_number() OVER (PARTITION BY top.user_rank
                            ORDER BY p.retweet_count DESC, t.tweet_id) AS pos,
         p.retweet_count
  FROM tweets t JOIN top ON top.user_id = t.user_id JOIN per_tweet p ON p.tweet_id = t.tweet_id)
WHERE pos <= 10"""
LANGUAGE_REPORT_SQL = FLAT_TWEETS_CTE + """
, kept AS (SELECT * FROM tweets WHERE lang = 'es')
, counts AS (SELECT retweeted_user_id AS user_id, count(*) AS retweet_count
             FROM kept WHERE is_retweet AND retweeted_user_id IS NOT NULL GROUP BY 1)
, top AS (SELECT user_id, row_number() OVER (ORDER BY retweet_count DESC, user_id) AS user_rank
          FROM counts QUALIFY user_rank <= 10)
SELECT * FROM (
  SELECT t.*, top.user_rank,
         row_number() OVER (PARTITION BY top.user_rank ORDER BY t.tweet_id) AS pos
  FROM kept t JOIN top ON top.user_id = t.user_id
  WHERE t.tweet_id IN (SELECT retweeted_tweet_id FROM kept WHERE is_retweet)) WHERE pos <= 10"""
