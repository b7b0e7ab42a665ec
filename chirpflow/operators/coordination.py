"""Accounts that act in step: the same retweets at the same time, again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.graph import connected_components
from chirpflow.operators.tweets import filter_retweets
from chirpflow.sinks.cards import stage_table


def partners(retweets: DataFrame, span_ms: int, min_shared: int) -> DataFrame:
    """(a, b, tweet): the tweets on which partners a < b met; at least ``min_shared`` per pair.

    ``retweets`` holds distinct (user, tweet, at). Of the tweets on which two partners meet, the
    least retweeted one is not among the ``min_shared`` - 1 most retweeted ones of either. So pairs are
    looked for without those, which keeps everybody's viral tweet, where nearly all would
    meet by chance, out of the search; its meetings are counted only for the pairs found.
    """
    fame = retweets.select("user", "tweet").distinct().groupBy("tweet").agg(F.count(F.lit(1)).alias("fame"))
    by_fame = Window.partitionBy("user").orderBy(F.desc("fame"), "tweet")
    telling = stage_table(retweets.join(fame, "tweet").withColumn("place", F.dense_rank().over(by_fame))
                          .where(F.col("place") >= min_shared)
                          .select("user", "tweet", "at", F.floor(F.col("at") / span_ms).alias("slot")), "telling-retweets")
    near = F.abs(F.col("at") - F.col("other_at")) <= span_ms
    others = telling.select(F.col("user").alias("b"), "tweet", F.col("at").alias("other_at"),
                            F.explode(F.array(*(F.col("slot") + i for i in (-1, 0, 1)))).alias("slot"))
    pairs = stage_table(telling.withColumnRenamed("user", "a").join(others, ["tweet", "slot"])
                        .where((F.col("a") < F.col("b")) & near).select("a", "b").distinct(), "possible-partners")
    met = (pairs.join(retweets.withColumnRenamed("user", "a"), "a")
           .join(retweets.select(F.col("user").alias("b"), "tweet", F.col("at").alias("other_at")), ["b", "tweet"])
           .where(near).select("a", "b", "tweet").distinct())
    often = Window.partitionBy("a", "b")
    return (met.withColumn("shared", F.count(F.lit(1)).over(often)).where(F.col("shared") >= min_shared)
            .select("a", "b", "tweet"))


def coordinated_accounts(tweets: DataFrame, span_ms: int = 60_000, min_shared: int = 2) -> DataFrame:
    """Groups of users connected through partners: (user_id, group_id, group_size, partners, shared_tweets).

    Two users are partners if they retweeted at least ``min_shared`` same tweets at most ``span_ms``
    apart. ``group_id`` is the smallest user id of the group, and ``shared_tweets`` counts the
    different tweets on which the user met any partner.
    """
    retweets = stage_table(filter_retweets(tweets).where("user_id != 0")
                           .select(F.col("user_id").alias("user"), F.col("retweeted_tweet_id").alias("tweet"),
                                   F.col("timestamp_ms").alias("at")).distinct(), "retweet-times")
    met = stage_table(partners(retweets, span_ms, min_shared), "partners")
    sides = met.select(F.col("a").alias("user_id"), F.col("b").alias("partner"), "tweet").union(
        met.select("b", "a", "tweet"))
    users = sides.groupBy("user_id").agg(F.count_distinct("partner").alias("partners"),
                                         F.count_distinct("tweet").alias("shared_tweets"))
    groups = connected_components(met.select("a", "b").distinct()).select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (users.join(groups, "user_id").join(sizes, "group_id")
            .select("user_id", "group_id", "group_size", "partners", "shared_tweets"))
