"""Removal of redelivered tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_tweets(tweets: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One row per tweet_id: the row with the smallest ``order_col`` (capture order).

    ``min`` over a struct led by the unique order column picks that row as one
    combinable aggregate, so a much-redelivered tweet is reduced in every map task.
    """
    others = [c for c in tweets.columns if c not in ("tweet_id", order_col)]
    first = F.min(F.struct(order_col, *others)).alias("first")
    return (tweets.groupBy("tweet_id").agg(first)
            .select(F.col(f"first.{order_col}").alias(order_col), "tweet_id",
                    *[F.col(f"first.{c}").alias(c) for c in others])
            .select(*tweets.columns))
