"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its Greenwald-Khanna
summary; heavy hitters use its frequent-items sketch. All merge partial states across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.retweets import retweets_per_tweet
from chirpflow.operators.tweets import filter_retweets

# Relative standard deviation of the HyperLogLog++ estimates; 1% keeps nearly every
# estimate within 5% of the truth.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summary: relative rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000

RETWEET_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_retweeters(tweets: DataFrame) -> DataFrame:
    """Per known retweeted author: estimated distinct retweeting users (0 is a value)."""
    return (filter_retweets(tweets).where(F.col("retweeted_user_id").isNotNull())
            .groupBy(F.col("retweeted_user_id").alias("user_id"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double")
                 .alias("est_retweeters")))


def approx_authors_per_language(tweets: DataFrame) -> DataFrame:
    """Per exact language: estimated distinct authors (0 is a value)."""
    return (tweets.groupBy("lang")
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double")
                 .alias("est_authors")))


def approx_retweet_quantiles(tweets: DataFrame,
                             quantiles: list[float] | None = None) -> DataFrame:
    """Approximate quantiles of retweets per retweeted tweet, one row per q."""
    qs = quantiles or RETWEET_QUANTILES
    values = (retweets_per_tweet(tweets)
              .agg(F.percentile_approx("retweet_count", qs, QUANTILE_ACCURACY).alias("v")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("v").cast("array<double>").alias("value"))
    return values.select(F.inline(pairs)).select("q", "value")


def approx_top_users(tweets: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """Heavily retweeted authors with estimated counts, in one bounded-memory pass.

    Spark's frequent-items sketch errs by at most 3.5 / (counters) of N, the retweets of
    known authors, so every estimate is within ``epsilon * N`` of the true count and every
    author above N/k is found.
    """
    counters = max(k, math.ceil(3.5 / epsilon))
    keys = filter_retweets(tweets).where(F.col("retweeted_user_id").isNotNull())
    top = keys.agg(F.expr(f"approx_top_k(retweeted_user_id, {int(k)}, {counters})").alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("user_id"), F.col("count").cast("double").alias("est_count")))
