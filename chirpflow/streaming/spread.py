"""Alerts on tweets that start to spread, while the capture arrives.

Each batch stores its tweets and then looks for alerts among the stored retweets, reading only those near
its own in time. It publishes an alert, or an earlier time for one, as soon as it gives reason to. Both
tables are partitioned by batch, and a batch reads only earlier ones, so one that is replayed after a failure
replaces itself.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.ingest import ingest_tweets_extended, stop_at_offenders
from chirpflow.streaming.capture_stream import _overwrite_batch, _read_batches, run_available

ALERTS_DDL = "tweet_id BIGINT, alert_ms BIGINT, batch_id BIGINT"
TWEETS_DDL = ("tweet_id BIGINT, user_name STRING, text STRING, retweeted_tweet_id BIGINT, user_id BIGINT, "
              "timestamp_ms BIGINT, batch_id BIGINT, watched BOOLEAN")


def spread_time(users: list[int], times: list[int], n: int, span_ms: int) -> int | None:
    """The earliest time at which ``n`` different users retweeted within the span before; None if never."""
    events = sorted(zip(times, users))
    inside: dict[int, int] = {}
    begin = 0
    for at, user in events:
        inside[user] = inside.get(user, 0) + 1
        while events[begin][0] <= at - span_ms:
            leaving = events[begin][1]
            inside[leaving] -= 1
            if not inside[leaving]:
                del inside[leaving]
            begin += 1
        if len(inside) >= n:
            return at
    return None


def _new_alerts(retweets: DataFrame, alerts: DataFrame, n: int, span_ms: int) -> DataFrame:
    """(tweet_id, alert_ms) of tweets that by a ``new`` retweet spread at all, or earlier than ``alerts`` say."""
    known = alerts.groupBy("tweet_id").agg(F.min("alert_ms").alias("known_ms"))
    # Retweets after an alert can't make it earlier.
    earlier = retweets.join(known, "tweet_id", "left").where("known_ms is null or at < known_ms")
    # Few tweets have n retweets within the span at all; only theirs are searched for different users.
    tweet = Window.partitionBy("tweet_id")
    close = F.try_subtract("at", F.lag("at", n - 1).over(tweet.orderBy("at"))) < span_ms
    likely = (earlier.withColumn("close", close)
              .withColumn("likely", F.bool_or("close").over(tweet) & F.bool_or("new").over(tweet)).where("likely"))

    def search(own: pd.DataFrame) -> pd.DataFrame:
        found = spread_time(own["user_id"].tolist(), own["at"].tolist(), n, span_ms)
        return pd.DataFrame({"tweet_id": own["tweet_id"].iloc[:1], "alert_ms": found}).dropna()

    return (likely.select("tweet_id", "user_id", "at").groupBy("tweet_id")
            .applyInPandas(search, "tweet_id bigint, alert_ms bigint"))


def spread_alerts(stream: DataFrame, out: str, checkpoint: str, n: int = 5, span_ms: int = 600_000,
                  on_error: str = "drop") -> list[StreamingQuery]:
    """Follow a stream of lines and publish tweets retweeted by ``n`` known users within ``span_ms``.

    Late lines can move an alert to an earlier time, never to a later one, so the order in which
    lines arrive doesn't matter. With ``on_error="fail"`` an unusable line stops the job.
    """
    lines = stop_at_offenders(stream) if on_error == "fail" else stream
    # Retweets by known users lie apart from the other tweets, as they alone are read again for every batch.
    tweets = ingest_tweets_extended(lines, keep=["value"]).select(
        "tweet_id", "user_name", "text", "retweeted_tweet_id", "user_id", "timestamp_ms",
        F.expr("is_retweet and user_id != 0").alias("watched"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, tweets_path, alerts_path = batch.sparkSession, os.path.join(out, "arrivals"), os.path.join(out, "alerts")
        times, at = Observation(), F.when(F.col("watched"), F.col("timestamp_ms"))
        _overwrite_batch(batch.observe(times, F.min(at).alias("first"), F.max(at).alias("last")), tweets_path, batch_id,
                         "watched")
        first, last = (times.get.get(name) for name in ("first", "last"))
        if first is None:
            return
        # A time may be any 64-bit number.
        near = F.col("timestamp_ms").between(max(first - span_ms, -2**63), min(last + span_ms, 2**63 - 1))
        retweets = (_read_batches(spark, tweets_path, TWEETS_DDL)
                    .where(F.col("watched") & (F.col("batch_id") <= batch_id) & near)
                    .select(F.col("retweeted_tweet_id").alias("tweet_id"), "user_id", F.col("timestamp_ms").alias("at"),
                            (F.col("batch_id") == batch_id).alias("new")))
        alerts = _read_batches(spark, alerts_path, ALERTS_DDL).where(F.col("batch_id") < batch_id)
        _overwrite_batch(_new_alerts(retweets, alerts, n, span_ms), alerts_path, batch_id)

    return [run_available(tweets.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))]


def read_spread_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Current alerts with the tweet itself once it is known: (tweet_id, alert_at, user_name, text)."""
    alerts = (_read_batches(spark, os.path.join(out, "alerts"), ALERTS_DDL)
              .groupBy("tweet_id").agg(F.min("alert_ms").alias("alert_ms")))
    tweets = (_read_batches(spark, os.path.join(out, "arrivals"), TWEETS_DDL).join(alerts, "tweet_id", "left_semi")
              .groupBy("tweet_id").agg(F.first(F.struct("user_name", "text")).alias("own")))
    return alerts.join(tweets, "tweet_id", "left").select(
        "tweet_id", F.timestamp_millis("alert_ms").alias("alert_at"), "own.user_name", "own.text")
