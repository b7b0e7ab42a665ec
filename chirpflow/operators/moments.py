"""Moments of an event: when hashtags burst, how strongly, and which tweet carried them."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.sinks.cards import stage_table
from chirpflow.streaming.hashtags import hashtags

SPAN_MS = 600_000
BURSTS = "array<struct<first: int, last: int, tweet_count: bigint, weight: double>>"


def bursts(places: Sequence[int], counts: Sequence[int], before: np.ndarray) -> list[dict]:
    """Burst runs of one tag: (first, last, tweet_count, weight), in spans.

    ``places`` are the spans in which the tag occurs and ``counts`` its tweets there; ``before[i]``
    is the number of all tweets before span i. A burst doubles the tag's usual share, and each one
    must save at least the logarithm of the number of spans. Equally cheap courses go to the one
    with fewer burst spans, so a run never starts or ends in a span without the tag.
    """
    total, spans = int(before[-1]), len(before) - 1
    share = sum(counts) / total
    if share >= 0.5:
        return []
    absent = math.log((1 - 2 * share) / (1 - share))
    start_cost = math.log(spans)

    def saved(first: int, last: int, tagged: int) -> float:
        return tagged * math.log(2) + (int(before[last + 1] - before[first]) - tagged) * absent

    def better(a, b):
        if b is None or a is not None and a[0] > b[0] + 1e-9:
            return a
        return a if a is not None and abs(a[0] - b[0]) <= 1e-9 and a[1] < b[1] else b

    # Best course so far by what it saves, its burst spans and its runs (a linked list).
    calm, burst = (0.0, 0, None), None
    previous = 0
    for place, count in zip(places, counts):
        started = (calm[0] - start_cost + saved(place, place, count), calm[1] + 1, (place, place, count, calm[2]))
        going, closed = None, calm
        if burst is not None:
            first, _, tagged, earlier = burst[2]
            going = (burst[0] + saved(previous + 1, place, count), burst[1] + place - previous,
                     (first, place, tagged + count, earlier))
            closed = better(calm, burst)
            # A burst that ends before this span may be followed by a new one after a calm span.
            if place > previous + 1 and closed is burst:
                started = (burst[0] - start_cost + saved(place, place, count), burst[1] + 1,
                           (place, place, count, burst[2]))
        calm, burst, previous = closed, better(started, going), place
    runs, last = [], better(calm, burst)[2]
    while last is not None:
        first, end, tagged, last = last
        runs.append({"first": first, "last": end, "tweet_count": tagged, "weight": saved(first, end, tagged)})
    return runs


def event_moments(tweets: DataFrame) -> DataFrame:
    """Bursts of every hashtag over ten-minute spans: one row per tag and run of burst spans.

    Columns: tag, burst_start, burst_end, tweet_count (tweets with the tag), weight (how much
    likelier the run is as a burst than as usual traffic, as a logarithm) and top_tweet_id, the tweet
    that most of them retweet (ties to the lower id), null if none does. Each tweet should come once.

    Tags are counted per span before they meet, so a tag is a list of at most as many entries as there are
    spans; the totals per span, one number for ten minutes, are sent to the tasks.
    """
    span = F.floor(F.col("timestamp_ms") / SPAN_MS)
    uses = stage_table(tweets.select(span.alias("span"), "retweeted_tweet_id", F.explode(hashtags(F.col("text"))).alias("tag"))
                       .groupBy("tag", "span", "retweeted_tweet_id").agg(F.count(F.lit(1)).alias("n")), "tag-uses")
    totals = sorted(tuple(r) for r in tweets.groupBy(span.alias("span")).count().collect())
    starts = np.array([s for s, _ in totals], np.int64)
    before = np.concatenate([[0], np.cumsum([n for _, n in totals], dtype=np.int64)])

    @F.pandas_udf(BURSTS)
    def found(spans: pd.Series) -> pd.Series:
        return pd.Series([bursts(np.searchsorted(starts, [x["span"] for x in tag]).tolist(), [x["n"] for x in tag], before)
                          for tag in spans], dtype=object)

    per_span = uses.groupBy("tag", "span").agg(F.sum("n").alias("n"))
    times = F.array(*map(F.lit, starts.tolist())).cast("array<bigint>")
    moments = stage_table(
        per_span.groupBy("tag").agg(F.array_sort(F.collect_list(F.struct("span", "n"))).alias("spans"))
        .select("tag", F.explode(found("spans")).alias("b"))
        .select("tag", F.get(times, "b.first").alias("first"), F.get(times, "b.last").alias("last"),
                "b.tweet_count", "b.weight"), "bursts")
    carried = (uses.where("retweeted_tweet_id is not null").join(moments.select("tag", "first", "last"), "tag")
               .where("span between first and last").groupBy("tag", "first", "retweeted_tweet_id")
               .agg(F.sum("n").alias("n")).groupBy("tag", "first")
               .agg(F.max_by("retweeted_tweet_id", F.struct("n", (-F.col("retweeted_tweet_id")).alias("lower")))
                    .alias("top_tweet_id")))
    return (moments.join(carried, ["tag", "first"], "left")
            .select("tag", F.timestamp_millis(F.col("first") * SPAN_MS).alias("burst_start"),
                    F.timestamp_millis((F.col("last") + 1) * SPAN_MS).alias("burst_end"),
                    "tweet_count", "weight", "top_tweet_id"))
