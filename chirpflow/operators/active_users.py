"""Distinct active users over any span of hours, from small summaries per language and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.sinks.fs import glob_paths

HOUR_MS = 3_600_000
SKETCH_SIZE = 14  # 2^14 registers: a standard error of 0.8%, at most 16 KB per hour
SUMMARIES_DDL = "lang STRING, hour TIMESTAMP, users BINARY"


class ActiveUsers:
    """Mergeable user summaries, kept as numbered versions under one folder.

    Tweets can be added in any batches and more than once: a user already summarised changes
    nothing. An addition counts once its version is complete, so a stopped one leaves the
    summaries as they were. Spans are answered from the summaries alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, done: str) -> list[int]:
        found = glob_paths(self.spark, f"{self.root}/version=*{done}")
        return sorted(int(p.split("/version=")[-1].split("/")[0]) for p in found)

    def summaries(self) -> DataFrame:
        """One row per exact language and UTC hour with tweets: (lang, hour, users)."""
        done = self._versions("/_SUCCESS")
        if not done:
            return self.spark.createDataFrame([], SUMMARIES_DDL)
        return self.spark.read.schema(SUMMARIES_DDL).parquet(f"{self.root}/version={done[-1]:06d}")

    def add(self, tweets: DataFrame) -> None:
        """Add the known authors of a batch of tweets (retweets included)."""
        ms = F.col("timestamp_ms")
        new = (tweets.where("user_id != 0")
               .groupBy("lang", F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS))).alias("hour"))
               .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users")))
        number = max(self._versions(""), default=0) + 1
        (self.summaries().union(new).groupBy("lang", "hour").agg(F.hll_union_agg("users").alias("users"))
         .write.parquet(f"{self.root}/version={number:06d}"))

    def spans(self) -> DataFrame:
        """(lang, from_hour, to_hour, est_users) for every pair of hours in which lang has tweets.

        The summaries from one hour on are merged one after the other, so each span costs one merge.
        """
        hours = self.summaries()
        onwards = (Window.partitionBy("lang", "from_hour").orderBy("hour")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return (hours.join(hours.select("lang", F.col("hour").alias("from_hour")), "lang").where("from_hour <= hour")
                .select("lang", "from_hour", F.col("hour").alias("to_hour"),
                        F.hll_sketch_estimate(F.hll_union_agg("users").over(onwards)).cast("double").alias("est_users")))
