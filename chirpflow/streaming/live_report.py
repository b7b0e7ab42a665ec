"""The most-retweeted report, kept current while text files arrive and tweets are deleted.

Each batch adds its new tweets, its delete notices and the changes they make to the retweet counts:
plus one for a new retweet, minus one for a stored one that is deleted. Counts are sums of these
changes, so no batch counts earlier tweets again. All tables are partitioned by batch, and a
batch reads only earlier ones, so one that is replayed after a failure replaces itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.cards import extended_card
from chirpflow.operators.ingest import ingest_tweets_extended, stop_at_offenders
from chirpflow.operators.ranking import top_k, user_order
from chirpflow.operators.tweet_archive import delete_notices
from chirpflow.schema import EXTENDED_COLUMNS, EXTENDED_DDL
from chirpflow.streaming.capture_stream import _overwrite_batch, _read_batches, run_available

SCHEMAS = {
    "tweets": EXTENDED_DDL + ", batch_id BIGINT",
    "deleted": "tweet_id BIGINT, batch_id BIGINT",
    "changes": "user_id BIGINT, tweet_id BIGINT, change BIGINT, batch_id BIGINT",
    "report": "user_rank BIGINT, pos BIGINT, user_id BIGINT, tweet_id BIGINT, retweet_count BIGINT, card STRING, "
              "batch_id BIGINT",
}


def _table(spark: SparkSession, out: str, name: str) -> DataFrame:
    return _read_batches(spark, os.path.join(out, name), SCHEMAS[name])


def _changes(tweets: DataFrame, sign: int) -> DataFrame:
    return tweets.where("is_retweet").select(F.col("retweeted_user_id").alias("user_id"),
                                             F.col("retweeted_tweet_id").alias("tweet_id"), F.lit(sign).alias("change"))


def current_report(spark: SparkSession, out: str, batch_id: int, k: int, n: int) -> DataFrame:
    """The report over all batches up to ``batch_id``; only rows of the top authors are read whole."""
    changes, tweets, deleted = (_table(spark, out, t).where(F.col("batch_id") <= batch_id)
                                for t in ("changes", "tweets", "deleted"))
    total = F.sum("change").alias("retweet_count")
    authors = top_k(changes.where("user_id is not null").groupBy("user_id").agg(total).where("retweet_count > 0"),
                    user_order(), k, "user_rank").select("user_id", "user_rank")
    # Deleted tweets leave the counts; taken out of the tweets, all of those would be shuffled with their texts.
    counts = (changes.groupBy("tweet_id").agg(total).where("retweet_count > 0")
              .join(deleted.select("tweet_id"), "tweet_id", "left_anti"))
    rows = tweets.join(F.broadcast(authors), "user_id").join(counts, "tweet_id")
    order = Window.partitionBy("user_rank").orderBy(F.desc("retweet_count"), "tweet_id")
    return (rows.withColumn("pos", F.row_number().over(order).cast("bigint")).where(F.col("pos") <= n)
            .select("user_rank", "pos", "user_id", "tweet_id", "retweet_count", extended_card().alias("card")))


def live_most_retweeted(stream: DataFrame, out: str, checkpoint: str, k: int = 10, n: int = 10,
                        on_error: str = "drop") -> StreamingQuery:
    """Keep the ``n`` most retweeted tweets of the ``k`` most retweeted authors current.

    Every tweet counts once however often it is delivered. A deleted tweet leaves the report and, if it is a
    retweet, the counts, whether its notice comes before or after it. With ``on_error="fail"`` an
    unusable line stops the job.
    """
    lines = stop_at_offenders(stream) if on_error == "fail" else stream

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(name: str) -> DataFrame:
            return _table(spark, out, name).where(F.col("batch_id") < batch_id)

        def written(name: str, rows: DataFrame) -> DataFrame:
            _overwrite_batch(rows, os.path.join(out, name), batch_id)
            return _table(spark, out, name).where(F.col("batch_id") == batch_id)

        batch.persist()
        arrived = ingest_tweets_extended(batch, keep=["value"]).select(*EXTENDED_COLUMNS).dropDuplicates(["tweet_id"])
        # Sorted by id, so that later batches skip most files when they look for theirs.
        new = written("tweets", arrived.join(earlier("tweets").select("tweet_id"), "tweet_id", "left_anti")
                      .sortWithinPartitions("tweet_id"))
        notices = delete_notices(batch).select(F.col("status_id").alias("tweet_id")).distinct()
        deleted = written("deleted", notices.join(earlier("deleted").select("tweet_id"), "tweet_id", "left_anti"))
        batch.unpersist()
        gone = earlier("deleted").union(deleted).select("tweet_id")
        changes = _changes(new.join(gone, "tweet_id", "left_anti"), 1).union(
            _changes(earlier("tweets").join(deleted.select("tweet_id"), "tweet_id", "left_semi"), -1))
        written("changes", changes.groupBy("user_id", "tweet_id").agg(F.sum("change").alias("change")))
        # A row without a place marks the batch, so that an empty report replaces an earlier one too.
        report = current_report(spark, out, batch_id, k, n)
        mark = spark.range(1, numPartitions=1).select(F.lit(None).cast("bigint").alias("pos"))
        written("report", report.unionByName(mark, allowMissingColumns=True))

    return run_available(lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def read_live_report(spark: SparkSession, out: str) -> DataFrame:
    """The report as published after the latest batch."""
    report = _table(spark, out, "report")
    latest = report.agg(F.max("batch_id")).first()[0]
    return report.where((F.col("batch_id") == F.lit(latest)) & F.col("pos").isNotNull()).drop("batch_id")
