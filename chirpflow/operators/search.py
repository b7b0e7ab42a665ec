"""Search of the tweet archive by relevance to free text.

An index is built once and kept as tables; any list of queries is then answered from it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.operators.ranking import TOP_TWEETS_SQL
from chirpflow.session import staging_scope
from chirpflow.sinks.cards import stage_table

# Runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION = 1.2  # how soon further occurrences of a word add little
LENGTH_SHARE = 0.75  # how much longer tweets are held back
FEW_WORDS = 1000  # query words up to which the scan is told what to skip


def words_of(text: Column) -> Column:
    """All words of a text in lower case, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


class SearchIndex:
    """Index of tweets under one folder: ``postings``, ``words`` and ``totals``.

    Postings are sorted by word, so Parquet statistics let a search skip almost all of them. A
    very common word spreads over files by tweet id.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _table(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def build(self, tweets: DataFrame) -> SearchIndex:
        """Index the original tweets, copies once; fails if the folder holds an index."""
        with staging_scope(self.spark):
            texts = stage_table(tweets.where("not is_retweet").select("tweet_id", "text").dropDuplicates(["tweet_id"])
                                .select("tweet_id", words_of(F.col("text")).alias("words")), "indexed-words")
            texts.agg(F.count(F.lit(1)).alias("tweets"), F.avg(F.size("words")).alias("mean_length")).write.parquet(
                self._table("totals"))
            postings = (texts.select("tweet_id", F.size("words").alias("length"), F.explode("words").alias("word"))
                        .groupBy("word", "tweet_id", "length").agg(F.count(F.lit(1)).alias("occurrences")))
            (postings.repartitionByRange("word", "tweet_id").sortWithinPartitions("word", "tweet_id")
             .write.parquet(self._table("postings")))
            (self.spark.read.parquet(self._table("postings")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
             .repartitionByRange("word").sortWithinPartitions("word").write.parquet(self._table("words")))
        return self

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """The ``k`` best tweets for every query (``query_id``, ``text``): (query_id, pos, tweet_id, score).

        Scores are BM25: a word counts more the fewer tweets hold it. A query's repeated words count
        once, a tweet without any of its words is no hit, and equal scores go by tweet id.
        """
        asked = stage_table(queries.select("query_id", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word")),
                            "query-words")
        postings, words = (self.spark.read.parquet(self._table(t)) for t in ("postings", "words"))
        few = [r.word for r in asked.select("word").distinct().limit(FEW_WORDS + 1).collect()]
        if len(few) <= FEW_WORDS:
            postings, words = postings.where(F.col("word").isin(few)), words.where(F.col("word").isin(few))
        totals = self.spark.read.parquet(self._table("totals")).first()
        n, f = F.col("holders"), F.col("occurrences")
        rarity = F.log(1 + (F.lit(totals.tweets) - n + 0.5) / (n + 0.5))
        damped = f + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(totals.mean_length))
        best = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), "tweet_id")
        return (postings.join(asked.join(words, "word"), "word")
                .select("query_id", "tweet_id", (rarity * (SATURATION + 1) * f / damped).alias("part"))
                .groupBy("query_id", "tweet_id").agg(F.sum("part").alias("score"))
                .withColumn("pos", F.row_number().over(best).cast("bigint")).where(F.col("pos") <= k)
                .select("query_id", "pos", "tweet_id", "score"))


# The ten most retweeted tweets with a text serve as queries.
SEARCH_TOP_TWEETS_SQL = TOP_TWEETS_SQL.replace("SELECT h.tweet_rank", ", top AS (SELECT h.tweet_rank", 1) + """)
, docs AS (SELECT tweet_id, any_value(text) AS text FROM tweets WHERE NOT is_retweet GROUP BY 1)
, split AS (SELECT tweet_id, list_transform(regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}]+'), lambda w: lower(w)) AS words
            FROM docs)
, postings AS (SELECT tweet_id, len(words) AS l, word, count(*) AS f
               FROM (SELECT tweet_id, words, unnest(words) AS word FROM split) GROUP BY ALL)
, holders AS (SELECT word, count(*) AS n FROM postings GROUP BY 1)
, totals AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM split)
, asked AS (SELECT DISTINCT tweet_id AS query_id, unnest(list_transform(
              regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}]+'), lambda w: lower(w))) AS word FROM top WHERE text IS NOT NULL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, tweet_id) AS pos, tweet_id, score
FROM (SELECT query_id, tweet_id,
             sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))) AS score
      FROM asked JOIN postings USING (word) JOIN holders USING (word), totals GROUP BY 1, 2)
QUALIFY pos <= 10"""
