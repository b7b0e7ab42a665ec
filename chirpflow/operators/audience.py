"""Authors compared by who retweets them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.tweets import filter_retweets
from chirpflow.sources.archive import FLAT_TWEETS_CTE


def similar_authors(tweets: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Per retweeted author, the ``k`` others whose audience overlaps most (Jaccard).

    An audience is the set of known users who retweeted the author. Only authors with at
    least ``min_shared`` such users can share that many, so the long tail of authors
    retweeted once leaves before users are joined with themselves. Each pair is counted once.
    """
    fans = (filter_retweets(tweets).where("user_id != 0 and retweeted_user_id is not null")
            .select(F.col("retweeted_user_id").alias("author"), F.col("user_id").alias("fan")).distinct())
    sizes = fans.groupBy("author").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_shared)
    sized = fans.join(sizes, "author")
    left = sized.select("fan", F.col("author").alias("a"), F.col("size").alias("size_a"))
    right = sized.select("fan", F.col("author").alias("b"), F.col("size").alias("size_b"))
    pairs = (left.join(right, "fan").where("a < b").groupBy("a", "b", "size_a", "size_b")
             .agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= min_shared)
             .withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))))
    sides = F.explode(F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("similar_user_id")),
                              F.struct(F.col("b").alias("user_id"), F.col("a").alias("similar_user_id"))))
    best = Window.partitionBy("user_id").orderBy(F.desc("similarity"), F.desc("shared"), "similar_user_id")
    return (pairs.select(sides.alias("side"), "shared", "similarity").select("side.*", "shared", "similarity")
            .withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k)
            .select("user_id", F.col("pos").cast("bigint").alias("pos"), "similar_user_id", "shared", "similarity"))


SIMILAR_AUTHORS_SQL = FLAT_TWEETS_CTE + """
, fans AS (SELECT DISTINCT retweeted_user_id AS author, user_id AS fan FROM retweets
           WHERE user_id <> 0 AND retweeted_user_id IS NOT NULL)
, sizes AS (SELECT author, count(*) AS size FROM fans GROUP BY author)
, pairs AS (SELECT l.author AS user_id, r.author AS similar_user_id, count(*) AS shared
            FROM fans l JOIN fans r ON l.fan = r.fan AND l.author <> r.author GROUP BY ALL HAVING count(*) >= 2)
SELECT p.user_id, row_number() OVER (PARTITION BY p.user_id ORDER BY p.shared / (x.size + y.size - p.shared) DESC,
                                     p.shared DESC, p.similar_user_id) AS pos,
       p.similar_user_id, p.shared, p.shared / (x.size + y.size - p.shared) AS similarity
FROM pairs p JOIN sizes x ON x.author = p.user_id JOIN sizes y ON y.author = p.similar_user_id
QUALIFY pos <= 10"""
