"""Communities of users who mostly retweet each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.graph import _Iterate, retweet_pairs
from chirpflow.sinks.cards import stage_table


def weighted_pairs(tweets: DataFrame) -> DataFrame:
    """(a, b, w) with a < b: retweets between two known users, both directions together."""
    return (retweet_pairs(tweets).where("b != 0").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")))


def merged_communities(pairs: DataFrame) -> DataFrame:
    """(node, community) such that no merger of two communities raises modularity.

    Every node starts alone. In each round a coin splits the communities: one half stays, and each of
    the others joins the neighbour that raises modularity most, if that one stays. A merger of
    communities without a link never helps, so the rounds end when no link would. Only
    neighbours merge, which keeps every community connected.
    """
    spark = pairs.sparkSession
    total = pairs.agg(F.sum("w")).first()[0]
    ends = F.explode(F.array("a", "b")).alias("c")
    nodes, links, members = (_Iterate(spark, f"communities-{part}") for part in ("weights", "links", "members"))
    weights, _ = nodes.advance(pairs.select(ends, "w").groupBy("c").agg(F.sum("w").alias("d")))
    labels, _ = members.advance(weights.select(F.col("c").alias("node"), F.col("c").alias("community")))
    current, _ = links.advance(pairs)
    step = 0
    while total:
        step += 1
        both = current.union(current.select("b", "a", "w"))
        # A merger changes modularity by (2 m w - d_a d_b) / 2 m^2.
        gain = 2.0 * total * F.col("w") - F.col("d_a").cast("double") * F.col("d_b")
        choices = stage_table(
            both.join(weights.select(F.col("c").alias("a"), F.col("d").alias("d_a")), "a")
            .join(weights.select(F.col("c").alias("b"), F.col("d").alias("d_b")), "b")
            .withColumn("gain", gain).where("gain > 0").groupBy("a")
            .agg(F.max_by("b", F.struct("gain", "b")).alias("into")), "community-choices")
        if choices.isEmpty():
            break
        stays = lambda c: F.xxhash64(F.col(c), F.lit(step)) % 2 == 0
        moves = choices.where(~stays("a") & stays("into"))

        def moved(rows: DataFrame, column: str) -> DataFrame:
            return (rows.join(moves.select(F.col("a").alias(column), "into"), column, "left")
                    .withColumn(column, F.coalesce("into", column)).drop("into"))

        weights, _ = nodes.advance(moved(weights, "c").groupBy("c").agg(F.sum("d").alias("d")))
        labels, _ = members.advance(moved(labels, "community").select("node", "community"))
        current, _ = links.advance(
            moved(moved(current, "a"), "b").where("a != b")
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("w").alias("w")))
    return labels


def retweet_communities(tweets: DataFrame) -> DataFrame:
    """(user_id, community_id, community_size) for every user who retweeted another or was retweeted.

    The community's id is the smallest user id in it.
    """
    found = merged_communities(stage_table(weighted_pairs(tweets), "community-pairs"))
    names = found.groupBy("community").agg(F.min("node").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return found.join(names, "community").select(F.col("node").alias("user_id"), "community_id", "community_size")
