"""How tightly users are knit: depth in the retweet graph and closure of each user's circle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.graph import _Iterate, retweet_pairs
from chirpflow.sinks.cards import stage_table


def neighbours(tweets: DataFrame) -> DataFrame:
    """(u, v) in both directions for known users of whom one retweeted the other, however often."""
    pairs = retweet_pairs(tweets).where("b != 0")
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(pairs.select("b", "a")).distinct()


def core_numbers(links: DataFrame) -> DataFrame:
    """(u, core): the largest c such that u is in a set whose members have c neighbours inside it.

    A user's core is the largest c for which c neighbours have a core of c or more. Starting from
    the number of neighbours, that rule only lowers values, and they are final once none moves. A
    hub's neighbours are counted by value before they meet, so no task sees them one by one.
    """
    state = _Iterate(links.sparkSession, "cores")
    total = F.sum("core").alias("total")
    cores, before = state.advance(links.groupBy("u").agg(F.count(F.lit(1)).alias("core")), total)
    downwards = Window.partitionBy("u").orderBy(F.desc("near"))
    while True:
        counted = (links.join(cores.select(F.col("u").alias("v"), F.col("core").alias("near")), "v")
                   .groupBy("u", "near").agg(F.count(F.lit(1)).alias("n")))
        cores, after = state.advance(
            counted.select("u", F.least("near", F.sum("n").over(downwards)).alias("core"))
            .groupBy("u").agg(F.max("core").alias("core")), total)
        if after == before:
            return cores
        before = after


def triangles(links: DataFrame) -> DataFrame:
    """(u, triangles): pairs of u's neighbours who are neighbours themselves; users without any are left out.

    Links point to the user with more neighbours, so nobody, not even a hub, has more than
    the square root of twice all links going out, and every triangle is found once.
    """
    degrees = links.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    weighed = (links.join(degrees, "u").withColumnRenamed("degree", "own")
               .join(degrees.select(F.col("u").alias("v"), "degree"), "v"))
    up = stage_table(weighed.where("own < degree or own = degree and u < v").select("u", "v"), "upward-links")
    corners = (up.join(up.select("u", F.col("v").alias("w")), "u").where("v < w")
               .join(links.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"]))
    return (corners.select(F.explode(F.array("u", "v", "w")).alias("u"))
            .groupBy("u").agg(F.count(F.lit(1)).alias("triangles")))


def retweet_circles(tweets: DataFrame) -> DataFrame:
    """Per user with a neighbour: neighbours, core, triangles and closure.

    ``closure`` is the share of the user's pairs of neighbours who are neighbours themselves, 0 with a
    single one: near 1 in a tight circle, near 0 for the audience of a star.
    """
    links = stage_table(neighbours(tweets), "neighbours")
    counts = links.groupBy("u").agg(F.count(F.lit(1)).alias("neighbours"))
    n, found = F.col("neighbours"), F.coalesce("triangles", F.lit(0))
    return (counts.join(core_numbers(links), "u").join(triangles(links), "u", "left")
            .select(F.col("u").alias("user_id"), "neighbours", "core", found.alias("triangles"),
                    F.when(n > 1, found / (n * (n - 1) / 2)).otherwise(0.0).alias("closure")))
