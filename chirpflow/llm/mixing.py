"""Mixing of sources to target weights by a tempered share.

A source's weight is its share of all tokens raised to an exponent and normalised. Below 1 the
exponent lifts small sources. It is found by bisection, so that the mixture reaches a target
entropy unless that would repeat some source more often than allowed. The weights are then
realised as whole passes over a source plus part of one more, which takes the blocks
of a seeded permutation until the source's token budget is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chirpflow.llm.common import staged

BLOCK_TOKENS = 1_000_000
LEVELS = 4  # bisection steps answered by one job
ROUNDS = 6


def token_count(text: Column) -> Column:
    """Words of a text, at least 1, so that every document has a cost."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))).cast("long")


def tempering_exponent(shares: DataFrame, entropy: float, most_repeats: float) -> float:
    """Largest exponent from 0 to 1 whose weights reach ``entropy`` (a part of the most
    possible), or the smallest that repeats no source more than ``most_repeats`` times,
    whichever is larger.

    Each job evaluates the midpoints of several bisection steps over all sources at once.
    """
    n, rarest, largest = shares.agg(F.count(F.lit(1)), F.min("share"), F.max("share")).first()
    if n < 2 or rarest == largest:
        return 1.0
    least = max(0.0, 1 - math.log(most_repeats) / math.log(largest / rarest))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / 2 ** LEVELS for i in range(1, 2 ** LEVELS)]
        sums = [f(F.pow("share", F.lit(a)) * x) for a in points
                for f, x in ((F.sum, F.lit(1.0)), (F.sum, F.log("share")))]
        found = shares.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        reached = [a for i, a in enumerate(points)
                   if math.log(found[2 * i]) - a * found[2 * i + 1] / found[2 * i]
                   >= entropy * math.log(n)]
        low, high = max(reached, default=low), min((a for a in points if a not in reached), default=high)
    return max(low, least)


def mix_sources(docs: DataFrame, entropy: float = 0.95, most_repeats: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Repeat documents so that sources have tempered weights and none is dropped.

    The token budget is the smallest at which every source is read at least once. Returns
    one row per use of a document: ``row`` (a struct of all input columns, so no name can
    clash), ``weight`` of its source, ``pass`` (from 0) and ``place``, whose order within
    a pass is the permutation of blocks. Part of a pass ends with the document that
    reaches the source's budget. Documents without a source form one source of their own;
    null and empty texts cost one token. An empty table gives an empty result.

    Sources and blocks are counted before anything is shuffled; the running sum over
    documents covers only the one block per source in which the budget ends.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce("source", F.lit("")).alias("source"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark"),
                       token_count(F.col("text")).alias("tokens"))
    sizes = staged(rows.groupBy("source").agg(F.sum("tokens").alias("size")), "source-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    shares = sizes.withColumn("share", F.col("size") / total)
    exponent = tempering_exponent(shares, entropy, most_repeats)
    norm, largest = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    # With weights below the share for the largest source only, it sets the budget.
    plan = staged(shares.select(
        "source", "size", (F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)).alias("weight"),
        F.pow(F.lit(largest or 1.0) / F.col("share"), F.lit(1 - exponent)).alias("repeats"),
        F.ceil(F.col("size") / BLOCK_TOKENS).alias("blocks"))
        .withColumn("passes", F.floor(F.col("repeats") + 1e-9))
        .withColumn("extra", F.round((F.col("repeats") - F.col("passes")) * F.col("size")).cast("long")),
        "source-plan")
    placed = rows.join(plan, "source").withColumn("block", F.expr("pmod(mark, blocks)"))
    order = F.xxhash64(F.lit(seed), "source", "block", "passes")
    upto = Window.partitionBy("source").orderBy("shuffled", "block")
    blocks = staged(placed.groupBy("source", "block", "passes", "extra").agg(F.sum("tokens").alias("held"))
                    .withColumn("shuffled", order)
                    .withColumn("before", F.sum("held").over(upto) - F.col("held"))
                    .select("source", "block", F.greatest(F.lit(0), F.least("held", F.col("extra") - F.col(
                        "before"))).alias("take"), "held"), "mix-blocks")
    dealt = placed.join(blocks, ["source", "block"])
    cut = (F.col("take") > 0) & (F.col("take") < F.col("held"))
    columns = ["row", "weight", "source", "block", "passes", "mark"]
    whole = dealt.where(~cut).select(*columns, (F.col("take") > 0).alias("more"))
    running = F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("mark")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    ended = dealt.where(cut).select(*columns, (F.coalesce(running, F.lit(0)) < F.col("take")).alias("more"))
    used = whole.unionByName(ended).withColumn("pass", F.explode(F.sequence(
        F.lit(0), F.col("passes").cast("int") - 1 + F.col("more").cast("int"))))
    return used.select("row", "weight", "pass", F.xxhash64(
        F.lit(seed), "source", "block", F.col("pass").cast("long")).alias("place"))
