"""Graph analyses of who retweets whom: PageRank and connected components.

Both are iterative DataFrame jobs. Each iteration is a join of the edge list with the
current node values and a combinable aggregation by node, so a hub (the viral author)
is reduced map-side. The driver only reads one convergence figure per iteration. Node
values are written to the shared folder after every iteration: this keeps the plan
of each iteration the same size (a self-join would otherwise double it every step) and
lets a lost executor be replaced without recomputing earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chirpflow.operators.tweets import filter_retweets
from chirpflow.session import fresh_dir, shared_dir
from chirpflow.sinks.cards import stage_table
from chirpflow.sinks.fs import remove_tree

def graph_nodes(tweets: DataFrame) -> DataFrame:
    """(user_id): every known author (not 0) and every known retweeted author."""
    authors = tweets.where(F.col("user_id") != 0).select("user_id")
    targets = (filter_retweets(tweets).where(F.col("retweeted_user_id").isNotNull())
               .select(F.col("retweeted_user_id").alias("user_id")))
    return authors.union(targets).distinct()


def weighted_edges(tweets: DataFrame) -> DataFrame:
    """(src, dst, w): retweets from a known author to another known author."""
    return (filter_retweets(tweets)
            .where((F.col("user_id") != 0) & F.col("retweeted_user_id").isNotNull()
                   & (F.col("user_id") != F.col("retweeted_user_id")))
            .groupBy(F.col("user_id").alias("src"), F.col("retweeted_user_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


class _Iterate:
    """Writes each iterate as Parquet to the shared folder and reads it back.

    One job per iteration: convergence figures are observed on the write itself. The
    previous iterate's folder, made by this run, is removed once superseded.
    """

    def __init__(self, spark, label: str):
        self.spark = spark
        self.label = label
        self.step = 0
        self.previous: str | None = None

    def advance(self, df: DataFrame, *figures) -> tuple[DataFrame, dict]:
        self.step += 1
        observation = Observation(f"{self.label}-{self.step}")
        if figures:
            df = df.observe(observation, *figures)
        path = fresh_dir(self.spark, f"{self.label}-{self.step}")
        df.write.parquet(path)
        if self.previous is not None:
            remove_tree(self.spark, self.previous)
        self.previous = path
        return self.spark.read.parquet(path), (observation.get if figures else {})


def retweet_pagerank(tweets: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of users over retweet weights; scores sum to 1.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N), with D the score held by
    nodes without out-edges. Iterates until the L1 change is below ``tol``, or no longer
    falls because doubles hold no smaller one. An empty graph gives an empty table.
    """
    spark = tweets.sparkSession
    shared_dir(spark)
    nodes = stage_table(graph_nodes(tweets), "pagerank-nodes")
    n = nodes.count()
    if not n:
        return nodes.select("user_id", F.lit(0.0).alias("score"))
    edges = weighted_edges(tweets)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = stage_table(edges.join(out_weight, "src")
                              .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")),
                              "pagerank-edges")
    has_out = out_weight.select(F.col("src").alias("user_id"), F.lit(True).alias("has_out"))
    state = _Iterate(spark, "pagerank")
    dangling_score = F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0))
    ranks, figures = state.advance(
        nodes.join(has_out, "user_id", "left")
        .select("user_id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                F.lit(1.0 / n).alias("score")),
        dangling_score.alias("dangling"))
    dangling = figures.get("dangling") or 0.0
    change, least, stalled = 1.0, 1.0, 0
    while change >= tol and stalled < 5:
        # Contributions along edges and each node's own row meet in one aggregation.
        inflow = (transitions.join(ranks.select(F.col("user_id").alias("src"), "score"), "src")
                  .select(F.col("dst").alias("user_id"), (F.col("score") * F.col("p")).alias("inflow"),
                          F.lit(None).cast("boolean").alias("has_out"),
                          F.lit(None).cast("double").alias("previous")))
        own = ranks.select("user_id", F.lit(0.0).alias("inflow"), "has_out",
                           F.col("score").alias("previous"))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (inflow.unionByName(own).groupBy("user_id")
                   .agg(F.sum("inflow").alias("inflow"), F.max("has_out").alias("has_out"),
                        F.max("previous").alias("previous"))
                   .select("user_id", "has_out",
                           (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("score"),
                           "previous"))
        updated, figures = state.advance(
            updated, F.sum(F.abs(F.col("score") - F.col("previous"))).alias("change"),
            dangling_score.alias("dangling"))
        ranks = updated.drop("previous")
        dangling = figures.get("dangling") or 0.0
        change = figures.get("change") or 0.0
        stalled = stalled + 1 if change >= least else 0
        least = min(least, change)
    return ranks.select("user_id", "score")


def retweet_pairs(tweets: DataFrame) -> DataFrame:
    """(a, b) for every retweet between two different known users."""
    return (filter_retweets(tweets)
            .where((F.col("user_id") != 0) & F.col("retweeted_user_id").isNotNull()
                   & (F.col("user_id") != F.col("retweeted_user_id")))
            .select(F.col("user_id").alias("a"), F.col("retweeted_user_id").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge list; the component is its smallest node.

    Takes the first two columns as the ends of undirected edges. Alternates two steps until
    the edges stop changing: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Rounds grow with the logarithm of the graph, so
    long chains need few, and a hub is reduced map-side before its edges are shuffled.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    state = _Iterate(edges.sparkSession, "components")
    figures = (F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("mark"))
    # u is always the larger end.
    current, before = state.advance(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        *figures)
    while before.get("n"):
        both = current.union(current.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        passed = (both.join(low, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.least("low", "u").alias("v")))
        current, _ = state.advance(passed.distinct(), *figures)
        low = current.groupBy("u").agg(F.min("v").alias("low"))
        passed = current.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        current, after = state.advance(
            passed.union(low.select("u", F.col("low").alias("v"))).distinct(), *figures)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def retweet_components(tweets: DataFrame) -> DataFrame:
    """Connected components of the undirected retweet graph, with their sizes.

    The component of a user is the smallest user id in it.
    """
    found = connected_components(retweet_pairs(tweets))
    labels = stage_table(
        graph_nodes(tweets).join(found.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("component_id")), "components")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("user_id", "component_id", "component_size")
