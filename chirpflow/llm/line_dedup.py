"""Removal of line runs that repeat within or across documents.

Every text is a sequence of line names. Distributed prefix doubling names the runs that start at each
line: the name of 2k lines joins the names of two runs of k. Starts with equal names are an
interval of the corpus's suffix array whose common prefix has at least that many lines. Starts whose name
is unique are dropped after each doubling, as no longer run from there can repeat, and the
doubling goes on until none is left. Overlapping intervals add up to the maximal repeated runs,
of which the first copy stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chirpflow.llm.common import staged


def _name(value: Column) -> Column:
    """A name of 128 bits, which no two different runs of any corpus share."""
    return F.unhex(F.md5(value))


def _repeated(starts: DataFrame) -> DataFrame:
    """Starts whose name occurs more than once; ``later`` unless it is the first with that name."""
    place = F.struct("doc_id", "mark", "line")
    names = (starts.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
             .where("n > 1").drop("n"))
    return staged(starts.join(names, "name").withColumn("later", ~place.eqNullSafe(F.col("first"))).drop("first"),
                  "line-runs")


def drop_repeated_lines(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Delete later copies of runs of lines that hold at least ``least_bytes`` bytes.

    Runs of 1, 2, 4, 8 and so on lines are compared, line ends counted, so a long paragraph goes by
    itself and short lines go only with enough repeated text around them.

    Copies are ordered by ``doc_id`` (nulls first), then by line. Returns per input row
    ``doc_id``, ``n_lines``, ``n_removed``, ``n_runs`` (maximal removed runs) and the
    remaining ``text``. Null texts count as empty, which is one empty line. Rows that repeat
    both id and text are one document and get the same result. Other columns are ignored.

    A name is counted map-side, and its starts meet one row in the join, so a line that
    much of the corpus shares needs no large group.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    lines = source.select("doc_id", "mark", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    runs = _repeated(lines.select("doc_id", "mark", "line", _name(F.col("value")).alias("name"),
                                  (F.octet_length("value") + 1).cast("long").alias("size")).distinct())
    levels, length = [], 1
    while not runs.isEmpty():
        levels.append(runs.where(F.col("later") & (F.col("size") >= least_bytes))
                      .select("doc_id", "mark", "line", (F.col("line") + length).alias("end")))
        # The run that many lines on, unless its name was unique.
        next_run = Window.partitionBy("doc_id", "mark").orderBy("line").rangeBetween(length, length)
        runs = _repeated(runs.withColumn("ahead", F.last(F.struct("name", "size")).over(next_run))
                         .where("ahead is not null")
                         .select("doc_id", "mark", "line", _name(F.concat("name", "ahead.name")).alias("name"),
                                 (F.col("size") + F.col("ahead.size")).alias("size")))
        length *= 2
    nothing = source.select("doc_id", "mark", F.lit(0).alias("line"), F.lit(0).alias("end")).limit(0)
    # Each start answers for the lines up to the next one, so every removed line is named once.
    in_order = Window.partitionBy("doc_id", "mark").orderBy("line")
    reached, following = F.max("end").over(in_order), F.lead("line").over(in_order)
    removed = (reduce(DataFrame.union, levels, nothing).groupBy("doc_id", "mark", "line").agg(F.max("end").alias("end"))
               .withColumn("last", F.least(reached, following) - 1)
               .select("doc_id", "mark", F.explode(F.sequence("line", "last")).alias("line"))
               .groupBy("doc_id", "mark").agg(F.collect_list("line").alias("removed")))
    joined = source.alias("d").join(removed.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
                                    & (F.col("d.mark") == F.col("r.mark")), "left").select(
        "d.doc_id", F.split("text", "\n").alias("lines"), F.coalesce("removed", F.array().cast("array<int>"))
        .alias("removed"))
    gone = F.col("removed")
    return joined.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_removed"),
        F.size(F.array_except(gone, F.transform(gone, lambda i: i + 1))).cast("long").alias("n_runs"),
        F.array_join(F.transform(F.array_sort(F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), gone)), lambda i: F.get("lines", i)), "\n").alias("text"))
