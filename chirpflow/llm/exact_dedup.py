"""Exact duplicates by distributed radix partitioning on the bytes of the texts.

Documents are split by their length and first bytes, then by successive runs of bytes,
until a group holds one document or its texts have ended. Texts that end together in one
group have had every byte compared, so no digest is involved. Only documents that still
share a group travel to the next split, and each split consumes sixteen times as many
bytes as the one before, so even very long texts need few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.common import staged, text_bytes

FIRST_BYTES = 64
GROWTH = 16
MOST_BYTES = 1 << 20


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     carry: list[str] | None = None) -> DataFrame:
    """Group rows whose texts are byte for byte equal and mark the one that stays.

    Returns one row per input row: ``row`` (a struct of the ``carry`` columns, all input
    columns by default, so no input name can clash), ``keep_id`` (id of the row that stays),
    ``group_size`` and ``kept``. The largest id stays; a null id loses to any other, and
    of rows that repeat both id and text exactly one is kept. A null text equals an empty
    one. An empty table gives an empty result.

    Counting a group happens before its rows are shuffled, and rows meet their group's
    single summary row in a join, which adaptive execution splits when one text makes up
    much of the table.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)])
    texts = docs.select(carried.alias("row"), F.col(id_col).alias("id"),
                        text_bytes(text_col).alias("rest"))
    head = F.substring("rest", 1, FIRST_BYTES)
    shared = (texts.groupBy(F.octet_length("rest").alias("size"), head.alias("head"))
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    split = texts.join(shared, (F.octet_length("rest") == F.col("size"))
                       & (head == F.col("head")), "left")
    # Rows alone in their group are settled here; the others go on with the bytes not yet read.
    state = staged(split.select(
        "row", "id", F.monotonically_increasing_id().alias("uid"),
        F.col("size").cast("long").alias("part"), "head",
        F.when(F.col("size").isNotNull(),
               F.expr(f"substring(rest, {FIRST_BYTES + 1})")).alias("rest")), "radix-split")
    settled = [state.where("part is null").select(
        "row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))]
    active = state.where("part is not null")
    width = FIRST_BYTES
    while not active.isEmpty():
        width = min(width * GROWTH, MOST_BYTES)
        digit = F.substring("rest", 1, width)
        groups = (active.groupBy("part", "head", digit.alias("digit"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("uid").alias("group"),
                       F.max(F.struct("id", "uid")).alias("last"))
                  .where("n > 1"))
        joined = (active.alias("a")
                  .join(groups.alias("g"), (F.col("a.part") == F.col("g.part"))
                        & (F.col("a.head") == F.col("g.head"))
                        & (F.substring("a.rest", 1, width) == F.col("g.digit")), "left")
                  .select("row", "id", "uid", F.col("group").alias("part"),
                          F.lit(b"").alias("head"), "n", "last",
                          F.expr(f"substring(rest, {width + 1})").alias("rest")))
        state = staged(joined, "radix-split")
        ended = F.col("part").isNull() | (F.octet_length("rest") == 0)
        settled.append(state.where(ended).select(
            "row", F.when(F.col("part").isNull(), F.col("id")).otherwise(F.col("last.id"))
            .alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("uid") == F.col("last.uid"), F.lit(True)).alias("kept")))
        active = state.where(~ended).select("row", "id", "uid", "part", "head", "rest")
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result
