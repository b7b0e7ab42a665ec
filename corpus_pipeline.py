"""From raw documents to packed training sequences, one written table per stage.

``run(spark, data_dir)`` reads the ``documents`` table of a data folder and applies the
stages in order. Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.common import read_corpus, staged
from chirpflow.llm.exact_dedup import exact_duplicates
from chirpflow.llm.mixing import mix_sources
from chirpflow.llm.near_dedup import near_duplicates
from chirpflow.llm.packing import pack_along_curve
from chirpflow.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the machine trained on the folder's ``labels`` finds clean."""
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group with equal texts, the one with the largest id."""
    return exact_duplicates(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest id.

    Rows are told apart by a number of their own, as ids may repeat or be null; a null id comes last.
    """
    rows = staged(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, id_col="row_id").select(F.col("doc_id").alias("row_id"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id"))
    kept = staged(groups.join(rows.select("row_id", "doc_id"), "row_id").groupBy("component_id")
                  .agg(smallest.getField("row_id").alias("row_id")).select("row_id"), "near-kept")
    return rows.join(kept, "row_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources so that the sources have tempered weights."""
    return mix_sources(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of neighbouring documents; the vocabulary's folder is TOKENIZER_DIR."""
    return pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
