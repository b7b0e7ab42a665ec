"""Helpers shared by the corpus operators: staging and shuffle width."""

from __future__ import annotations

import contextlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

from chirpflow.session import fresh_dir


def staged(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder (or to ``path``) and read it back.

    Cuts the lineage: a lost executor costs at most the running step, and a table used
    twice is computed once.
    """
    spark = df.sparkSession
    path = path or fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Within the block, Spark deletes the shuffle files of a step as soon as its result is written.

    Otherwise they stay until the driver happens to collect its garbage, while every large step leaves
    files the size of the corpus.
    """
    before = spark.conf.get(FILE_CLEANUP)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(FILE_CLEANUP, before)


def shuffle_width(spark: SparkSession) -> int:
    """Number of partitions for explicit repartitioning: the session's own setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One table of a data folder, which holds them as ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def text_bytes(column: str):
    """UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
