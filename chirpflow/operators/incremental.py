"""Incremental ingestion of a capture that arrives file by file.

Every run ingests the capture files not yet recorded as done. Rows go to a tweet table
partitioned by capture file, written with dynamic partition overwrite, and only then are
the files recorded. A run stopped at any point is repaired by the next one: a file whose
rows were written but not recorded is ingested again and overwrites its own partition,
so no row is lost or duplicated. Rejected lines are quarantined the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators.ingest import ingest_tweets_extended, rejected_lines
from chirpflow.schema import EXTENDED_COLUMNS, EXTENDED_DDL
from chirpflow.sinks.cards import stage_table
from chirpflow.sinks.fs import path_exists

LINES_PER_FILE = 1_000_000


class IncrementalIngest:
    """State and outputs of incremental ingestion under one root folder.

    ``<root>/tweets`` holds the tweet table, ``<root>/quarantine`` the rejected lines
    and ``<root>/files`` the capture files done, one row per file and run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tweets_path = os.path.join(self.root, "tweets")
        self.quarantine_path = os.path.join(self.root, "quarantine")
        self.files_path = os.path.join(self.root, "files")

    def done_files(self) -> DataFrame:
        if path_exists(self.spark, self.files_path):
            return self.spark.read.parquet(self.files_path).select("file_name").distinct()
        return self.spark.createDataFrame([], "file_name string")

    def run(self, capture: DataFrame) -> int:
        """Ingest the files of ``capture`` not done yet; return how many files were new."""
        # Fixed before anything is written, since the done list changes during the run.
        new_files = stage_table(capture.select("file_name").distinct()
                                .join(self.done_files(), "file_name", "left_anti"),
                                "new-capture-files")
        count = new_files.count()
        if count == 0:
            return 0
        # One row per new capture file; the planner broadcasts it when its size allows.
        batch = capture.join(new_files, "file_name", "left_semi")
        tweets = ingest_tweets_extended(batch, keep=["line_id", "file_name"])
        # A large capture file is written by several tasks, each with its own range of lines.
        part = F.floor(F.col("line_id") / LINES_PER_FILE)
        (tweets.repartition("file_name", part).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(self.tweets_path))
        (rejected_lines(batch).repartition("file_name", part).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(self.quarantine_path))
        (new_files.withColumn("ingested_at", F.current_timestamp())
         .write.mode("append").parquet(self.files_path))
        return count

    def table(self) -> DataFrame:
        """The tweet table: every accepted line of every done file, once."""
        schema = "line_id BIGINT, " + EXTENDED_DDL + ", file_name STRING"
        if not path_exists(self.spark, self.tweets_path):
            return self.spark.createDataFrame([], schema).select("line_id", *EXTENDED_COLUMNS)
        return (self.spark.read.schema(schema).parquet(self.tweets_path)
                .select("line_id", *EXTENDED_COLUMNS))
