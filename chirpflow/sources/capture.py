"""The raw capture: one row per landed line, nothing parsed.

Two forms are read: the landed capture table (``tweet_lines``: line_id, file_name,
line_no, received_at, value) and plain JSON-lines text files as a stream client writes
them. Both give the same columns, so ingestion does not care which one it gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.schema import CAPTURE_DDL
from chirpflow.sources.tables import read_table


def spread(lines: DataFrame) -> DataFrame:
    """Spread raw lines over the cluster's cores when the scan is too coarse.

    Parsing JSON is CPU-bound. A capture that scans into at least half as many splits
    as there are cores is left alone: dealing its lines out again would shuffle all of
    the raw text to gain at most a factor of two. A capture landed as one large file
    (one Parquet row group) would otherwise be parsed by a single task, so its lines
    are dealt round-robin to every core first.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def read_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed capture table of a data folder, scanned in capture order."""
    return read_table(spark, data_dir, "tweet_lines", CAPTURE_DDL)


def read_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed capture table of a data folder, spread for parsing."""
    return spread(read_capture_lines(spark, data_dir))


def read_capture_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """JSON-lines text files as capture rows, numbered in capture order.

    ``line_id`` runs 0, 1, 2, ... over the files in path order and the lines of each
    file in order; ``line_no`` is the 1-based line number within its file;
    ``received_at`` is unknown for plain text and left null. Lines are kept byte for
    byte, blank and broken ones included.

    Spark reads a file as one or more splits and may pack splits of several files into
    one task, so the scan order is not capture order. The lines are read once and staged
    with their split (file, start offset) and their position in the task; the line count
    per split (one row per split of the input) then gives each split its first line id.
    """
    from chirpflow.sinks.cards import stage_table
    raw = spark.read.text(paths if isinstance(paths, list) else [paths])
    lines = stage_table(raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value"), "capture-text")
    splits = lines.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"))
    # One row per input split (about one per 128 MB of text): ordered in one task.
    before = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first_row",
        F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_first_id"))
    file_start = F.min("_first_id").over(Window.partitionBy("file_name"))
    offsets = stage_table(offsets.withColumn("_file_first_id", file_start), "capture-splits")
    # The staged offsets have a known size, from which the planner picks the join.
    line_id = F.col("_first_id") + F.col("_row") - F.col("_first_row")
    return lines.join(offsets, ["file_name", "_block"]).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("_file_first_id") + 1).alias("line_no"),
        F.lit(None).cast("timestamp").alias("received_at"),
        "value",
    )


def read_capture_any(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """A capture given as a Parquet table path or as JSON-lines text files.

    Jobs that never use the capture order can read text files with ``numbered=False``: lines
    then only get distinct ids, and nothing is staged.
    """
    if not numbered and not path.rstrip("/").endswith(".parquet"):
        return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), "value")
    if path.rstrip("/").endswith(".parquet"):
        return spread(spark.read.schema(CAPTURE_DDL).parquet(path))
    return spread(read_capture_text(spark, path))


def scan_lines(capture: DataFrame) -> DataFrame:
    """One row per capture line, unchanged: line_id, file_name, line_no, value."""
    return capture.select("line_id", "file_name", "line_no", "value")
