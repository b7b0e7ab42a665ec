"""Streaming queries over the capture of a data folder, run until caught up.

The capture table of the folder is the landed input; each query processes what is
available, stops, and returns its output table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chirpflow.schema import EXTENDED_COLUMNS
from chirpflow.session import fresh_dir
from chirpflow.sinks.cards import read_cards
from chirpflow.sinks.fs import is_folder

CAPTURE_FILE = "tweet_lines.parquet"


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fresh_dir(spark, label)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")
