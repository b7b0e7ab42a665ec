"""Locations and readers of the stored tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every reader applies an explicit schema, so nothing is inferred at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chirpflow.schema import DELETIONS_DDL, PAST_SNAPSHOTS_DDL, SNAPSHOTS_DDL


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    """Read one stored table with an explicit schema."""
    return spark.read.schema(ddl).parquet(table_path(data_dir, name))


def read_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile snapshots: many rows per user, exact repeats possible."""
    return read_table(spark, data_dir, "account_snapshots", SNAPSHOTS_DDL)


def read_past_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older profile snapshots of a part of the users, without the account's other fields."""
    return read_table(spark, data_dir, "past_snapshots", PAST_SNAPSHOTS_DDL)


def read_status_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete notices: (status_id, user_id, deleted_at), repeats possible."""
    return read_table(spark, data_dir, "status_deletions", DELETIONS_DDL)
