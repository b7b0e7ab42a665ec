"""Readers for the capture (raw JSON lines), the nested archive, profiles and deletions."""

from chirpflow.sources.archive import flatten_records, read_tweet_records
from chirpflow.sources.capture import read_capture, read_capture_text, scan_lines
from chirpflow.sources.tables import read_account_snapshots, read_status_deletions, table_path

__all__ = ["flatten_records", "read_tweet_records", "read_capture", "read_capture_text",
           "scan_lines", "read_account_snapshots", "read_status_deletions", "table_path"]
