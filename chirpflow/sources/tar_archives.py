"""Captures kept as tar archives of compressed JSON-lines files."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_DDL = "archive string, member string, line_no bigint, value string, damage string"
BATCH_LINES = 5_000
BATCH_CHARS = 16_000_000


def _opened(file: io.BufferedReader) -> io.IOBase:
    """A member's uncompressed bytes, whatever its name says about the compression."""
    start = file.read(6)
    file.seek(0)
    if start[:2] == b"\x1f\x8b":
        return gzip.GzipFile(fileobj=file)
    if start[:3] == b"BZh":
        return bz2.BZ2File(file)
    return lzma.LZMAFile(file) if start == b"\xfd7zXZ\x00" else file


def _member_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        names, kinds = zip(*(c.split() for c in LINES_DDL.split(", ")))
        columns = [pa.array(c, pa.int64() if kind == "bigint" else pa.string()) for c, kind in zip(zip(*rows), kinds)]
        rows.clear()
        return pa.record_batch(columns, list(names))

    size = 0
    for path, content in ((p.as_py(), c) for b in batches for p, c in zip(*b.columns)):
        name, n = None, 0
        try:
            with tarfile.open(fileobj=pa.BufferReader(content.as_buffer()), mode="r:") as archive:
                for member in archive:
                    if not member.isfile():
                        continue
                    name, n = member.name, 0
                    try:
                        # Lines end at LF, CR or CRLF and nowhere else.
                        for line in io.TextIOWrapper(_opened(archive.extractfile(member)), "utf-8", "replace", None):
                            n += 1
                            rows.append((path, name, n, line.removesuffix("\n"), None))
                            size += len(line)
                            if len(rows) >= BATCH_LINES or size > BATCH_CHARS:
                                yield batch()
                                size = 0
                    except (OSError, EOFError, zlib.error, lzma.LZMAError, tarfile.ReadError) as problem:
                        rows.append((path, name, n, None, str(problem) or type(problem).__name__))
        except (tarfile.TarError, EOFError, OSError) as problem:
            rows.append((path, name, n, None, f"archive broken after this member: {problem}"))
        if rows:
            yield batch()
            size = 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all members of the tar archives below ``folder``.

    Columns: archive, member, line_no (from 1, within the uncompressed member), value and
    damage. Members may be plain or compressed with gzip, bzip2 or xz and are unpacked as a stream, so
    no unpacked copy exists. Where a member breaks off, its lines so far are followed by a row
    without a value whose ``damage`` says why; the other members are read in full. An archive is read
    by one task and may have up to 2 GB.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.tar")
             .load(folder).select("path", "content"))
    return files.mapInArrow(_member_lines, LINES_DDL)


def damaged_members(lines: DataFrame) -> DataFrame:
    """(archive, member, lines_read, damage) of the members that broke off."""
    return lines.where(F.col("damage").isNotNull()).select(
        "archive", "member", F.col("line_no").alias("lines_read"), "damage")
