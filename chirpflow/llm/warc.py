"""Web archives: writing pages as WARC records and reassembling segmented ones.

Records are written by Spark's text writer, with the blank lines that end a record as line
separator. Bodies use chunked transfer framing; long ones are split into a first segment and
continuation records. Reading splits files at record starts, so large archives spread over
tasks, then groups segments by the record they continue, orders and verifies them, and
removes the framing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chirpflow.llm.common import staged

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
CHUNK_CHARS = 8192
SEGMENT_CHARS = 65_536
HTTP_HEAD = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
             "Transfer-Encoding: chunked\r\n\r\n")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1, four letters for every twenty bits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _chunked(body: str) -> str:
    """SQL for the chunked form of a text column.

    A chunk also ends within every "WARC/", so a page that quotes an archive can't be taken
    for the start of a record.
    """
    pieces = (f"flatten(transform(split({body}, '(?<=WAR)(?=C/)'), "
              f"p -> regexp_extract_all(p, '(?s).{{1,{CHUNK_CHARS}}}', 0)))")
    return (f"concat(array_join(transform({pieces}, "
            f"p -> concat(hex(octet_length(p)), '\\r\\n', p, '\\r\\n')), ''), '0\\r\\n\\r\\n')")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write every page (``page_id``, ``url``, ``html``) as WARC files below ``path``.

    Of pages with equal bodies of at least ``least_bytes``, the one with the smallest id is
    written as a response and the others as revisits of it, without a body. Null bodies
    count as empty, pages without an id are responses, repeated rows give repeated records.
    Only digests are grouped, and only those that repeat are joined back.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("body")).withColumn(
        "digest", payload_digest(F.col("body").cast("binary")))
    repeated = staged(rows.where(F.octet_length("body") >= least_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    records = (rows.join(repeated, "digest", "left")
               .withColumn("refers_to", F.expr("if(first != page_id, first, null)"))
               .withColumn("id", F.expr("concat('<urn:uuid:', uuid(), '>')")))
    body = _chunked("body")
    block = records.withColumn("block", F.when(F.col("refers_to").isNull(), F.concat(
        F.lit(HTTP_HEAD), F.expr(body))).otherwise(F.lit(HTTP_HEAD)))
    segments = block.withColumn("segments", F.greatest(F.lit(1), F.ceil(
        F.length("block") / SEGMENT_CHARS)).cast("int")).withColumn(
        "segment", F.explode(F.sequence(F.lit(1), F.col("segments"))))
    part = F.expr(f"substring(block, (segment - 1) * {SEGMENT_CHARS} + 1, {SEGMENT_CHARS})")
    first, several = F.col("segment") == 1, F.col("segments") > 1

    def field(name: str, value, when=None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    value = F.concat(
        F.lit(VERSION),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response")
              .otherwise("revisit")),
        field("WARC-Record-ID", F.when(first, F.col("id")).otherwise(
            F.expr("concat('<urn:uuid:', uuid(), '>')"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace(
            F.regexp_replace("url", r"\s", "%20"), "WARC/", "WARC%2F")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        field("Payload-Length", F.octet_length("body"), first),
        field("Page-ID", F.col("page_id"), first),
        field("Refers-To-Page-ID", F.col("refers_to"), first),
        field("WARC-Segment-Number", F.col("segment"), several),
        field("WARC-Segment-Origin-ID", F.col("id"), ~first),
        field("WARC-Segment-Total-Length", F.octet_length("block"),
              several & (F.col("segment") == F.col("segments"))),
        field("Content-Length", F.octet_length(part)), F.lit("\r\n"), part)
    (segments.select(value.alias("value")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").text(path))


def remove_chunks(body: bytes) -> bytes | None:
    """Undo chunked transfer framing; null if it is broken or unfinished."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end > at else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def _payload(blocks, total: float) -> bytes | None:
    """Payload of ordered segments (number, block); null if one is missing or cut short."""
    numbers = [s["number"] for s in blocks]
    block = b"".join(bytes(s["block"]) for s in blocks)
    if numbers != list(range(1, len(numbers) + 1)) or total == total and total != len(block):
        return None
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return remove_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files below ``path``, with segmented ones put together.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, the stated
    ``payload_digest`` and ``payload_bytes``, and the ``payload`` itself (binary). A revisit
    has no payload; neither has a response with a missing segment, a wrong total length
    or broken framing.
    """
    lines = (spark.read.option("lineSep", VERSION).schema("value string").text(path)
             .where("value != ''")  # what stands before a file's first record
             .withColumn("head", F.substring_index("value", RECORD_END, 1)))

    def field(name: str, kind: str = "string") -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found).cast(kind)

    size = field("Content-Length", "int")
    block = F.substring(F.expr(f"substring(value, length(head) + {len(RECORD_END) + 1})")
                        .cast("binary"), F.lit(1), size)
    number = F.coalesce(field("WARC-Segment-Number", "int"), F.lit(1))
    records = lines.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("origin"),
        F.struct(number.alias("number"), block.alias("block")).alias("segment"),
        field("WARC-Segment-Total-Length", "long").alias("total"),
        F.when(number == 1, F.struct(
            field("Page-ID", "long").alias("page_id"),
            F.coalesce(field("WARC-Target-URI"), F.lit("")).alias("url"),
            field("WARC-Type").alias("record_type"),
            field("Refers-To-Page-ID", "long").alias("refers_to"),
            F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
            field("Payload-Length", "long").alias("payload_bytes"))).alias("about"))

    @F.pandas_udf(BinaryType())
    def payload(blocks: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([_payload(b, float("nan") if t is None else t)
                          for b, t in zip(blocks, totals)], dtype=object)

    return (records.groupBy("origin").agg(
        F.sort_array(F.collect_list("segment")).alias("segments"), F.max("total").alias("total"),
        F.max("about").alias("about"))
        .select("about.*", payload("segments", F.col("total").cast("double")).alias("found"))
        .withColumn("payload", F.expr("if(record_type = 'response', found, null)")).drop("found"))


def measured_payloads(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and ``payload_digest`` of the payload that was read.

    Only revisits, which have no payload of their own, keep the stated values; a response that
    could not be put together has nulls.
    """
    revisit = F.col("record_type") == "revisit"
    return records.withColumns({
        "payload_bytes": F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("long"),
        "payload_digest": F.when(revisit, F.col("payload_digest")).otherwise(payload_digest(F.col("payload")))})
