"""Ingestion of raw JSON tweet lines into typed tweet tables.

Each line is parsed once with ``from_json`` and an explicit schema; unknown keys are
skipped by the parser and never materialised. Single quotes and unquoted keys are
allowed, and text after the closing brace is ignored. A line is accepted when it is one
JSON object with the keys id, text, user, lang and timestamp_ms, where id and
timestamp_ms are 64-bit integers (numbers or digit strings), lang is a string, text is
not null and user is an object. Everything else is dropped, or quarantined with a reason
by :func:`rejected_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.json_values import (integer_from_text, integer_from_variant,
                                             is_variant_object, is_variant_string)
from chirpflow.schema import EXTENDED_COLUMNS, REQUIRED_KEYS, TWEET_COLUMNS

# Parser options: keep malformed input in _corrupt instead of failing the task, and
# accept unquoted keys and single quotes.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
}

# Leaves are read as text and converted afterwards, so "5" and 5 both give 5. lang is a
# VARIANT so that a string can be told from a number. user and retweeted_status are
# structs: a non-object value there marks the whole line corrupt.
TWEET_LINE_SCHEMA = (
    "id STRING, text STRING, lang VARIANT, timestamp_ms STRING, "
    "user STRUCT<id: STRING, name: STRING>, _corrupt STRING"
)
EXTENDED_LINE_SCHEMA = (
    TWEET_LINE_SCHEMA
    + ", retweeted_status STRUCT<id: STRING, user: STRUCT<id: STRING, followers_count: STRING>>"
)

# Every required key as a VARIANT, so that an absent key (SQL null) differs from a JSON
# null and any value type can be inspected. Used to explain rejections and to find
# complete objects.
SHAPE_SCHEMA = ("id VARIANT, text VARIANT, user VARIANT, lang VARIANT, "
                "timestamp_ms VARIANT, _corrupt STRING")

# Blank lines: empty, white space of any kind, or the JSON null.
BLANK_LINE = r"(?U)^(\s*|[ \t\r\n]*null[ \t\r\n]*)\z"

# Rejection reasons, in the order in which they are tested.
REASONS = ["blank", "not_object", "missing_key", "bad_value", "bad_retweet"]


def _parse_once(lines: DataFrame, schema: str, keep: list[str]) -> DataFrame:
    """Add the parsed struct ``j`` to the kept columns, with exactly one parser call.

    The single-element explode stops the optimizer from copying the parser into every
    filter conjunct pushed below it.
    """
    parsed = F.from_json(F.col("value"), schema, JSON_OPTIONS)
    return lines.select(*keep, F.explode(F.array(parsed)).alias("j"))


def _tweet_fields(j: Column) -> tuple[Column, dict[str, Column]]:
    """Acceptance test and typed columns of the six base fields."""
    tweet_id = integer_from_text(j["id"])
    timestamp_ms = integer_from_text(j["timestamp_ms"])
    user_id = integer_from_text(j["user"]["id"])
    user_name = j["user"]["name"]
    known_author = user_id.isNotNull() & user_name.isNotNull()
    # An absent lang makes the type test null, so the flag is made null-safe.
    accepted = F.coalesce(
        j.isNotNull() & j["_corrupt"].isNull() & tweet_id.isNotNull()
        & timestamp_ms.isNotNull() & is_variant_string(j["lang"]) & j["text"].isNotNull()
        & j["user"].isNotNull(),
        F.lit(False))
    fields = {
        "tweet_id": tweet_id,
        "text": j["text"],
        "user_id": F.when(known_author, user_id).otherwise(F.lit(0).cast("bigint")),
        "user_name": F.when(known_author, user_name),
        "lang": F.variant_get(j["lang"], "$", "string"),
        "timestamp_ms": timestamp_ms,
    }
    return accepted, fields


def _lineage_fields(j: Column) -> tuple[Column, dict[str, Column]]:
    """Acceptance test and typed columns of the retweet lineage.

    An absent or null retweeted_status is an original. Otherwise it needs an integer id
    and a user object; a user with an id also needs an integer follower count.
    """
    rs = j["retweeted_status"]
    present = rs.isNotNull()
    rs_id = integer_from_text(rs["id"])
    rs_user_id = integer_from_text(rs["user"]["id"])
    followers = integer_from_text(rs["user"]["followers_count"])
    well_formed = ~present | (
        rs_id.isNotNull() & rs["user"].isNotNull()
        & (rs["user"]["id"].isNull() | (rs_user_id.isNotNull() & followers.isNotNull()))
    )
    fields = {
        "is_retweet": present,
        "retweeted_tweet_id": F.when(present, rs_id),
        "retweeted_user_id": F.when(present, rs_user_id),
        "retweeted_user_followers": F.when(present & rs_user_id.isNotNull(), followers)
                                     .otherwise(F.lit(0).cast("bigint")),
    }
    return well_formed, fields


def _ingest(capture: DataFrame, extended: bool, keep: list[str]) -> DataFrame:
    schema = EXTENDED_LINE_SCHEMA if extended else TWEET_LINE_SCHEMA
    parsed = _parse_once(capture, schema, keep)
    j = F.col("j")
    accepted, fields = _tweet_fields(j)
    columns = TWEET_COLUMNS
    if extended:
        well_formed, lineage = _lineage_fields(j)
        accepted = accepted & well_formed
        fields = {**fields, **lineage}
        columns = EXTENDED_COLUMNS
    return (parsed.where(accepted)
            .select(*keep, *[fields[c].alias(c) for c in columns]))


def ingest_tweets(capture: DataFrame, keep: list[str] | None = None,
                  on_error: str = "drop") -> DataFrame:
    """Six-column tweets of the accepted capture lines, with ``line_id``.

    ``retweeted_status`` is not read. Redelivered lines give repeated rows. With
    ``on_error="fail"`` the call raises :class:`StrictIngestError` when a line is
    malformed or has an unusable value (blank lines and objects missing a key are still
    skipped).
    """
    if on_error == "fail":
        _raise_on_offenders(capture, extended=False)
    return _ingest(capture, extended=False, keep=keep or ["line_id"])


def ingest_tweets_extended(capture: DataFrame, keep: list[str] | None = None,
                           on_error: str = "drop") -> DataFrame:
    """Ten-column tweets with retweet lineage, with ``line_id``.

    Lines that the six-column ingestion accepts but whose retweeted_status is malformed
    are dropped here. ``on_error`` is as for :func:`ingest_tweets`, a malformed
    retweeted_status counting as an error.
    """
    if on_error == "fail":
        _raise_on_offenders(capture, extended=True)
    return _ingest(capture, extended=True, keep=keep or ["line_id"])


def _flag_lines(capture: DataFrame, keep: list[str]) -> DataFrame:
    """Capture rows with the extended acceptance flag ``accepted``, one parse per line."""
    parsed = _parse_once(capture, EXTENDED_LINE_SCHEMA, keep + ["value"])
    j = F.col("j")
    accepted, _ = _tweet_fields(j)
    well_formed, _ = _lineage_fields(j)
    return parsed.select(*keep, "value", (accepted & well_formed).alias("accepted"))


def rejection_reason(value: Column) -> Column:
    """Reason a rejected line was dropped; meaningful only for rejected lines.

    The line is parsed again with every required key as a VARIANT, which is cheap
    because rejected lines are few.
    """
    shape = F.from_json(value, SHAPE_SCHEMA, JSON_OPTIONS)
    not_object = shape.isNull() | shape["_corrupt"].isNotNull()
    missing = F.lit(False)
    for key in REQUIRED_KEYS:
        missing = missing | shape[key].isNull()
    bad_value = (
        integer_from_variant(shape["id"]).isNull()
        | integer_from_variant(shape["timestamp_ms"]).isNull()
        | ~is_variant_string(shape["lang"])
        | F.is_variant_null(shape["text"])
        | ~is_variant_object(shape["user"])
    )
    return (F.when(value.rlike(BLANK_LINE), "blank")
            .when(not_object, "not_object")
            .when(missing, "missing_key")
            .when(bad_value, "bad_value")
            .otherwise("bad_retweet"))


def rejected_lines(capture: DataFrame) -> DataFrame:
    """Quarantine: every line extended ingestion drops, with the first reason that applies.

    Accepted lines never appear; with :func:`ingest_tweets_extended` the two cover every
    capture line once.
    """
    keep = ["line_id", "file_name", "line_no"]
    flagged = _flag_lines(capture, keep)
    return (flagged.where(~F.col("accepted"))
            .select(*keep, "value", rejection_reason(F.col("value")).alias("reason")))


def ingest_quality_report(capture: DataFrame) -> DataFrame:
    """Lines per outcome of one ingestion: "accepted" or a rejection reason.

    ``line_count`` counts lines and ``distinct_values`` distinct line texts per outcome.
    The reason is only computed for rejected lines; everything is one aggregation.
    Distinct texts are counted by their 128-bit MD5 digests, so the shuffle carries 16
    bytes per line instead of the line; a collision among 10^12 lines has a probability
    near 10^-15.
    """
    flagged = _flag_lines(capture, ["line_id"])
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(
        rejection_reason(F.col("value")))
    digest = F.unhex(F.md5(F.col("value")))
    return (flagged.select(outcome.alias("outcome"), digest.alias("digest"))
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("digest").alias("distinct_values")))


def drop_incomplete(capture: DataFrame) -> DataFrame:
    """Lines that are JSON objects holding all five required keys, whatever their values.

    Objects are read as maps, so their values are neither typed nor checked.
    """
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    keys = F.map_keys(F.from_json(F.col("value"), "map<string, string>", options))
    parsed = capture.select("line_id", "value", F.explode(F.array(keys)).alias("keys"))
    complete = F.size(F.array_intersect("keys", F.array(*map(F.lit, REQUIRED_KEYS)))) == len(REQUIRED_KEYS)
    return parsed.where(complete).select("line_id", "value")


def strict_ingest_check(capture: DataFrame) -> DataFrame:
    """Lines that must abort a strict ingestion run.

    These are the rejected lines that are neither blank nor objects missing a required
    key: malformed JSON, arrays and scalars, unusable values and malformed retweets.
    """
    return (rejected_lines(capture)
            .where(F.col("reason").isin("not_object", "bad_value", "bad_retweet"))
            .select("line_id", "value"))


class StrictIngestError(ValueError):
    """Raised by a strict ingestion run that meets a line it must not skip."""


def _raise_on_offenders(capture: DataFrame, extended: bool) -> None:
    reasons = ["not_object", "bad_value"] + (["bad_retweet"] if extended else [])
    offenders = rejected_lines(capture).where(F.col("reason").isin(reasons))
    first = offenders.select("line_id", "value", "reason").limit(1).collect()
    if first:
        row = first[0]
        raise StrictIngestError(f"line {row['line_id']} ({row['reason']}) is not a usable "
                                f"tweet: {row['value'][:200]!r}")


def ingest_strict(capture: DataFrame) -> DataFrame:
    """Extended ingestion in fail mode: raise when any line must abort the run.

    Blank lines and objects missing a required key are skipped silently, as in the
    lenient mode.
    """
    return ingest_tweets_extended(capture, on_error="fail")


def stop_at_offenders(lines: DataFrame) -> DataFrame:
    """The lines as they are, in a plan that fails at the first one a strict run must not skip.

    Works on streams and needs no pass of its own; blank lines and objects missing a key pass.
    """
    others = [c for c in lines.columns if c != "value"]
    value = F.col("value")
    offends = ~F.col("accepted") & rejection_reason(value).isin("not_object", "bad_value", "bad_retweet")
    stop = F.raise_error(F.concat(F.lit("not a usable tweet: "), F.substring(value, 1, 200))).cast("boolean")
    return (_flag_lines(lines, others).where(F.when(offends, stop).otherwise(F.lit(True))).select(*lines.columns))
